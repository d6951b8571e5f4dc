"""Check that token files round-trip the exact token IDs produced by the tokenizers library."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import random_text, table
from wardwatch.llm import token_files, tokenizing
from wardwatch.llm.token_files import read_checksums, read_tokens, write_tokens
from wardwatch.llm.vbyte import decode, encode

FRAGMENTS = [
    *"ab 1 '.,\n\t\x00\x1c\x85\xa0é« 　中😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_matches_stream_vbyte_layout():
    control, data = encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control, data) == (bytes([0b11_10_01_00, 0]), bytes(range(1, 12)))
    with pytest.raises(ValueError, match="do not hold"):
        decode(control, data[:-1], 5)


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_round_trips_integers_of_every_byte_width(count):
    values = random.Random(count).choices(
        [0, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1], k=count
    )
    assert decode(*encode(np.array(values)), count).tolist() == values


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_and_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 50_000)
    rng = random.Random(8)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = tokenizing.TextEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    )
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(500)]
        for _ in range(10)
    ]
    for texts in [[None], ["", ""], [" "], *batches]:
        actual = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected


def test_worker_tokenizes_each_word_once_and_accumulates_token_counts(monkeypatch):
    cached_pieces = []
    original_learn = tokenizing.TextEncoder._learn

    def learn_spy(encoder, pieces):
        cached_pieces.extend(pieces.to_pylist())
        original_learn(encoder, pieces)

    monkeypatch.setattr(tokenizing.TextEncoder, "_learn", learn_spy)
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    broadcast = SimpleNamespace(
        value=SimpleNamespace(definition=tokenizer_json, encoder=None)
    )
    texts = ["One word.\nOne more!\nOne", "word\n\nOne word"]
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    ]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    expected = np.bincount(
        [id_ for encoding in encodings for id_ in [*encoding.ids, 0]]
    ).tolist()
    for _ in range(2):
        result = pa.Table.from_batches(token_files._tokenize(broadcast, 0, batches))
        assert result["counts"].to_pylist() == [None, None, expected]
    assert sorted(cached_pieces) == ["\n", " more", " word", "!", ".", "One", "word"]


def test_files_store_frequency_ranked_ids_in_document_order_and_round_trip(
    spark, tmp_path, as_if_large
):
    rng = random.Random(9)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice!"),
        (1, "twice!"),
        (2, random_text(rng, 40) * 10_000),
    ]
    rows += [(doc_id, random_text(rng, 20) + " é😀") for doc_id in range(3, 60)]
    write_tokens(
        table(spark, rng.sample(rows, len(rows))), str(tmp_path), tokenizer_path()
    )

    expected_ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    spans = list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, expected_ids), initial=0),
            map(len, expected_ids),
        )
    )
    assert read_tokens(spark, str(tmp_path)).orderBy("start").collect() == [
        (*span, token_ids) for span, token_ids in zip(spans, expected_ids)
    ]
    checksums = [
        (*span, zlib.crc32(np.array(token_ids, "<u4").tobytes()))
        for span, token_ids in zip(spans, expected_ids)
    ]
    assert (
        sorted(
            read_checksums(spark, str(tmp_path)).collect(), key=lambda row: row.start
        )
        == checksums
    )

    files = [pq.read_table(path) for path in sorted(tmp_path.glob("streams/*.parquet"))]
    assert len(files) > 1
    streams = pa.concat_tables(files).to_pylist()
    assert [row["doc_id"] for row in streams] == [doc_id for doc_id, _ in rows]
    counts = np.bincount(
        np.concatenate(
            [decode(row["control"], row["data"], row["n_tokens"]) for row in streams]
        )
    )
    assert counts.tolist() == sorted(counts, reverse=True)


def test_writing_passes_each_document_through_python_only_twice(
    spark, tmp_path, monkeypatch
):
    docs_df = table(spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)])
    rows_processed = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs_df).mapInArrow

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(count_rows(batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    write_tokens(docs_df, str(tmp_path), tokenizer_path())
    assert rows_processed.value == 2 * 20


def test_empty_table_round_trips(spark, tmp_path):
    write_tokens(table(spark, []), str(tmp_path), tokenizer_path())
    assert read_tokens(spark, str(tmp_path)).isEmpty()
