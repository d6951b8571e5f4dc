"""Test the query entry points on the provided datasets."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.llm.corpus import row_multiset
from tests.llm.test_decontamination import expected_overlap
from tests.llm.test_quality import expected_signals
from tests.llm.test_repeated_lines import expected_deduplicated_texts
from tests.llm.test_token_files import tokenizer_path
from wardwatch.llm import queries


def read(data_dir, table_name, key_col, value_col):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def test_quality_rules_keep_good_documents_and_reject_some_bad_ones(spark, medium_dir):
    texts = read(medium_dir, "documents", "doc_id", "text")
    labels = read(medium_dir, "labels", "doc_id", "quality")
    actual = queries.document_quality(spark, medium_dir).collect()
    assert {row.doc_id: row[1:7] for row in actual} == {
        doc_id: expected_signals(text)[:6] for doc_id, text in texts.items()
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 0


def test_contamination_digests_identify_matched_benchmark_items(spark, small_dir):
    items = read(small_dir, "benchmark", "item_id", "text").items()
    expected = []
    for doc_id, text in read(small_dir, "documents", "doc_id", "text").items():
        n_words, n_hit, _, matched_ids, contaminated = expected_overlap(text, items)
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, n_hit, len(matched_ids), digest, contaminated)
        )
    assert sorted(queries.document_contamination(spark, small_dir).collect()) == sorted(
        expected
    )


def test_shard_files_contain_all_documents(spark, small_dir):
    texts = read(small_dir, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert (
        row_multiset(
            queries.document_shards(spark, small_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )


def test_token_files_match_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read(small_dir, "documents", "doc_id", "text").items())
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert sorted(queries.document_tokens(spark, small_dir).collect()) == list(expected)


def test_deletes_only_repeated_lines(spark, medium_dir):
    doc_ids, texts = zip(
        *sorted(read(medium_dir, "documents", "doc_id", "text").items())
    )
    expected = [
        (doc_id, text, n_deleted)
        for doc_id, (text, n_deleted, _) in zip(
            doc_ids, expected_deduplicated_texts(texts, 3, 50)
        )
    ]
    assert any(n_deleted for *_, n_deleted in expected)
    assert row_multiset(
        queries.documents_without_repeats(spark, medium_dir),
        "doc_id",
        "text",
        "n_deleted",
    ) == Counter(expected)


def test_mix_assigns_unique_position_to_every_document(spark, small_dir):
    actual = queries.document_mix(spark, small_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        read(small_dir, "documents", "doc_id", "source")
    )
    assert len({row.position for row in actual} - {None}) == len(actual)


def test_rendered_conversations_have_one_start_token_per_turn(spark, small_dir):
    conversations = queries.training_conversations(spark, small_dir).collect()
    assert conversations and all(
        row.text.count("<|im_start|>") == row.n_turns for row in conversations
    )
