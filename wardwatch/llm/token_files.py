"""On-disk format for a tokenized corpus, using slightly more than one byte per token.

Each token id is replaced by its frequency rank in the corpus, most frequent first, and the ranks are encoded with
Stream VByte. The 256 most frequent tokens therefore take one byte, regardless of vocabulary size. The output directory
contains three Parquet tables, committed by Spark so that a lost executor leaves no partial files:

- ``ranks``: the ``rank`` and ``frequency`` of each ``token_id`` that occurs.
- ``streams``: per document, ``doc_id``, ``n_tokens``, the ``control`` and ``data`` bytes, its ``part`` and its
  ``start_in_part``. There is one file per part; files and rows are in ascending ``doc_id`` order.
- ``parts``: the ``first_token`` offset of each ``part``. It is written last, so incomplete output cannot be read.
"""

import sys
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    row_number,
    spark_partition_id,
    xxhash64,
)

from wardwatch.llm.batches import (
    CHUNK_BYTES,
    SMALL_BATCH_CONF,
    iter_chunks,
    list_column,
    lengths_to_offsets,
)
from wardwatch.llm.documents import stored
from wardwatch.llm.tokenizing import TextEncoder
from wardwatch.llm.vbyte import decode, encode
from wardwatch.operators.joins import broadcast_if_small
from wardwatch.session import default_settings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_RANKS_SCHEMA = "rank bigint, token_id bigint, frequency bigint"
_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, control binary, data binary"
_TOKENIZED_SCHEMA = f"{_ENCODED_SCHEMA}, counts array<bigint>"
_STREAMS_SCHEMA = f"{_ENCODED_SCHEMA}, part int, start_in_part bigint"
_PARTS_SCHEMA = "part int, first_token bigint"

# The encoder scans its entire cache on each call, so chunks are sized to fit a typical Arrow batch.
_TEXT_CHUNK_BYTES = 3 * CHUNK_BYTES


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0
) -> None:
    """Tokenize the full ``text`` of every row, append ``end_id`` and write the ids to the new directory ``path``.

    Reads an integer ``doc_id`` and ``text``. A null or empty text yields only the end id. All rows are written,
    including duplicates; null ids sort first, and rows with the same id are ordered by content hash. Frequency ties are
    broken by token id. Empty input produces a directory that reads back as no rows. ``tokenizer_path`` points to a
    ``tokenizers`` JSON file on the driver.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = spark.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with default_settings(spark, SMALL_BATCH_CONF):
        _write_ranked(
            stored(
                texts.mapInArrow(
                    partial(_tokenize, tokenizer, end_id), _TOKENIZED_SCHEMA
                )
            ),
            path,
        )


def _write_ranked(tokenized: DataFrame, path: str) -> None:
    spark = tokenized.sparkSession
    encoded_docs = tokenized.filter("n_tokens IS NOT NULL").drop("counts")
    counts = tokenized.selectExpr("posexplode(counts) AS (id, frequency)").filter(
        "frequency > 0"
    )
    frequencies = counts.groupBy(expr("bigint(id) AS token_id")).agg(
        F.sum("frequency").alias("frequency")
    )
    # The unpartitioned windows here are small: one row per vocabulary token and one row per file, respectively.
    rank = (
        row_number().over(Window.orderBy(desc("frequency"), "token_id")).cast("bigint")
        - 1
    )
    frequencies.select(rank.alias("rank"), "*").write.parquet(f"{path}/ranks")

    ids_by_rank = _load_ids_by_rank(spark, path)
    rank_of = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    rank_of[ids_by_rank] = np.arange(len(ids_by_rank))
    sort_keys = ["doc_id", xxhash64("data")]
    # Range partitioning recomputes its input to sample the boundaries, so map ids to ranks afterwards.
    sorted_docs = encoded_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    streams = sorted_docs.withColumn("part", spark_partition_id()).mapInArrow(
        partial(_encode_part_as_ranks, rank_of), _STREAMS_SCHEMA
    )
    streams.write.parquet(f"{path}/streams", compression="zstd")

    part_sizes = (
        spark.read.schema(_STREAMS_SCHEMA)
        .parquet(f"{path}/streams")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    first_token = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", first_token.alias("first_token")).write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and original ``ids``."""
    return _read_token_streams(
        spark, path, "ids array<int>", partial(list_column, dtype=np.int32)
    )


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_tokens``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
    return _read_token_streams(
        spark,
        path,
        "ids_crc32 bigint",
        lambda rows: pa.array(map(zlib.crc32, rows), pa.int64()),
    )


def _read_token_streams(
    spark: SparkSession,
    path: str,
    column_ddl: str,
    to_column: Callable[[list[np.ndarray]], pa.Array],
) -> DataFrame:
    ids_by_rank = _load_ids_by_rank(spark, path)
    parts = broadcast_if_small(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    )
    streams = (
        spark.read.schema(_STREAMS_SCHEMA)
        .parquet(f"{path}/streams")
        .join(parts, "part")
    )

    def decode_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "data"):
            decoded = to_column(
                [ids_by_rank.take(ranks) for ranks in _decode_batch(chunk)]
            )
            yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                column_ddl.split()[0], decoded
            )

    with_offsets = streams.selectExpr(
        "doc_id", "first_token + start_in_part AS start", "n_tokens", "control", "data"
    )
    return with_offsets.mapInArrow(
        decode_partition, f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
    )


def _load_ids_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    """Collect the token ids in rank order. The result is bounded by the vocabulary size."""
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    return ranks["token_id"].to_numpy().astype("<u4")


def _encode_batch(doc_ids: pa.Array, rows: list[np.ndarray]) -> pa.RecordBatch:
    control, data = zip(*map(encode, rows))
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": list(map(len, rows)),
            "control": control,
            "data": data,
        }
    )


def _decode_batch(chunk: pa.RecordBatch) -> list[np.ndarray]:
    return list(
        map(
            decode,
            chunk["control"].to_pylist(),
            chunk["data"].to_pylist(),
            chunk["n_tokens"].to_pylist(),
        )
    )


def _tokenize(tokenizer: Broadcast, end_id: int, batches: Batches) -> Batches:
    """Yield one encoded row per text, then a final row containing only the partition's ``counts`` per token id."""
    # Python workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    worker_state = tokenizer.value
    counts = np.zeros(0, np.int64)
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        worker_state.encoder = worker_state.encoder or TextEncoder(
            worker_state.definition
        )
        rows = [
            np.append(ids, np.uint32(end_id))
            for ids in worker_state.encoder.encode(chunk["text"])
        ]
        previous_counts = counts
        counts = np.bincount(np.concatenate(rows), minlength=len(counts))
        counts[: len(previous_counts)] += previous_counts
        encoded = _encode_batch(chunk["doc_id"], rows).append_column(
            "counts", pa.nulls(len(rows), pa.list_(pa.int64()))
        )
        yield encoded
    if len(counts):
        yield pa.RecordBatch.from_pylist([{"counts": counts}], encoded.schema)


def _encode_part_as_ranks(rank_of: np.ndarray, batches: Batches) -> Batches:
    """Re-encode one partition's documents with ranks instead of token ids, and add ``start_in_part``."""
    tokens_written = 0
    for chunk in iter_chunks(batches, "data"):
        offsets = tokens_written + lengths_to_offsets(chunk["n_tokens"].to_numpy())
        tokens_written = offsets[-1]
        encoded = _encode_batch(
            chunk["doc_id"], [rank_of.take(ids) for ids in _decode_batch(chunk)]
        )
        yield encoded.append_column("part", chunk["part"]).append_column(
            "start_in_part", pa.array(offsets[:-1])
        )
