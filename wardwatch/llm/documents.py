"""Document keys and helpers for joining per-document results back to the source rows.

Rows with the same ``doc_id`` and ``text`` are treated as one document and share all results. Rows that differ in either
are distinct documents, so null and duplicate ids need no special handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json, xxhash64

from wardwatch.operators.joins import broadcast_if_small
from wardwatch.session import materialize, scratch_dir


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def doc_key() -> Column:
    """Build the ``doc`` column, a non-null join key that sorts documents by id, with null ids first."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def group_key(*columns: str) -> Column:
    """Serialize ``columns`` to a JSON string for use as a null-safe join key."""
    return to_json(struct(*columns))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join each row's ``doc`` and ``text`` to ``findings`` on ``doc``.

    ``findings`` is broadcast when small, to avoid shuffling the text.
    """
    return docs.select(doc_key(), "text").join(
        broadcast_if_small(materialize(findings)), "doc", how
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys in ``excluded_docs``, preserving all columns of ``docs``."""
    excluded_keys = broadcast_if_small(materialize(excluded_docs.select("doc")))
    return (
        docs.select(doc_key(), struct("*").alias("row"))
        .join(excluded_keys, "doc", "left_anti")
        .select("row.*")
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet in the shared scratch directory and read it back."""
    path = scratch_dir(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
