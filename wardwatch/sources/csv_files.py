"""Read labelled CSV files with line numbers, so that rejected lines can be traced to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from wardwatch.operators.numbering import with_rank_within
from wardwatch.schemas import TRAINING_LINES


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into the ``training_lines`` schema. Large files are split across tasks."""
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered_df = with_rank_within(
        lines_df, "file_name", ["block_start", "read_order"], "line_no"
    )
    return numbered_df.select(TRAINING_LINES.columns)
