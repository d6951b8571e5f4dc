"""The model's eight features, training data checks and the train/validation split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from wardwatch.functions.reuse import evaluate_once
from wardwatch.functions.times import parse_strict_timestamp

CATEGORICAL_FEATURES = ("event_type", "location", "severity", "details")
CALENDAR_FEATURES = ("year", "month", "day", "hour")
FEATURES = (*CATEGORICAL_FEATURES, *CALENDAR_FEATURES)

# Column name of each feature in the labelled CSV files and in saved pipelines.
PIPELINE_COLUMN_NAMES = {
    "event_type": "EventType",
    "location": "Location",
    "severity": "Severity",
    "details": "Details",
    "year": "Year",
    "month": "Month",
    "day": "Day",
    "hour": "Hour",
}

TRAIN_FRACTION = 0.8
SEED = 42


def with_calendar_features(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``year``, ``month``, ``day`` (of the month) and ``hour`` columns derived from ``time_col``."""
    return df.selectExpr(
        "*", *(f"{part}({time_col}) AS {part}" for part in CALENDAR_FEATURES)
    )


def unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the four categorical columns to one row per ``feature``, with its value in ``category``."""
    return df.unpivot(list(id_cols), list(CATEGORICAL_FEATURES), "feature", "category")


def count_categories(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of every non-null ``category`` of each categorical ``feature``."""
    categories = unpivot_categories(df).filter("category IS NOT NULL")
    return categories.groupBy("feature", "category").agg(count("*").alias("row_count"))


def with_status(training_events: DataFrame) -> DataFrame:
    """Parse ``event_time``, keep the raw string as ``time_text``, and add a validation ``status``."""
    renamed_df = training_events.withColumnRenamed("event_time", "time_text")
    parsed_df = renamed_df.withColumn(
        "event_time", evaluate_once(parse_strict_timestamp(col("time_text")))
    )
    status_sql = """CASE WHEN event_time IS NULL THEN 'bad_timestamp'
                     WHEN is_anomaly IN (0, 1) THEN 'ok'
                     ELSE 'bad_label' END"""
    return parsed_df.withColumn("status", expr(status_sql))


def usable_rows(training_events: DataFrame) -> DataFrame:
    """Return the rows with a valid timestamp and a label of 0 or 1."""
    return (
        with_status(training_events).filter("status = 'ok'").drop("status", "time_text")
    )


def deterministic_uniform(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the row's key and the seed.

    Unlike ``rand`` or ``randomSplit``, the result is stable across runs, partitionings and task retries.
    """
    return expr(
        f"shiftrightunsigned(xxhash64({seed:d}, {', '.join(key_cols)}), 11) / {2**53}"
    )


def with_split(df: DataFrame, key_cols: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add a ``split`` column: 'train' for about 80% of rows and 'validation' for the rest."""
    is_train = deterministic_uniform(key_cols, seed) < TRAIN_FRACTION
    return df.withColumn("split", when(is_train, "train").otherwise("validation"))
