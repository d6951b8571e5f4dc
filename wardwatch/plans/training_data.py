"""Training data preparation: loading and profiling labelled CSV files, feature encoding and splitting."""

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, expr, lit, when

from wardwatch.deployment import Deployment
from wardwatch.functions.literals import create_literal_df
from wardwatch.functions.times import parse_strict_timestamp
from wardwatch.models.features import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    count_categories,
    with_calendar_features,
    with_split,
)
from wardwatch.models.fitting import MAX_BINS
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.operators.labelled_csv import CSV_COLUMNS, parse_lines, split_lines
from wardwatch.operators.numbering import with_rank_within
from wardwatch.plans.scoring import quarantine_undated
from wardwatch.schemas import (
    HEALTH_EVENTS,
    TRAINING_EVENTS,
    TRAINING_LINES,
    TableSchema,
)
from wardwatch.session import cached, run_concurrently
from wardwatch.sources.commits import CommitSnapshot, Folder
from wardwatch.sources.tables import read_table

LABELLED_EVENTS = TableSchema(
    "labelled_events",
    "file_name string, line_no bigint, event_type string, event_time timestamp_ntz, location string, "
    "severity string, details string, is_anomaly int",
)
REJECTED_LINES = TableSchema(
    "rejected_lines",
    f"{LABELLED_EVENTS.ddl}, status string, line_text string",
    sparse=True,
)
VOCABULARY = TableSchema(
    "vocabulary",
    "feature string, category string, row_count bigint, category_index bigint",
)
SPLIT_TABLES = {
    split: TableSchema(f"{split}_set", TRAINING_EVENTS.ddl)
    for split in ("train", "validation")
}


def column_types(lines: DataFrame) -> DataFrame:
    """Profile each CSV column: value counts by type, inferred type, and whether its cardinality fits ``MAX_BINS``."""
    fields = [col(column).alias(header) for header, column in CSV_COLUMNS.items()]
    value = col("value")
    value_type = (
        when(value.isNull(), "null")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .when(value.rlike(r"\A-?\d+\.\d+\z"), "decimal")
        .when(parse_strict_timestamp(value).isNotNull(), "timestamp")
        .otherwise("text")
    )
    type_names = ("null", "integer", "decimal", "timestamp", "text")
    value_counts_df = (
        split_lines(lines)
        .filter("has_fields")
        .unpivot([], fields, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("occurrences"))
        .withColumn("kind", value_type)
    )
    all_columns_df = create_literal_df(
        lines.sparkSession, zip(CSV_COLUMNS), "column_name string"
    )
    inferred_type = """CASE WHEN distinct_values = 0 OR text_count > 0 THEN 'string'
                            WHEN decimal_count + timestamp_count = 0 THEN 'integer'
                            WHEN timestamp_count = 0 THEN 'decimal'
                            WHEN integer_count + decimal_count = 0 THEN 'timestamp'
                            ELSE 'string' END"""
    return (
        value_counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                expr(f"sum(if(kind = '{name}', occurrences, 0)) AS {name}_count")
                for name in type_names
            ),
            count("value").alias("distinct_values"),
        )
        .selectExpr(
            "column_name",
            f"{inferred_type} AS inferred_type",
            *(f"{name}_count" for name in type_names),
            "distinct_values",
            f"distinct_values < {MAX_BINS} AS fits_bins",
        )
    )


def rank_categories(training_df: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, with no limit on cardinality."""
    counts_df = count_categories(training_df)
    return with_rank_within(
        counts_df, "feature", [desc("row_count"), "category"], "category_index", start=0
    )


def encode(events_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return the ``id`` and eight numeric features of each event with a non-null ``ingested_at``.

    A null or unseen category is encoded as its feature's vocabulary size, which is the first unused index.
    """
    sizes = dict(vocabulary_df.groupBy("feature").count().collect())
    encoded_df = with_calendar_features(
        events_df.filter("ingested_at IS NOT NULL"), "ingested_at"
    )
    for name in CATEGORICAL_FEATURES:
        lookup_df = vocabulary_df.filter(col("feature") == name).selectExpr(
            f"category AS {name}", f"category_index AS {name}_index"
        )
        encoded_df = skew_safe_left_join(encoded_df, lookup_df, [name], spread_by="id")
    index_exprs = [
        f"coalesce({name}_index, {sizes.get(name, 0)}) AS {name}_index"
        for name in CATEGORICAL_FEATURES
    ]
    return encoded_df.selectExpr("id", *index_exprs, *CALENDAR_FEATURES)


def load_labelled_lines(deployment: Deployment) -> DataFrame:
    """Write valid CSV lines to a typed table, quarantine the invalid ones, and return both."""
    is_valid = col("status") == "ok"
    parsed_df = parse_lines(deployment.training_lines()).withColumn(
        "line_text", when(~is_valid, col("line_text"))
    )
    with cached(parsed_df):
        valid_df = deployment.table(LABELLED_EVENTS).replace(parsed_df.filter(is_valid))
        rejected_df = deployment.table(REJECTED_LINES).replace(
            parsed_df.filter(~is_valid)
        )
    return valid_df.withColumn("status", lit("ok")).unionByName(
        rejected_df.drop("line_text")
    )


def save_vocabulary(deployment: Deployment) -> DataFrame:
    """Build the category vocabulary from the labelled history and save it for scoring."""
    return deployment.table(VOCABULARY).replace(
        rank_categories(deployment.read(TRAINING_EVENTS))
    )


def save_feature_vectors(deployment: Deployment) -> DataFrame:
    """Write each event's feature columns and ``features`` vector; quarantine events with a null ``ingested_at``."""
    events_df = deployment.read(HEALTH_EVENTS)
    vocabulary_df, _ = run_concurrently(
        deployment.spark,
        [
            partial(save_vocabulary, deployment),
            partial(quarantine_undated, deployment, events_df),
        ],
    )
    encoded_df = encode(events_df, vocabulary_df)
    vectors_df = encoded_df.withColumn(
        "features", array_to_vector(array(*encoded_df.drop("id").columns))
    )
    folder = Folder(deployment.spark, deployment.path("feature_vectors.parquet"))
    commit = CommitSnapshot(folder).add(vectors_df.write.parquet, replaces=True)
    return deployment.spark.read.schema(vectors_df.schema).parquet(commit.path)


def save_split(deployment: Deployment) -> DataFrame:
    """Write the training and validation sets to separate tables and return their union with a ``split`` column."""
    labelled_df = with_split(deployment.read(TRAINING_EVENTS), TRAINING_EVENTS.key)

    def write_split(split: str) -> DataFrame:
        written_df = deployment.table(SPLIT_TABLES[split]).replace(
            labelled_df.filter(col("split") == split)
        )
        return written_df.withColumn("split", lit(split))

    train_df, val_df = run_concurrently(
        deployment.spark, [partial(write_split, split) for split in SPLIT_TABLES]
    )
    return train_df.union(val_df)


def load_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the labelled CSV files into a typed table, quarantining invalid lines with a rejection reason."""
    parsed_df = load_labelled_lines(Deployment.scratch(spark, data_dir, TRAINING_LINES))
    return parsed_df.select(
        *TRAINING_LINES.key,
        "status",
        "event_type",
        "event_time",
        "location",
        "severity",
        "details",
        "is_anomaly",
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the labelled CSV files, with value counts by type to reveal mismatches."""
    return column_types(read_table(spark, data_dir, TRAINING_LINES))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of the four categorical features by frequency."""
    return save_vocabulary(Deployment.scratch(spark, data_dir, TRAINING_EVENTS))


def event_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored events using vocabularies built from the labelled history."""
    deployment = Deployment.scratch(spark, data_dir, HEALTH_EVENTS, TRAINING_EVENTS)
    return save_feature_vectors(deployment).drop("features")


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled history 80/20, deterministically across runs and clusters."""
    deployment = Deployment.scratch(spark, data_dir, TRAINING_EVENTS)
    return save_split(deployment).select("row_id", "is_anomaly", "split")
