"""Reports and explanations for flagged anomalies, and unsupervised outlier detection."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    expr,
    regexp_replace,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from wardwatch.functions.literals import array_literal, create_literal_df
from wardwatch.models.features import CATEGORICAL_FEATURES, unpivot_categories
from wardwatch.models.tree import Tree, load_latest_tree
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.operators.numbering import with_rank
from wardwatch.schemas import HEALTH_EVENTS, MODEL_NODES, PREDICTIONS
from wardwatch.session import materialize
from wardwatch.sources.tables import read_table, read_tables

LATEST_PER_LOCATION = 10

PATTERN_COLUMNS = ("event_type", "severity", "location", "details")
MIN_PATTERN_ANOMALIES = 5
# Minimum support: a pattern must also cover at least 1/N of all flagged events.
PATTERN_SUPPORT_DIVISOR = 200
MIN_PATTERN_LIFT = 2

_WORD_WITH_DIGIT = r"\b[A-Za-z_]*+\d\w*+"


def anomaly_rates(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute event, scored and anomaly counts and the anomaly rate per location and severity."""
    return (
        events.join(predictions, "id", "left")
        .groupBy("location", "severity")
        .agg(
            expr("count(*) AS event_count"),
            expr("count_if(is_anomaly IN (0, 1)) AS scored_count"),
            expr("count_if(is_anomaly = 1) AS anomaly_count"),
        )
        .withColumn("anomaly_rate", try_divide("anomaly_count", "scored_count"))
    )


def latest_anomalies(
    events: DataFrame, predictions: DataFrame, count: int = LATEST_PER_LOCATION
) -> DataFrame:
    """Return the latest ``count`` flagged events per location.

    Spark applies the limit in each task before the shuffle, which limits skew from high-volume locations.
    """
    flagged = events.filter("location IS NOT NULL").join(
        predictions.filter("is_anomaly = 1"), "id", "left_semi"
    )
    recency_window = Window.partitionBy("location").orderBy(
        desc_nulls_last("ingested_at"), desc("id")
    )
    return (
        flagged.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= count)
        .select(
            "location",
            "recency",
            "id",
            "event_type",
            "severity",
            "details",
            "ingested_at",
        )
    )


def explanations(events: DataFrame, tree: Tree) -> DataFrame:
    """Return the terminal node, its confidence and the decision path for each event the tree flags."""
    anomaly_nodes = [
        (node.node_no, node.anomaly_share, len(path), ">".join(path))
        for node in tree.nodes.values()
        if node.prediction == 1 and (path := tree.moves_to(node.node_no)) is not None
    ]
    ddl = "node_no bigint, anomaly_share double, depth int, path string"
    # Safe to broadcast: at most one row per node, and the node count was checked when the tree was loaded.
    node_paths = broadcast(create_literal_df(events.sparkSession, anomaly_nodes, ddl))
    flagged = events.filter("ingested_at IS NOT NULL").filter(
        tree.flag("ingested_at").eqNullSafe(1)
    )
    terminal_nodes = flagged.select(
        "id", tree.last_node("ingested_at").alias("node_no")
    )
    return terminal_nodes.join(node_paths, "node_no", "left").select(
        "id", *node_paths.columns
    )


def frequent_patterns(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Find combinations of up to four values that are frequent and over-represented among flagged events.

    A pattern can be frequent only if each of its values is (the Apriori property), and a column has at most
    ``PATTERN_SUPPORT_DIVISOR`` frequent values. All other values are set to null before the cube, so free
    text does not inflate it.
    """
    count_aggs = [
        F.sum("scored_count").alias("scored_count"),
        F.sum("anomaly_count").alias("anomaly_count"),
    ]
    combinations = materialize(
        events.join(predictions.filter("is_anomaly IN (0, 1)"), "id")
        .groupBy(*PATTERN_COLUMNS)
        .agg(
            F.count("*").alias("scored_count"),
            F.sum("is_anomaly").alias("anomaly_count"),
        )
    )
    total_scored, total_flagged = (
        total or 0 for total in combinations.agg(*count_aggs).first()
    )
    is_frequent = col("anomaly_count") >= max(
        MIN_PATTERN_ANOMALIES, math.ceil(total_flagged / PATTERN_SUPPORT_DIVISOR)
    )
    by_category = unpivot_categories(
        combinations.filter("anomaly_count > 0"), "anomaly_count"
    ).groupBy("feature", "category")
    frequent_items = (
        by_category.agg(F.sum("anomaly_count").alias("anomaly_count"))
        .filter(is_frequent)
        .collect()
    )
    for name in PATTERN_COLUMNS:
        frequent_values = array_literal(
            (row.category for row in frequent_items if row.feature == name), "string"
        )
        combinations = combinations.withColumn(
            name, when(array_contains(frequent_values, col(name)), col(name))
        )

    has_no_null_keys = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in PATTERN_COLUMNS
    )
    # Compare whole numbers so floating-point error cannot exclude a lift exactly at the threshold.
    meets_min_lift = f"anomaly_count * {total_scored}BD >= scored_count * {MIN_PATTERN_LIFT * total_flagged}BD"
    return (
        combinations.groupBy(*PATTERN_COLUMNS)
        .agg(*count_aggs)
        .cube(*PATTERN_COLUMNS)
        .agg(*count_aggs, expr(has_no_null_keys).alias("is_pattern"))
        .filter(col("is_pattern") & is_frequent & expr(meets_min_lift))
        .drop("is_pattern")
        .withColumn(
            "lift",
            expr(
                f"anomaly_count / scored_count / try_divide({total_flagged}, {total_scored})"
            ),
        )
    )


def rarity_ranking(events: DataFrame) -> DataFrame:
    """Rank all events by rarity, using only frequencies observed in the input.

    ``rarity`` is the negative logarithm of P(type) * P(location) * P(severity | type) * P(template | type),
    where the template is ``details`` with words containing digits, such as case numbers, masked.
    ``rarest_feature`` names the factor that contributes most.
    """
    details = col("details")
    template = when(
        details.rlike("[0-9]"), regexp_replace(details, _WORD_WITH_DIGIT, "#")
    ).otherwise(details)
    # Aggregate and join on 64-bit hashes to avoid shuffling long strings.
    hashed = materialize(
        events.select(
            "id",
            xxhash64("event_type").alias("event_type"),
            xxhash64("location").alias("location"),
            xxhash64("event_type", "severity").alias("severity"),
            xxhash64("event_type", template).alias("details"),
        )
    )
    counts = materialize(
        unpivot_categories(hashed)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n"))
    )
    total = counts.filter("feature = 'event_type'").agg(F.sum("n")).first()[0] or 0
    for name in CATEGORICAL_FEATURES:
        feature_counts = counts.filter(col("feature") == name).selectExpr(
            f"category AS {name}", f"n AS {name}_count"
        )
        hashed = skew_safe_left_join(hashed, feature_counts, [name], spread_by="id")
    denominators = {
        "event_type": total,
        "location": total,
        "severity": "event_type_count",
        "details": "event_type_count",
    }
    surprisals = {
        name: f"ln({denominators[name]} / {name}_count)"
        for name in CATEGORICAL_FEATURES
    }
    structs = ", ".join(
        f"struct({surprisal} AS surprise, '{name}' AS name)"
        for name, surprisal in surprisals.items()
    )
    scored = hashed.selectExpr(
        "id",
        f"{' + '.join(surprisals.values())} AS rarity",
        f"greatest({structs}).name AS rarest_feature",
    )
    return with_rank(scored, [desc("rarity"), "id"], "outlier_rank")


def anomaly_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the anomaly rate by location and severity from the stored predictions."""
    return anomaly_rates(*read_tables(spark, data_dir, HEALTH_EVENTS, PREDICTIONS))


def latest_anomalies_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest flagged events per location for review."""
    return latest_anomalies(*read_tables(spark, data_dir, HEALTH_EVENTS, PREDICTIONS))


def explain_flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event flagged by the deployed model, with its confidence and decision path."""
    events, model_nodes = read_tables(spark, data_dir, HEALTH_EVENTS, MODEL_NODES)
    return explanations(events, load_latest_tree(model_nodes))


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of type, severity, location and details that are typical of flagged events."""
    return frequent_patterns(*read_tables(spark, data_dir, HEALTH_EVENTS, PREDICTIONS))


def detect_unlabelled_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored events by rarity to find outliers the tree was not trained to detect."""
    return rarity_ranking(read_table(spark, data_dir, HEALTH_EVENTS))
