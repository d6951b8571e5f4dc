"""Feature drift and training-serving skew reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from wardwatch.functions.literals import create_literal_df
from wardwatch.functions.times import to_week_start
from wardwatch.models.features import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    FEATURES,
    unpivot_categories,
    with_calendar_features,
    with_status,
)
from wardwatch.models.tree import Tree, load_latest_tree
from wardwatch.operators.payloads import explode_payloads
from wardwatch.operators.redeliveries import distinct_items
from wardwatch.operators.validation import get_storable_events
from wardwatch.plans.ingest import with_event_time
from wardwatch.schemas import (
    HEALTH_EVENTS,
    MODEL_NODES,
    TOPIC_MESSAGES,
    TRAINING_EVENTS,
)
from wardwatch.session import materialize
from wardwatch.sources.tables import read_table, read_tables

# Lower bound on a bucket's share, which keeps the logarithm finite for empty buckets.
MIN_BUCKET_SHARE = 0.000001

# 2**14 HyperLogLog registers give a standard error of 0.8% in 16 KB per group.
DISTINCT_SKETCH_BITS = 14

# Count error is under 0.1% of a group's rows, so a 0.9% threshold keeps all items above 1% and none below 0.8%.
FREQUENT_SKETCH_ITEMS = 3000
FREQUENT_SHARE = 0.009


def unseen_values(events: DataFrame, training_events: DataFrame) -> DataFrame:
    """Count, per feature, the timestamped events whose value is null or outside the training categories or range."""
    known_categories = (
        unpivot_categories(training_events).distinct().withColumn("is_known", lit(True))
    )
    date_parts = with_calendar_features(
        with_status(training_events), "event_time"
    ).unpivot([], list(CALENDAR_FEATURES), "feature", "number")
    # Small enough to broadcast: one row per calendar feature.
    ranges = broadcast(
        date_parts.groupBy("feature").agg(
            F.min("number").alias("low"), F.max("number").alias("high")
        )
    )
    is_known = "coalesce(is_known, number BETWEEN low AND high) AS is_known"
    value_counts = (
        _count_feature_values(events.filter("ingested_at IS NOT NULL"))
        .join(ranges, "feature", "left")
        .join(known_categories, ["feature", "category"], "left")
        .selectExpr(
            "feature", "n", "category IS NULL AND number IS NULL AS is_null", is_known
        )
    )
    zero_counts = create_literal_df(
        events.sparkSession,
        ((name, 0) for name in FEATURES),
        "feature string, n bigint",
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            expr("sum(n) AS event_count"),
            expr("sum(if(is_null, n, 0)) AS null_count"),
            expr("sum(if(is_null OR is_known, 0, n)) AS unseen_count"),
        )
        .selectExpr(
            "*", "try_divide(null_count + unseen_count, event_count) AS skew_share"
        )
    )


def _count_feature_values(events: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``feature`` value (a ``category`` or a ``number``) in a single scan.

    Events are pre-aggregated by hour, so only the hourly counts are exploded into the four calendar features.
    """
    hour_sql = "make_timestamp_ntz(year, month, day, hour, 0, 0)"
    stack_rows = [
        *(f"'{name}', {name}, NULL" for name in CATEGORICAL_FEATURES),
        f"NULL, NULL, {hour_sql}",
    ]
    date_parts_sql = ", ".join(f"'{part}', {part}(hour)" for part in CALENDAR_FEATURES)
    explode_sql = f"explode(if(name IS NULL, map({date_parts_sql}), map(name, NULL))) AS (feature, number)"
    return (
        with_calendar_features(events, "ingested_at")
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (name, category, hour)"
        )
        .groupBy("name", "category", "hour")
        .agg(count("*").alias("n"))
        .selectExpr("category", "n", explode_sql)
    )


def weekly_stability(events: DataFrame, training_events: DataFrame) -> DataFrame:
    """Compute the weekly population stability index (PSI) of each categorical feature against the training data.

    To avoid generating every bucket for every week, start from the PSI of a week with all buckets empty,
    then replace the term of each non-empty bucket.
    """
    bucket_key = ["feature", "category"]
    training_counts = materialize(
        unpivot_categories(training_events)
        .groupBy(bucket_key)
        .agg(count("*").alias("n"))
    )
    training_row_count = (training_counts.agg(F.sum("n")).first()[0] or 0) // len(
        CATEGORICAL_FEATURES
    )
    baseline = training_counts.selectExpr(*bucket_key, f"n / {training_row_count} AS q")
    feature_defaults = baseline.groupBy("feature").agg(
        expr(f"sum({_psi_term_sql('0', 'q')}) AS if_empty"),
        expr("max(q) FILTER (WHERE category IS NULL) AS other_q"),
    )
    weekly_events = events.filter("ingested_at IS NOT NULL").select(
        *CATEGORICAL_FEATURES, to_week_start("ingested_at")
    )
    bucket_counts = materialize(
        unpivot_categories(weekly_events, "week_start")
        .groupBy(*bucket_key, "week_start")
        .agg(count("*").alias("n"))
        .join(baseline, bucket_key, "left")
        .groupBy(
            "feature",
            "week_start",
            expr("if(q IS NULL, NULL, category) AS bucket"),
            "q",
        )
        .agg(F.sum("n").alias("n"))
    )
    weekly_totals = bucket_counts.groupBy("feature", "week_start").agg(
        F.sum("n").alias("event_count")
    )
    q = "coalesce(q, other_q)"
    psi_sql = f"coalesce(max(if_empty), 0) + sum({_psi_term_sql('n / event_count', q)} - {_psi_term_sql('0', q)})"
    return (
        bucket_counts.join(feature_defaults, "feature", "left")
        .join(weekly_totals, ["feature", "week_start"])
        .groupBy("feature", "week_start", "event_count")
        .agg(expr(f"greatest({psi_sql}, 0) AS stability_index"))
    )


def _psi_term_sql(p: str, q: str) -> str:
    """Build one bucket's PSI term from SQL expressions for its actual share ``p`` and expected share ``q``."""
    p, q = (f"greatest({share}, {MIN_BUCKET_SHARE}D)" for share in (p, q))
    return f"({p} - {q}) * ln({p} / {q})"


def flags_by_clock(messages: DataFrame, tree: Tree) -> DataFrame:
    """Count, per event type, the events flagged using arrival time and event time, and the predictions that differ."""
    events = with_event_time(get_storable_events(explode_payloads(messages))).filter(
        "event_time IS NOT NULL"
    )
    scored = events.withColumns(
        {"by_arrival": tree.flag("sent_at"), "by_event_time": tree.flag("event_time")}
    )
    return (
        distinct_items(scored)
        .groupBy("event_type")
        .agg(
            expr("count(*) AS event_count"),
            expr("count_if(by_arrival = 1) AS flagged_by_arrival"),
            expr("count_if(by_event_time = 1) AS flagged_by_event_time"),
            expr("count_if(by_arrival <> by_event_time) AS flips"),
        )
    )


def distinct_details(events: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct ``details`` per event type from mergeable weekly HLL sketches."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("details"), DISTINCT_SKETCH_BITS)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("event_type").orderBy("week_start")
    )
    return (
        events.dropna(subset=["ingested_at", "details"])
        .groupBy("event_type", to_week_start("ingested_at"))
        .agg(count("*").alias("event_count"), sketch.alias("sketch"))
        .withColumn("distinct_in_week", hll_sketch_estimate("sketch"))
        .withColumn("distinct_to_date", hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def frequent_details(events: DataFrame) -> DataFrame:
    """Find the ``details`` values in about 1% or more of a severity's rows, using a bounded-size top-k sketch."""
    max_candidates = int(2 / FREQUENT_SHARE)
    top_k = expr(f"approx_top_k(details, {max_candidates}, {FREQUENT_SKETCH_ITEMS})")
    return (
        events.filter("details IS NOT NULL")
        .groupBy("severity")
        .agg(top_k.alias("top"), count("*").alias("severity_rows"))
        .selectExpr(
            "severity", "inline(top) AS (details, estimated_count)", "severity_rows"
        )
        .filter(f"estimated_count >= severity_rows * {FREQUENT_SHARE}")
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events with feature values not seen in training."""
    return unseen_values(*read_tables(spark, data_dir, HEALTH_EVENTS, TRAINING_EVENTS))


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly categorical feature drift between the stored events and the training data."""
    return weekly_stability(
        *read_tables(spark, data_dir, HEALTH_EVENTS, TRAINING_EVENTS)
    )


def event_time_prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that change because the model is trained on event time but served arrival time."""
    messages, model_nodes = read_tables(spark, data_dir, TOPIC_MESSAGES, MODEL_NODES)
    return flags_by_clock(messages, load_latest_tree(model_nodes))


def approx_distinct_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``details`` cardinality per event type and week to track growth beyond the model's vocabulary."""
    return distinct_details(read_table(spark, data_dir, HEALTH_EVENTS))


def approx_frequent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent free-text ``details`` values for each severity."""
    return frequent_details(read_table(spark, data_dir, HEALTH_EVENTS))
