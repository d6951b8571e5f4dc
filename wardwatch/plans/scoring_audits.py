"""Audits of scheduled scoring: coverage gaps, overlapping runs, latency and prediction completeness.

The run log has one row per ten minutes regardless of data volume, so an unpartitioned window over it is safe.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    when,
)

from wardwatch.functions.times import to_day, seconds_between
from wardwatch.operators.intervals import asof_join_forward
from wardwatch.plans.scoring import LOOKBACK
from wardwatch.schemas import HEALTH_EVENTS, PREDICTIONS, SCORING_RUNS
from wardwatch.sources.tables import read_tables


def unseen_events(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return dated events not covered by any successful run, with the ``cause`` and the next successful start."""
    run_starts = runs.groupBy(col("started_at").alias("mark")).agg(
        expr("min(started_at) FILTER (WHERE status = 'ok') AS ok_start")
    )
    boundaries = run_starts.select(
        "mark",
        F.min("ok_start").over(Window.orderBy(desc("mark"))).alias("next_ok_start"),
    )
    cause_sql = f"""CASE WHEN ingested_at >= mark - {LOOKBACK} THEN 'failed_run'
                     WHEN mark IS NULL THEN 'pending'
                     ELSE 'between_runs' END"""
    return (
        asof_join_forward(
            events.select("id", "ingested_at"),
            "ingested_at",
            boundaries,
            spread_by="id",
        )
        .filter(f"next_ok_start IS NULL OR ingested_at < next_ok_start - {LOOKBACK}")
        .selectExpr("id", "ingested_at", f"{cause_sql} AS cause", "next_ok_start")
    )


def run_loads(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the events in each run's window and those already covered by an earlier successful run.

    To avoid joining events to runs, events are counted once between consecutive window boundaries and each
    run takes differences of the cumulative count. The cost is independent of how many runs overlap.
    """
    preceding_runs = Window.orderBy("started_at", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_ok_start = expr("max(if(status = 'ok', started_at, NULL))").over(
        preceding_runs
    )
    run_boundaries = (
        runs.withColumn(
            "before_window", expr(f"started_at - {LOOKBACK} - INTERVAL 1 MICROSECOND")
        )
        .withColumn("end_of_repeats", greatest("before_window", last_ok_start))
        .unpivot(
            ["run_id", "status"],
            ["before_window", "end_of_repeats", "started_at"],
            "edge",
            "mark",
        )
    )
    boundaries = run_boundaries.select("mark").distinct()
    binned_events = asof_join_forward(
        events.select("id", "ingested_at"), "ingested_at", boundaries, spread_by="id"
    )
    interval_counts = (
        binned_events.filter("mark IS NOT NULL")
        .groupBy("mark")
        .agg(count("*").alias("events"))
    )
    return (
        run_boundaries.unionByName(interval_counts, allowMissingColumns=True)
        .withColumn(
            "so_far", coalesce(F.sum("events").over(Window.orderBy("mark")), lit(0))
        )
        .filter("edge IS NOT NULL")
        .groupBy("run_id", "status")
        .agg(
            expr("max(so_far) - min(so_far) AS window_events"),
            expr(
                "max(so_far) FILTER (WHERE edge = 'end_of_repeats') - min(so_far) AS repeat_events"
            ),
        )
        .selectExpr("*", "repeat_events > 0 AS key_conflict")
    )


def flag_delays(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarise daily latency in seconds from ingestion to the end of the first successful run covering each event."""
    successful_runs = runs.filter("status = 'ok' AND finished_at IS NOT NULL")
    run_times = successful_runs.groupBy(col("started_at").alias("mark")).agg(
        F.min("finished_at").alias("flagged_at")
    )
    latency = when(
        expr(f"ingested_at >= mark - {LOOKBACK}"),
        seconds_between("ingested_at", "flagged_at"),
    )
    return (
        asof_join_forward(
            events.select("id", "ingested_at"), "ingested_at", run_times, spread_by="id"
        )
        .withColumn("wait", latency)
        .groupBy(to_day("ingested_at"))
        .agg(
            count("*").alias("event_count"),
            count("wait").alias("seen_count"),
            avg("wait").alias("mean_wait_seconds"),
            F.max("wait").alias("max_wait_seconds"),
        )
    )


def prediction_states(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count the ids of both tables per day and state: orphan, unscored, flagged, normal or bad_flag."""
    event_rows = events.select(
        "id", to_day("ingested_at"), lit(True).alias("has_event")
    )
    prediction_rows = predictions.select(
        "id", "is_anomaly", lit(True).alias("has_prediction")
    )
    state_sql = """CASE WHEN has_event IS NULL THEN 'orphan'
                    WHEN has_prediction IS NULL THEN 'unscored'
                    WHEN is_anomaly = 1 THEN 'flagged'
                    WHEN is_anomaly = 0 THEN 'normal'
                    ELSE 'bad_flag' END"""
    return (
        event_rows.join(prediction_rows, "id", "full")
        .groupBy("day", expr(state_sql).alias("state"))
        .agg(
            count("*").alias("id_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def scoring_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events that no successful scheduled run covered, with the cause."""
    return unseen_events(*read_tables(spark, data_dir, HEALTH_EVENTS, SCORING_RUNS))


def scoring_run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scheduled run's event count and how many events it would rescore after a restart."""
    return run_loads(*read_tables(spark, data_dir, HEALTH_EVENTS, SCORING_RUNS))


def daily_flag_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily scoring latency and the number of events covered by a successful run."""
    return flag_delays(*read_tables(spark, data_dir, HEALTH_EVENTS, SCORING_RUNS))


def prediction_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the predictions table with the events table by day."""
    return prediction_states(*read_tables(spark, data_dir, HEALTH_EVENTS, PREDICTIONS))
