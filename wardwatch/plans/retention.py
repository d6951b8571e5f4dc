"""Delete expired events and their predictions while preserving all-time counts and map markers.

An expiry first persists the list of events to delete. Each of its three steps commits with a batch id derived from
that list, so the next run can resume an interrupted expiry without repeating completed steps.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, isnull, lit, to_date

from wardwatch.deployment import Deployment
from wardwatch.functions.markers import latest_record_in_group
from wardwatch.functions.times import to_day
from wardwatch.operators.id_sets import difference, build_id_set, with_membership
from wardwatch.operators.joins import broadcast_if_small
from wardwatch.schemas import EXPIRED_COUNTS, HEALTH_EVENTS, PREDICTIONS, TableSchema
from wardwatch.session import materialize
from wardwatch.sources.tables import ParquetTable

EXPIRING_EVENTS = TableSchema(
    "expiring_events",
    "id bigint, location string, event_type string, severity string, is_anomaly int, day date",
)

_GROUP_COLUMNS = ("location", "event_type", "severity")


def find_expiring_events(
    events: DataFrame, run_time: Column, retention_days: int
) -> DataFrame:
    """Return events ingested more than ``retention_days`` before the run date, except each location's latest."""
    cutoff = date_sub(to_date(run_time), retention_days).cast("timestamp_ntz")
    markers = (
        events.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(latest_record_in_group()["id"].alias("id"))
    )
    old_events = events.filter(col("ingested_at") < cutoff)
    return old_events.join(
        broadcast_if_small(materialize(markers.select("id"))), "id", "left_anti"
    )


def expired_counts(deployment: Deployment, events: ParquetTable) -> DataFrame:
    """Return counts of events already deleted from this ``events`` snapshot. Counts are committed before deletes."""
    counts_table = deployment.table(EXPIRED_COUNTS).pinned()
    pending_batches = [
        commit.batch
        for commit in counts_table.commits().all
        if not events.has_batch(commit.batch)
    ]
    return counts_table.read().filter(~col("batch").isin(pending_batches))


def expire(deployment: Deployment) -> DataFrame:
    """Delete events past the retention period and their predictions, and return retained and all-time expired counts."""
    _apply_pending_expiry(deployment)
    expiring = find_expiring_events(
        deployment.read(HEALTH_EVENTS),
        deployment.run_time(),
        deployment.settings.retention_days,
    )
    if not expiring.isEmpty():
        expiring_with_flags = _with_anomaly_flags(
            expiring, deployment.read(PREDICTIONS)
        )
        deployment.table(EXPIRING_EVENTS).replace(
            expiring_with_flags.select("*", to_day("ingested_at"))
        )
        _apply_pending_expiry(deployment)
    return _summarise_retention(deployment)


def _with_anomaly_flags(events: DataFrame, predictions: DataFrame) -> DataFrame:
    events_with_flags = with_membership(
        events, build_id_set(predictions.filter("is_anomaly = 1")), "is_anomaly"
    )
    return events_with_flags.withColumn("is_anomaly", col("is_anomaly").cast("int"))


def _apply_pending_expiry(deployment: Deployment) -> None:
    expiring_table = deployment.table(EXPIRING_EVENTS).pinned()
    if expiring_table.is_new():
        return
    expiring = expiring_table.read()
    batch = f"expiry-{expiring_table.commits().all[-1].number}"
    counts = expiring.groupBy(lit(batch).alias("batch"), *_GROUP_COLUMNS).agg(
        expr("count(*) AS expired_events"),
        expr("count_if(is_anomaly = 1) AS expired_anomalies"),
        expr("max(id) AS id"),
    )
    deployment.table(EXPIRED_COUNTS).append(counts, batch)
    # Delete events before their predictions, or a scoring job could rescore them between the two deletes.
    for schema, filter_remaining in (
        (HEALTH_EVENTS, _remaining_events),
        (PREDICTIONS, _remaining_predictions),
    ):
        table = deployment.table(schema)
        if not table.has_batch(batch):
            table.rewrite(partial(filter_remaining, expiring=expiring), batch)


def _remaining_events(events: DataFrame, expiring: DataFrame) -> DataFrame:
    """Return the events that are not in ``expiring``, without joining against it.

    Undated events and events after the last expiring day are always retained. Of the rest, only map markers and events
    stored after ``expiring`` was written are retained, so their ids form a much smaller lookup set.
    """
    last_day = lit(expiring.agg(F.max("day").cast("string")).first()[0]).cast("date")
    is_exempt = coalesce(
        to_date("ingested_at") > last_day, isnull("ingested_at")
    ) | isnull("id")
    retained_ids = difference(
        build_id_set(events.filter(~is_exempt)), build_id_set(expiring)
    )
    return (
        with_membership(events, retained_ids, "is_spared")
        .filter(is_exempt | col("is_spared"))
        .drop("is_spared")
    )


def _remaining_predictions(predictions: DataFrame, expiring: DataFrame) -> DataFrame:
    return (
        with_membership(predictions, build_id_set(expiring), "expires")
        .filter("NOT expires")
        .drop("expires")
    )


def _summarise_retention(deployment: Deployment) -> DataFrame:
    events = deployment.table(HEALTH_EVENTS).pinned()
    events_with_flags = _with_anomaly_flags(events.read(), deployment.read(PREDICTIONS))
    retained = events_with_flags.selectExpr(
        *_GROUP_COLUMNS,
        "1L AS kept_events",
        "bigint(is_anomaly = 1) AS kept_anomalies",
        "ingested_at",
    )
    combined = retained.unionByName(
        expired_counts(deployment, events), allowMissingColumns=True
    )
    count_columns = [
        f"{state}_{metric}"
        for metric in ("events", "anomalies")
        for state in ("kept", "expired")
    ]
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
    return combined.groupBy(*_GROUP_COLUMNS).agg(
        *sum_exprs, F.min("ingested_at").alias("oldest_kept_at")
    )


def expire_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 30-day retention as of the latest event and count retained and expired events by location, type and severity."""
    return expire(
        Deployment.scratch(
            spark, data_dir, HEALTH_EVENTS, PREDICTIONS
        ).as_of_newest_event()
    )
