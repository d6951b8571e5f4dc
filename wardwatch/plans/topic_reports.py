"""Reports on the messages that producers publish to the topic and their ingestion outcomes.

Payloads are decoded map-side before redeliveries are deduplicated, so most of these
reports shuffle a few narrow columns instead of the payloads.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    ifnull,
    isnull,
    lit,
    lower,
    percentile_approx,
    product,
    stack,
    to_date,
    translate,
    trim,
    try_divide,
    when,
    window,
)

from wardwatch.functions.times import to_day, seconds_between
from wardwatch.operators.payloads import explode_payloads, explode_payload_keys
from wardwatch.operators.redeliveries import distinct_items, distinct_records
from wardwatch.operators.routing import (
    DERIVED_TOPICS,
    fan_out_to_topics,
    explode_routing_fields,
)
from wardwatch.operators.validation import (
    rejections,
    get_storable_events,
    with_validation_result,
)
from wardwatch.plans.ingest import with_event_time
from wardwatch.schemas import EVENT_KEY, RECORD_KEY, TOPIC_MESSAGES
from wardwatch.session import materialize
from wardwatch.sources.tables import read_table

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def hourly_topic_traffic(messages: DataFrame) -> DataFrame:
    """Count routed copies per derived topic and hour, and how many come from events that fail validation."""
    return (
        fan_out_to_topics(
            distinct_items(with_validation_result(explode_payloads(messages)))
        )
        .groupBy("topic", window("sent_at", "1 hour").start.alias("hour_start"))
        .agg(
            expr("count_if(matched_on = 'EventType') AS by_type"),
            expr("count_if(matched_on = 'Severity') AS by_severity"),
            expr("count(*) AS copies"),
            expr("count_if(NOT is_storable) AS unstored_copies"),
        )
    )


def daily_rejections(messages: DataFrame) -> DataFrame:
    """Count rejections per day and reason, with the share of that day's records affected."""
    grouped_rejections = distinct_items(rejections(explode_payloads(messages))).groupBy(
        to_day("sent_at"), "reason"
    )
    reason_counts = grouped_rejections.agg(
        count("*").alias("rejections"), count_distinct(*RECORD_KEY).alias("records")
    )
    daily_totals = (
        distinct_records(messages)
        .groupBy(to_day("sent_at"))
        .agg(count("*").alias("all_records"))
    )
    return reason_counts.join(daily_totals, "day").selectExpr(
        "day",
        "reason",
        "rejections",
        "records",
        "records / all_records AS record_share",
    )


def partition_accounts(messages: DataFrame) -> DataFrame:
    """Reconcile the counts of deliveries, records and stored, rejected and routed events per topic partition."""
    type_copies, severity_copies = (
        when(col(name).isin(*DERIVED_TOPICS), 1).otherwise(0)
        for name in ("event_type", "severity")
    )
    outcomes = with_validation_result(explode_payloads(messages)).groupBy(
        *EVENT_KEY,
        isnull("fault").alias("is_event"),
        "is_storable",
        (type_copies + severity_copies).alias("copies")
    )
    items = outcomes.agg(count("*").alias("times_delivered"))
    # Count each record through its item with pos <= 0. A record has events only if that item is an event.
    return items.groupBy("partition_id").agg(
        expr("sum(times_delivered) FILTER (WHERE pos <= 0) AS deliveries"),
        expr("count_if(pos <= 0) AS records"),
        expr("count_if(pos <= 0 AND NOT is_event) AS eventless_records"),
        expr("count_if(is_event) AS events"),
        expr("count_if(is_storable) AS stored"),
        expr("count_if(is_event AND NOT is_storable) AS rejected"),
        expr("sum(copies) AS routed_copies"),
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile each top-level key by JSON type, with its frequency and first and last occurrence."""
    payload_keys = explode_payload_keys(
        distinct_records(messages).select("sent_at", "payload")
    )
    profile = materialize(
        payload_keys.groupBy("field_name", "json_type").agg(
            count("*").alias("event_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
            F.max("length").alias("max_length"),
        )
    )
    total_events = profile.filter("field_name IS NULL").select("event_count").scalar()
    share = (col("event_count") / total_events).alias("share")
    return profile.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "event_count",
        share,
        "first_seen",
        "last_seen",
        "max_length",
    )


def reporting_lags(messages: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of event-to-send lag in seconds, per event type."""
    dated_events = with_event_time(explode_payloads(messages)).filter(
        "type_is_string AND event_time IS NOT NULL"
    )
    return (
        distinct_items(dated_events)
        .select("event_type", seconds_between("event_time", "sent_at").alias("lag"))
        .groupBy("event_type")
        .agg(
            count("*").alias("event_count"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )


def missed_topics(messages: DataFrame) -> DataFrame:
    """Find event types and severities that match a derived topic only after normalising case, spaces and hyphens."""
    fields = explode_routing_fields(explode_payloads(messages)).withColumnsRenamed(
        {"matched_on": "field_name", "topic": "spelling"}
    )
    return (
        fields.filter(~col("spelling").isin(*DERIVED_TOPICS))
        .withColumn("topic", translate(lower(trim("spelling")), " -", "__"))
        .filter(col("topic").isin(*DERIVED_TOPICS))
        .dropDuplicates([*EVENT_KEY, "field_name"])
        .groupBy("field_name", "spelling", "topic")
        .agg(
            count("*").alias("event_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )


def reporting_triangle(messages: DataFrame) -> DataFrame:
    """Count storable events by event date and reporting delay in days, with the cumulative share reported.

    A negative ``days_late`` means that the producer sent a future-dated event.
    """
    dated_events = with_event_time(
        get_storable_events(explode_payloads(messages))
    ).filter("event_time IS NOT NULL")
    days_late = datediff(to_date("sent_at"), to_date("event_time")).alias("days_late")
    day_window = Window.partitionBy("day")
    event_sum = F.sum("event_count")
    return (
        distinct_items(dated_events)
        .groupBy(to_day("event_time"), days_late)
        .agg(count("*").alias("event_count"))
        .withColumn("reported_so_far", event_sum.over(day_window.orderBy("days_late")))
        .withColumn(
            "reported_share", col("reported_so_far") / event_sum.over(day_window)
        )
    )


def nowcast(messages: DataFrame) -> DataFrame:
    """Return reported daily counts per event type and chain-ladder estimates of the final counts.

    A delay's development factor is the growth in counts at that delay, over the days old enough to observe it. Only
    days within the topic's date range are used, because the topic no longer retains the early reports of older days.
    """
    sent_day = to_date("sent_at")
    event_day = to_date("event_time")
    first_day, last_day = (
        lit(day).cast("date")
        for day in messages.agg(F.min(sent_day), F.max(sent_day)).first()
    )
    events = with_event_time(
        explode_payloads(messages).filter("type_is_string")
    ).filter(event_day.between(first_day, last_day))
    delay_days = greatest(datediff(sent_day, event_day), lit(0))
    age_days = datediff(last_day, event_day)
    days_window = Window.partitionBy("event_type").orderBy("days")
    # An event's delay never exceeds its age, so this counts shorter-delay reports for days at least this old.
    reported_earlier = expr("sum(delayed - reported_count)").over(
        days_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longer_delays = (
        Window.partitionBy("event_type")
        .orderBy(desc("days"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        distinct_items(events)
        .select(
            "event_type",
            stack(lit(2), delay_days, lit(True), age_days, lit(False)).alias(
                "days", "is_delay"
            ),
        )
        .groupBy("event_type", "days")
        .agg(
            expr("count_if(is_delay) AS delayed"),
            expr("count_if(NOT is_delay) AS reported_count"),
        )
        .withColumn("factor", 1 + try_divide("delayed", reported_earlier))
        .withColumn(
            "nowcast",
            col("reported_count")
            * ifnull(product("factor").over(longer_delays), lit(1.0)),
        )
        .filter("reported_count > 0")
        .withColumn("event_day", date_sub(last_day, col("days")))
        .selectExpr(
            "event_type", "event_day", "days AS age_days", "reported_count", "nowcast"
        )
    )


def nowcast_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts per event type, adjusting for late reports that have not arrived yet."""
    return nowcast(read_table(spark, data_dir, TOPIC_MESSAGES))


def routed_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic per derived topic and how much of it is not stored in the events table."""
    return hourly_topic_traffic(read_table(spark, data_dir, TOPIC_MESSAGES))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected input per day and reason to show when a producer starts sending invalid data."""
    return daily_rejections(read_table(spark, data_dir, TOPIC_MESSAGES))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deliveries with ingestion outcomes for each topic partition."""
    return partition_accounts(read_table(spark, data_dir, TOPIC_MESSAGES))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in payloads and when each first appeared."""
    return field_profile(read_table(spark, data_dir, TOPIC_MESSAGES))


def approx_reporting_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of the lag from event time to arrival on the topic, per event type."""
    return reporting_lags(read_table(spark, data_dir, TOPIC_MESSAGES))


def misspelled_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misspelled routing values that keep events from reaching their intended derived topic."""
    return missed_topics(read_table(spark, data_dir, TOPIC_MESSAGES))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how complete each day's event count is at each reporting delay."""
    return reporting_triangle(read_table(spark, data_dir, TOPIC_MESSAGES))
