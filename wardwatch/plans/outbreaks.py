"""Daily event curves and outbreak detection: spikes, sustained rises (CUSUM) and spatiotemporal clusters.

Events are aggregated to daily counts first. Each window partition then holds one time series with one row
per day, so its size scales with the date range rather than event volume. Threshold comparisons use integer
arithmetic, so floating-point error cannot trigger a signal for a count exactly at the threshold.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    datediff,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from wardwatch.functions.literals import create_literal_df
from wardwatch.functions.times import to_day
from wardwatch.operators.calendar import explode_days, summarise_days
from wardwatch.operators.components import find_connected_components
from wardwatch.operators.numbering import with_rank
from wardwatch.operators.proximity import find_nearby_locations
from wardwatch.schemas import HEALTH_EVENTS, LOCATION_COORDINATES
from wardwatch.sources.tables import read_table, read_tables

# Each day is compared with a seven-day baseline that skips the two preceding days, which may be part of the rise.
BASELINE_DAYS = 7
GUARD_DAYS = 2
SIGNAL_DEVIATIONS = 3
MIN_SIGNAL_EVENTS = 3

# The CUSUM allowance is 125% of a location's daily mean; the alarm threshold is that mean plus 5 events.
CUSUM_ALLOWANCE_PERCENT = 125
ALARM_MARGIN = 5

# A location is a hotspot on a day with at least two high-severity events and more than twice its daily mean.
MIN_HOTSPOT_EVENTS = 2
HOTSPOT_FACTOR = 2
LINK_RADIUS_KM = 150


def daily_curves(events: DataFrame, places: DataFrame) -> DataFrame:
    """Compute each known location's daily count, running total, seven-day moving average and week-on-week ratio."""
    daily, days = summarise_days(events, F.count("*").alias("event_count"))
    window = Window.partitionBy("location").orderBy(unix_date("day"))
    total = F.sum("event_count")
    current_week = total.over(window.rangeBetween(-6, 0))
    previous_week = total.over(window.rangeBetween(-13, -7))
    return (
        explode_days(places.select("location"), days)
        .join(daily, ["location", "day"], "left")
        .fillna(0)
        .select(
            "*",
            total.over(window).alias("running_total"),
            (current_week / 7).alias("average_7d"),
            try_divide(current_week, previous_week).alias("weekly_ratio"),
        )
    )


def sudden_rises(events: DataFrame) -> DataFrame:
    """Find daily counts more than three standard deviations above the baseline mean, per location and event type."""
    n = BASELINE_DAYS
    lookback_days = BASELINE_DAYS + GUARD_DAYS
    window = Window.partitionBy("location", "event_type").orderBy(unix_date("day"))
    baseline = window.rangeBetween(-lookback_days, -GUARD_DAYS - 1)
    first_day = events.agg(to_date(F.min("ingested_at"))).scalar()
    count = col("event_count").cast("decimal(15, 0)")
    return (
        events.dropna(subset=["location", "ingested_at"])
        .groupBy("location", "event_type", to_day("ingested_at"))
        .agg(F.count("*").alias("event_count"))
        .withColumns(
            {
                "total": F.sum("event_count").over(baseline),
                "squares": F.sum(count * count).over(baseline),
            }
        )
        .fillna(0)
        .filter(
            (col("event_count") >= MIN_SIGNAL_EVENTS)
            & (datediff("day", first_day) >= lookback_days)
        )
        # excess is n * (count - mean), and spread is n * (n - 1) * variance.
        .selectExpr(
            "*",
            f"{n}BD * event_count - total AS excess",
            f"{n} * squares - 1BD * total * total AS spread",
        )
        .filter(
            f"excess > 0 AND {n - 1} * excess * excess > {SIGNAL_DEVIATIONS**2 * n} * spread"
        )
        .selectExpr(
            "location",
            "event_type",
            "day",
            "event_count",
            f"total / {n} AS baseline_mean",
            f"sqrt(double(spread) / {n * (n - 1)}) AS baseline_sd",
        )
    )


def lasting_rises(events: DataFrame) -> DataFrame:
    """Find the days on which a location's cumulative sum (CUSUM) of excess events exceeds its limit and resets.

    Only days with events are processed; the sum's decay over the gaps between them is applied in one step.
    """
    daily, days = summarise_days(events, F.count("*").alias("event_count"))
    numbered_days = create_literal_df(
        events.sparkSession, enumerate(days), "day_no int, day date"
    )
    # Scale the sum so that any whole percentage of the daily mean is an integer.
    scale = 100 * len(days)
    total = col("total")
    entry = struct(
        "day_no", "day", "event_count", (col("event_count") * scale).alias("amount")
    )
    alarms = _cusum_alarms(
        col("series"),
        allowance=CUSUM_ALLOWANCE_PERCENT * total,
        limit=100 * total + ALARM_MARGIN * scale,
    )
    return (
        daily.join(numbered_days, "day")
        .groupBy("location")
        .agg(
            F.sum("event_count").alias("total"),
            sort_array(collect_list(entry)).alias("series"),
        )
        .select("location", "total", inline(alarms))
        .selectExpr(
            "location",
            "day",
            "event_count",
            f"total / {len(days)} AS daily_mean",
            f"level / {scale} AS excess",
        )
    )


def _cusum_alarms(series: Column, allowance: Column, limit: Column) -> Column:
    """Return the days in ``series`` on which the CUSUM of ``amount`` minus the daily allowance exceeds ``limit``."""

    def update_state(state: Column, entry: Column) -> Column:
        gap_days = entry.day_no - state.day_no - 1
        decayed_level = greatest(state.level - gap_days * allowance, lit(0))
        level = greatest(decayed_level + entry.amount - allowance, lit(0))
        alarm = struct(
            entry.day.alias("day"),
            entry.event_count.alias("event_count"),
            level.alias("level"),
        )
        reset_state = build_state(
            lit(0), entry.day_no, array_append(state.alarms, alarm)
        )
        return when(level > limit, reset_state).otherwise(
            build_state(level, entry.day_no, state.alarms)
        )

    def build_state(level: Column, day_no: Column, alarms: Column) -> Column:
        return struct(
            level.cast("bigint").alias("level"),
            day_no.alias("day_no"),
            alarms.alias("alarms"),
        )

    empty_alarms = array().cast(
        "array<struct<day date, event_count bigint, level bigint>>"
    )
    return aggregate(
        series, build_state(lit(0), lit(-1), empty_alarms), update_state
    ).alarms


def spreading_rises(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return each known location's hotspot days, with the origin and size of the cluster each belongs to.

    Clusters are connected components, where an edge links hotspots at most one day and ``LINK_RADIUS_KM`` apart.
    """
    daily, days = summarise_days(
        events, expr("count_if(severity = 'high') AS high_count")
    )
    hotspots = (
        daily.join(places, "location", "left_semi")
        .withColumn("total", F.sum("high_count").over(Window.partitionBy("location")))
        .filter(
            f"high_count >= {MIN_HOTSPOT_EVENTS} AND high_count * {len(days)} > {HOTSPOT_FACTOR} * total"
        )
        .selectExpr(
            "location", "day", "high_count", "datediff(day, DATE '0001-01-01') AS step"
        )
    )
    nodes = with_rank(hotspots, ["day", "location"], "node")
    targets = nodes.selectExpr(
        "node AS target", "location AS neighbour", "step AS target_step"
    )
    edges = (
        nodes.join(find_nearby_locations(places, LINK_RADIUS_KM), "location")
        .selectExpr(
            "step",
            "node AS source",
            "neighbour",
            "explode(array(step, step + 1)) AS target_step",
        )
        .join(targets, ["neighbour", "target_step"])
        .filter("source <= target")
    )
    members = nodes.join(find_connected_components(edges), "node")
    clusters = members.groupBy("root").agg(
        F.min("day").alias("origin_day"),
        min_by("location", "node").alias("origin_location"),
        F.count("*").alias("cluster_size"),
    )
    return members.join(clusters, "root").drop("root", "node", "step")


def daily_event_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily event curve for each known location."""
    return daily_curves(
        *read_tables(spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES)
    )


def outbreak_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes above the recent baseline, per location and event type."""
    return sudden_rises(read_table(spark, data_dir, HEALTH_EVENTS))


def sustained_rise_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual, sustained rises at each location using CUSUM."""
    return lasting_rises(read_table(spark, data_dir, HEALTH_EVENTS))


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-severity surges at nearby locations on the same or adjacent days into outbreaks."""
    return spreading_rises(
        *read_tables(spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES)
    )
