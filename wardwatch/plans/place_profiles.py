"""Location baselines: seven-day event count forecasts and clustering by event type distribution."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, try_divide

from wardwatch.functions.literals import array_literal
from wardwatch.models.features import SEED
from wardwatch.operators.calendar import explode_days, summarise_days
from wardwatch.schemas import HEALTH_EVENTS, LOCATION_COORDINATES
from wardwatch.session import materialize, run_concurrently
from wardwatch.sources.tables import read_table, read_tables

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 14
# Counts above this multiple of the expected count, plus three Poisson standard deviations, are capped as surges.
SURGE_FACTOR = 1.25

MIN_PROFILE_EVENTS = 20
NUM_CLUSTERS = 4
CLUSTERING_STARTS = 3
# Event types that get their own share column in a location's profile.
PROFILE_SHARES = {
    "admission_share": "hospital_admission",
    "emergency_share": "emergency_incident",
    "vaccination_share": "vaccination",
}


def last_week_forecast(events: DataFrame, places: DataFrame) -> DataFrame:
    """Backtest the forecast on the last seven days, returning forecast and actual counts per known location.

    The forecast is the location's level times a weekday factor shared by all locations. The level is an
    exponentially weighted mean with surges capped, so a past outbreak does not inflate the forecast.
    """
    daily_counts, days = summarise_days(events, count("*").alias("n"))
    holdout_days = [
        last_day - timedelta(offset)
        for last_day in days[-1:]
        for offset in range(HORIZON_DAYS)
    ]
    training_days = [day for day in days if day not in holdout_days]
    weekday_factor = array_literal(
        _compute_weekday_factors(daily_counts, training_days), "double"
    )[F.weekday("day")]
    known_locations = places.select("location")

    location_window = Window.partitionBy("location")
    expected = try_divide(
        F.sum("n").over(location_window), F.sum("factor").over(location_window)
    ) * col("factor")
    age_days = datediff(F.max("day").over(location_window), "day")
    capped_count_sql = f"least(n, {SURGE_FACTOR} * usual + 3 * sqrt(usual) + 1)"
    levels = (
        explode_days(known_locations, training_days)
        .join(daily_counts, ["location", "day"], "left")
        .fillna(0)
        .withColumn("factor", weekday_factor)
        .withColumns(
            {"usual": expected, "weight": F.pow(0.5, age_days / HALF_LIFE_DAYS)}
        )
        .groupBy("location")
        .agg(
            expr(
                f"try_divide(sum(weight * {capped_count_sql}), sum(weight * factor)) AS level"
            )
        )
    )
    prior_week_counts = daily_counts.selectExpr(
        "location", "date_add(day, 7) AS day", "n AS week_before_count"
    )
    return (
        explode_days(known_locations.join(levels, "location", "left"), holdout_days)
        .join(
            daily_counts.withColumnRenamed("n", "actual_count"),
            ["location", "day"],
            "left",
        )
        .join(prior_week_counts, ["location", "day"], "left")
        .withColumn("forecast", col("level") * weekday_factor)
        .drop("level")
        .fillna(0)
    )


def _compute_weekday_factors(
    daily_counts: DataFrame, training_days: list[date]
) -> list[float]:
    """Return each weekday's mean event count divided by the mean over ``training_days``, Monday to Sunday."""
    daily_totals = dict(daily_counts.groupBy("day").agg(F.sum("n")).collect())

    def mean(days: list[date]) -> float:
        return sum(daily_totals.get(day, 0) for day in days) / len(days)

    days_by_weekday = [
        [day for day in training_days if day.weekday() == weekday]
        for weekday in range(7)
    ]
    return [
        mean(days) / mean(training_days) if days and mean(training_days) else 1.0
        for days in days_by_weekday
    ]


def peer_groups(events: DataFrame) -> DataFrame:
    """Cluster locations with enough events by event type distribution, using the lowest-cost k-means run."""
    count_exprs = {
        name: f"count_if(event_type = '{event_type}')"
        for name, event_type in PROFILE_SHARES.items()
    }
    count_exprs["other_share"] = f"(count(*) - {' - '.join(count_exprs.values())})"
    profiles = materialize(
        events.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(
            count("*").alias("event_count"),
            *(expr(f"{n} / count(*) AS {name}") for name, n in count_exprs.items()),
        )
        .filter(f"event_count >= {MIN_PROFILE_EVENTS}")
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features = VectorAssembler(
        inputCols=list(count_exprs), outputCol="features"
    ).transform(profiles)
    estimators = [
        KMeans(k=NUM_CLUSTERS, seed=SEED + i, predictionCol="cluster")
        for i in range(CLUSTERING_STARTS)
    ]
    models = run_concurrently(
        events.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def forecast_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily event counts a week ahead for each known location, backtested on the last week."""
    return last_week_forecast(
        *read_tables(spark, data_dir, HEALTH_EVENTS, LOCATION_COORDINATES)
    )


def cluster_location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations with similar event type distributions for peer comparison."""
    return peer_groups(read_table(spark, data_dir, HEALTH_EVENTS))
