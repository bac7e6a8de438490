"""Forecast daily pickups per zone as a smoothed level times weekday and seasonal factors.

Weekday patterns of low-volume zones are shrunk towards the citywide pattern. All zones share the
citywide seasonal factor.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.learning.holdout import log_model_metrics
from flagfall.sources.scratch import materialize
from flagfall.sources.warehouse import ANALYTICS, Warehouse

DAYS_PER_WEEK = 7
# Weight of each week relative to the following week.
WEEKLY_DECAY = 0.9
# Weighted trip count at which a zone's weekday pattern has the same weight as the city's.
_WEEKDAY_PRIOR_TRIPS = 500
# Trip count at which last year's seasonal ratio is shrunk halfway towards 1.
_SEASONAL_PRIOR_TRIPS = 1000


def forecast_demand(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast `predicted_trips` per zone for `days` days from `start`, using earlier `trips`."""
    history = daily_counts.filter(F.col("day") < start)
    adjusted_trips = F.col("predicted_trips") * _seasonal_factor(history, start, days)
    return _smoothed_forecast(history, start, days).withColumn(
        "predicted_trips", adjusted_trips
    )


def _seasonal_factor(daily_counts: DataFrame, start: date, days: int) -> Column:
    """Return the citywide ratio of actual to forecast trips 52 weeks earlier, or 1 if unknown."""
    last_year_start = start - timedelta(weeks=52)
    expected = (
        _smoothed_forecast(daily_counts, last_year_start, days)
        .agg(F.sum("predicted_trips"))
        .scalar()
    )
    last_year_counts = daily_counts.filter(
        F.datediff("day", F.lit(last_year_start)).between(0, days - 1)
    )
    actual = last_year_counts.agg(F.sum("trips")).scalar()
    return F.coalesce(
        (actual + _SEASONAL_PRIOR_TRIPS) / (expected + _SEASONAL_PRIOR_TRIPS),
        F.lit(1.0),
    )


def _smoothed_forecast(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Extrapolate each zone's level and weekday pattern before `start` over the next `days` days."""
    weighted = F.col("weighted")
    zone_total = F.col("zone_total")
    by_weekday = Window.partitionBy("weekday")
    trips_per_week = (
        DAYS_PER_WEEK
        * zone_total
        / _total_decay_weight(F.max("observed_days").over(by_weekday))
    )
    city_share = F.try_divide(
        F.sum(weighted).over(by_weekday), F.sum(zone_total).over(by_weekday)
    )
    share = (weighted + F.zeroifnull(city_share) * _WEEKDAY_PRIOR_TRIPS) / (
        zone_total + _WEEKDAY_PRIOR_TRIPS
    )
    horizon = F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1))
    return (
        _weighted_weekday_totals(daily_counts, start)
        .withColumn("zone_total", F.sum(weighted).over(Window.partitionBy("zone_id")))
        .withColumn("predicted_trips", trips_per_week * share)
        .withColumn("forecast_date", F.explode(horizon))
        .filter(F.weekday("forecast_date") == F.col("weekday"))
        .select("zone_id", "forecast_date", "predicted_trips")
    )


def _weighted_weekday_totals(daily_counts: DataFrame, start: date) -> DataFrame:
    """Sum the recency-weighted trips before `start` by weekday, giving seven rows per zone."""
    age = F.datediff(F.lit(start), "day") - 1
    weight = F.pow(F.lit(WEEKLY_DECAY), F.floor(age / DAYS_PER_WEEK))
    trips = F.when(F.weekday("day") == F.col("weekday"), F.col("trips")).otherwise(0)
    return (
        daily_counts.filter(age >= 0)
        .withColumn("weekday", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .groupBy("zone_id", "weekday")
        .agg(
            F.sum(trips * weight).alias("weighted"),
            F.max(age + 1).alias("observed_days"),
        )
    )


def _total_decay_weight(days: Column) -> Column:
    """Sum the weights of the last `days` days, with or without trips, as a geometric series."""
    last_weight = F.pow(F.lit(WEEKLY_DECAY), F.floor(days / DAYS_PER_WEEK))
    return (
        DAYS_PER_WEEK * (1 - last_weight) / (1 - WEEKLY_DECAY)
        + (days % DAYS_PER_WEEK) * last_weight
    )


def backtest_demand(
    warehouse: Warehouse, fact: DataFrame, start: date, days: int = 2 * DAYS_PER_WEEK
) -> DataFrame:
    """Store the forecast with the actuals and a naive baseline that repeats the last known week."""
    daily_counts = fact.groupBy("pickup_location_id", "pickup_date").count()
    daily_counts = materialize(
        daily_counts.toDF("zone_id", "day", "trips"), "zone-days"
    )
    days_ahead = F.datediff("forecast_date", F.lit(start))
    comparison = (
        forecast_demand(daily_counts, start, days)
        .withColumn(
            "last_week",
            F.date_add(F.lit(start), days_ahead % DAYS_PER_WEEK - DAYS_PER_WEEK),
        )
        .join(
            daily_counts.toDF("zone_id", "forecast_date", "actual_trips"),
            _join_keys("forecast_date"),
            "left",
        )
        .join(
            daily_counts.toDF("zone_id", "last_week", "naive_trips"),
            _join_keys("last_week"),
            "left",
        )
        .drop("last_week")
        .fillna(0)
    )
    name = "zone_demand_forecast"
    stored = warehouse.store(ANALYTICS, name, comparison)
    errors = stored.agg(
        _root_mean_square_error("predicted_trips").alias("root_mean_square_error"),
        _root_mean_square_error("naive_trips").alias("error_of_repeating_last_week"),
    )
    location = warehouse.folder(ANALYTICS, name)
    log_model_metrics(warehouse, name, location, start, errors.first().asDict())
    return stored


def _join_keys(date_column: str) -> list[str]:
    return ["zone_id", date_column]


def _root_mean_square_error(prediction_column: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_column) - F.col("actual_trips")) ** 2))
