"""Approximate aggregations and samples for low-cost exploration of the fact table."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import sampling, sketches
from flagfall.queries.inputs import create_warehouse, trips
from flagfall.sources.warehouse import ANALYTICS


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare for each pickup zone.

    The row with a null zone holds the citywide estimates. The rank error is at most 0.1 percent.
    """
    return sketches.fare_quantiles(trips(spark, data_dir, "fare_amount"))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day, per month and overall (`all`).

    Distinct counts are not additive, so a mergeable sketch is stored for each day. Longer periods
    merge the daily sketches without rescanning trips. The standard error is 0.8 percent.
    """
    daily_sketches_df = sketches.daily_route_sketches(trips(spark, data_dir))
    return sketches.estimate_distinct_routes(
        create_warehouse(spark).store(ANALYTICS, "route_sketches", daily_sketches_df)
    )


def approx_frequent_route_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route and hour combinations that account for at least 1 in 2,000 trips.

    Cardinality is low enough to count every combination, so `estimated_trips` is exact.
    """
    return sketches.frequent_route_hours(trips(spark, data_dir))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Write a one percent stratified sample covering every pickup zone, for low-cost exploration.

    Each row's `weight` is the number of trips it represents. The sample is deterministic for a
    given `seed` and set of trips, regardless of row order.
    """
    sample_df = sampling.trip_sample(trips(spark, data_dir, *sampling.MEASURES), seed)
    return create_warehouse(spark).store(ANALYTICS, "stratified_trip_sample", sample_df)
