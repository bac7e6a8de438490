"""Sketches and other summaries whose size is bounded regardless of the number of trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import month_label
from flagfall.functions.identity import ROUTE_KEY
from flagfall.functions.validity import MAX_ZONE_ID

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Bounds the relative rank error of the quantiles at 1/1,000.
_QUANTILE_ACCURACY = 1000
# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_LOG2_REGISTERS = 14


def fare_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate fare quantiles per pickup zone, plus a citywide rollup row with a null zone."""
    estimates = F.percentile_approx(
        "fare_amount", [*FARE_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    quantile_cols = (
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(FARE_QUANTILES)
    )
    return (
        fact.rollup("pickup_location_id")
        .agg(F.count("*").alias("trips"), estimates.alias("estimates"))
        .filter(F.col("trips") > 0)
        .select("pickup_location_id", "trips", *quantile_cols)
    )


def daily_route_sketches(fact: DataFrame) -> DataFrame:
    """Return each day's trip count and a mergeable HyperLogLog sketch of its routes."""
    route_id = F.col("pickup_location_id") * (MAX_ZONE_ID + 1) + F.col(
        "dropoff_location_id"
    )
    return fact.groupBy("pickup_date").agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(route_id, _SKETCH_LOG2_REGISTERS).alias("sketch"),
    )


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per day, per month and overall (`all`) from the sketches alone."""
    periods = F.array(
        F.col("pickup_date").cast("string"), month_label("pickup_date"), F.lit("all")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )


def frequent_route_hours(fact: DataFrame, one_trip_in: int = 2000) -> DataFrame:
    """Return the (route, hour) pairs that account for at least 1 / `one_trip_in` of all trips.

    There are at most 265 x 265 x 24 pairs, few enough to count exactly instead of using a sketch.
    """
    counts = fact.groupBy(*ROUTE_KEY, "pickup_hour").agg(
        F.count("*").alias("estimated_trips")
    )
    return counts.withColumn(
        "fact_rows", counts.agg(F.sum("estimated_trips")).scalar()
    ).filter(F.col("estimated_trips") * one_trip_in >= F.col("fact_rows"))
