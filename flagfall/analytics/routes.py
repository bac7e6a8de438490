"""Exact statistics per route. Validation rules limit cardinality to 265 x 265 routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import trip_seconds
from flagfall.functions.flags import first_matching_name
from flagfall.functions.identity import NATURAL_KEY, ROUTE_KEY
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.order_statistics import exact_percentiles
from flagfall.sources.scratch import materialize

MEDIAN, SLOW = 50, 90

MIN_ROUTE_TRIPS = 5
OUTLIER_FACTOR = 2


def compute_route_medians(
    fact: DataFrame, measure: Column, min_trips: int
) -> DataFrame:
    """Return the non-interpolated median of `measure` per route with at least `min_trips` trips."""
    values_df = fact.select(*ROUTE_KEY, measure.cast("double").alias("value"))
    return (
        exact_percentiles(values_df, ROUTE_KEY, F.lit([MEDIAN]))
        .filter(F.col("size") >= min_trips)
        .select(
            *ROUTE_KEY,
            F.col("value").alias("median"),
            F.col("size").alias("route_trips")
        )
    )


def route_summary(fact: DataFrame) -> DataFrame:
    """Return trips, revenue, median and p90 duration, and median fare and distance per route."""
    duration_idx, fare_idx, distance_idx = range(3)
    measures = F.array(trip_seconds().cast("double"), "fare_amount", "trip_distance")
    values_df = fact.select(
        *ROUTE_KEY, "total_amount", F.posexplode(measures).alias("measure", "value")
    )
    percents = F.when(
        F.col("measure") == duration_idx, F.lit([MEDIAN, SLOW])
    ).otherwise(F.lit([MEDIAN]))

    def get_percentile(measure_idx: int, percent: int) -> Column:
        is_match = (F.col("measure") == measure_idx) & (F.col("percent") == percent)
        return F.max(F.when(is_match, F.col("value")))

    return (
        exact_percentiles(
            values_df, [*ROUTE_KEY, "measure"], percents, totals=["total_amount"]
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.max("size").alias("trips"),
            F.max("total_amount").alias("revenue"),
            get_percentile(duration_idx, MEDIAN).cast("bigint").alias("median_seconds"),
            get_percentile(duration_idx, SLOW).cast("bigint").alias("p90_seconds"),
            get_percentile(fare_idx, MEDIAN).alias("median_fare"),
            get_percentile(distance_idx, MEDIAN).alias("median_distance"),
        )
    )


def fare_outliers(fact: DataFrame) -> DataFrame:
    """Return trips whose fare is more than twice, or less than half, their route's median."""
    fare = F.col("fare_amount")
    median = F.col("median")
    direction = first_matching_name(
        {"high": fare > median * OUTLIER_FACTOR, "low": fare < median / OUTLIER_FACTOR}
    )
    medians = materialize(
        compute_route_medians(fact, fare, MIN_ROUTE_TRIPS), "route-medians"
    )
    return (
        fact.join(broadcast_if_small(medians), list(ROUTE_KEY))
        .withColumn("direction", direction)
        .filter(F.isnotnull("direction"))
        .select(
            *NATURAL_KEY, fare, median.alias("median_fare"), "route_trips", "direction"
        )
    )
