"""The three data marts that aggregate the fact table for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.numbers import percent_half_up

CARD_PAYMENT = 1


def trip_and_revenue_measures() -> tuple[Column, Column]:
    """Return the trip count and revenue aggregates shared by most reports."""
    return F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Compute trips, revenue, average fare and the percentage paid by card per pickup date."""
    card_trip_count = F.count_if(F.col("payment_type_id") == CARD_PAYMENT)
    return fact.groupBy(F.col("pickup_date").alias("trip_date")).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        percent_half_up(card_trip_count, F.count("*")).alias("pct_paid_by_card"),
    )


def pickups_by_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips and revenue per known pickup zone, joining names after the aggregation."""
    return join_zone_names(
        fact.groupBy("pickup_location_id").agg(*trip_and_revenue_measures()), zones
    )


def join_zone_names(zone_totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Join zone names to the totals per pickup zone, dropping zones that are not in `zones`."""
    joined_df = zone_totals.join(zones, F.col("pickup_location_id") == F.col("zone_id"))
    return joined_df.select("zone_id", "borough", "zone_name", "trips", "revenue")


def trips_by_hour(fact: DataFrame) -> DataFrame:
    """Count trips by hour of day and day of week."""
    return fact.groupBy("pickup_hour", "pickup_dow").agg(F.count("*").alias("trips"))


def get_first_days(daily_mart: DataFrame, num_days: int = 5) -> DataFrame:
    """Return the earliest `num_days` days of the daily mart, in date order."""
    return daily_mart.orderBy("trip_date").limit(num_days)
