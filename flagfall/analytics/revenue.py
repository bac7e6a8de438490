"""Revenue reports: breakdown by dimension, payment mix and refunds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import month_start
from flagfall.functions.identity import NATURAL_KEY
from flagfall.functions.numbers import is_finite
from flagfall.functions.validity import is_valid
from flagfall.operators.marts import trip_and_revenue_measures


def cube(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by month, borough, vendor and rate code, with all subtotals.

    `totalled` is the grouping id: bits 8, 4, 2 and 1 mark which of these dimensions are rolled up.
    Trips are pre-aggregated, so the cube's 16x row expansion only applies to the aggregates.
    """
    aggregated_df = fact.groupBy(
        month_start("pickup_date").alias("pickup_month"),
        F.col("pickup_location_id").alias("zone_id"),
        "vendor_id",
        "rate_code_id",
    ).agg(*trip_and_revenue_measures(), F.sum("fare_amount").alias("fares"))
    dimensions = ("pickup_month", "borough", "vendor_id", "rate_code_id")
    return (
        aggregated_df.join(zones, "zone_id", "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
        )
        .select("totalled", *dimensions, "trips", "revenue", "avg_fare")
    )


def payment_mix(fact: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Return each payment type's monthly trip share and tip rate."""
    tip = F.col("tip_amount")
    is_valid_tip = is_finite(tip) & (tip >= 0)
    total_tips, total_fares = (
        F.sum(F.when(is_valid_tip, F.col(name)))
        for name in ("tip_amount", "fare_amount")
    )
    monthly_trips = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return (
        fact.groupBy(
            month_start("pickup_date").alias("pickup_month"), "payment_type_id"
        )
        .agg(
            *trip_and_revenue_measures(),
            F.count_if(is_valid_tip & (tip > 0)).alias("tipped_trips"),
            F.try_divide(total_tips, total_fares).alias("tip_rate"),
        )
        .join(payment_types, "payment_type_id", "left")
        .select(
            "pickup_month",
            "payment_type_id",
            "payment_type_name",
            "trips",
            (F.col("trips") / monthly_trips).alias("trip_share"),
            "revenue",
            "tipped_trips",
            "tip_rate",
        )
    )


def net_of_refunds(staged: DataFrame) -> DataFrame:
    """Return daily gross, refunded and net revenue.

    A refund is a copy of its trip with the total negated. Grouping on the absolute total therefore
    deduplicates trips and matches them to their refunds in a single shuffle.
    """
    total = F.col("total_amount")
    is_refunded = F.col("refunded")

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(F.when(condition, total).otherwise(0.0))

    return (
        staged.withColumns({"is_trip": is_valid(), "is_refund": total < 0})
        .filter(F.col("is_trip") | F.col("is_refund"))
        .withColumn("total_amount", F.abs(total))
        .groupBy(*NATURAL_KEY)
        .agg(
            F.bool_or("is_trip").alias("is_trip"),
            F.bool_or("is_refund").alias("refunded"),
        )
        .filter("is_trip")
        .groupBy(F.col("pickup_at").cast("date").alias("trip_date"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_refunded).alias("refunded_trips"),
            F.sum(total).alias("gross_revenue"),
            sum_revenue_if(is_refunded).alias("refunded_revenue"),
            sum_revenue_if(~is_refunded).alias("net_revenue"),
        )
    )
