"""Demand by zone and borough. The zone dimension is always joined after aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import HOURS_PER_DAY, month_start
from flagfall.functions.identity import ROUTE_KEY
from flagfall.operators.marts import trip_and_revenue_measures


def busiest_zones(fact: DataFrame, zones: DataFrame, top: int = 3) -> DataFrame:
    """Return the `top` pickup zones per borough and month, breaking ties by lowest zone id."""
    borough_window = Window.partitionBy("pickup_month", "borough")
    month = month_start("pickup_date")
    zone_id = F.col("pickup_location_id").cast("bigint")
    return (
        fact.groupBy(month.alias("pickup_month"), zone_id.alias("zone_id"))
        .agg(*trip_and_revenue_measures())
        .join(zones, "zone_id")
        .select(
            "pickup_month",
            "borough",
            F.row_number()
            .over(borough_window.orderBy(F.desc("trips"), "zone_id"))
            .alias("zone_rank"),
            "zone_id",
            "zone_name",
            "trips",
            "revenue",
            (F.col("trips") / F.sum("trips").over(borough_window)).alias(
                "borough_share"
            ),
        )
        .filter(F.col("zone_rank") <= top)
    )


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the origin-destination matrix by borough. Unmatched zones have a null borough."""
    routes = fact.groupBy(*ROUTE_KEY).agg(
        *trip_and_revenue_measures(), F.sum("trip_distance").alias("miles")
    )
    for prefix in ("pickup", "dropoff"):
        boroughs = zones.select("zone_id", "borough").toDF(
            f"{prefix}_location_id", f"{prefix}_borough"
        )
        routes = routes.join(boroughs, f"{prefix}_location_id", "left")
    origin_trips = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return (
        routes.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            (F.sum("miles") / F.sum("trips")).alias("avg_distance"),
        )
        .withColumn("origin_share", F.col("trips") / origin_trips)
    )


def net_flow(fact: DataFrame) -> DataFrame:
    """Return dropoffs minus pickups per zone and hour of day, with a running total."""

    def make_event(event_type: str) -> Column:
        return F.struct(
            F.col(f"{event_type}_location_id").alias("zone_id"),
            F.hour(f"{event_type}_at").alias("hour"),
            F.lit(event_type == "pickup").alias("is_pickup"),
        )

    def count_in_hour(condition: Column) -> Column:
        is_match = condition & (F.col("hour") == F.col("hour_of_day"))
        return F.sum(F.when(is_match, F.col("count")).otherwise(0))

    is_pickup = F.col("is_pickup")
    running_window = Window.partitionBy("zone_id").orderBy("hour_of_day")
    return (
        fact.select(F.inline(F.array(make_event("pickup"), make_event("dropoff"))))
        .groupBy("zone_id", "hour", "is_pickup")
        .count()
        .withColumn(
            "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .groupBy("zone_id", "hour_of_day")
        .agg(
            count_in_hour(is_pickup).alias("pickups"),
            count_in_hour(~is_pickup).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(running_window))
    )
