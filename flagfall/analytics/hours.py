"""Demand by time of day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import SECONDS_PER_HOUR, to_ordinal_seconds, trip_seconds
from flagfall.functions.numbers import integer_divide
from flagfall.sources.scratch import materialize


def weekend_profile(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return trips per day, average fare and average speed by hour, for weekdays and weekends."""
    days = calendar.select(F.col("date_key").alias("pickup_date"), "is_weekend")
    hourly = fact.groupBy("pickup_date", "pickup_hour").agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("fares"),
        F.sum("trip_distance").alias("miles"),
        F.sum(trip_seconds()).alias("seconds"),
    )
    hourly = materialize(hourly.join(days, "pickup_date"), "hourly")
    min_date, max_date = (
        hourly.agg(agg_func("pickup_date")).scalar() for agg_func in (F.min, F.max)
    )
    day_counts = (
        days.filter(F.col("pickup_date").between(min_date, max_date))
        .groupBy("is_weekend")
        .agg(F.count("*").cast("int").alias("calendar_days"))
    )
    return (
        hourly.groupBy("is_weekend", "pickup_hour")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trips", "fares", "miles", "seconds")
            )
        )
        .join(day_counts, "is_weekend")
        .select(
            "is_weekend",
            "pickup_hour",
            "trips",
            "calendar_days",
            (F.col("trips") / F.col("calendar_days")).alias("trips_per_day"),
            (F.col("fares") / F.col("trips")).alias("avg_fare"),
            F.try_divide(F.col("miles") * SECONDS_PER_HOUR, "seconds").alias("avg_mph"),
        )
    )


def peak_concurrency(fact: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per pickup date, and when it was first reached.

    The sweep line runs within each minute and then across the day's 1,440 minutes, so even a
    heavily skewed date is spread over many tasks.
    """
    event_date = F.col("moment").cast("date")
    delta = F.col("change")
    minute_window = Window.partitionBy("minute").orderBy("moment")
    day_window = Window.partitionBy("trip_date").orderBy("minute")

    def earliest_peak(concurrency: Column, time_col: str) -> Column:
        return F.min(
            F.struct((-concurrency).alias("negated"), F.col(time_col).alias("at"))
        ).alias("peak")

    minute_stats = (
        _active_trip_deltas(fact)
        .withColumn("minute", integer_divide(to_ordinal_seconds("moment"), 60))
        .withColumn("level", F.sum(delta).over(minute_window))
        .groupBy("minute", event_date.alias("trip_date"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(delta).alias("change"),
            earliest_peak(F.col("level"), "moment"),
        )
    )
    return (
        minute_stats.withColumn(
            "level", F.sum(delta).over(day_window) - delta - F.col("peak.negated")
        )
        .groupBy("trip_date")
        .agg(F.sum("trips").alias("trips"), earliest_peak(F.col("level"), "peak.at"))
        .filter(F.col("trips") > 0)
        .select(
            "trip_date",
            "trips",
            (-F.col("peak.negated")).alias("peak_trips"),
            F.col("peak.at").alias("peak_at"),
        )
    )


def _active_trip_deltas(fact: DataFrame) -> DataFrame:
    """Return the number of `trips` started and the net `change` in active trips per `moment`.

    A valid trip crosses midnight at most once. It gets an extra +1 event at midnight, so each
    day's running total can start from zero.
    """

    def make_event(event_time: Column, delta: Column, trips: int = 0) -> Column:
        return F.struct(
            event_time.alias("moment"),
            delta.alias("change"),
            F.lit(trips).alias("trips"),
        )

    midnight = F.col("dropoff_at").cast("date").cast("timestamp_ntz")
    events = F.array(
        make_event(F.col("pickup_at"), F.lit(1), trips=1),
        make_event(midnight, (F.col("pickup_at") < midnight).cast("int")),
        make_event(F.col("dropoff_at"), F.lit(-1)),
    )
    return (
        fact.select(F.inline(events))
        .filter(F.col("change") != 0)
        .groupBy("moment")
        .agg(F.sum("trips").alias("trips"), F.sum("change").alias("change"))
    )
