"""Type 2 slowly changing dimension of the most frequent tax and surcharge per rate code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.numbers import is_number
from flagfall.sources.tables import Table

POLICY_COLUMNS = ("mta_tax", "improvement_surcharge")


def get_daily_policies(fact: DataFrame) -> DataFrame:
    """Return the most frequent policy per rate code and day, as a one-day period."""
    most_frequent = F.min(F.struct(-F.col("count"), *POLICY_COLUMNS))
    return (
        fact.filter(
            F.isnotnull("rate_code_id")
            & is_number(POLICY_COLUMNS[0])
            & is_number(POLICY_COLUMNS[1])
        )
        .groupBy("rate_code_id", "pickup_date", *POLICY_COLUMNS)
        .count()
        .groupBy("rate_code_id", F.col("pickup_date").alias("valid_from"))
        .agg(
            *(most_frequent[name].alias(name) for name in POLICY_COLUMNS),
            F.sum("count").alias("trips")
        )
        .withColumn("last_seen", F.col("valid_from"))
    )


def whole_history(fact: DataFrame) -> DataFrame:
    """Return one row per rate code and policy period, each valid until the next one starts."""
    return _merge_unchanged_periods(get_daily_policies(fact)).drop("last_seen")


def update_history(history: Table, fact: DataFrame) -> None:
    """Incrementally update the history with days after each rate code's `last_seen` watermark.

    `fact` must contain complete days. An unchanged policy extends the rate code's current row; a
    change closes that row and opens a new one. Earlier trips are not needed and are ignored.
    """
    periods = get_daily_policies(fact)
    if history.exists():
        existing_periods = history.read().drop("valid_to")
        watermarks = existing_periods.groupBy("rate_code_id").agg(
            F.max("last_seen").alias("seen_through")
        )
        periods = (
            periods.join(watermarks, "rate_code_id", "left")
            .filter(
                F.isnull("seen_through") | (F.col("valid_from") > F.col("seen_through"))
            )
            .drop("seen_through")
            .unionByName(existing_periods)
        )
    history.replace(_merge_unchanged_periods(periods))


def _merge_unchanged_periods(periods: DataFrame) -> DataFrame:
    rate_code_window = Window.partitionBy("rate_code_id").orderBy("valid_from")
    policy = F.struct(*POLICY_COLUMNS)
    return (
        periods.withColumn(
            "is_change", ~policy.eqNullSafe(F.lag(policy).over(rate_code_window))
        )
        .withColumn("change_no", F.count_if("is_change").over(rate_code_window))
        .groupBy("rate_code_id", "change_no", *POLICY_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("trips").alias("trips"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(rate_code_window))
        .select(
            "rate_code_id",
            "valid_from",
            "valid_to",
            *POLICY_COLUMNS,
            "trips",
            "last_seen"
        )
    )
