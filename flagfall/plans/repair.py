"""Restore referential integrity when trips reference codes that are missing from the dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.operators import marts
from flagfall.operators.dimensions import (
    CODED_DIMENSIONS,
    DIMENSION_KEYS,
    summarize_code_usage,
)
from flagfall.plans.quality import check_model
from flagfall.plans.refresh import publish_and_check_aggregates, record_checks
from flagfall.sources.scratch import materialize
from flagfall.sources.warehouse import MARTS, Warehouse


def repair_dimensions(warehouse: Warehouse) -> DataFrame:
    """Add an inferred member for each unknown code in the fact, and return the code usage summary.

    Inferred members have null labels and are flagged as `inferred`. Foreign key checks are run and
    logged before and after the repair, and the aggregates are rebuilt only if they pass afterwards;
    a date outside the date dimension still blocks the rebuild. A payment code outside the accepted
    values is reported but is non-blocking. Rerunning the repair leaves the dimensions unchanged.
    """
    stored_dfs = {
        name: warehouse.table(MARTS, name).read()
        for name in (*DIMENSION_KEYS, "fct_trips")
    }
    fact_df = stored_dfs["fct_trips"]
    record_checks(
        warehouse,
        "before_repair",
        [check_model("fct_trips", stored_dfs, ["relationships"])],
    )
    usage_df = materialize(summarize_code_usage(fact_df), "code-usage")

    def add_inferred_members(name: str) -> DataFrame:
        key = DIMENSION_KEYS[name]
        dimension_df = stored_dfs[name]
        used_codes_df = usage_df.filter(F.col("dimension") == name).select(
            F.col("code").alias(key)
        )
        missing_df = used_codes_df.join(dimension_df, key, "left_anti").withColumn(
            "inferred", F.lit(True)
        )
        extended_df = dimension_df.unionByName(missing_df, allowMissingColumns=True)
        return warehouse.store(MARTS, name, extended_df.fillna({"inferred": False}))

    stored_dfs |= zip(
        CODED_DIMENSIONS,
        run_concurrently(warehouse.spark, add_inferred_members, CODED_DIMENSIONS),
    )
    foreign_key_report = check_model("fct_trips", stored_dfs, ["relationships"])
    reports = [
        foreign_key_report,
        check_model("dim_payment_type", stored_dfs, ["accepted_values"]),
    ]
    if foreign_key_report.is_sound:
        aggregates = {
            "agg_daily_kpis": marts.daily_kpis(fact_df),
            "agg_pickup_zone": marts.pickups_by_zone(fact_df, stored_dfs["dim_zone"]),
            "agg_hour_of_day": marts.trips_by_hour(fact_df),
        }
        reports += publish_and_check_aggregates(warehouse, aggregates)
    record_checks(warehouse, "after_repair", reports)
    return usage_df
