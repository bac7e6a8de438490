"""Individual data quality checks that return the underlying rows or totals."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions.amounts import COMPONENTS
from flagfall.operators import audits, checks, marts
from flagfall.operators.deliveries import preview_merged_fact
from flagfall.operators.dimensions import build_dimensions
from flagfall.operators.staging import stage_trips
from flagfall.plans.fact_loads import load_incrementally
from flagfall.plans.quality import ACCEPTED_PAYMENT_TYPES
from flagfall.queries.inputs import (
    delivery,
    create_warehouse,
    read_staged_trips,
    load_initial_fact,
    trips,
    read_zones,
)
from flagfall.sources.dataset import read_lookups, read_source
from flagfall.sources.warehouse import AUDIT, MARTS

log = logging.getLogger(__name__)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment codes outside 0 to 6 in the lookup table, Bronze and the next delivery.

    Returns one row per table and unknown code, with its row count, so new codes are caught before
    they fail a build. Nulls are not violations, and tables that pass produce no rows.
    """
    column_by_table = {
        "payment_types": "payment_type_id",
        "bronze_trips": "payment_type",
        "refresh_trips": "payment_type",
    }
    violation_dfs = (
        checks.find_unaccepted_values(
            read_source(spark, data_dir, table), column, ACCEPTED_PAYMENT_TYPES
        ).select(
            F.lit(table).alias("table_name"),
            F.col(column).alias("payment_code"),
            "row_count",
        )
        for table, column in column_by_table.items()
    )
    return reduce(DataFrame.union, violation_dfs)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that would violate referential integrity after the delivery is merged.

    Returns one row per trip and orphaned foreign key (date, vendor, payment type, rate code or
    either zone), with the `missing_value` to add to the dimension. Nulls are not violations.
    """
    existing_df = read_staged_trips(spark, data_dir)
    delivery_df = stage_trips(delivery(spark, data_dir))
    fact_df = preview_merged_fact(
        existing_df, delivery_df, details=("payment_type_id", "rate_code_id")
    )
    return audits.find_orphaned_keys(
        fact_df, build_dimensions(spark, read_lookups(spark, data_dir))
    )


def check_rollup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three stored aggregates with the fact table at two stages.

    At `built`, each aggregate's trip count must match the fact table's. At `stale`, the fact table
    has been loaded incrementally without refreshing the aggregates, which this check should detect.
    """
    warehouse = create_warehouse(spark)
    fact = load_initial_fact(warehouse, data_dir)
    initial_fact_df = fact.read()
    aggregates = {
        "agg_daily_kpis": marts.daily_kpis(initial_fact_df),
        "agg_pickup_zone": marts.pickups_by_zone(
            initial_fact_df, read_zones(spark, data_dir)
        ),
        "agg_hour_of_day": marts.trips_by_hour(initial_fact_df),
    }
    mart_dfs = run_concurrently(
        spark, lambda item: warehouse.store(MARTS, *item), aggregates.items()
    )
    load_incrementally(fact, delivery(spark, data_dir))
    comparison_dfs = (
        checks.compare_rollup(mart_df, fact_df).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("mart"), "*"
        )
        for stage, fact_df in {"built": initial_fact_df, "stale": fact.read()}.items()
        for name, mart_df in zip(aggregates, mart_dfs, strict=True)
    )
    return reduce(DataFrame.union, comparison_dfs)


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips whose total differs from the sum of its eight components by over a cent.

    Vendors often omit surcharges from totals. This cannot be fixed here, so the count is logged as
    a warning and never fails a run. Trips with a null or NaN component cannot be checked.
    """
    mismatched_df = audits.mismatched_amounts(trips(spark, data_dir, *COMPONENTS))
    audit_df = create_warehouse(spark).store(
        AUDIT, "amount_reconciliation", mismatched_df
    )
    if mismatch_count := audit_df.count():
        log.warning(
            "the totals of %d trips differ from the sum of their components",
            mismatch_count,
        )
    return audit_df


def amount_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of trips with mismatched totals, per month and overall (`all`).

    A baseline mismatch rate is expected in this feed, so monitor for changes in it. Trips with a
    missing component are counted as `unchecked` and remain in the denominator.
    """
    return audits.mismatch_rates(trips(spark, data_dir, *COMPONENTS))


def amount_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the components omitted from mismatched totals, per vendor.

    `cause` is the first surcharge, tip, toll or tax that matches the difference within half a cent,
    or `other` if none does. This shows which fix to request from each vendor.
    """
    return audits.gap_causes(trips(spark, data_dir, *COMPONENTS))
