"""Refresh aggregate and dimension tables without a full rebuild."""

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions.clock import Day, is_on_days, month_number, month_start
from flagfall.operators.dimensions import build_dimensions
from flagfall.operators.marts import (
    daily_kpis,
    join_zone_names,
    trip_and_revenue_measures,
)
from flagfall.plans.quality import ModelReport, check_model
from flagfall.sources.tables import Table
from flagfall.sources.warehouse import AUDIT, MARTS, Warehouse

_CHECK_LOG_SCHEMA = {
    "entry_no": "int",
    "occasion": "string",
    "model": "string",
    "column_name": "string",
    "check_name": "string",
    "violations": "bigint",
    "status": "string",
}


def refresh_days(
    summary_table: Table,
    source_table: Table,
    days: Collection[Day],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the given days of `summary_table` from all their rows in `source_table`.

    The summary's first column must be its date. Rows for other days are preserved, and other months
    of the source are not scanned. If the summary does not exist yet, it is built in full.
    """
    if not summary_table.exists():
        summary_table.replace(aggregate_fn(source_table.read()))
        return
    existing_df = summary_table.read()
    unchanged_df = existing_df.filter(~is_on_days(existing_df.columns[0], days))
    summary_table.replace(
        aggregate_fn(source_table.read_days(days))
        .unionByName(unchanged_df)
        .hint("rebalance")
    )


def refresh_aggregates(
    warehouse: Warehouse, months: Collection[int]
) -> list[ModelReport]:
    """Incrementally refresh all three aggregates for the changed fact months and validate them.

    Trips from other months are not read: zone and hour totals are rolled up from monthly subtotals.
    """
    fact = warehouse.fact()
    daily_table = warehouse.table(MARTS, "agg_daily_kpis")
    subtotals_table = warehouse.table(MARTS, "monthly_pickups", month_of="pickup_month")
    is_initial_load = not (daily_table.exists() and subtotals_table.exists())
    trips_df = fact.read(None if is_initial_load else months)
    state = subtotals_table.state()
    daily_df = daily_kpis(trips_df)
    if not is_initial_load:
        daily_df = daily_df.unionByName(
            daily_table.read().filter(~month_number("trip_date").isin(*months))
        )

    zone_col = "pickup_location_id"
    hour_cols = ("pickup_hour", "pickup_dow")
    grouped = trips_df.groupBy(
        month_start("pickup_date").alias("pickup_month"), zone_col, *hour_cols
    )
    stale_folders = state.folders if is_initial_load else state.folders_in(months)
    subtotals_table.commit(
        subtotals_table.draft(grouped.agg(*trip_and_revenue_measures())),
        dropping=stale_folders,
        onto=state,
    )
    total_trips, total_revenue = (
        F.sum(name).alias(name) for name in ("trips", "revenue")
    )
    subtotals_df = subtotals_table.read()
    zones_df = warehouse.table(MARTS, "dim_zone").read()
    aggregates = {
        "agg_daily_kpis": daily_df.hint("rebalance"),
        "agg_pickup_zone": join_zone_names(
            subtotals_df.groupBy(zone_col).agg(total_trips, total_revenue), zones_df
        ),
        "agg_hour_of_day": subtotals_df.groupBy(*hour_cols).agg(total_trips),
    }
    return publish_and_check_aggregates(warehouse, aggregates)


def publish_and_check_aggregates(
    warehouse: Warehouse, aggregates: Mapping[str, DataFrame]
) -> list[ModelReport]:
    """Overwrite the given aggregates and reconcile each with the stored fact table."""
    fact_df = warehouse.fact().read()

    def publish(name: str) -> ModelReport:
        stored_df = warehouse.store(MARTS, name, aggregates[name])
        return check_model(name, {name: stored_df, "fct_trips": fact_df})

    return run_concurrently(warehouse.spark, publish, aggregates)


def get_check_log_table(warehouse: Warehouse) -> Table:
    """Return the check log: one row per check executed outside a build."""
    return warehouse.table(AUDIT, "check_log")


def record_checks(
    warehouse: Warehouse, occasion: str, reports: Iterable[ModelReport]
) -> None:
    """Append check results to the check log."""
    log_table = get_check_log_table(warehouse)
    metadata = {"entry_no": log_table.state().version + 1, "occasion": occasion}
    entries = [
        {**metadata, "model": report.model, **result._asdict()}
        for report in reports
        for result in report.results
    ]
    log_table.record(entries, _CHECK_LOG_SCHEMA)


def publish_aggregate(
    warehouse: Warehouse,
    name: str,
    fact_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite one aggregate from an unmaterialized fact DataFrame and reconcile its trip count.

    Fact rows are counted with an `Observation`, so the fact is computed only once. A retried stage
    may be counted twice, so a mismatch triggers a recount, and only that can fail the check.
    """
    observation = Observation()
    observed_df = fact_df.observe(observation, F.count("*").alias("rows"))
    mart_df = warehouse.store(MARTS, name, aggregate_fn(observed_df))
    [(total_trips,)] = mart_df.agg(F.sum("trips")).collect()
    if total_trips is not None and total_trips != observation.get["rows"]:
        check_model(name, {name: mart_df, "fct_trips": fact_df})
    return mart_df


def publish_lookups(
    warehouse: Warehouse, lookups: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the four lookup dimensions. Raise `CheckFailure` on null or duplicate keys."""
    dimension_dfs = build_dimensions(warehouse.spark, lookups)
    del dimension_dfs["dim_date"]

    def publish(name: str) -> DataFrame:
        stored_df = warehouse.store(MARTS, name, dimension_dfs[name])
        check_model(
            name, {name: stored_df}, only=("not_null", "unique")
        ).require_sound()
        return stored_df

    return dict(
        zip(
            dimension_dfs,
            run_concurrently(warehouse.spark, publish, dimension_dfs),
            strict=True,
        )
    )
