"""Streaming jobs that update the fact table, marts and quality metrics from raw Bronze rows."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.clock import hour_start
from flagfall.functions.periods import (
    in_periods_sql,
    period_from_number,
    period_number,
    periods_in,
)
from flagfall.operators.audits import vendor_quality
from flagfall.operators.marts import daily_kpis, trip_and_revenue_measures
from flagfall.plans.fact_loads import merge_best_copies, restate_months
from flagfall.plans.refresh import record_checks, refresh_aggregates, refresh_days
from flagfall.sources.bronze import Bronze
from flagfall.sources.tables import Table
from flagfall.sources.upserts import upsert
from flagfall.sources.warehouse import AUDIT, MARTS, Warehouse
from flagfall.streaming.runner import StreamConfig, start, start_with_sized_shuffles

# The quality metrics have one row per month and vendor, regardless of trip volume.
_QUALITY_PARTITIONS = 4


def get_hourly_demand_table(warehouse: Warehouse) -> Table:
    """Return the hourly demand table: one row per pickup zone and clock hour with trips."""
    return warehouse.table(MARTS, "zone_hour_demand", month_of="window_start")


def get_quality_metrics_table(warehouse: Warehouse) -> Table:
    """Return the quality metrics table: one row per partition and vendor with data."""
    return warehouse.table(AUDIT, "vendor_quality")


def maintain_fact(
    raw: DataFrame, fact: Table, progress: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch into the fact table so it matches a full rebuild, including late data.

    Duplicates across batches are resolved by the tie-break order. Deduplication runs against the
    stored fact table, so the query keeps no streaming state.
    """
    return start_with_sized_shuffles(
        raw, lambda batch: merge_best_copies(fact, batch), progress
    )


def maintain_daily_kpis(
    raw: DataFrame, fact: Table, mart: Table, progress: StreamConfig
) -> StreamingQuery:
    """Incrementally update the fact table and the daily mart, with no cutoff for late data.

    A higher-ranked duplicate retracts the earlier record's contribution, which a running sum cannot
    do. The days affected by each batch are therefore recomputed from the fact table.
    """

    def write_batch(batch: DataFrame) -> None:
        refresh_days(mart, fact, merge_best_copies(fact, batch).days, daily_kpis)

    return start_with_sized_shuffles(raw, write_batch, progress)


def maintain_hourly_demand(
    raw: DataFrame, fact: Table, board: Table, progress: StreamConfig
) -> StreamingQuery:
    """Update the fact table and upsert trip counts and revenue per pickup zone and clock hour.

    Deduplication runs against the stored fact table, so the query is stateless and never drops late
    data. Hourly aggregates for the days affected by each batch are recomputed from that table.
    """
    pickup_hour = hour_start("pickup_at")
    window_columns = {
        "window_start": pickup_hour,
        "window_end": pickup_hour + F.expr("INTERVAL 1 HOUR"),
    }

    def write_batch(batch: DataFrame) -> None:
        affected_days = merge_best_copies(fact, batch).days
        trips = fact.read_days(affected_days) if board.exists() else fact.read()
        by_zone_hour = trips.withColumns(window_columns).groupBy(
            "pickup_location_id", *window_columns
        )
        upsert(
            board,
            by_zone_hour.agg(*trip_and_revenue_measures()),
            ["pickup_location_id", "window_start"],
        )

    return start_with_sized_shuffles(raw, write_batch, progress)


def start_bronze_stream(
    bronze: Bronze, warehouse: Warehouse, progress: StreamConfig
) -> StreamingQuery:
    """Keep the fact table and all three aggregates consistent with a full rebuild from Bronze.

    New files identify the changed months, which are restated from Bronze, so trips missing from a
    month's new version are deleted. The zone dimension must already exist in the warehouse.
    """
    fact = warehouse.fact()

    def write_batch(batch: DataFrame) -> None:
        bronze.register_partitions()
        raw = bronze.read()
        changed_periods = set(periods_in(batch))
        # A month replaced by an empty version appears in no batch, so probe the others for one row.
        other_periods = {
            period_from_number(month) for month in fact.state().months()
        } - changed_periods
        probe_dfs = [
            raw.filter(in_periods_sql([period])).limit(1) for period in other_periods
        ]
        changed_periods |= other_periods - set(
            periods_in(reduce(DataFrame.union, probe_dfs, raw.limit(0)))
        )
        restate_months(fact, raw, changed_periods)
        months = set(map(period_number, changed_periods)) - {None}
        record_checks(
            warehouse, "bronze_changed", refresh_aggregates(warehouse, months)
        )

    return start(bronze.read_stream(), write_batch, progress)


def monitor_quality(
    raw: DataFrame, figures: Table, progress: StreamConfig
) -> StreamingQuery:
    """Track running reject and mismatch rates per vendor and partition, without waiting for a build."""
    progress = replace(
        progress, state_partitions=progress.state_partitions or _QUALITY_PARTITIONS
    )
    return start(vendor_quality(raw), figures.replace, progress, mode="complete")
