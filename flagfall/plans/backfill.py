"""Load the fact table incrementally, one month or upload at a time, and log each load."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flagfall.concurrency import JobPool
from flagfall.functions.clock import month_number
from flagfall.functions.object_keys import ADMITTED, UNREADABLE, file_period
from flagfall.functions.periods import (
    Period,
    with_partition_columns,
    from_period_sql,
    in_periods_sql,
    period_number,
    through_period_sql,
)
from flagfall.operators.cleaning import deduplicate, filter_valid_trips, build_trip_fact
from flagfall.operators.staging import stage_trips
from flagfall.plans.fact_loads import filter_after_watermark, merge_delivery
from flagfall.plans.ingest import UPLOAD_ORDER, filter_admissible_uploads
from flagfall.schemas import PARTITION_SCHEMA
from flagfall.session import create_local_df
from flagfall.sources.bronze import Bronze
from flagfall.sources.landing import UploadContent, read_upload
from flagfall.sources.tables import PendingWrite, Table
from flagfall.sources.upserts import find_new_rows

# Number of loads prepared concurrently. They are still committed one at a time, in order.
STEPS_AHEAD = 3

_FACT_STATE_SCHEMA = {"fact_rows": "bigint", "high_water_mark": "timestamp_ntz"}
_MONTH_LOG_SCHEMA = {
    **PARTITION_SCHEMA,
    "load_no": "int",
    "bronze_rows": "bigint",
    "loaded_trips": "bigint",
    **_FACT_STATE_SCHEMA,
}
_UPLOAD_LOG_SCHEMA = {
    "upload_id": "bigint",
    "load_no": "int",
    "clean_trips": "bigint",
    "inserted": "bigint",
    **_FACT_STATE_SCHEMA,
    "outcome": "string",
}


class _Extent(NamedTuple):
    """The row count and latest pickup time of a set of trips."""

    trips: int = 0
    latest: datetime | None = None

    def __add__(self, other: "_Extent") -> "_Extent":
        pickups = filter(None, (self.latest, other.latest))
        return _Extent(self.trips + other.trips, max(pickups, default=None))

    def as_fact_state(self) -> dict[str, object]:
        return {"fact_rows": self.trips, "high_water_mark": self.latest}


def backfill_months(
    raw_df: DataFrame,
    fact_table: Table,
    log_table: Table,
    first: Period | None = None,
    last: Period | None = None,
    on_loaded: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """Load the partitions from `first` to `last` that are not yet logged, and return the log.

    Each month is overwritten, so a load that was committed but never logged is safely repeated.
    After each commit, `on_loaded` is called with the load number and the number of loads remaining.
    """
    pending = _find_pending_partitions(raw_df, log_table, first, last)
    last_load_no = _get_last_log_entry(log_table)["load_no"]
    extent_by_month = _compute_extent_by_month(fact_table, fact_table.state())

    def prepare_month(period: Period) -> tuple[Period, PendingWrite, _Extent]:
        pending_write = fact_table.draft(
            build_trip_fact(stage_trips(raw_df.filter(in_periods_sql([period]))))
        )
        return (
            period,
            pending_write,
            _compute_extent(fact_table.read_draft(pending_write)),
        )

    with JobPool(fact_table.spark, STEPS_AHEAD) as pool:
        prepared = pool.map_ahead(prepare_month, pending)
        for load_no, (period, pending_write, loaded_extent) in enumerate(
            prepared, start=last_load_no + 1
        ):
            month, state = period_number(period), fact_table.state()
            fact_table.commit(
                pending_write, dropping=state.folders_in([month]), onto=state
            )
            if on_loaded:
                on_loaded(load_no, last_load_no + len(pending) - load_no)
            extent_by_month[month] = loaded_extent
            entry = {
                **dict(zip(PARTITION_SCHEMA, period, strict=True)),
                "load_no": load_no,
                "bronze_rows": pending[period],
                "loaded_trips": loaded_extent.trips,
                **sum(extent_by_month.values(), _Extent()).as_fact_state(),
            }
            log_table.record([entry], _MONTH_LOG_SCHEMA)
    return (
        log_table.read()
        if log_table.exists()
        else create_local_df(log_table.spark, [], _MONTH_LOG_SCHEMA)
    )


def load_uploads_sequentially(
    uploads: DataFrame, bronze: Bronze, fact_table: Table, log_table: Table
) -> DataFrame:
    """Promote each new admitted upload, load its trips after the watermark, and return the log.

    This is how the feed runs day to day, and the log shows the drawback: a duplicate upload or a
    late-arriving month has `clean_trips` but none `inserted`. A corrupt upload changes no data and
    is logged with an unreadable `outcome`.
    """
    spark, columns = bronze.spark, bronze.columns()
    pending = find_new_rows(
        log_table, filter_admissible_uploads(uploads), ["upload_id"]
    )
    pending = pending.withColumns(file_period(F.col("object_key"))).collect()
    pending.sort(key=lambda upload: [upload[name] for name in UPLOAD_ORDER])

    def prepare_upload(
        upload: Row,
    ) -> tuple[int, Period, UploadContent | None, _Extent]:
        period = (upload["year"], upload["month"])
        clean_extent = _Extent()
        content = read_upload(spark, upload["path"], columns)
        if content and content.row_count:
            valid_df = filter_valid_trips(
                stage_trips(with_partition_columns(content.rows, period))
            )
            clean_extent = _compute_extent(deduplicate(valid_df, tie_break=()))
        return upload["upload_id"], period, content, clean_extent

    entry = _get_last_log_entry(log_table)
    fact_extent = (
        _compute_extent(fact_table.read()) if fact_table.exists() else _Extent()
    )
    with JobPool(spark, STEPS_AHEAD) as pool:
        for upload_id, period, content, clean_extent in pool.map_ahead(
            prepare_upload, pending
        ):
            if content and content.row_count:
                bronze.promote(with_partition_columns(content.rows, period))
            elif content:
                bronze.promote_empty_month(period)
            if clean_extent.trips and (
                fact_extent.latest is None or clean_extent.latest > fact_extent.latest
            ):
                raw_df = bronze.read().filter(in_periods_sql([period]))
                merge_result = merge_delivery(
                    fact_table,
                    (
                        filter_after_watermark(raw_df, fact_extent.latest)
                        if fact_table.exists()
                        else raw_df
                    ),
                )
                # The new watermark is in the rows just written, so there is no need to rescan.
                fact_extent += _compute_extent(
                    fact_table.read_draft(merge_result.written)
                )
            entry = {
                "upload_id": upload_id,
                "outcome": ADMITTED if content else UNREADABLE,
                "load_no": entry["load_no"] + 1,
                "clean_trips": clean_extent.trips,
                # Diffing against the log stays correct even if an interrupted run did this load.
                "inserted": fact_extent.trips - entry["fact_rows"],
                **fact_extent.as_fact_state(),
            }
            log_table.record([entry], _UPLOAD_LOG_SCHEMA)
    return (
        log_table.read()
        if log_table.exists()
        else create_local_df(spark, [], _UPLOAD_LOG_SCHEMA)
    )


def _find_pending_partitions(
    raw_df: DataFrame, log_table: Table, first: Period | None, last: Period | None
) -> dict[Period, int]:
    """Return the partitions that are not yet logged, in order, with their row counts."""
    if first:
        raw_df = raw_df.filter(from_period_sql(first))
    if last:
        raw_df = raw_df.filter(through_period_sql(last))
    counts_df = find_new_rows(
        log_table, raw_df.groupBy(*PARTITION_SCHEMA).count(), [*PARTITION_SCHEMA]
    )
    return {
        (year, month): row_count
        for year, month, row_count in sorted(counts_df.collect())
    }


def _get_last_log_entry(log_table: Table) -> dict:
    if log_table.exists():
        return log_table.read().orderBy(F.desc("load_no")).first().asDict()
    return {"load_no": 0, "fact_rows": 0}


def _compute_extent(trips: DataFrame) -> _Extent:
    [row] = trips.selectExpr("count(*)", "max(pickup_at)").collect()
    return _Extent(*row)


def _compute_extent_by_month(
    fact_table: Table, snapshot: PendingWrite
) -> dict[int | None, _Extent]:
    if not snapshot.folders:
        return {}
    grouped = fact_table.read_draft(snapshot).groupBy(month_number("pickup_at"))
    rows = grouped.agg(F.count("*"), F.max("pickup_at")).collect()
    return {
        month: _Extent(trip_count, latest_pickup)
        for month, trip_count, latest_pickup in rows
    }
