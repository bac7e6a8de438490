"""Strategies for loading the trip fact table from raw Bronze rows.

Each load is a single, idempotent commit. A valid trip falls within the month of its Bronze
partition, and its pickup time is part of its key. Months are therefore independent, and a load
reads and writes only the months covered by its input.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.functions.identity import NATURAL_KEY, TRIP_KEY
from flagfall.functions.periods import (
    Period,
    from_period_sql,
    in_periods_sql,
    period_number,
    period_from_date,
)
from flagfall.operators.cleaning import (
    DERIVED_COLUMNS,
    filter_valid_trips,
    repartition_late_rows_by_pickup,
    find_duplicate_key_hashes,
    get_tie_break_columns,
    build_trip_fact,
)
from flagfall.operators.joins import is_broadcastable
from flagfall.operators.staging import stage_trips
from flagfall.session import cached
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import Table
from flagfall.sources.upserts import MergeResult, insert_new_rows, upsert

FACT_KEY = ("trip_key",)

# A trip that arrives more than this many months late more likely has an incorrect timestamp.
MAX_MONTHS_LATE = 12

_BROADCAST_REPEATS = 1_000_000


def high_water_mark(fact: Table) -> datetime | None:
    """Return the latest pickup time in the fact table, scanning only its most recent month."""
    months = fact.state().months()
    return (
        fact.read([max(months)]).agg(F.max("pickup_at")).first()[0] if months else None
    )


def filter_after_watermark(raw: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return rows that could be valid trips after the watermark, pruning earlier partitions."""
    if watermark is None:
        return raw.filter(F.lit(False))
    is_after_watermark = F.col("tpep_pickup_datetime") > timestamp_ntz_literal(
        watermark
    )
    return raw.filter(from_period_sql(period_from_date(watermark))).filter(
        is_after_watermark
    )


def rebuild(fact: Table, raw: DataFrame) -> None:
    """Rebuild the fact table from scratch."""
    fact.replace(build_trip_fact(stage_trips(raw)), DERIVED_COLUMNS)


def load_incrementally(fact: Table, raw: DataFrame) -> None:
    """Upsert trips strictly after the watermark, or run a full load if the table does not exist.

    Late-arriving trips are not loaded. An empty fact table has no watermark, so nothing is loaded
    into it. New columns are appended to the table's schema.
    """
    if fact.exists():
        merge_delivery(fact, filter_after_watermark(raw, high_water_mark(fact)))
    else:
        rebuild(fact, raw)


def merge_delivery(fact: Table, raw: DataFrame) -> MergeResult:
    """Upsert a batch: replace matching trips and insert the rest, regardless of their age."""
    return upsert(
        fact, build_trip_fact(stage_trips(raw)), FACT_KEY, derived=DERIVED_COLUMNS
    )


def merge_best_copies(fact: Table, raw: DataFrame) -> MergeResult:
    """Upsert a batch, resolving duplicates by the tie-break columns rather than arrival order.

    For a large batch, duplicate keys are first identified by hash. If there are few enough, the
    remaining trips are shuffled only once, for the write.
    """
    staged_df = stage_trips(raw)

    def upsert_trips(duplicate_hashes_df: DataFrame | None = None) -> MergeResult:
        trips_df = build_trip_fact(staged_df, repeated=duplicate_hashes_df)
        return upsert(
            fact, trips_df, FACT_KEY, get_tie_break_columns(staged_df), DERIVED_COLUMNS
        )

    if is_broadcastable(staged_df.select(*NATURAL_KEY)):
        return upsert_trips()
    with cached(
        find_duplicate_key_hashes(filter_valid_trips(staged_df))
    ) as duplicate_hashes_df:
        return upsert_trips(
            duplicate_hashes_df
            if duplicate_hashes_df.count() <= _BROADCAST_REPEATS
            else None
        )


def restate_months(fact: Table, raw: DataFrame, periods: Collection[Period]) -> None:
    """Overwrite the given partitions with the trips in `raw`, even if that leaves them empty."""
    draft = fact.draft(
        build_trip_fact(stage_trips(raw.filter(in_periods_sql(periods)))),
        DERIVED_COLUMNS,
    )
    state = fact.state()
    fact.commit(
        draft, dropping=state.folders_in(set(map(period_number, periods))), onto=state
    )


def recover_late_trips(
    fact: Table, raw: DataFrame, months_late: int | None = None
) -> DataFrame:
    """Insert valid trips that arrived in a later month's file, and return the inserted rows.

    Each returned row includes the `months_late` of its earliest arrival and a
    `suspected_wrong_clock` flag derived from it. Lateness is unbounded unless the `months_late`
    argument sets a limit. Trips already loaded from their own month's file are not updated.
    """
    reassigned_df = repartition_late_rows_by_pickup(stage_trips(raw))
    if months_late is not None:
        reassigned_df = reassigned_df.filter(F.col("months_late") <= months_late)
    late_df = materialize(filter_valid_trips(reassigned_df), "late-rows")
    inserted_df = insert_new_rows(
        fact, build_trip_fact(late_df.drop("months_late")), FACT_KEY
    )
    lateness_df = late_df.groupBy(F.expr(f"{TRIP_KEY} AS trip_key")).agg(
        F.min("months_late").alias("months_late"),
        (F.min("months_late") > MAX_MONTHS_LATE).alias("suspected_wrong_clock"),
    )
    return inserted_df.join(lateness_df, list(FACT_KEY))
