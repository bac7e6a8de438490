"""Test the fact table load strategies."""

from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from flagfall.plans import fact_loads
from flagfall.plans.backfill import backfill_months, load_uploads_sequentially
from flagfall.queries.inputs import create_warehouse
from flagfall.schemas import BRONZE_SCHEMA, UPLOADS_SCHEMA
from flagfall.session import create_local_df
from flagfall.sources import files
from flagfall.sources.tables import Table
from flagfall.sources.warehouse import AUDIT
from tests.builders import (
    write_corrupt_upload,
    make_fact_df,
    make_journal_entry,
    make_raw_df,
    count_rows_on_disk,
    make_trip,
    make_trip_file,
    unavailable,
    write_upload,
    values,
)
from tests.compare import assert_same_rows, collect_rows
from tests.metrics import measure_shuffle_bytes

WATERMARK = "2024-02-10 12:00"


@pytest.fixture
def fact(spark, warehouse):
    table = warehouse.fact()
    fact_loads.load_incrementally(
        table, make_raw_df(spark, [make_trip(), make_trip(WATERMARK, vendorid=2)])
    )
    return table


@pytest.fixture
def spread_out(spark):
    """Return a fact table spanning 14 months, written by 32 tasks, and its raw rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        make_trip(datetime(2023, 1, 1) + timedelta(hours=5 * n)) for n in range(2000)
    ]
    table = create_warehouse(session).fact()
    fact_loads.rebuild(table, make_raw_df(session, rows))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    return table, rows


def test_incremental_load_is_idempotent_and_loads_only_trips_after_watermark(
    spark, fact
):
    late_rows = [make_trip("2023-12-01", vendorid=3), make_trip(WATERMARK, vendorid=4)]
    delivery_df = make_raw_df(
        spark, [*late_rows, make_trip(f"{WATERMARK}:00.000001", vendorid=5)]
    )
    initial_folders = fact.state().folders
    for _ in range(2):
        fact_loads.load_incrementally(fact, delivery_df)
        assert values(fact.read(), "vendor_id") == [1, 2, 5]
    assert set(initial_folders) < set(fact.state().folders)


def test_empty_fact_table_has_no_watermark_and_loads_nothing(spark, warehouse):
    fact = warehouse.fact()
    for rows in ([], [make_trip()]):
        fact_loads.load_incrementally(fact, make_raw_df(spark, rows))
    assert fact.read().isEmpty() and fact_loads.high_water_mark(fact) is None


def test_merge_upserts_whole_rows_without_deleting(spark, fact):
    delivery_df = make_raw_df(
        spark,
        [
            make_trip(payment_type=None),
            make_trip(WATERMARK, vendorid=2, total_amount=17.0),
        ],
    )
    for _ in range(2):
        fact_loads.merge_delivery(fact, delivery_df)
        assert values(fact.read(), "vendor_id", "total_amount", "payment_type_id") == [
            (1, 16.0, None),
            (2, 16.0, 1),
            (2, 17.0, 1),
        ]


def test_restating_month_with_no_valid_rows_empties_partition(spark, fact):
    fact_loads.restate_months(
        fact, make_raw_df(spark, [make_trip(WATERMARK, seconds=0)]), [("2024", "02")]
    )
    assert values(fact.read(), "vendor_id") == [1]
    assert fact_loads.high_water_mark(fact) == datetime(2024, 1, 15, 8)


def test_new_column_is_null_in_existing_rows_and_is_last_tiebreaker(spark, fact):
    rows = [
        make_trip(night_fee=9.0),
        *(make_trip("2024-03-01", night_fee=fee) for fee in (None, 2.0, 1.0)),
    ]
    delivery_df = create_local_df(spark, rows, BRONZE_SCHEMA | {"night_fee": "double"})
    fact_loads.load_incrementally(fact, delivery_df)
    fact_loads.load_incrementally(fact, make_raw_df(spark, [make_trip("2024-04-01")]))
    for df in (fact.read(), spark.table(fact.name)):
        fees = [fee for _, fee in values(df, "pickup_at", "night_fee")]
        assert fees == [None, None, 1.0, None]


@pytest.mark.parametrize(
    "load",
    [
        fact_loads.rebuild,
        fact_loads.load_incrementally,
        fact_loads.merge_delivery,
        partial(fact_loads.restate_months, periods=[("2024", "01"), ("2024", "03")]),
    ],
)
def test_failed_load_leaves_fact_table_unchanged_and_can_be_retried(
    spark, fact, monkeypatch, load
):
    old_rows = collect_rows(fact.read())
    delivery_df = make_raw_df(spark, [make_trip(extra=1.0), make_trip("2024-03-01")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish", unavailable)
        load(fact, delivery_df)
    assert_same_rows(collect_rows(fact.read()), old_rows)
    load(fact, delivery_df)
    assert values(fact.read(), "vendor_id").count(1) == 2


def test_file_count_is_bounded_and_time_ranges_do_not_overlap(spread_out):
    fact, _ = spread_out
    file_stats_df = (
        fact.read()
        .groupBy(F.input_file_name())
        .agg(F.min("pickup_at"), F.max("pickup_at"))
    )
    time_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert 32 <= len(time_ranges) < 32 + 14
    assert all(earlier[1] < later[0] for earlier, later in pairwise(time_ranges))


@pytest.mark.parametrize(
    "merge", [fact_loads.merge_delivery, fact_loads.merge_best_copies]
)
def test_replay_writes_nothing_and_correction_rewrites_only_affected_file(
    spread_out, merge
):
    fact, rows = spread_out
    merge(fact, make_raw_df(fact.spark, rows))
    assert count_rows_on_disk(fact.location) == len(rows)
    for index in (500, 501, 900):
        rows[index] |= {"payment_type": 0}
        count_before = count_rows_on_disk(fact.location)
        merge(fact, make_raw_df(fact.spark, [rows[index]]))
        assert 0 < count_rows_on_disk(fact.location) - count_before < 2 * len(rows) / 32
    expected = collect_rows(make_fact_df(fact.spark, rows))
    assert_same_rows(collect_rows(fact.read()), expected)
    assert_same_rows(
        collect_rows(fact.spark.table(fact.name).drop("year_month")), expected
    )


@pytest.mark.parametrize("hashes", ["few", "many", "colliding"])
def test_large_merge_does_not_shuffle_unchanged_rows(
    spark, warehouse, monkeypatch, hashes
):
    rows = [make_trip(datetime(2024, 1, 20) + timedelta(hours=n)) for n in range(600)]
    fact = warehouse.fact()
    original_draft = Table.draft
    shuffled_counts = []
    for half in (rows[::2], rows[1::2]):
        fact.append(make_fact_df(spark, half))

    def spy_draft(table, df, *args):
        shuffled_counts.append(df.count())
        return original_draft(table, df, *args)

    monkeypatch.setattr(Table, "draft", spy_draft)
    monkeypatch.setattr("flagfall.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr("flagfall.sources.upserts._BROADCAST_KEYS", 2)
    if hashes == "many":
        monkeypatch.setattr("flagfall.sources.upserts._BROADCAST_HASHES", 0)
    if hashes == "colliding":
        monkeypatch.setattr(F, "xxhash64", lambda key: F.hash(key) % 2)
    preferred_rows = [rows[n] | {"payment_type": 0} for n in (0, 1, 2, 598, 599)]
    batch = [
        *preferred_rows,
        rows[7],
        rows[8] | {"payment_type": 2},
        make_trip(WATERMARK, vendorid=None),
    ]
    fact_loads.merge_best_copies(fact, make_raw_df(spark, batch))
    assert shuffled_counts == [len(preferred_rows) + 1]
    expected = collect_rows(make_fact_df(spark, rows + batch))
    assert_same_rows(collect_rows(fact.read()), expected)
    assert_same_rows(collect_rows(spark.table(fact.name).drop("year_month")), expected)


@pytest.mark.parametrize("load", [fact_loads.rebuild, fact_loads.merge_delivery])
def test_trip_keys_are_computed_after_shuffle(spark, load):
    rows = [make_trip(seconds=n + 1) for n in range(5000)]
    baseline_table, loaded_table = (create_warehouse(spark).fact() for _ in range(2))
    bytes_with_keys = measure_shuffle_bytes(
        spark, baseline_table.replace, make_fact_df(spark, rows)
    )
    assert measure_shuffle_bytes(
        spark, load, loaded_table, make_raw_df(spark, rows)
    ) < bytes_with_keys - 16 * len(rows)
    assert_same_rows(
        collect_rows(loaded_table.read()), collect_rows(baseline_table.read())
    )


@pytest.mark.parametrize("repeats", ["few", "many"])
def test_large_merge_deduplicates_within_batch(spark, warehouse, monkeypatch, repeats):
    monkeypatch.setattr("flagfall.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    if repeats == "many":
        monkeypatch.setattr(fact_loads, "_BROADCAST_REPEATS", 0)
    rows = [
        *(make_trip(vendorid=None, payment_type=code) for code in (None, 2, 1, 1)),
        make_trip(total_amount=0.0, payment_type=2),
        make_trip(total_amount=-0.0),
        make_trip(vendorid=2, total_amount=-0.0, payment_type=None),
        make_trip(vendorid=3, payment_type=2),
        make_trip(vendorid=3, passenger_count=0),
    ]
    fact_loads.merge_best_copies(fact := warehouse.fact(), make_raw_df(spark, rows))
    assert_same_rows(collect_rows(fact.read()), collect_rows(make_fact_df(spark, rows)))
    totals_df = fact.read().selectExpr("string(total_amount) AS total")
    assert values(totals_df, "total") == ["0.0", "0.0", "16.0", "16.0"]


def test_late_trip_recovery_has_no_lateness_limit_by_default(spark, fact):
    rows = [
        make_trip(pickup_at, year="2024", month="03")
        for pickup_at in ("2023-07-31", "2009-01-01")
    ]
    rows.append(make_trip("2023-07-31", year="2024", month="09"))
    recovered_df = fact_loads.recover_late_trips(fact, make_raw_df(spark, rows))
    assert values(recovered_df, "months_late", "suspected_wrong_clock") == [
        (8, False),
        (182, True),
    ]
    assert fact.read().count() == 4 and "months_late" not in fact.read().columns


def test_late_trip_recovery_is_idempotent_and_respects_lateness_limit(spark, fact):
    vendor_by_pickup = {
        "2024-01-15 08:00": 1,
        "2023-12-01": 3,
        "2023-11-30": 4,
        "2024-03-01": 5,
        "2024-04-01": 6,
    }
    rows = [
        make_trip(pickup_at, vendorid=vendor, extra=1.0, year="2024", month="03")
        for pickup_at, vendor in vendor_by_pickup.items()
    ]
    for expected in ([3], []):
        recovered_df = fact_loads.recover_late_trips(
            fact, make_raw_df(spark, rows * 2), months_late=3
        )
        assert values(recovered_df, "vendor_id") == expected
    assert values(fact.read(), "vendor_id", "extra") == [(1, 0.0), (2, 0.0), (3, 1.0)]


def test_backfill_respects_range_and_skips_logged_months(spark, warehouse):
    bronze_df = make_raw_df(
        spark, [make_trip(day) for day in ("2023-11-05", "2023-12-05", "2024-01-05")]
    )
    fact = warehouse.fact()
    load_log = warehouse.table(AUDIT, "backfill_log")
    backfill_months(
        bronze_df, fact, load_log, first=("2023", "12"), last=("2023", "12")
    )
    loads_df = backfill_months(bronze_df, fact, load_log, first=("2023", "12"))
    assert values(loads_df, "load_no", "month", "fact_rows") == [
        (1, "12", 1),
        (2, "01", 2),
    ]
    assert fact.state().version == 2


def test_out_of_order_month_inserts_nothing(spark, warehouse, tmp_path):
    rows_by_month = {
        "2024-03": [make_trip()],
        "2024-02": [make_trip(WATERMARK)] * 2,
        "2024-01": [make_trip()],
    }
    journal = [
        {
            "upload_id": -day,
            "object_key": f"landing/yellow_tripdata_{month}.parquet",
            "uploaded_at": datetime(2024, 5, day),
            "size_bytes": 1,
            "path": str(write_upload(tmp_path, month, make_trip_file(rows))),
        }
        for day, (month, rows) in enumerate(rows_by_month.items(), start=1)
    ]
    bronze = warehouse.bronze()
    load_log = warehouse.table(AUDIT, "upload_load_log")
    for entries in (journal[:2], journal):
        uploads_df = create_local_df(spark, entries, UPLOADS_SCHEMA)
        loads_df = load_uploads_sequentially(
            uploads_df, bronze, warehouse.fact(), load_log
        )
    watermark = datetime.fromisoformat(WATERMARK)
    assert values(
        loads_df, "load_no", "clean_trips", "inserted", "fact_rows", "high_water_mark"
    ) == [
        (1, 0, 0, 0, None),
        (2, 1, 1, 1, watermark),
        (3, 1, 0, 1, watermark),
    ]
    assert bronze.read().count() == 4


def test_corrupt_upload_is_logged_once_and_does_not_overwrite_partition(
    spark, warehouse, tmp_path
):
    journal = [
        make_journal_entry(
            1,
            "2024-01",
            write_upload(tmp_path / "first", "2024-01", make_trip_file([make_trip()])),
        ),
        make_journal_entry(2, "2024-01", write_corrupt_upload(tmp_path, "2024-01")),
        make_journal_entry(
            3,
            "2024-02",
            write_upload(tmp_path, "2024-02", make_trip_file([make_trip(WATERMARK)])),
        ),
    ]
    bronze = warehouse.bronze()
    load_log = warehouse.table(AUDIT, "upload_load_log")
    for _ in range(2):
        uploads_df = create_local_df(spark, journal, UPLOADS_SCHEMA)
        loads_df = load_uploads_sequentially(
            uploads_df, bronze, warehouse.fact(), load_log
        )
    assert values(loads_df, "load_no", "outcome", "inserted") == [
        (1, "partition_registered", 1),
        (2, "skip_unreadable_file", 0),
        (3, "partition_registered", 1),
    ]
    assert values(bronze.read(), "month") == ["01", "02"]


def test_failed_promotion_leaves_fact_table_unchanged(spark, warehouse, tmp_path):
    entry = make_journal_entry(
        1, "2024-01", write_upload(tmp_path, "2024-01", make_trip_file([make_trip()]))
    )
    bronze = warehouse.bronze()
    load_log = warehouse.table(AUDIT, "upload_load_log")
    bronze.promote = unavailable
    with pytest.raises(OSError):
        load_uploads_sequentially(
            create_local_df(spark, [entry], UPLOADS_SCHEMA),
            bronze,
            warehouse.fact(),
            load_log,
        )
    assert not warehouse.fact().exists() and not load_log.exists()
