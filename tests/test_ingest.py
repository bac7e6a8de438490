"""Test file ingestion from the landing directory into Bronze."""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall.plans.build import ingest_and_build
from flagfall.plans.ingest import ingest_landing, get_ingest_log_table
from flagfall.queries.bronze import bronze_preview
from flagfall.queries.inputs import create_warehouse, read_raw_trips
from flagfall.sources.tables import Table
from flagfall.sources.warehouse import MARTS
from tests.builders import (
    write_corrupt_upload,
    lookups,
    make_raw_df,
    make_trip,
    make_trip_file,
    unavailable,
    write_upload,
    values,
)


@pytest.fixture
def run_ingest(warehouse, tmp_path):
    def run():
        bronze = warehouse.bronze()
        log_table = get_ingest_log_table(warehouse)
        ingest_landing(str(tmp_path), bronze, log_table)
        return bronze.read(), log_table.read()

    return run


def test_invalid_uploads_are_logged_once_and_skipped(tmp_path, run_ingest):
    valid_path = write_upload(tmp_path, "2024-01", make_trip_file([make_trip()]))
    write_upload(tmp_path, "2024-1", make_trip_file([make_trip()]))
    write_upload(tmp_path / "old", "2024-01", make_trip_file([make_trip()]))
    (tmp_path / "yellow_tripdata_2024-02.parquet").touch()
    # Simulate a truncated file and a file with a corrupt footer.
    content = valid_path.read_bytes()
    (tmp_path / "yellow_tripdata_2024-03.parquet").write_bytes(content[:-20])
    (tmp_path / "yellow_tripdata_2024-04.parquet").write_bytes(
        bytes(len(content)) + content[-8:]
    )
    run_ingest()
    bronze_df, log_df = run_ingest()
    assert values(bronze_df, "year", "month") == [("2024", "01")]
    assert values(log_df, "run_no", "outcome") == [
        (1, "partition_registered"),
        (1, "skip_empty_object"),
        (1, "skip_invalid_key"),
        (1, "skip_invalid_key"),
        (1, "skip_unreadable_file"),
        (1, "skip_unreadable_file"),
    ]


@pytest.mark.parametrize("compression", ["snappy", "zstd", "gzip", "none"])
def test_corrupt_pages_skip_only_the_affected_upload(tmp_path, run_ingest, compression):
    write_upload(tmp_path, "2024-02", make_trip_file([make_trip(vendorid=7)]))
    run_ingest()
    write_corrupt_upload(tmp_path, "2024-02", compression)
    write_upload(tmp_path, "2024-01", make_trip_file([make_trip()]))
    run_ingest()
    bronze_df, log_df = run_ingest()
    assert values(bronze_df, "month", "vendorid") == [("01", 1), ("02", 7)]
    assert values(log_df, "run_no", "outcome") == [
        (1, "partition_registered"),
        (2, "partition_registered"),
        (2, "skip_unreadable_file"),
    ]


def test_corrupt_files_without_checksums_do_not_fail_the_run(tmp_path, run_ingest):
    rng = random.Random(1)
    rows = [make_trip(vendorid=n, total_amount=n / 7) for n in range(300)]
    for index, compression in enumerate(["snappy", "zstd", "gzip", "lz4", "none"] * 8):
        path = tmp_path / f"yellow_tripdata_2024-{index:02d}.parquet"
        pq.write_table(make_trip_file(rows), path, compression=compression)
        # Deliberately corrupt the file at a random offset before the footer.
        content = bytearray(path.read_bytes())
        offset = rng.randrange(
            4, len(content) - pq.read_metadata(path).serialized_size - 48
        )
        content[offset : offset + 40] = rng.randbytes(40)
        path.write_bytes(content)
    bronze_df, log_df = run_ingest()
    loaded_count = log_df.filter("promoted").count()
    assert (
        log_df.count() == 40 > loaded_count and bronze_df.count() == 300 * loaded_count
    )


def test_ingest_is_retried_after_failed_log_commit(tmp_path, run_ingest, monkeypatch):
    write_upload(tmp_path, "2024-01", make_trip_file([make_trip()] * 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "commit", unavailable)
        run_ingest()
    write_upload(tmp_path, "2024-02", make_trip_file([make_trip()]))
    bronze_df, log_df = run_ingest()
    assert values(bronze_df, "month") == ["01", "01", "02"]
    assert values(log_df, "month", "run_no", "row_count") == [
        ("01", 1, 2),
        ("02", 1, 1),
    ]


def test_ingest_and_build_loads_uploads_into_marts(spark, warehouse, tmp_path):
    for day_count, pickup in enumerate(
        ("2024-01-31 23:59", "2024-02-01 00:00"), start=1
    ):
        write_upload(
            tmp_path,
            pickup[:7],
            make_trip_file(
                [make_trip(pickup), make_trip(pickup), make_trip(pickup, seconds=0)]
            ),
        )
        assert (
            ingest_and_build(str(tmp_path), warehouse, lookups(spark)).verdict == "pass"
        )
        mart_df = warehouse.find(MARTS, "agg_daily_kpis")
        assert values(mart_df, "trips", "total_revenue") == [(1, 16.0)] * day_count


def test_reupload_overwrites_only_its_month_partition(tmp_path, run_ingest):
    for month in ("2024-01", "2024-02", "2024-13"):
        write_upload(tmp_path, month, make_trip_file([make_trip()] * 2))
    january_files = run_ingest()[0].filter("month = '01'").inputFiles()
    write_upload(
        tmp_path, "2024-02", make_trip_file([make_trip(vendorid=n) for n in (7, 8, 9)])
    )
    write_upload(tmp_path, "2024-13", make_trip_file([]))
    bronze_df, log_df = run_ingest()
    assert values(bronze_df, "month", "vendorid") == [("01", 1)] * 2 + [
        ("02", n) for n in (7, 8, 9)
    ]
    assert bronze_df.filter("month = '01'").inputFiles() == january_files
    original_upload_ids = dict(
        values(log_df.filter("run_no = 1"), "month", "upload_id")
    )
    assert values(
        log_df.filter("run_no = 2"), "month", "row_count", "replaced_upload_id"
    ) == [
        ("02", 3, original_upload_ids["02"]),
        ("13", 0, original_upload_ids["13"]),
    ]


def test_ingests_empty_and_non_empty_months_across_batches(
    tmp_path, run_ingest, monkeypatch
):
    monkeypatch.setattr("flagfall.plans.ingest._FILES_PER_JOB", 3)
    row_counts = {f"{month:02d}": month % 3 for month in range(1, 10)}
    for month, count in row_counts.items():
        write_upload(tmp_path, f"2024-{month}", make_trip_file([make_trip()] * count))
    bronze_df, log_df = run_ingest()
    assert values(bronze_df, "month") == [
        month for month, count in row_counts.items() for _ in range(count)
    ]
    assert dict(values(log_df, "month", "row_count")) == row_counts


def test_month_is_reingested_when_new_part_file_arrives(tmp_path, run_ingest):
    upload_dir = tmp_path / "yellow_tripdata_2024-01.parquet"
    upload_dir.mkdir()
    for part in (1, 2):
        pq.write_table(
            make_trip_file([make_trip(vendorid=part)]),
            upload_dir / f"part-{part}.parquet",
        )
        bronze_df, log_df = run_ingest()
    assert values(bronze_df, "vendorid") == values(log_df, "row_count") == [1, 2]


def test_files_with_schema_drift_are_cast_without_rounding(tmp_path, run_ingest):
    cases = [
        (1, 2.0, "3"),
        (2**31, 1.5, "3.5"),
        (3, math.nan, "x"),
        (4, 2.0**63, "4.0"),
    ]
    rows = [
        make_trip(vendorid=v, passenger_count=p, payment_type=t) for v, p, t in cases
    ]
    arrow_table = make_trip_file(
        rows,
        vendorid=pa.int64(),
        passenger_count=pa.float64(),
        payment_type=pa.string(),
        tpep_pickup_datetime=pa.timestamp("us", "UTC"),
    )
    column_renames = {
        "vendorid": "VendorID",
        "airport_fee": "airport_fee ",
        "extra": "EXTRA",
    }
    write_upload(tmp_path, "2024-01", arrow_table.rename_columns(column_renames))
    bronze_df, _ = run_ingest()
    assert values(bronze_df, "vendorid", "passenger_count", "payment_type") == [
        (None, None, None),
        (1, 2, 3),
        (3, None, None),
        (4, None, 4),
    ]
    constant_values = values(bronze_df, "tpep_pickup_datetime", "extra", "airport_fee")
    assert set(constant_values) == {(datetime(2024, 1, 15, 8), 0.0, None)}


def test_bronze_uses_zero_padded_partition_directories(spark, warehouse, tmp_path):
    bronze = warehouse.bronze(str(tmp_path))
    assert not bronze.is_present()
    bronze.promote(make_raw_df(spark, [make_trip()]))
    assert bronze.is_present()
    assert pq.read_table(tmp_path / "year=2024" / "month=01").num_rows == 1
    assert spark.sql(f"SHOW PARTITIONS {bronze.name}").collect() == [
        ("year=2024/month=01",)
    ]
    with pytest.raises(ValueError, match="already declared"):
        warehouse.bronze()


def test_added_column_persists_when_bronze_is_registered_in_new_warehouse(
    spark, warehouse, tmp_path
):
    location = str(tmp_path / "raw data")
    landing_dir = tmp_path / "landing"
    warehouse.bronze(location).promote(make_raw_df(spark, [make_trip()]))
    warehouse.bronze(location).add_columns({"night_fee": "double"})
    write_upload(
        landing_dir,
        "2024-02",
        make_trip_file([make_trip()]).append_column("Night_Fee", [[1.5]]),
    )
    new_warehouse = create_warehouse(spark)
    bronze = new_warehouse.bronze(location)
    ingest_landing(str(landing_dir), bronze, get_ingest_log_table(new_warehouse))
    assert values(bronze.read(), "month", "night_fee") == [("01", None), ("02", 1.5)]


def test_preview_returns_ten_bronze_rows(spark, data_dirs):
    preview_rows = bronze_preview(spark, data_dirs["small"]).collect()
    raw_rows = read_raw_trips(spark, data_dirs["small"]).collect()
    assert len(preview_rows) == 10
    assert all(preview_rows.count(row) <= raw_rows.count(row) for row in preview_rows)
