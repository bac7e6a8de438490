"""Tests for streaming queries that are stopped and resumed from a checkpoint between batches."""

import json
from datetime import date, datetime
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flagfall.functions.amounts import COMPONENTS
from flagfall.operators.audits import vendor_quality
from flagfall.plans.fact_loads import rebuild
from flagfall.plans.ingest import get_ingest_log_table, summarize_ingested_months
from flagfall.plans.refresh import get_check_log_table, publish_lookups
from flagfall.schemas import (
    BRONZE_SCHEMA,
    BUCKET_OBJECTS_SCHEMA,
    NOTIFICATIONS_SCHEMA,
    UPLOADS_SCHEMA,
)
from flagfall.session import create_local_df
from flagfall.sources.tables import Table
from flagfall.sources.warehouse import AUDIT, MARTS
from flagfall.streaming import trips, uploads
from flagfall.streaming.runner import StreamConfig, read_folder_stream
from tests.builders import (
    write_corrupt_upload,
    make_fact_df,
    make_journal_entry,
    lookups,
    make_raw_df,
    make_trip,
    make_trip_file,
    unavailable,
    write_upload,
    values,
)
from tests.compare import assert_same_rows, collect_rows
from tests.metrics import measure_shuffle_bytes


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes a batch and runs a stream from its checkpoint until all input is processed."""
    input_dir, batch_ids = tmp_path / "inbox", count()

    def run_batch(rows, schema, start_query, *args):
        if rows:
            create_local_df(spark, rows, schema).write.parquet(
                f"{input_dir}/{next(batch_ids)}"
            )
        stream_df = read_folder_stream(spark, str(input_dir), schema)
        query = start_query(
            stream_df, *args, StreamConfig(str(tmp_path / "checkpoint"))
        )
        query.awaitTermination()
        return query

    return run_batch


class UnavailableTable(Table):
    """A table that simulates a storage outage, causing a batch to fail partway through."""

    replace = unavailable


def make_random_trips(num_trips):
    """Return distinct trips on a single day, with random amounts that compress poorly."""
    random_amount = Random(1).random
    return [
        make_trip(seconds=i + 1, **{name: random_amount() for name in COMPONENTS})
        for i in range(num_trips)
    ]


def test_deduplication_keeps_best_record_regardless_of_arrival_order(
    spark, warehouse, feed
):
    batches = [
        [make_trip(payment_type=2), make_trip(vendorid=None, payment_type=1)],
        [
            make_trip(payment_type=1),
            make_trip(vendorid=None, payment_type=None),
            make_trip("2020-01-01"),
        ],
        [make_trip(payment_type=0, passenger_count=0)],
    ]
    fact, delivered_rows = warehouse.fact(), []
    for batch in batches:
        feed(batch, BRONZE_SCHEMA, trips.maintain_fact, fact)
        delivered_rows += batch
        assert_same_rows(
            collect_rows(fact.read()), collect_rows(make_fact_df(spark, delivered_rows))
        )


def test_daily_mart_recovers_after_mid_batch_failure(spark, warehouse, feed):
    fact = warehouse.fact()
    mart = warehouse.table(MARTS, "agg_daily_kpis")
    feed(
        [make_trip(payment_type=2), make_trip("2024-02-01")],
        BRONZE_SCHEMA,
        trips.maintain_daily_kpis,
        fact,
        mart,
    )
    preferred_duplicate = make_trip(fare_amount=12.0)
    unavailable_mart = UnavailableTable(spark, mart.location)
    with pytest.raises(StreamingQueryException):
        feed(
            [preferred_duplicate],
            BRONZE_SCHEMA,
            trips.maintain_daily_kpis,
            fact,
            unavailable_mart,
        )
    feed([], BRONZE_SCHEMA, trips.maintain_daily_kpis, fact, mart)
    assert values(
        mart.read(), "trip_date", "trips", "avg_fare", "pct_paid_by_card"
    ) == [
        (date(2024, 1, 15), 1, 12.0, 100.0),
        (date(2024, 2, 1), 1, 10.0, 100.0),
    ]


def test_correcting_a_day_does_not_shuffle_its_stored_trips(
    spark, warehouse, feed, monkeypatch
):
    monkeypatch.setattr("flagfall.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    mart = warehouse.table(MARTS, "agg_daily_kpis")
    stream_args = BRONZE_SCHEMA, trips.maintain_daily_kpis, warehouse.fact(), mart
    day_trips = [make_trip(seconds=i + 1) for i in range(20_000)]
    initial_bytes = measure_shuffle_bytes(spark, feed, day_trips, *stream_args)
    correction_bytes = measure_shuffle_bytes(
        spark, feed, [make_trip(fare_amount=0.0)], *stream_args
    )
    assert 0 < correction_bytes < initial_bytes / 2
    assert values(mart.read(), "trips", "avg_fare") == [(20_000, 9.9995)]


def test_trip_without_duplicates_is_shuffled_once(spark, warehouse, feed, monkeypatch):
    monkeypatch.setattr("flagfall.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    fact = warehouse.fact()
    mart = warehouse.table(MARTS, "agg_daily_kpis")
    batch = [*make_random_trips(5000), make_trip(payment_type=0)]
    streaming_bytes = measure_shuffle_bytes(
        spark, feed, batch, BRONZE_SCHEMA, trips.maintain_daily_kpis, fact, mart
    )
    streamed_rows = collect_rows(fact.read())
    assert streaming_bytes < 0.75 * measure_shuffle_bytes(
        spark, rebuild, fact, make_raw_df(spark, batch)
    )
    assert_same_rows(streamed_rows, collect_rows(fact.read()))
    assert values(mart.read(), "trips") == [5000]


def test_new_daily_mart_backfills_existing_trips(spark, warehouse, feed):
    fact = warehouse.fact()
    mart = warehouse.table(MARTS, "agg_daily_kpis")
    fact.replace(make_fact_df(spark, [make_trip("2023-05-01")]))
    feed([make_trip()], BRONZE_SCHEMA, trips.maintain_daily_kpis, fact, mart)
    assert values(mart.read(), "trip_date") == [date(2023, 5, 1), date(2024, 1, 15)]


def test_hourly_demand_includes_all_valid_late_arriving_trips(warehouse, feed):
    future_dated_trip = make_trip("2031-01-01", year="2024")
    batches = [
        [
            make_trip("2024-03-10 02:30"),
            make_trip("2024-01-31 23:59", total_amount=0.0),
            future_dated_trip,
        ],
        [
            make_trip("2024-01-01 00:00"),
            make_trip("2024-01-31 23:59", total_amount=-0.0),
        ],
        [make_trip("2024-01-31 23:01"), make_trip("1969-12-31 23:10")],
    ]
    demand_table = trips.get_hourly_demand_table(warehouse)
    for batch in batches:
        query = feed(
            batch,
            BRONZE_SCHEMA,
            trips.maintain_hourly_demand,
            warehouse.fact(),
            demand_table,
        )
    assert values(demand_table.read(), "window_start", "trips", "revenue") == [
        (datetime(1969, 12, 31, 23), 1, 16.0),
        (datetime(2024, 1, 1, 0), 1, 16.0),
        (datetime(2024, 1, 31, 23), 2, 16.0),
        (datetime(2024, 3, 10, 2), 1, 16.0),
    ]
    assert not query.lastProgress.stateOperators


def test_sort_task_count_scales_with_batch_size(
    spark, warehouse, feed, monkeypatch, request
):
    # Spark would otherwise coalesce partitions up to 1 MB, regardless of the advisory size.
    spark.conf.set(
        min_size_key := "spark.sql.adaptive.coalescePartitions.minPartitionSize", 1
    )
    request.addfinalizer(lambda: spark.conf.unset(min_size_key))
    for name in ("_TASK_BYTES", "_BYTES_PER_PARTITION"):
        monkeypatch.setattr(f"flagfall.streaming.runner.{name}", 40_000, raising=False)
    fact = warehouse.fact()
    demand_table = trips.get_hourly_demand_table(warehouse)
    original_conf = spark.conf.getAll
    rows = make_random_trips(18_000)
    for batch in (rows[:3000], rows[3000:]):
        feed(batch, BRONZE_SCHEMA, trips.maintain_hourly_demand, fact, demand_table)
        # Each task writes its sorted trips to one file, so rows per file equals rows per task.
        assert (
            max(values(fact.read().groupBy(F.input_file_name()).count(), "count"))
            <= 1000
        )
    assert values(demand_table.read(), "trips") == [18_000]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("stopping", [0, 1], ids=["fact", "board"])
def test_replayed_batch_does_not_double_count_demand(warehouse, feed, stopping):
    class StopsAfterCommit(Table):
        register = unavailable

    tables = [
        warehouse.fact(),
        demand_table := trips.get_hourly_demand_table(warehouse),
    ]
    failing_tables = [
        StopsAfterCommit(**vars(t)) if i == stopping else t
        for i, t in enumerate(tables)
    ]
    feed([make_trip()], BRONZE_SCHEMA, trips.maintain_hourly_demand, *tables)
    with pytest.raises(StreamingQueryException):
        feed(
            [make_trip(), make_trip(vendorid=2)],
            BRONZE_SCHEMA,
            trips.maintain_hourly_demand,
            *failing_tables,
        )
    assert values(demand_table.read(), "trips") == [1 + stopping]
    feed(
        [make_trip(vendorid=2), make_trip(vendorid=3)],
        BRONZE_SCHEMA,
        trips.maintain_hourly_demand,
        *tables,
    )
    assert values(demand_table.read(), "trips", "revenue") == [(3, 48.0)]


def test_streaming_existing_bronze_builds_complete_fact_table(
    spark, warehouse, feed, tmp_path
):
    rows = [
        make_trip(),
        make_trip(payment_type=0),
        make_trip("2023-12-31"),
        make_trip("2023-11-30", month="12"),
    ]
    warehouse.bronze(str(tmp_path / "inbox")).promote(make_raw_df(spark, rows))
    feed([], BRONZE_SCHEMA, trips.maintain_fact, warehouse.fact())
    assert_same_rows(
        collect_rows(warehouse.fact().read()), collect_rows(make_fact_df(spark, rows))
    )
    assert warehouse.fact().read().count() == 2


@pytest.mark.parametrize("keeps_running", [False, True])
def test_marts_reflect_replaced_and_emptied_bronze_partitions(
    spark, warehouse, tmp_path, keeps_running
):
    bronze = warehouse.bronze()
    publish_lookups(warehouse, lookups(spark))
    config = StreamConfig(str(tmp_path), "0 seconds" if keeps_running else None)
    query = (
        trips.start_bronze_stream(bronze, warehouse, config) if keeps_running else None
    )

    def process_and_get_trip_counts():
        if query:
            query.processAllAvailable()
        else:
            trips.start_bronze_stream(bronze, warehouse, config).awaitTermination()
        mart_names = ("agg_daily_kpis", "agg_pickup_zone", "agg_hour_of_day")
        return [values(warehouse.find(MARTS, name), "trips") for name in mart_names]

    bronze.promote(
        make_raw_df(
            spark,
            [
                make_trip(),
                make_trip(vendorid=2),
                make_trip("2024-02-01"),
                make_trip("2020-03-01"),
            ],
        )
    )
    assert process_and_get_trip_counts() == [[1, 1, 2], [4], [1, 1, 2]]
    bronze.promote(
        make_raw_df(
            spark, [make_trip(pulocationid=2), make_trip("2024-02-01", seconds=0)]
        )
    )
    assert process_and_get_trip_counts() == [[1, 1]] * 3
    bronze.promote_empty_month(("2020", "03"))
    assert process_and_get_trip_counts() == [[1]] * 3
    if query:
        query.stop()
    assert set(values(get_check_log_table(warehouse).read(), "status")) == {"pass"}


def test_null_month_fails_the_stream(warehouse, feed):
    with pytest.raises(StreamingQueryException, match="a row has no month"):
        feed(
            [make_trip(), make_trip(month=None)],
            BRONZE_SCHEMA,
            trips.maintain_fact,
            warehouse.fact(),
        )


def test_corrupt_upload_does_not_fail_the_stream(warehouse, feed, tmp_path):
    bronze = warehouse.bronze()
    ingest_log = get_ingest_log_table(warehouse)
    valid_path = write_upload(
        tmp_path / "sound", "2024-01", make_trip_file([make_trip()])
    )
    corrupt_entry = make_journal_entry(
        2, "2024-01", write_corrupt_upload(tmp_path / "damaged", "2024-01")
    )
    first_entry = make_journal_entry(1, "2024-01", valid_path)
    last_entry = make_journal_entry(3, "2024-02", valid_path)
    for batch in ([first_entry], [corrupt_entry, last_entry]):
        feed(batch, UPLOADS_SCHEMA, uploads.ingest_uploads, bronze, ingest_log)
    assert values(
        summarize_ingested_months(bronze, ingest_log), "upload_id", "row_count"
    ) == [(1, 1), (3, 1)]
    assert values(ingest_log.read().filter("upload_id = 2"), "outcome") == [
        "skip_unreadable_file"
    ]


def test_streaming_quality_metrics_match_batch_results(spark, warehouse, feed):
    batches = [
        [make_trip(), make_trip(vendorid=None, seconds=0)],
        [make_trip(extra=1.0), make_trip(month="13"), make_trip()],
    ]
    quality_table = warehouse.table(AUDIT, "vendor_quality")
    for batch in batches:
        query = feed(batch, BRONZE_SCHEMA, trips.monitor_quality, quality_table)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    all_trips_df = make_raw_df(spark, batches[0] + batches[1])
    assert_same_rows(
        collect_rows(quality_table.read()), collect_rows(vendor_quality(all_trips_df))
    )


def test_late_arriving_older_upload_does_not_overwrite_newer_data(
    warehouse, feed, tmp_path
):
    bronze = warehouse.bronze()
    ingest_log = get_ingest_log_table(warehouse)
    for upload_id, day in ((1, 2), (2, 2), (3, 1)):
        content = make_trip_file([make_trip(vendorid=upload_id)])
        entry = {
            "upload_id": upload_id,
            "object_key": "landing/yellow_tripdata_2024-01.parquet",
            "uploaded_at": datetime(2024, 3, day),
            "size_bytes": 1,
            "path": str(
                write_upload(tmp_path / f"upload-{upload_id}", "2024-01", content)
            ),
        }
        feed([entry, entry], UPLOADS_SCHEMA, uploads.ingest_uploads, bronze, ingest_log)
    assert values(bronze.read(), "vendorid") == [2]
    assert values(
        summarize_ingested_months(bronze, ingest_log), "upload_id", "row_count"
    ) == [(2, 1)]
    assert values(ingest_log.read(), "upload_id") == [1, 2, 3]


def test_message_is_counted_once_across_redeliveries_and_restarts(
    spark, warehouse, feed
):
    # A synthetic S3 notification with two records for the same file.
    key = "landing/yellow_tripdata_2024-01.parquet"
    body = json.dumps(
        {"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}] * 2}
    )
    objects_df = create_local_df(
        spark, [{"object_path": f"b/{key}", "size_bytes": 10}], BUCKET_OBJECTS_SCHEMA
    )
    admission_log = warehouse.table(AUDIT, "admission_log", month_of="sent_at")
    counts_table = warehouse.table(AUDIT, "daily_admissions")

    def deliver_messages(bodies_by_id, table=counts_table):
        sent_at = datetime(2024, 2, 1)
        rows = [
            {"message_id": msg_id, "sent_at": sent_at, "body": text}
            for msg_id, text in bodies_by_id.items()
        ]
        feed(
            rows * 2,
            NOTIFICATIONS_SCHEMA,
            uploads.count_admissions,
            objects_df,
            admission_log,
            table,
        )

    deliver_messages({1: body})
    with pytest.raises(StreamingQueryException):
        deliver_messages(
            {1: body, 2: body, 3: ""}, UnavailableTable(spark, counts_table.location)
        )
    admission_log.compact()
    deliver_messages({2: body})
    assert values(
        counts_table.read(), "outcome", "records", "messages", "admitted_bytes"
    ) == [
        ("bad_message", 1, 1, 0),
        ("partition_registered", 4, 2, 40),
    ]
