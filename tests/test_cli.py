"""End-to-end CLI tests, from initial ingestion to reloading a corrected month."""

import json
from datetime import datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from flagfall.cli import main
from flagfall.schemas import BRONZE_SCHEMA, BUCKET_OBJECTS_SCHEMA, NOTIFICATIONS_SCHEMA
from flagfall.session import create_local_df
from flagfall.sources.seeds import write_seeds
from flagfall.sources.warehouse import LAYERS, get_layer_namespace
from tests.builders import lookups, make_raw_df, make_trip, make_trip_file, write_upload


class CliRunner:
    """Run commands on one warehouse, clearing the catalog each time to simulate a new process."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.target = f"cli_{uuid4().hex}"
        self.landing = base_dir / "landing"
        self.seeds, self.arrivals = (
            f"--seeds={base_dir}/seeds",
            f"--landing={self.landing}",
        )
        write_seeds(spark, lookups(spark), f"{base_dir}/seeds")

    def __call__(self, *args):
        for layer in LAYERS:
            namespace = get_layer_namespace(self.target, layer)
            if self.spark.catalog.databaseExists(namespace):
                for table in self.spark.catalog.listTables(namespace):
                    object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
                    self.spark.sql(f"DROP {object_type} {namespace}.{table.name}")
        return main(
            [*args, f"--warehouse={self.folder}/warehouse", f"--target={self.target}"]
        )

    def select(self, column, table):
        output_path = self.folder / uuid4().hex
        self(
            "sql",
            f"SELECT {column} AS value FROM {self.target}_{table}",
            f"--out={output_path}",
        )
        return sorted(pq.read_table(output_path)["value"].to_pylist())


@pytest.fixture
def shell(spark, tmp_path):
    return CliRunner(spark, tmp_path)


def test_cli_runs_pipeline_end_to_end(spark, shell, tmp_path, capsys):
    write_upload(
        shell.landing, "2024-02", make_trip_file([make_trip("2024-02-01", vendorid=77)])
    )
    assert shell("run", shell.arrivals, shell.seeds) == 1
    assert shell("check") == 1
    assert shell.select("vendor_id", "audit.fct_trips_vendor_id_relationships") == [77]

    write_upload(
        shell.landing,
        "2024-02",
        make_trip_file([make_trip("2024-02-01", vendorid=2)] * 2),
    )
    write_upload(shell.landing, "2024-01", make_trip_file([make_trip()]))
    shell("ingest", shell.arrivals)
    shell("reload", "2024-02")
    shell("backfill", "--last=2024-01")
    assert shell("build", shell.seeds) == shell("check") == 0
    assert shell.select("vendor_id", "marts.fct_trips") == [1, 2]
    assert shell.select("vendor_id", "audit.fct_trips_vendor_id_relationships") == []

    make_raw_df(spark, [make_trip(vendorid=3)]).write.parquet(f"{tmp_path}/live")
    shell("stream", "daily-kpis", f"--source={tmp_path}/live")
    capsys.readouterr()
    shell("tidy")
    unreferenced_paths = [
        line for line in capsys.readouterr().out.splitlines() if "/fct_trips/" in line
    ]
    assert sorted(path[-6:] for path in unreferenced_paths if "year_month" in path) == [
        "202401",
        "202401",
        "202402",
    ]
    assert shell.select("vendor_id", "marts.fct_trips") == [1, 2, 3]


def test_delivery_with_new_column_propagates_to_reports_and_models(
    spark, shell, tmp_path
):
    rows = [
        make_trip("2030-01-15", night_fee=1.5),
        make_trip("2029-12-31", year="2030", month="01"),
    ]
    create_local_df(spark, rows, BRONZE_SCHEMA | {"night_fee": "double"}).write.parquet(
        f"{tmp_path}/delivery"
    )
    shell("promote", f"{tmp_path}/delivery", "--add-columns")
    shell("reload", "2030-01", "--months-late=1")
    assert shell("build", shell.seeds, "--calendar", "2029-01-01", "2030-12-31") == 0
    assert shell.select("nvl(night_fee, 0)", "marts.fct_trips") == [0, 1.5]

    shell("report", "monthly_kpi_growth")
    assert shell.select("trips", "analytics.monthly_kpi_growth") == [1, 1]
    shell("train", "fare_model", "--before=2030-01-01")
    assert shell.select("round(predicted_fare)", "analytics.fare_model_scores") == [10]


def test_duplicate_notifications_are_admitted_once(spark, shell, tmp_path):
    # Build a synthetic S3 event notification.
    key = "landing/yellow_tripdata_2024-01.parquet"
    body = json.dumps(
        {"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]}
    )
    message = {"message_id": 1, "sent_at": datetime(2024, 2, 1), "body": body}
    bucket_object = {"object_path": f"b/{key}", "size_bytes": 10}
    create_local_df(spark, [bucket_object], BUCKET_OBJECTS_SCHEMA).write.parquet(
        f"{tmp_path}/objects"
    )
    for batch_id in range(2):
        create_local_df(spark, [message], NOTIFICATIONS_SCHEMA).write.parquet(
            f"{tmp_path}/inbox/{batch_id}"
        )
        shell("admit", f"--messages={tmp_path}/inbox", f"--objects={tmp_path}/objects")
    assert shell.select("admitted_bytes", "audit.daily_admissions") == [10]
    assert shell.select("month", "audit.bucket_partitions") == ["01"]


def test_uploads_are_loaded_in_arrival_order(shell):
    for month in ("2024-02", "2024-01"):
        write_upload(shell.landing, month, make_trip_file([make_trip(f"{month}-15")]))
        shell("load", shell.arrivals)
    assert shell.select("array(load_no, inserted)", "audit.upload_load_log") == [
        [1, 1],
        [2, 0],
    ]


def test_missing_location_exits_with_clear_error(shell, caplog):
    assert shell("ingest", shell.arrivals) == shell("report", "route_statistics") == 2
    assert "no landing folder" in caplog.text and "no table is stored" in caplog.text


def test_seed_command_publishes_lookup_tables(shell):
    shell("seed", shell.seeds)
    assert shell.select("zone_id", "marts.dim_zone") == [1, 2]


def test_named_query_writes_result(spark, data_dirs, tmp_path):
    main(
        ["query", "dim_zone", f"--data={data_dirs['small']}", f"--out={tmp_path}/zones"]
    )
    assert pq.read_table(tmp_path / "zones").num_rows == 265
