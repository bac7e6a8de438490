"""Builders for small test inputs. All trips, uploads and lookups are synthetic."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.cleaning import build_trip_fact
from flagfall.operators.staging import stage_trips
from flagfall.schemas import BRONZE_SCHEMA, LOOKUP_SCHEMAS, TRIP_FILE_SCHEMA
from flagfall.session import create_local_df

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    at: str | datetime = "2024-01-15 08:00", seconds: float = 600, **overrides: object
) -> dict:
    """Build a valid raw row whose amounts reconcile, in the partition of its pickup month."""
    pickup = datetime.fromisoformat(str(at))
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 16.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "year": f"{pickup:%Y}",
        "month": f"{pickup:%m}",
    } | overrides


def make_route_trips(
    route_counts: dict[tuple[int, int], int], seconds: float = 600
) -> list[dict]:
    """Build the given number of distinct trips for each (origin, destination) route."""
    start = datetime(2024, 1, 1)
    return [
        make_trip(
            start + timedelta(minutes=n),
            seconds,
            pulocationid=origin,
            dolocationid=destination,
        )
        for (origin, destination), count in route_counts.items()
        for n in range(count)
    ]


def make_raw_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_local_df(spark, rows, BRONZE_SCHEMA)


def make_staged_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return stage_trips(make_raw_df(spark, rows))


def make_fact_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return build_trip_fact(make_staged_df(spark, rows))


def lookups(
    spark: SparkSession, **key_overrides: Sequence[int | None]
) -> dict[str, DataFrame]:
    """Build the four lookup tables with keys 1 and 2, unless overridden by lookup name."""
    lookup_dfs = {}
    for name, schema in LOOKUP_SCHEMAS.items():
        key, *labels = schema
        rows = [
            {key: code, **dict.fromkeys(labels, "x")}
            for code in key_overrides.get(name, (1, 2))
        ]
        lookup_dfs[name] = create_local_df(spark, rows, schema)
    return lookup_dfs


def make_trip_file(rows: Sequence[dict], **type_overrides: pa.DataType) -> pa.Table:
    """Build the Arrow table for a monthly file, using the declared types unless overridden."""
    fields = [
        (name, type_overrides.get(name, _ARROW_TYPES[dtype]))
        for name, dtype in TRIP_FILE_SCHEMA.items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def write_upload(landing_dir: Path, month: str, table: pa.Table) -> Path:
    """Write a monthly Parquet file to a landing folder."""
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / f"yellow_tripdata_{month}.parquet"
    pq.write_table(table, path)
    return path


def write_corrupt_upload(
    landing_dir: Path, month: str, compression: str = "snappy"
) -> Path:
    """Write a Parquet file with a valid footer and deliberately corrupted pages."""
    path = write_upload(landing_dir, month, make_trip_file([]))
    rows = [
        make_trip(f"{month}-01", vendorid=n, total_amount=n / 7) for n in range(500)
    ]
    pq.write_table(
        make_trip_file(rows), path, compression=compression, write_page_checksum=True
    )
    column = (
        pq.read_metadata(path)
        .row_group(0)
        .column(list(TRIP_FILE_SCHEMA).index("total_amount"))
    )
    content = bytearray(path.read_bytes())
    offset = column.dictionary_page_offset + 100
    content[offset : offset + 200] = bytes(range(200))
    path.write_bytes(content)
    return path


def make_journal_entry(upload_id: int, month: str, path: Path) -> dict:
    """Build a journal entry for a landing folder. Higher IDs get later upload times."""
    return {
        "upload_id": upload_id,
        "object_key": f"landing/yellow_tripdata_{month}.parquet",
        "uploaded_at": datetime(2024, 5, upload_id),
        "size_bytes": 1,
        "path": str(path),
    }


def count_rows_on_disk(location: str) -> int:
    """Count the rows in all of a table's data files, including files it no longer references."""
    part_files = Path(location.removeprefix("file:")).rglob("part-*.parquet")
    return sum(pq.read_metadata(part_file).num_rows for part_file in part_files)


def unavailable(*_: object, **__: object) -> None:
    """Raise OSError. Patch this over a storage operation to make a job fail at that point."""
    raise OSError("the storage is unavailable")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as scalars for one column or tuples otherwise."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
