"""Test datasets with edge cases that are rare in valid feeds. All added rows are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.schemas import DOUBLE_COLUMNS
from flagfall.sources.dataset import SOURCE_TABLES

_EDGE_CASE_DOUBLES = (None, math.nan, math.inf, -math.inf, -0.0, 0.0)
_EDGE_CASE_CODES = (None, -1, 77, 2**53, 2**53 + 1)
_EDGE_CASE_PERIODS = (
    ("2024", "1"),
    (" 2024", "01"),
    ("", ""),
    ("20x4", "a/b=c"),
    ("2024", "01\n"),
    ("it's\\", "${spark.app.name}"),
)
_EDGE_CASE_PICKUPS = (
    datetime(2024, 3, 10, 1, 55),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 0, 59, 59, 999999),
    datetime(2024, 1, 31, 23, 30),
    datetime(2023, 12, 31, 23, 50),
    datetime(2021, 6, 1),
)


def write_empty_dataset(source_dir: str, output_dir: Path) -> str:
    """Write an empty table with the same schema for each table in `source_dir`."""
    for name in SOURCE_TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy each table in `source_dir`, with edge-case rows mixed in."""
    mutators = {
        "bronze_trips": _add_edge_case_trips,
        "refresh_trips": _add_edge_case_trips,
        "landing_files": _add_edge_case_uploads,
        "landing_trips": _add_edge_case_upload_rows,
        "bucket_events": _add_edge_case_messages,
        "bucket_objects": _add_edge_case_objects,
        "taxi_zones": _add_edge_case_zones,
    }
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rng = random.Random(name)
        rows = table.to_pylist()
        if name in mutators:
            mutators[name](rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_trip_times(row: dict, pickup: datetime, seconds: float) -> dict:
    return row | {
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "year": f"{pickup:%Y}",
        "month": f"{pickup:%m}",
    }


def _add_edge_case_trips(rows: list[dict], chance: random.Random) -> None:
    originals = list(rows)
    for column in DOUBLE_COLUMNS:
        for original in chance.sample(originals, 3):
            rows += [original | {column: value} for value in _EDGE_CASE_DOUBLES]
        rows += [
            chance.choice(originals) | {"vendorid": None, column: v}
            for v in _EDGE_CASE_DOUBLES
        ]
    for column in ("ratecodeid", "payment_type", "passenger_count"):
        rows += [originals[0] | {column: code} for code in _EDGE_CASE_CODES]
        rows += [
            chance.choice(originals) | {"vendorid": -3, column: code}
            for code in _EDGE_CASE_CODES
        ]
    rows += [
        chance.choice(originals) | {"year": y, "month": m}
        for y, m in _EDGE_CASE_PERIODS
    ]
    for pickup in _EDGE_CASE_PICKUPS:
        for seconds in (0.5, 59.9, 600, 1800, 21600.5, 21601):
            rows.append(_with_trip_times(chance.choice(originals), pickup, seconds))
    duplicated_trip = chance.choice(originals) | {"vendorid": None}
    for _ in range(60):
        pickup = datetime(2024, 4, 30, 23, 59) + timedelta(
            seconds=chance.randrange(240) / 2
        )
        rows.append(
            _with_trip_times(duplicated_trip, pickup, 600 + chance.randrange(40) / 2)
        )


def _add_edge_case_uploads(rows: list[dict], _: random.Random) -> None:
    columns = [
        {"column_name": name, "column_type": dtype}
        for name, dtype in (
            ("EXTRA", None),
            ("extra", "double"),
            (None, "int"),
            ("VENDORİD", "int"),
        )
    ]
    key_suffixes = (
        "2023-04.parquet",
        "2023-10.parquet",
        "2023-01.parquet\n",
        "２023-01.parquet",
    )
    for index, suffix in enumerate(key_suffixes):
        rows.append(
            {
                "upload_id": -index,
                "object_key": f"landing/yellow_tripdata_{suffix}",
                "uploaded_at": datetime(2023, 6, 30) + timedelta(days=index),
                "size_bytes": 10,
                "file_columns": columns[index:] if index < 3 else [],
            }
        )


def _add_edge_case_upload_rows(rows: list[dict], chance: random.Random) -> None:
    originals = list(rows)
    for value in (*_EDGE_CASE_DOUBLES, 0.5, 2.0**63, -(2.0**63), 2.0**62):
        rows += [
            original | {"ratecodeid": value} for original in chance.sample(originals, 4)
        ]
    for value in (2**31, -(2**31), -(2**31) - 1):
        rows += [
            original | {"vendorid": value} for original in chance.sample(originals, 4)
        ]
    rows.append(originals[0] | {"upload_id": 404})


def _add_edge_case_messages(rows: list[dict], _: random.Random) -> None:
    def make_s3_record(key: str) -> dict:
        return {
            "s3": {"bucket": {"name": "a/b"}, "object": {"key": key, "size": "large"}}
        }

    valid_record = make_s3_record("landing%2Fyellow_tripdata_2024-01.parquet")
    valid_body = json.dumps({"Records": [valid_record]})
    bodies = (
        valid_body,
        f" {valid_body}\n",
        f"{valid_body} junk",
        f"{valid_body}]",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body[:-2],
        valid_body.replace('"', "'"),
        valid_body.replace("Records", "records"),
        json.dumps(
            {
                "Records": [
                    None,
                    7,
                    [],
                    {"s3": 1},
                    valid_record,
                    make_s3_record("a%zz+%4"),
                    {},
                ]
            }
        ),
        json.dumps({"Records": [{"s3": {"bucket": "b", "object": {"key": "k"}}}]}),
        json.dumps({"Records": [[valid_record], json.dumps(valid_record)]}),
        json.dumps({"Records": valid_record}),
        '{"Records": null}',
        '{"Records": "none"}',
        "null",
        "17",
    )
    for index, body in enumerate(bodies):
        rows += [
            {"message_id": -index, "sent_at": datetime(2024, 1, 1), "body": body}
        ] * 2


def _add_edge_case_objects(rows: list[dict], _: random.Random) -> None:
    key = "landing/yellow_tripdata_2024-01.parquet"
    for path, size in (
        (f"a/b/{key}", 5),
        (f"/{key}", 5),
        (f"c/{key}", -1),
        (key, 5),
        ("-1", 5),
    ):
        rows.append(
            {
                "object_path": path,
                "size_bytes": size,
                "modified_at": datetime(2024, 1, 1),
            }
        )


def _add_edge_case_zones(rows: list[dict], _: random.Random) -> None:
    texts = (
        None,
        "",
        " ",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\",
        'x\\"y',
        "#1",
        "null",
    )
    for row, text in zip(rows, texts, strict=False):
        row |= {"zone": text, "borough": text, "service_zone": text}
    rows[:] = [row for row in rows if row["locationid"] != 113]
    rows.append(
        {"locationid": 2**40, "borough": "Far", "zone": "Away", "service_zone": None}
    )
