"""Declared schemas of the feed, as mappings from column name to Spark SQL type."""

import re
from collections.abc import Mapping

# The columns of a published monthly trip file, in file order.
TRIP_FILE_SCHEMA = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Partition values are parsed from the file name and kept as strings to preserve zero padding.
PARTITION_SCHEMA = {"year": "string", "month": "string"}

BRONZE_SCHEMA = TRIP_FILE_SCHEMA | PARTITION_SCHEMA

INTEGER_COLUMNS = tuple(
    name for name, dtype in TRIP_FILE_SCHEMA.items() if dtype in ("int", "bigint")
)
DOUBLE_COLUMNS = tuple(
    name for name, dtype in TRIP_FILE_SCHEMA.items() if dtype == "double"
)

# The first column of each lookup table is its primary key.
LOOKUP_SCHEMAS = {
    "meter_vendors": {"vendor_id": "bigint", "vendor_name": "string"},
    "payment_types": {"payment_type_id": "bigint", "payment_type_name": "string"},
    "rate_codes": {"rate_code_id": "bigint", "rate_code_name": "string"},
    "taxi_zones": {
        "locationid": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
}

# One row per upload to the landing directory; `path` is the location to read the file from.
UPLOADS_SCHEMA = {
    "upload_id": "bigint",
    "object_key": "string",
    "uploaded_at": "timestamp_ntz",
    "size_bytes": "bigint",
    "path": "string",
}

# Archived uploads: each file's original schema, and its rows cast to the widest types in use.
ARCHIVED_FILES_SCHEMA = {
    **{name: dtype for name, dtype in UPLOADS_SCHEMA.items() if name != "path"},
    "file_columns": "array<struct<column_name:string,column_type:string>>",
}
_WIDENED_TYPES = {"int": "bigint", "bigint": "double"}
ARCHIVED_ROWS_SCHEMA = {
    "upload_id": "bigint",
    **{
        name: _WIDENED_TYPES.get(dtype, dtype)
        for name, dtype in TRIP_FILE_SCHEMA.items()
    },
}

NOTIFICATIONS_SCHEMA = {
    "message_id": "bigint",
    "sent_at": "timestamp_ntz",
    "body": "string",
}

BUCKET_OBJECTS_SCHEMA = {
    "object_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}

SOURCE_LISTING_SCHEMA = {
    "bucket_name": "string",
    "file_name": "string",
    "checked_at": "timestamp_ntz",
    "http_status": "int",
    "content_length": "bigint",
}


def quoted(identifier: str) -> str:
    """Quote an identifier for use in Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote a Spark SQL string literal, escaping it to prevent `${name}` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for `spark.read.schema` and `CREATE TABLE`."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
