"""Expressions that parse the object keys of uploaded files and decide whether to admit them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.flags import first_matching_name

# Landing prefix, key pattern and destination prefix of monthly files within a bucket.
LANDING_PREFIX = "landing/"
MONTHLY_FILE_PATTERN = (
    rf"\A{LANDING_PREFIX}yellow_tripdata_[0-9]{{4}}-[0-9]{{2}}\.parquet\z"
)
BRONZE_PREFIX = "bronze/yellow_taxi/"

# Outcome codes recorded in the logs.
INVALID_KEY = "skip_invalid_key"
SIZE_UNKNOWN = "skip_head_object_failed"
EMPTY_OBJECT = "skip_empty_object"
UNREADABLE = "skip_unreadable_file"
BAD_MESSAGE = "bad_message"
ADMITTED = "partition_registered"


def decode_key(encoded: Column) -> Column:
    """URL-decode a key once. Malformed escapes are preserved, and invalid UTF-8 becomes U+FFFD."""
    well_formed = F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM replaces an encoded surrogate as a whole; Unicode specifies one U+FFFD per byte.
    decoded = F.url_decode(F.regexp_replace(well_formed, "(?i)%ED(?=%[AB])", "%FF"))
    return F.when(encoded.contains("%") | encoded.contains("+"), decoded).otherwise(
        encoded
    )


def is_monthly_file(key: Column) -> Column:
    """Return whether the full key matches the monthly file pattern. Any two-digit month matches."""
    return key.rlike(MONTHLY_FILE_PATTERN).eqNullSafe(True)


def file_period(key: Column) -> dict[str, Column]:
    """Extract the `year` and `month` strings from an already validated monthly file key."""
    return {
        "year": F.substring(key, -len("YYYY-MM.parquet"), 4),
        "month": F.substring(key, -len("MM.parquet"), 2),
    }


def bronze_partition_path(key: Column) -> Column:
    """Return the Bronze partition path for a monthly file, relative to its bucket."""
    year, month = file_period(key).values()
    return F.concat(
        F.lit(f"{BRONZE_PREFIX}year="), year, F.lit("/month="), month, F.lit("/")
    )


def admission_outcome(key: Column, size_bytes: Column) -> Column:
    """Validate an object's key and size, returning the first skip reason or `ADMITTED`."""
    skip_reasons = {
        INVALID_KEY: ~is_monthly_file(key),
        SIZE_UNKNOWN: size_bytes.isNull(),
        EMPTY_OBJECT: size_bytes <= 0,
    }
    return first_matching_name(skip_reasons, otherwise=ADMITTED)
