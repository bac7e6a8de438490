"""Read and write the four lookup tables as CSV seed files that preserve strings exactly.

An empty field is null and `""` is an empty string; anything else, including `N/A`, is literal text.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flagfall.concurrency import run_concurrently
from flagfall.schemas import LOOKUP_SCHEMAS, to_ddl

_NULL_SENTINEL = chr(0xFFFF)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each lookup from `<folder>/<name>.csv`, failing on a wrong header or malformed row."""
    return {name: _read_seed(spark, folder, name) for name in LOOKUP_SCHEMAS}


def _read_seed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.csv(
        f"{folder}/{name}.csv",
        schema=to_ddl(LOOKUP_SCHEMAS[name]),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Empty fields are always null. The default nullValue would also turn "" into null.
        nullValue=_NULL_SENTINEL,
        **_CSV_OPTIONS,
    )


def write_seeds(
    spark: SparkSession, lookups: Mapping[str, DataFrame], folder: str
) -> None:
    """Write lookup tables to a new folder in the format that `read_seeds` expects."""

    def write_seed(name: str) -> None:
        lookups[name].write.csv(f"{folder}/{name}.csv", **_CSV_OPTIONS)

    run_concurrently(spark, write_seed, lookups)
