"""DDL helpers that register tables, views and partitions. All tables are external."""

import json
from collections.abc import Mapping, Sequence
from hashlib import blake2b

from pyspark.sql import SparkSession

from flagfall.schemas import to_ddl, sql_text
from flagfall.sources import files


def partition_clause(partition: Mapping[str, str | int]) -> str:
    """Build the Spark SQL `PARTITION (...)` clause for one partition."""
    values = (
        f"{column} = {sql_text(str(value))}" for column, value in partition.items()
    )
    return f"PARTITION ({', '.join(values)})"


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns: Mapping[str, str],
    partitioned_by: Mapping[str, str] | None = None,
) -> None:
    """Register a Parquet table if it does not exist. Raise if it exists at another location."""
    if not spark.catalog.tableExists(name):
        _create_table(spark, name, location, columns, partitioned_by)
        return
    [(description,)] = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()
    existing_location = json.loads(description)["location"]
    if files.qualify_path(spark, existing_location) != location:
        raise ValueError(f"{name} is already declared at {existing_location}")


def register_backing_table(
    spark: SparkSession,
    view: str,
    location: str,
    columns: Mapping[str, str],
    partitioned_by: Mapping[str, str],
) -> str:
    """Register a view's backing table and return its name, which has a hash of its definition."""
    definition = json.dumps([location, columns, partitioned_by]).encode()
    name = f"{view}__files_{blake2b(definition, digest_size=6).hexdigest()}"
    _create_table(spark, name, location, columns, partitioned_by)
    return name


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or alter an existing one in place so that it stays available to readers."""
    # CREATE OR REPLACE would drop the view first.
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {query}")


def add_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str | int]]
) -> None:
    """Register partitions at their default locations, skipping any that already exist."""
    if partitions:
        clauses = " ".join(map(partition_clause, partitions))
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")


def _create_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns: Mapping[str, str],
    partitioned_by: Mapping[str, str] | None,
) -> None:
    partitioning = (
        f"PARTITIONED BY ({to_ddl(partitioned_by)})" if partitioned_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}) USING parquet "
        f"{partitioning} LOCATION {sql_text(location)}"
    )
