"""Readers for a data folder, which holds one Parquet dataset `<name>.parquet` per source table."""

from pyspark.sql import DataFrame, SparkSession

from flagfall import schemas

SOURCE_TABLES = {
    "bronze_trips": schemas.BRONZE_SCHEMA,
    "refresh_trips": schemas.BRONZE_SCHEMA,
    "landing_files": schemas.ARCHIVED_FILES_SCHEMA,
    "landing_trips": schemas.ARCHIVED_ROWS_SCHEMA,
    "bucket_events": schemas.NOTIFICATIONS_SCHEMA,
    "bucket_objects": schemas.BUCKET_OBJECTS_SCHEMA,
    "source_listing": schemas.SOURCE_LISTING_SCHEMA,
    **schemas.LOOKUP_SCHEMAS,
}


def get_source_location(data_dir: str, name: str) -> str:
    """Return the path of a source table within `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table using its declared schema."""
    schema = schemas.to_ddl(SOURCE_TABLES[name])
    return spark.read.schema(schema).parquet(get_source_location(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a source table with schema inference, to detect columns that are not yet declared."""
    return spark.read.parquet(get_source_location(data_dir, name))


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four lookup tables, keyed by name."""
    return {name: read_source(spark, data_dir, name) for name in schemas.LOOKUP_SCHEMAS}
