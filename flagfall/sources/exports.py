"""Plain Parquet exports, for tools that cannot read the warehouse's commit log."""

from uuid import uuid4

from pyspark.sql import DataFrame

from flagfall.sources import files

_MARKER_FILE = "_flagfall_export"


def export_to_folder(df: DataFrame, folder: str) -> DataFrame:
    """Replace the contents of `folder` with `df` and return the exported data.

    Data is written to a sibling staging folder first, so a failed job leaves the previous export
    intact. On success, the previous export is kept as `<folder>.replaced-<id>`. Raises
    `FileExistsError` if the folder contains anything other than an export.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    export_id = uuid4().hex
    existing_names = files.list_child_names(spark, folder)
    if existing_names and _MARKER_FILE not in existing_names:
        raise FileExistsError(f"{folder} holds something other than an earlier export")
    staging_dir = f"{folder}.draft-{export_id}"
    df.write.parquet(staging_dir)
    files.write_bytes(spark, f"{staging_dir}/{_MARKER_FILE}", b"")
    if files.exists(spark, folder):
        files.publish(spark, folder, f"{folder}.replaced-{export_id}")
    files.publish(spark, staging_dir, folder)
    return spark.read.schema(df.schema).parquet(folder)
