"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`."""

import re
import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="flagfall-")).as_uri())
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path."""
    return f"{_shared_folder(spark).rstrip('/')}/flagfall/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch and read it back, to truncate lineage and survive executor loss."""
    spark = df.sparkSession
    folder = new_scratch_location(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
