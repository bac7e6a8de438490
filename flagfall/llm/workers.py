"""Helpers for Python on executors: ship code, broadcast vocabularies and limit UDF batch sizes."""

import io
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.columnar import slice_by_size
from flagfall.sources.files import qualify_path, write_bytes
from flagfall.sources.scratch import new_scratch_location

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_SHIP_LOCK = Lock()
# Bytes of text per function call. Intermediate arrays use about 20 times as much memory.
_SLICE_BYTES = 2 << 20


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    context = spark.sparkContext
    with _SHIP_LOCK:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
                )
        location = qualify_path(
            spark, f"{new_scratch_location(spark, 'code')}/{_ARCHIVE_NAME}"
        )
        write_bytes(spark, location, buffer.getvalue())
        context.addPyFile(location)


def vocabulary_path(file_name: str) -> str:
    """Return the path of `file_name` in the directory set by the TOKENIZER_DIR env variable."""
    if not (directory := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"give the path of {file_name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(directory, file_name)


@lru_cache(maxsize=8)
def shared_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file to all executors. Its size does not depend on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def apply_arrow_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *other_columns: Column,
) -> Column:
    """Apply `function` as an Arrow UDF, in slices of a few megabytes that never split a text.

    `text` must be a non-null column of strings or of token id lists.
    """
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(
                length_fn(columns[0]).to_numpy(), _SLICE_BYTES
            ):
                yield function(*(column[row_slice] for column in columns))
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    arguments = (
        column.alias(f"_{index}") for index, column in enumerate((text, *other_columns))
    )
    return F.arrow_udf(apply, result_type)(F.struct(*arguments))
