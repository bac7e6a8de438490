"""Readers for the landing folder, where monthly files arrive.

It is either a plain drop folder, in which a re-upload overwrites the previous file, or a journalled
one that keeps every upload and lists them in `journal`, like the inventory of a versioned bucket.
"""

import hashlib
import logging
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.object_keys import LANDING_PREFIX
from flagfall.operators.conform import conform_to_schema
from flagfall.schemas import UPLOADS_SCHEMA, to_ddl
from flagfall.session import create_local_df
from flagfall.sources import files

log = logging.getLogger(__name__)

_EPOCH = datetime(1970, 1, 1)
# Java packages that decompress and decode Parquet files.
_DECODER_PACKAGES = (
    "org.apache.parquet.",
    "shaded.parquet.",
    "org.apache.spark.sql.execution.datasources.parquet.",
    "org.apache.spark.sql.execution.vectorized.",
    "org.apache.hadoop.io.compress.",
    "org.xerial.snappy.",
    "com.github.luben.zstd.",
    "io.airlift.compress.",
    "net.jpountz.",
)


def get_journal_location(landing_dir: str) -> str:
    """Return the path of a landing folder's upload journal, a Parquet table in `UPLOADS_SCHEMA`."""
    return f"{landing_dir}/journal"


def list_uploads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per upload to a landing folder, including invalid uploads."""
    journal_path = get_journal_location(landing_dir)
    if files.exists(spark, journal_path):
        return spark.read.schema(to_ddl(UPLOADS_SCHEMA)).parquet(
            journal_path, recursiveFileLookup=True
        )
    if not files.exists(spark, landing_dir):
        raise FileNotFoundError(f"there is no landing folder at {landing_dir}")
    return create_local_df(
        spark,
        [_to_upload_record(file) for file in files.walk_files(spark, landing_dir)],
        UPLOADS_SCHEMA,
    )


def _to_upload_record(file: files.FileInfo) -> dict[str, object]:
    """Build an upload record whose ID is a hash of the file's path, size and modification time."""
    fingerprint = (
        f"{file.relative_path}|{file.size_bytes}|{file.modified_millis}".encode()
    )
    return {
        "upload_id": int.from_bytes(
            hashlib.blake2b(fingerprint, digest_size=7).digest()
        ),
        "object_key": LANDING_PREFIX + file.relative_path,
        "uploaded_at": _EPOCH + timedelta(milliseconds=file.modified_millis),
        "size_bytes": file.size_bytes,
        "path": file.path,
    }


class UploadContent(NamedTuple):
    """The rows of an upload, all verified to decode successfully."""

    rows: DataFrame
    row_count: int


def read_upload(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> UploadContent | None:
    """Read an upload and conform it to `columns`, or return None if it is missing or corrupt.

    Every page is decoded, because a valid footer does not guarantee valid pages. Storage and
    cluster errors are re-raised so that the next run retries the upload.
    """
    try:
        reader = spark.read.option("parquet.page.verify-checksum.enabled", True)
        df = conform_to_schema(reader.parquet(path), columns)
        [(row_count, _)] = df.selectExpr("count(*)", "max(hash(*))").collect()
        return UploadContent(df, row_count)
    except AnalysisException as error:
        log.warning("cannot use %s: %s", path, error.getCondition())
    except Py4JJavaError as error:
        if not _is_decode_error(error):
            raise
        log.warning("cannot use %s: it is damaged, or not a Parquet file", path)
    return None


def _is_decode_error(error: Py4JJavaError) -> bool:
    """Return whether the root cause is in a decoder rather than the file system, JVM or cluster."""
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    exception_class = cause.getClass().getName()
    if exception_class == "java.lang.OutOfMemoryError":
        return False
    frame_classes = (frame.getClassName() for frame in cause.getStackTrace())
    # The JVM omits the stack trace of an exception that JIT-compiled code throws repeatedly.
    origin = next(
        (name for name in frame_classes if not name.startswith(("java.", "jdk."))),
        exception_class,
    )
    return origin.startswith(_DECODER_PACKAGES) or origin.endswith(
        "IndexOutOfBoundsException"
    )
