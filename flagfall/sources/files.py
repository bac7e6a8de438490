"""Hadoop FileSystem helpers that work on any location Spark can read. Nothing is deleted."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    relative_path: str
    size_bytes: int
    modified_millis: int


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path; the catalog would resolve a relative one differently."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file or of all files under a folder, or 0 if the path is missing."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the sorted names in `folder` that start with `prefix`; empty if it does not exist."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/{prefix}*")
    return [status.getPath().getName() for status in fs.globStatus(pattern) or ()]


def walk_files(
    spark: SparkSession, folder: str, parent: str = ""
) -> Iterator[FileInfo]:
    """Recursively yield the files under `folder`, including empty ones that Spark's listing omits.

    A folder named `*.parquet` is treated as one file, with the total size of its part files.
    """
    fs, path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(path):
        child = status.getPath()
        name = parent + child.getName()
        if status.isFile():
            yield FileInfo(
                child.toString(), name, status.getLen(), status.getModificationTime()
            )
        elif name.endswith(".parquet"):
            size = fs.getContentSummary(child).getLength()
            yield FileInfo(child.toString(), name, size, status.getModificationTime())
        else:
            yield from walk_files(spark, child.toString(), f"{name}/")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def publish(spark: SparkSession, draft: str, location: str) -> None:
    """Atomically rename a staged file or folder to `location`, failing if the target exists."""
    fs, target = _resolve_hadoop_path(spark, location)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], target
    ):
        raise FileExistsError(
            f"could not publish {location}; is another job writing there?"
        )


def read_latest_version(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Return the latest version number and content of a JSON document, or `(0, {})` if absent.

    Versions are contiguous, so a binary search finds the latest without listing them all.
    """
    fs, parent = _resolve_hadoop_path(spark, folder)

    def is_missing(version: int) -> bool:
        return not fs.exists(parent.suffix(_version_file_name(version)))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    if upper_bound == 1:
        return 0, {}
    latest = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
    with closing(fs.open(parent.suffix(_version_file_name(latest)))) as stream:
        return latest, json.loads(stream.readAllBytes())


def write_version(
    spark: SparkSession, folder: str, version: int, content: dict
) -> None:
    """Atomically write a new version of a small JSON document."""
    staging_path = f"{folder}/draft-{uuid4().hex}"
    write_bytes(spark, staging_path, json.dumps(content).encode())
    publish(spark, staging_path, folder + _version_file_name(version))


def _version_file_name(version: int) -> str:
    return f"/{version:012d}.json"
