"""Parquet tables with atomic writes.

Overwriting Parquet in place can leave a partially written table. Instead, each write goes to a new
folder, and a small commit file then lists the folders that make up the table:

    <location>/load_id=<id>/[year_month=YYYYMM/]part-*.parquet
    <location>/_commits/<version>.json

The commit also lists rewritten data files as retired (tombstoned) until their folder is dropped.
A job that fails before committing changes nothing, and previously read DataFrames stay valid.
A table supports one writer at a time; a commit is rejected if its version already exists.
Spark reads and writes all the data. This module never deletes files: see `Table.unused_folders`.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from posixpath import dirname
from secrets import randbits
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.clock import Day, is_on_days, month_number
from flagfall.schemas import to_ddl, quoted, sql_text
from flagfall.session import create_local_df
from flagfall.sources import catalog, files

FOLDER_COLUMNS = {"load_id": "bigint", "year_month": "int"}
FILE_COLUMN = "stored_file"

# Limits write amplification: updating one row rewrites at most this many rows.
_MAX_ROWS_PER_FILE = 2_000_000

# Maps each derived column to the SQL expression that computes it from the other columns.
type Derived = Mapping[str, str] | None


class DataFolder(NamedTuple):
    """The output folder of one write to one month partition, or to an unpartitioned table."""

    load_id: int
    year_month: int | None = None

    def partition(self) -> dict[str, int]:
        """Return the folder's partition columns and their values."""
        return {
            name: value for name, value in self._asdict().items() if value is not None
        }

    def __str__(self) -> str:
        return "/".join(f"{name}={value}" for name, value in self.partition().items())


@dataclass(frozen=True)
class PendingWrite:
    """Staged data that is written to storage but invisible to readers until committed."""

    columns: dict[str, str]
    folders: list[DataFolder]
    retired: list[str] = field(default_factory=list)

    def months(self) -> set[int | None]:
        """Return the month partitions that contain its rows."""
        return {folder.year_month for folder in self.folders}

    def folders_in(self, months: Collection[int | None]) -> list[DataFolder]:
        """Return the folders that belong to `months`."""
        return [folder for folder in self.folders if folder.year_month in months]

    def within(self, months: Collection[int] | None) -> Self:
        """Return a copy restricted to `months`, or this object if `months` is None."""
        return (
            self if months is None else replace(self, folders=self.folders_in(months))
        )


@dataclass(frozen=True)
class Snapshot(PendingWrite):
    """The complete state of a table at one version."""

    version: int = 0
    month_of: str | None = None


class PartitionRange(NamedTuple):
    """A range to scan: the `months` partitions and a SQL predicate for the `days` within them."""

    months: list[int] | None = None
    days: str = "TRUE"

    @classmethod
    def of_days(cls, column: str, days: Iterable[Day]) -> Self:
        """Build a range from the earliest to the latest of `days` within each month."""
        days_by_month: dict[int, list[Day]] = {}
        for day in days:
            year, month, _ = day.rsplit("-", 2)
            days_by_month.setdefault(int(year) * 100 + int(month), []).append(day)
        predicates = (
            f"date({column}) >= DATE'{min(month_days)}' AND date({column}) <= DATE'{max(month_days)}'"
            for month_days in days_by_month.values()
        )
        return cls(sorted(days_by_month), " OR ".join(predicates) or "FALSE")


@dataclass(frozen=True)
class Table:
    """A table, optionally partitioned by the month of column `month_of` and registered as `name`.

    A partitioned table's files are clustered by that column, or by `order` if that refines it.
    """

    spark: SparkSession
    location: str
    month_of: str | None = None
    name: str | None = None
    order: Sequence[str] = ()

    def state(self) -> Snapshot:
        """Return the latest snapshot, which has version 0 if nothing has been committed."""
        _, metadata = files.read_latest_version(self.spark, f"{self.location}/_commits")
        folders = [DataFolder(*folder) for folder in metadata.get("folders", ())]
        return Snapshot(**{"columns": {}, **metadata, "folders": folders})

    def exists(self) -> bool:
        """Return whether the table has a commit, even an empty one."""
        return self.state().version > 0

    def days_of(self, df: DataFrame) -> list[Day]:
        """Return the sorted distinct days in `df`, or an empty list for an unpartitioned table."""
        if self.month_of is None:
            return []
        days_df = df.select(F.to_date(self.month_of).alias("day")).distinct()
        return sorted(day for (day,) in days_df.selectExpr("string(day)").collect())

    def span(self, days: Iterable[Day]) -> PartitionRange:
        """Return the partition range covering `days`; unbounded for an unpartitioned table."""
        return (
            PartitionRange.of_days(self.month_of, days)
            if self.month_of
            else PartitionRange()
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the table. If `months` is given, other partitions are pruned before file listing."""
        snapshot = self.state()
        if not snapshot.version:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return self.read_draft(snapshot.within(months))

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the rows for exactly the given days."""
        scan_range = self.span(days)
        return (
            self.read(scan_range.months)
            .filter(scan_range.days)
            .filter(is_on_days(self.month_of, days))
        )

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the rows in the date range of `df`. Parquet statistics skip the other days."""
        scan_range = self.span(self.days_of(df))
        return self.read(scan_range.months).filter(scan_range.days)

    def read_draft(self, write: PendingWrite, with_file: bool = False) -> DataFrame:
        """Read a pending write or snapshot, optionally with each row's file in `FILE_COLUMN`."""
        if not write.folders:
            extra_columns = {FILE_COLUMN: "string"} if with_file else {}
            return create_local_df(self.spark, [], write.columns | extra_columns)
        df = self.read_paths(write.folders, write.columns)
        if write.retired:
            df = df.filter(self._is_live(write))
        return (
            df.selectExpr("*", f"{self._file()} AS {FILE_COLUMN}") if with_file else df
        )

    def read_paths(
        self, paths: Iterable[DataFolder | str], columns: Mapping[str, str]
    ) -> DataFrame:
        """Read all rows from the given folders or files, relative to the table location."""
        reader = self.spark.read.schema(to_ddl(columns))
        return reader.parquet(*(f"{self.location}/{path}" for path in paths))

    def draft(self, df: DataFrame, derived: Derived = None) -> PendingWrite:
        """Stage `df` in a new folder without committing it.

        For a partitioned table, rows are range-partitioned by time. This produces roughly as many
        files as tasks plus months, and lets a date filter skip most of them. The `derived` columns
        are computed after the shuffle, so their values are not shuffled.
        """
        load_folder = DataFolder(randbits(63))
        columns = dict(df.dtypes)
        if self.month_of is None:
            _create_writer(df).parquet(f"{self.location}/{load_folder}")
            return PendingWrite(columns, [load_folder])
        sort_columns = self.order or [self.month_of]
        clustered_df = (
            df.repartitionByRange(*sort_columns)
            .withColumns({name: F.expr(expr) for name, expr in (derived or {}).items()})
            .withColumn("year_month", month_number(self.month_of))
            .sortWithinPartitions("year_month", *sort_columns)
        )
        _create_writer(clustered_df).partitionBy("year_month").parquet(
            f"{self.location}/{load_folder}"
        )
        return PendingWrite(columns, self._month_folders(load_folder))

    def draft_as_they_lie(self, df: DataFrame, month: int | None) -> PendingWrite:
        """Stage rows read from one month's existing files in a new folder, without a shuffle."""
        folder = DataFolder(randbits(63), month)
        _create_writer(df).parquet(f"{self.location}/{folder}")
        return PendingWrite(dict(df.dtypes), [folder])

    def commit(
        self,
        *writes: PendingWrite,
        dropping: Collection[DataFolder] = (),
        retiring: Collection[str] = (),
        onto: Snapshot | None = None,
    ) -> None:
        """Atomically add pending writes, drop folders and retire individual files.

        New columns are appended to the table schema and read as null in existing rows. If a change
        was computed from the table's contents, pass that snapshot as `onto`; the commit then fails
        if a newer version exists (optimistic concurrency control).
        """
        snapshot = onto or self.state()
        if snapshot.version and snapshot.month_of != self.month_of:
            raise ValueError(
                f"{self.location} is split by {snapshot.month_of}, not {self.month_of}"
            )
        snapshot = replace(snapshot, retired=[*snapshot.retired, *retiring])
        affected_dirs = set(map(dirname, retiring))
        empty_folders = (
            f
            for f in snapshot.folders
            if str(f) in affected_dirs and self._is_emptied(f, snapshot)
        )
        self._publish(
            snapshot.version + 1, [snapshot, *writes], {*dropping, *empty_folders}
        )

    def replace(self, df: DataFrame, derived: Derived = None) -> None:
        """Overwrite the table's data and schema with `df`."""
        write = self.draft(df, derived)
        self._publish(self.state().version + 1, [write])

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.commit(self.draft(df))

    def record(
        self, entries: Sequence[Mapping[str, Any]], columns: Mapping[str, str]
    ) -> None:
        """Append a small batch of job log entries as a single file."""
        self.append(create_local_df(self.spark, entries, columns).coalesce(1))

    def compact(self) -> None:
        """Compact each month that spans several folders, as after streaming writes, into one."""
        snapshot = self.state()
        folder_counts = Counter(folder.year_month for folder in snapshot.folders)
        if fragmented := [
            folder
            for folder in snapshot.folders
            if folder_counts[folder.year_month] > 1
        ]:
            df = self.read_draft(replace(snapshot, folders=fragmented))
            self.commit(self.draft(df), dropping=fragmented, onto=snapshot)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, for the storage retention policy to expire."""
        all_folders = [
            DataFolder(load_id)
            for load_id in self._partition_values(self.location, "load_id")
        ]
        if self.month_of:
            all_folders = [
                folder
                for load in all_folders
                for folder in self._month_folders(load) or [load]
            ]
        unused = set(all_folders) - set(self.state().folders)
        return sorted(f"{self.location}/{folder}" for folder in unused)

    def register(self, snapshot: Snapshot) -> None:
        """Point the table's catalog view at a snapshot, in a single statement.

        The view selects the snapshot's folders from an external table whose partitions are only
        ever added. A failure at any point therefore leaves it on either the old or the new data.
        """
        partition_columns = (
            FOLDER_COLUMNS if self.month_of else {"load_id": FOLDER_COLUMNS["load_id"]}
        )
        location = files.qualify_path(self.spark, self.location)
        partitions = [folder.partition() for folder in snapshot.folders]
        backing_table = catalog.register_backing_table(
            self.spark, self.name, location, snapshot.columns, partition_columns
        )
        catalog.add_partitions(self.spark, backing_table, partitions)

        partition_list = ", ".join(
            f"'{'/'.join(map(str, spec.values()))}'" for spec in partitions
        )
        conditions = [
            f"concat_ws('/', {', '.join(partition_columns)}) IN ({partition_list or 'NULL'})"
        ]
        conditions += [self._is_live(snapshot)] if snapshot.retired else []
        select_list = ", ".join(
            map(quoted, [*snapshot.columns, *list(partition_columns)[1:]])
        )
        query = f"SELECT {select_list} FROM {backing_table} WHERE {' AND '.join(conditions)}"
        catalog.create_or_alter_view(self.spark, self.name, query)

    def _publish(
        self,
        version: int,
        writes: Sequence[PendingWrite],
        dropping: Collection[DataFolder] = (),
    ) -> None:
        columns = {}
        for name, dtype in (
            column for write in writes for column in write.columns.items()
        ):
            if columns.setdefault(name, dtype) != dtype:
                raise ValueError(f"{name} is stored as {columns[name]}, not as {dtype}")
        folders = [
            folder
            for write in writes
            for folder in write.folders
            if folder not in dropping
        ]
        live_dirs = set(map(str, folders))
        retired = [
            file
            for write in writes
            for file in write.retired
            if dirname(file) in live_dirs
        ]
        snapshot = Snapshot(columns, folders, retired, version, self.month_of)
        files.write_version(
            self.spark, f"{self.location}/_commits", version, asdict(snapshot)
        )
        if self.name:
            self.register(snapshot)

    def _file(self) -> str:
        """Return a SQL expression for a row's file path, relative to the table location."""
        return (
            f"substring_index(_metadata.file_path, '/', {-3 if self.month_of else -2})"
        )

    def _is_live(self, write: PendingWrite) -> str:
        """Return a SQL predicate that prunes retired files during file listing."""
        return f"{self._file()} NOT IN ({', '.join(map(sql_text, write.retired))})"

    def _is_emptied(self, folder: DataFolder, snapshot: Snapshot) -> bool:
        names = files.list_child_names(self.spark, f"{self.location}/{folder}", "part-")
        return {f"{folder}/{name}" for name in names} <= set(snapshot.retired)

    def _month_folders(self, load_folder: DataFolder) -> list[DataFolder]:
        months = self._partition_values(f"{self.location}/{load_folder}", "year_month")
        return [DataFolder(load_folder.load_id, month) for month in months]

    def _partition_values(self, location: str, column: str) -> list[int]:
        names = files.list_child_names(self.spark, location, f"{column}=")
        return [int(name.removeprefix(f"{column}=")) for name in names]


def _create_writer(df: DataFrame) -> DataFrameWriter:
    # Snappy cannot compress hexadecimal keys, which would then take up over half of a table.
    return df.write.options(compression="zstd", maxRecordsPerFile=_MAX_ROWS_PER_FILE)
