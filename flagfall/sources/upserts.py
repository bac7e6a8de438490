"""Key-based inserts and upserts into a stored table.

Keys must be non-null. In a table partitioned by month, a row's key must determine its day.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions.clock import Day
from flagfall.functions.identity import nulls_last_struct
from flagfall.operators.joins import is_broadcastable, prefilter_by_keys
from flagfall.schemas import quoted, sql_text
from flagfall.session import cached
from flagfall.sources.tables import FILE_COLUMN, Snapshot, Derived, PendingWrite, Table

_BROADCAST_KEYS = 200_000
_BROADCAST_HASHES = 1_000_000
# Files with at most this many replaced rows are rewritten without a shuffle, unless they are small.
_SMALL_REPLACED_KEY_COUNT = 10_000


class _RewriteGroup(NamedTuple):
    month: int | None
    files: list[str]


@dataclass(frozen=True)
class MergeResult:
    """An upsert's source `keys` and their `days`, the prior snapshot, and the data written."""

    keys: DataFrame
    days: list[Day]
    before: Snapshot
    written: PendingWrite


def find_new_rows(table: Table, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the table, scanning only their date range."""
    if not table.exists():
        return rows
    return rows.join(table.read_alongside(rows), list(key), "left_anti").select(
        *rows.columns
    )


def insert_new_rows(table: Table, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert and return the rows with a new key. Existing rows are left unchanged."""
    snapshot = table.state()
    write = table.draft(find_new_rows(table, rows, key))
    table.commit(write, onto=snapshot)
    return table.read_draft(write)


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    tie_break: Sequence[str] = (),
    derived: Derived = None,
) -> MergeResult:
    """Update the rows that match on `key` and insert the rest, in a single commit.

    `rows` must be unique by key. With `tie_break`, a row replaces the existing one only if it sorts
    lower on those columns, nulls last. For `derived`, see `Table.draft`.

    Source rows are compared with the existing rows in their date range before anything is written.
    A row that is unchanged or loses the tie-break causes no write, and an update rewrites only the
    file containing the old row.
    """
    snapshot, stale_files = table.state(), []
    with cached(rows):
        days = table.days_of(rows)
        scan_range = table.span(days)
        pruned_snapshot = replace(
            snapshot.within(scan_range.months),
            columns=snapshot.columns | dict(rows.dtypes),
        )
        if pruned_snapshot.folders:
            target_df = table.read_draft(pruned_snapshot, with_file=True).filter(
                scan_range.days
            )
            with _find_changes(rows, target_df, key, tie_break) as changes_df:
                write, stale_files = _write_changes(
                    table, snapshot, changes_df, key, derived
                )
        elif scan_range.months == []:
            write = PendingWrite(dict(rows.dtypes), [])
        else:
            write = table.draft(rows, derived)
    table.commit(write, retiring=stale_files, onto=snapshot)
    return MergeResult(rows.select(*key), days, snapshot, write)


def with_merge_actions(table: Table, merge: MergeResult) -> DataFrame:
    """Read the table with each row's `merge_action`, right after an upsert without a tie-break."""
    key = merge.keys.columns
    scan_range = table.span(merge.days)
    snapshot = table.state()
    existing_keys_df = (
        table.read_draft(merge.before.within(scan_range.months))
        .filter(scan_range.days)
        .select(*key)
    )
    action = (
        F.when(F.isnull("given"), "kept")
        .when(F.col("known"), "updated")
        .otherwise("inserted")
    )
    affected = snapshot.within(scan_range.months)
    unaffected = replace(
        snapshot, folders=sorted(set(snapshot.folders) - set(affected.folders))
    )
    return (
        table.read_draft(affected)
        .join(merge.keys.withColumn("given", F.lit(True)), key, "left")
        .join(existing_keys_df.withColumn("known", F.lit(True)), key, "left")
        .withColumn("merge_action", action)
        .drop("given", "known")
        .unionByName(
            table.read_draft(unaffected).withColumn("merge_action", F.lit("kept"))
        )
    )


@contextmanager
def _find_changes(
    rows: DataFrame, held: DataFrame, key: Sequence[str], tie_break: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the inserts and updates, where each update carries the old row's `FILE_COLUMN`.

    A large batch is first joined to the existing rows on key hashes alone. If few hashes match,
    only the matching rows are shuffled for comparison, and all others are known to be inserts. The
    comparison result is cached but its inputs are not, since `rows` is already cached.
    """
    values = nulls_last_struct(tie_break or held.drop(FILE_COLUMN).columns)
    should_update = (
        values < F.col("stored_values")
        if tie_break
        else values != F.col("stored_values")
    )

    def cache_changes(
        new_df: DataFrame, old_df: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        old_df = old_df.select(*key, FILE_COLUMN, values.alias("stored_values"))
        changes_df = new_df.join(old_df, list(key), "left").filter(
            F.isnull(FILE_COLUMN) | should_update
        )
        return cached(changes_df.select(*map(quoted, held.columns)))

    source_df = rows.unionByName(held.drop(FILE_COLUMN).limit(0), True)
    keys_df = rows.select(*key)
    if is_broadcastable(keys_df):
        with cache_changes(source_df, prefilter_by_keys(held, keys_df)) as changes_df:
            yield changes_df
        return
    key_hash = F.xxhash64(*key)
    source_hashes, target_hashes = (
        df.select(key_hash.alias("_key_hash")) for df in (rows, held)
    )
    with cached(
        target_hashes.join(source_hashes, "_key_hash", "left_semi")
    ) as matched_hashes:
        if matched_hashes.count() > _BROADCAST_HASHES:
            with cache_changes(source_df, held) as changes_df:
                yield changes_df
            return
        join_args = F.broadcast(matched_hashes), key_hash == F.col("_key_hash")
        with cache_changes(
            source_df.join(*join_args, "left_semi"), held.join(*join_args, "left_semi")
        ) as changes_df:
            yield changes_df.unionByName(
                source_df.join(*join_args, "left_anti"), allowMissingColumns=True
            )


def _write_changes(
    table: Table,
    snapshot: Snapshot,
    changes_df: DataFrame,
    key: Sequence[str],
    derived: Derived,
) -> tuple[PendingWrite, list[str]]:
    """Stage the changes and the unchanged rows of stale files; return the write and those files."""
    output_df = changes_df.drop(FILE_COLUMN)
    columns = dict(output_df.dtypes)

    def read_unchanged_rows(files: Sequence[str]) -> DataFrame:
        file_filter = f"{FILE_COLUMN} IN ({', '.join(map(sql_text, files))})"
        replaced_keys_df = changes_df.filter(file_filter).select(*key)
        if sum(change_counts[file] for file in files) <= _BROADCAST_KEYS:
            replaced_keys_df = F.broadcast(replaced_keys_df)
        unchanged_df = table.read_paths(files, columns).join(
            replaced_keys_df, list(key), "left_anti"
        )
        return unchanged_df.select(*map(quoted, columns))

    def copy_unchanged_rows(group: _RewriteGroup) -> PendingWrite:
        return table.draft_as_they_lie(read_unchanged_rows(group.files), group.month)

    if not (change_counts := dict(changes_df.groupBy(FILE_COLUMN).count().collect())):
        return PendingWrite(columns, []), []
    stale_files = sorted(filter(None, change_counts))
    files_to_copy = {
        file: change_counts[file]
        for file in stale_files
        if change_counts[file] <= _SMALL_REPLACED_KEY_COUNT
    }
    if files_to_copy and is_broadcastable(table.read_paths(files_to_copy, columns)):
        files_to_copy = {}
    if files_to_shuffle := [file for file in stale_files if file not in files_to_copy]:
        output_df = output_df.unionByName(read_unchanged_rows(files_to_shuffle))
    copies = run_concurrently(
        table.spark,
        copy_unchanged_rows,
        _group_files_for_rewrite(snapshot, files_to_copy),
    )
    writes = [table.draft(output_df, derived), *copies]
    return (
        PendingWrite(columns, [folder for write in writes for folder in write.folders]),
        stale_files,
    )


def _group_files_for_rewrite(
    snapshot: Snapshot, replaced_counts: Mapping[str, int]
) -> list[_RewriteGroup]:
    """Group files by month, keeping each group's replaced keys few enough to broadcast."""
    month_by_folder = {str(folder): folder.year_month for folder in snapshot.folders}
    groups, key_count = [], 0
    for month, file in sorted(
        (month_by_folder[dirname(file)], file) for file in replaced_counts
    ):
        key_count += replaced_counts[file]
        if not groups or groups[-1].month != month or key_count > _BROADCAST_KEYS:
            groups.append(_RewriteGroup(month, []))
            key_count = replaced_counts[file]
        groups[-1].files.append(file)
    return groups
