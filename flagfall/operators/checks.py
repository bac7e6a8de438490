"""Data quality checks. Each can return its violations as rows; a model's checks run together."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.concurrency import JobPool
from flagfall.operators.joins import broadcast_if_small

PASS, WARN, FAIL = "pass", "warn", "fail"

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A row-level check, defined by a predicate that is true for violating rows."""

    name: str
    column: str
    is_violated: Callable[[Models], Column]
    severity: str = FAIL

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        """Return the rows that violate the check."""
        return df.filter(self.is_violated(models))


@dataclass(frozen=True)
class GroupCheck:
    """A check defined by a query over a model that must return no rows."""

    name: str
    column: str
    violations: Callable[[DataFrame, Models], DataFrame]
    severity: str = FAIL


Check = RowCheck | GroupCheck


class CheckResult(NamedTuple):
    column_name: str
    check_name: str
    violations: int
    status: str


def not_null(column: str) -> Check:
    """Check that `column` contains no nulls."""
    return RowCheck("not_null", column, lambda _: F.isnull(column))


def unique(column: str) -> Check:
    """Check that `column` is unique, ignoring nulls. Each duplicated value is one violation."""

    def find_duplicates(df: DataFrame, _: Models) -> DataFrame:
        return (
            df.filter(F.isnotnull(column))
            .groupBy(column)
            .count()
            .filter(F.col("count") > 1)
        )

    return GroupCheck("unique", column, find_duplicates)


def accepted_values(column: str, accepted: Collection[int]) -> Check:
    """Check that `column` has only `accepted` values. Each other value is one violation."""
    return GroupCheck(
        "accepted_values",
        column,
        lambda df, _: find_unaccepted_values(df, column, accepted),
    )


def relationship(column: str, parent: str, parent_key: str) -> Check:
    """Check referential integrity: every non-null value must be a key of the `parent` model."""
    return RowCheck(
        "relationships",
        column,
        lambda models: is_orphan(column, models[parent], parent_key),
    )


def rollup_total(fact: str) -> Check:
    """Check that an aggregate's `trips` column sums to the row count of the `fact` model."""
    return GroupCheck(
        "rollup_total",
        "trips",
        lambda mart, models: compare_rollup(mart, models[fact]).filter(
            ~F.col("passed")
        ),
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Collection[int]
) -> DataFrame:
    """Return each value not in `accepted` with its `row_count`. Nulls are ignored."""
    invalid_rows = df.filter(~F.col(column).isin(*accepted))
    return invalid_rows.groupBy(column).agg(F.count("*").alias("row_count"))


def is_orphan(column: str, parent: DataFrame, parent_key: str) -> Column:
    """Return a predicate that is true where `column` is non-null and has no match in `parent`."""
    # The alias hides the parent's own columns, one of which may have the same name as `column`.
    parent_keys = broadcast_if_small(
        parent.select(parent_key).toDF("_parent_key")
    ).alias("parent")
    return (
        F.isnotnull(column)
        & ~parent_keys.filter(F.col("_parent_key") == F.col(column).outer()).exists()
    )


def compare_rollup(mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row with `mart_trips`, `fact_rows` and whether they match. Empty marts pass."""
    counts_differ = F.col("mart_trips") != F.col("fact_rows")
    return (
        mart.agg(F.sum("trips").alias("mart_trips"))
        .withColumn("fact_rows", fact.agg(F.count("*")).scalar())
        .withColumn("passed", ~counts_differ.eqNullSafe(True))
    )


def run_checks(
    df: DataFrame, checks: Sequence[Check], models: Models
) -> tuple[int, list[CheckResult]]:
    """Return a model's row count and the result of each check. All row checks share one scan."""

    def count_group_violations(check: GroupCheck) -> int:
        return check.violations(df, models).count()

    with JobPool(df.sparkSession) as pool:
        futures = {
            c: pool.submit(count_group_violations, c)
            for c in checks
            if isinstance(c, GroupCheck)
        }
        row_count, violation_counts = _count_violations(
            df, [c for c in checks if c not in futures], models
        )
        violation_counts |= {
            check: future.result() for check, future in futures.items()
        }
    return row_count, [
        _build_check_result(check, violation_counts[check]) for check in checks
    ]


def _count_violations(
    df: DataFrame, checks: Sequence[RowCheck], models: Models
) -> tuple[int, dict[Check, int]]:
    """Return the total row count and the number of rows that violate each check."""
    flags = {f"check_{n}": check.is_violated(models) for n, check in enumerate(checks)}
    counts = df.withColumns(flags).selectExpr(
        "count(*)", *(f"count_if({f})" for f in flags)
    )
    [(row_count, *violations)] = counts.collect()
    return row_count, dict(zip(checks, violations, strict=True))


def _build_check_result(check: Check, violations: int) -> CheckResult:
    return CheckResult(
        check.column, check.name, violations, check.severity if violations else PASS
    )
