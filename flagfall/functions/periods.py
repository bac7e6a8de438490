"""Helpers for Bronze partitions, identified by the `year` and `month` strings of their source file.

The filters compare those two columns with plain literals. Such predicates are pushed down to the
catalog and the Parquet statistics, so excluded partitions are pruned without being read.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.schemas import PARTITION_SCHEMA, sql_text

Period = tuple[str, str]


def period_from_date(day: date) -> Period:
    """Return the source partition for valid trips on the given date."""
    return f"{day.year:04d}", f"{day.month:02d}"


def period_number(period: Period) -> int | None:
    """Convert a partition to a YYYYMM integer, or None if it is not in YYYY and MM format."""
    return (
        int("".join(period))
        if re.fullmatch("[0-9]{4}/[0-9]{2}", "/".join(period))
        else None
    )


def period_from_number(year_month: int) -> Period:
    """Convert a YYYYMM integer to a partition."""
    return f"{year_month // 100:04d}", f"{year_month % 100:02d}"


def periods_in(raw: DataFrame) -> list[Period]:
    """Return the distinct partitions in `raw`, one per monthly file, sorted lexicographically."""
    return sorted(map(tuple, raw.select(*PARTITION_SCHEMA).distinct().collect()))


def with_partition_columns(df: DataFrame, period: Period) -> DataFrame:
    """Add the `year` and `month` partition columns for a monthly file's period."""
    return df.withColumns(dict(zip(PARTITION_SCHEMA, map(F.lit, period), strict=True)))


def in_periods_sql(periods: Iterable[Period]) -> str:
    """Return a SQL predicate that matches raw rows in any of the given partitions."""
    months_by_year = defaultdict(list)
    for year, month in sorted(periods):
        months_by_year[sql_text(year)].append(sql_text(month))
    predicates = (
        f"year = {year} AND month IN ({', '.join(months)})"
        for year, months in months_by_year.items()
    )
    return f"({' OR '.join(predicates) or 'FALSE'})"


def from_period_sql(start_period: Period) -> str:
    """Return a SQL predicate that matches raw rows in `start_period` or a later partition."""
    year, month = map(sql_text, start_period)
    return f"(year > {year} OR year = {year} AND month >= {month})"


def through_period_sql(end_period: Period) -> str:
    """Return a SQL predicate that matches raw rows in `end_period` or an earlier partition."""
    year, month = map(sql_text, end_period)
    return f"(year < {year} OR year = {year} AND month <= {month})"
