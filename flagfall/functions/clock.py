"""Wall-clock arithmetic on timestamps without a time zone (`timestamp_ntz`).

`timestampdiff`, `date_trunc` and a cast to `timestamp` first convert to the session time zone,
which shifts times that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date string as formatted by Spark. Bad timestamps can exceed Python's maximum year, 9999.
type Day = str

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000

# A whole number of days, large enough to shift the epoch from 1970 to before year 1.
_EPOCH_OFFSET_MICROS = 720_000 * HOURS_PER_DAY * SECONDS_PER_HOUR * MICROS_PER_SECOND


def epoch_micros(column: str) -> str:
    """Return SQL for the wall-clock microseconds since 1970-01-01."""
    # With any format argument, `to_timestamp_ltz` keeps the underlying value and applies no time zone.
    return f"unix_micros(to_timestamp_ltz({column}, 'yyyy'))"


TRIP_MICROS = f"try_subtract({epoch_micros('dropoff_at')}, {epoch_micros('pickup_at')})"
TRIP_SECONDS = f"({TRIP_MICROS} DIV {MICROS_PER_SECOND})"


def timestamp_ntz_literal(value: date | str) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def trip_seconds() -> Column:
    """Return the duration from pickup to dropoff in whole seconds."""
    return F.expr(TRIP_SECONDS)


def to_ordinal_micros(column: str) -> Column:
    """Return microseconds since a midnight before year 1, so the result is always positive."""
    return F.expr(f"{epoch_micros(column)} + {_EPOCH_OFFSET_MICROS}")


def to_ordinal_seconds(column: str) -> Column:
    """Like `to_ordinal_micros`, but in whole seconds."""
    return F.expr(
        f"({epoch_micros(column)} + {_EPOCH_OFFSET_MICROS}) DIV {MICROS_PER_SECOND}"
    )


def iso_weekday(column: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(column) + 1


def is_weekend(column: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return iso_weekday(column) >= 6


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(date({column}), 'month')")


def month_number(column: str) -> Column:
    """Return the month of a date or timestamp as a YYYYMM integer."""
    return F.expr(f"year({column}) * 100 + month({column})")


def month_label(column: str) -> Column:
    """Return the month of a date or timestamp as a YYYY-MM string."""
    date_str = F.col(column).cast("date").cast("string")
    return F.left(date_str, F.length(date_str) - len("-DD"))


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = F.col(column).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(column))


def is_on_days(column: str, days: Iterable[Day]) -> Column:
    """Return whether a date or timestamp falls on any of the given days."""
    date_literals = ", ".join(f"DATE'{day}'" for day in days)
    return F.expr(f"date({column}) IN ({date_literals})" if date_literals else "FALSE")
