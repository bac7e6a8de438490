"""Numeric expressions that return the same result with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_number(value: str) -> Column:
    """Return whether a value is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full bigint range."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half up to one decimal, using integer math so ties are exact."""
    return integer_divide(numerator * 2000 + denominator, denominator * 2) / 10


def lossless_int_cast_sql(value: str, source_type: DataType, target_type: str) -> str:
    """Return SQL that casts `value` to the target integer type, or to null if the cast is lossy."""
    if isinstance(source_type, IntegralType):
        return f"try_cast({value} AS {target_type})"
    if isinstance(source_type, (FloatType, DoubleType)):
        # A cast saturates at exactly 2^63 instead of reporting an overflow.
        is_lossless = f"{value} = rint({value}) AND {value} < power(2, 63)"
    else:
        value = f"try_cast({value} AS decimal(38, 18))"
        is_lossless = f"{value} = floor({value})"
    return f"CASE WHEN {is_lossless} THEN try_cast({value} AS {target_type}) END"
