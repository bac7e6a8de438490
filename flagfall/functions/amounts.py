"""Expressions that reconcile a trip's total amount with its price components."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price components in summation order. The order matters: floating-point rounding determines
# whether a difference of exactly one cent exceeds the tolerance.
COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
TOLERANCE = 0.01


def component_sum() -> Column:
    """Return the unrounded sum of the components, or null if any component is null."""
    return reduce(add, map(F.col, COMPONENTS))


def amount_gap() -> Column:
    """Return the sum of the components minus `total_amount`."""
    return component_sum() - F.col("total_amount")


def is_mismatched() -> Column:
    """Return whether the absolute gap exceeds the tolerance. False for a null or NaN component."""
    return F.nanvl(F.abs(amount_gap()), F.lit(0.0)) > TOLERANCE
