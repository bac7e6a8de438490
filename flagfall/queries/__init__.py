"""Job entry points. Each takes a Spark session and a data directory and returns a DataFrame.

Queries that write data use a new warehouse under `spark.checkpoint.dir`, which isolates them from
each other and from any live warehouse. The `sql` directory contains independent reference
implementations used by the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagfall.queries import (
    bronze,
    cleaning,
    estimates,
    fact,
    graphs,
    ingestion,
    marts,
    predictions,
    quality,
    reports,
    runs,
)

QUERY_MODULES = (
    ingestion,
    bronze,
    cleaning,
    fact,
    marts,
    quality,
    runs,
    reports,
    estimates,
    graphs,
    predictions,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in all query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
