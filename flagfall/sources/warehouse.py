"""Warehouse layout: a directory of tables with one catalog namespace per layer."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.identity import SORT_KEY
from flagfall.schemas import sql_text
from flagfall.sources import catalog, files
from flagfall.sources.bronze import Bronze
from flagfall.sources.tables import Table

RAW = None
STAGING = "staging"
MARTS = "marts"
AUDIT = "audit"
ANALYTICS = "analytics"
LAYERS = (RAW, STAGING, MARTS, AUDIT, ANALYTICS)


def get_layer_namespace(target: str, layer: str | None) -> str:
    """Return `<target>_<layer>`, trimmed and lowercased. The raw layer uses `<target>` alone."""
    name = "_".join(
        part.strip().lower() for part in (target, layer) if part is not None
    )
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} cannot name a namespace: use letters, digits and underscores"
        )
    return name


class Warehouse:
    """Access to the tables under `location`. Targets such as `dev` and `prod` never share a table."""

    def __init__(self, spark: SparkSession, location: str, target: str) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.target = target
        self._created: set[str] = set()

    def folder(self, layer: str | None, name: str) -> str:
        """Return the storage path for `name` in the given layer."""
        return f"{self.location}/{get_layer_namespace(self.target, layer)}/{name}"

    def sql_name(self, layer: str | None, name: str) -> str:
        """Return the qualified name of a table or view, creating its namespace on first use."""
        namespace = get_layer_namespace(self.target, layer)
        if namespace not in self._created:
            location = sql_text(f"{self.location}/{namespace}")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
            )
            self._created.add(namespace)
        return f"{namespace}.{name}"

    def table(self, layer: str | None, name: str, month_of: str | None = None) -> Table:
        """Return a handle to a table in the given layer. The table need not exist yet."""
        return Table(
            self.spark, self.folder(layer, name), month_of, self.sql_name(layer, name)
        )

    def store(self, layer: str | None, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(layer, name)
        table.replace(df)
        return table.read()

    def find(self, layer: str | None, name: str) -> DataFrame | None:
        """Read a stored table or published view, or return None if neither exists."""
        table = self.table(layer, name)
        if table.exists():
            return table.read()
        return (
            self.spark.table(table.name)
            if self.spark.catalog.tableExists(table.name)
            else None
        )

    def stored_tables(self) -> list[Table]:
        """List all written tables, including those not registered in this session's catalog."""
        return [
            self.table(layer, name, state.month_of)
            for layer in LAYERS
            for name in files.list_child_names(self.spark, self.folder(layer, ""))
            if (state := Table(self.spark, self.folder(layer, name)).state()).version
        ]

    def fact(self) -> Table:
        """Return the trip fact table, partitioned by pickup month.

        The sort key spreads out trips that share a timestamp to avoid skew.
        """
        table = self.table(MARTS, "fct_trips", month_of="pickup_date")
        return replace(table, order=SORT_KEY)

    def bronze(self, location: str | None = None) -> Bronze:
        """Return the Bronze table, stored inside the warehouse unless `location` is given."""
        name = "bronze_trips"
        return Bronze(
            self.spark, self.sql_name(RAW, name), location or self.folder(RAW, name)
        )

    def publish_view(
        self, name: str, source: str, expressions: Sequence[str]
    ) -> DataFrame:
        """Create or update a staging view over the catalog table `source`, and read it."""
        view = self.sql_name(STAGING, name)
        catalog.create_or_alter_view(
            self.spark, view, f"SELECT {', '.join(expressions)} FROM {source}"
        )
        return self.spark.table(view)
