"""Definitions of the eleven warehouse models: their dependencies and how each is materialized."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from flagfall.operators import dimensions, marts, staging
from flagfall.plans import fact_loads
from flagfall.sources.bronze import RawTable
from flagfall.sources.warehouse import MARTS, RAW, STAGING, Warehouse


@dataclass(frozen=True)
class BuildInputs:
    """Inputs to a build. Each model's stored DataFrame is added to `built` once it is written."""

    warehouse: Warehouse
    bronze: RawTable
    lookups: Mapping[str, DataFrame]
    full_refresh: bool
    calendar_days: tuple[date, date]
    built: dict[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class Model:
    """A warehouse model. `store` writes it and returns the stored result.

    The model is built only if every model in `depends_on` was built without failing a check. Its
    own checks also wait for the models in `checked_against` to finish, regardless of their status.
    """

    name: str
    layer: str
    depends_on: tuple[str, ...]
    store: Callable[[BuildInputs], DataFrame]
    checked_against: tuple[str, ...] = ()


def publish_staged_trips(warehouse: Warehouse, bronze_table: str) -> DataFrame:
    """Create the trips staging view over a raw catalog table."""
    added_columns = staging.get_added_columns(warehouse.spark.table(bronze_table))
    columns = staging.build_select_list(staging.STAGED_TRIP_COLUMNS, added_columns)
    return warehouse.publish_view("stg_yellow_trips", bronze_table, columns)


def publish_staged_zones(warehouse: Warehouse, taxi_zones_df: DataFrame) -> DataFrame:
    """Write the zone lookup unmodified and create its staging view."""
    warehouse.table(RAW, "taxi_zones").replace(taxi_zones_df)
    return _publish_zones_view(warehouse)


def register_warehouse_tables(warehouse: Warehouse, bronze: RawTable) -> None:
    """Register all stored tables and staging views in a catalog that does not have them yet."""
    for table in warehouse.stored_tables():
        table.register(table.state())
    publish_staged_trips(warehouse, bronze.name)
    if warehouse.table(RAW, "taxi_zones").exists():
        _publish_zones_view(warehouse)


def _publish_zones_view(warehouse: Warehouse) -> DataFrame:
    columns = staging.build_select_list(staging.STAGED_ZONE_COLUMNS)
    return warehouse.publish_view(
        "stg_taxi_zones", warehouse.sql_name(RAW, "taxi_zones"), columns
    )


def _load_fact(run: BuildInputs) -> DataFrame:
    fact = run.warehouse.fact()
    load_fn = fact_loads.rebuild if run.full_refresh else fact_loads.load_incrementally
    # The load applies the same staging logic as the view, but prunes partitions first.
    load_fn(fact, run.bronze.read())
    return fact.read()


def _stage_trips(run: BuildInputs) -> DataFrame:
    return publish_staged_trips(run.warehouse, run.bronze.name)


def _stage_zones(run: BuildInputs) -> DataFrame:
    return publish_staged_zones(run.warehouse, run.lookups["taxi_zones"])


def _store_calendar(run: BuildInputs) -> DataFrame:
    calendar_df = dimensions.calendar(run.warehouse.spark, *run.calendar_days)
    return run.warehouse.store(MARTS, "dim_date", calendar_df)


def _make_lookup_model(name: str) -> Model:
    lookup_name = dimensions.CODE_LOOKUPS[name]
    return Model(
        name,
        MARTS,
        (),
        lambda run: run.warehouse.store(MARTS, name, run.lookups[lookup_name]),
    )


def _make_derived_model(
    name: str, transform: Callable[..., DataFrame], *depends_on: str
) -> Model:
    def store(run: BuildInputs) -> DataFrame:
        return run.warehouse.store(
            MARTS, name, transform(*(run.built[dep] for dep in depends_on))
        )

    return Model(name, MARTS, depends_on, store)


# Listed in topological order: each model follows its dependencies.
MODELS = {
    model.name: model
    for model in (
        Model("stg_yellow_trips", STAGING, (), _stage_trips),
        Model("stg_taxi_zones", STAGING, (), _stage_zones),
        Model("dim_date", MARTS, (), _store_calendar),
        _make_derived_model("dim_zone", lambda zones_df: zones_df, "stg_taxi_zones"),
        _make_lookup_model("dim_vendor"),
        _make_lookup_model("dim_payment_type"),
        _make_lookup_model("dim_rate_code"),
        Model(
            "fct_trips",
            MARTS,
            ("stg_yellow_trips",),
            _load_fact,
            (*dimensions.DIMENSION_KEYS,),
        ),
        _make_derived_model("agg_daily_kpis", marts.daily_kpis, "fct_trips"),
        _make_derived_model(
            "agg_pickup_zone", marts.pickups_by_zone, "fct_trips", "dim_zone"
        ),
        _make_derived_model("agg_hour_of_day", marts.trips_by_hour, "fct_trips"),
    )
}
