"""Main build: verify Bronze, then write and validate each model before its dependents run."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.concurrency import JobPool, run_concurrently
from flagfall.operators.dimensions import CALENDAR_START, CALENDAR_END
from flagfall.plans.ingest import ingest_landing, get_ingest_log_table
from flagfall.plans.models import MODELS, BuildInputs, Model, register_warehouse_tables
from flagfall.plans.quality import CHECKS, SKIPPED, ModelReport, check_model, verdict
from flagfall.sources.bronze import Bronze, RawTable
from flagfall.sources.tables import Table
from flagfall.sources.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = {
    "run_no": "int",
    "verdict": "string",
    "model": "string",
    "layer": "string",
    "status": "string",
    "row_count": "bigint",
    "violations": "bigint",
    "checks": "array<struct<column_name:string,check_name:string,violations:bigint,status:string>>",
}


@dataclass(frozen=True)
class BuildReport:
    """The outcome of one run, as recorded in the run log."""

    run_no: int
    verdict: str
    models: dict[str, ModelReport]


def get_run_log_table(warehouse: Warehouse) -> Table:
    """Return the run log: one row per completed run and model, with verdict and check results."""
    return warehouse.table(AUDIT, "run_log")


def read_model_results(warehouse: Warehouse, run_no: int) -> DataFrame:
    """Return each model's status, resulting row count and violation count for a run."""
    entries_df = get_run_log_table(warehouse).read().filter(F.col("run_no") == run_no)
    return entries_df.select("model", "layer", "status", "row_count", "violations")


def read_check_results(warehouse: Warehouse, run_no: int) -> DataFrame:
    """Return one row per check executed in a run."""
    entries_df = get_run_log_table(warehouse).read().filter(F.col("run_no") == run_no)
    return entries_df.select("model", F.inline("checks"))


def build_warehouse(
    warehouse: Warehouse,
    bronze: RawTable,
    lookups: Mapping[str, DataFrame],
    *,
    full_refresh: bool = False,
    keep_going: bool = False,
    calendar_days: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
    on_stored: Callable[[str], None] | None = None,
) -> BuildReport:
    """Build or update every model and log the run. Handles initial runs, reruns and restarts.

    The fact table is loaded incrementally from its high-water mark unless `full_refresh` is set;
    all other models are overwritten. A model that fails a check is not rolled back, and its
    downstream models are skipped. All models are skipped if Bronze is empty. `keep_going` disables
    skipping in both cases so that every check runs. `on_stored` is called with each model's name
    after it is written and before it is checked.
    """
    inputs = BuildInputs(warehouse, bronze, lookups, full_refresh, calendar_days)
    has_input = bronze.is_present()
    if not has_input:
        log.error("%s has no partition; ingest a month first", bronze.name)

    def build_model(
        model: Model, prior_futures: Mapping[str, Future[ModelReport]]
    ) -> ModelReport:
        upstream_reports = [prior_futures[name].result() for name in model.depends_on]
        if not keep_going and not (
            has_input and all(report.is_sound for report in upstream_reports)
        ):
            return _report_skipped_model(warehouse, model)
        inputs.built[model.name] = model.store(inputs)
        if on_stored:
            on_stored(model.name)
        for name in model.checked_against:
            prior_futures[name].result()
        # If the zone dimension was skipped, validate trips against the staged zones instead.
        return check_model(
            model.name, {"dim_zone": inputs.built.get("stg_taxi_zones"), **inputs.built}
        )

    # Build independent models concurrently.
    futures: dict[str, Future[ModelReport]] = {}
    with JobPool(warehouse.spark, len(MODELS)) as pool:
        for name, model in MODELS.items():
            futures[name] = pool.submit(build_model, model, dict(futures))
    return _record(
        warehouse, {name: future.result() for name, future in futures.items()}
    )


def ingest_and_build(
    landing_dir: str,
    warehouse: Warehouse,
    lookups: Mapping[str, DataFrame],
    bronze: Bronze | None = None,
    **options: Any,
) -> BuildReport:
    """Ingest new uploads, then build and validate the marts. `options` go to `build_warehouse`."""
    bronze = bronze or warehouse.bronze()
    ingest_landing(landing_dir, bronze, get_ingest_log_table(warehouse))
    return build_warehouse(warehouse, bronze, lookups, **options)


def check_warehouse(warehouse: Warehouse, bronze: RawTable) -> list[ModelReport]:
    """Run data quality checks on the stored models, skipping any that do not exist.

    Violations are written to the audit table `<model>_<column>_<check>`, which is emptied when the
    check later passes.
    """
    register_warehouse_tables(warehouse, bronze)
    model_dfs = {
        name: warehouse.find(model.layer, name) for name, model in MODELS.items()
    }
    stored_dfs = {name: df for name, df in model_dfs.items() if df is not None}

    def validate_model(model: Model) -> ModelReport:
        if not stored_dfs.keys() >= {model.name, *model.checked_against}:
            return _report_skipped_model(warehouse, model)
        report = check_model(model.name, stored_dfs)
        for check, result in zip(CHECKS[model.name], report.results, strict=True):
            audit_table = warehouse.table(
                AUDIT, f"{model.name}_{check.column}_{check.name}"
            )
            if result.violations or audit_table.exists():
                audit_table.replace(
                    check.violations(stored_dfs[model.name], stored_dfs)
                )
        return report

    return run_concurrently(warehouse.spark, validate_model, MODELS.values())


def _report_skipped_model(warehouse: Warehouse, model: Model) -> ModelReport:
    existing_df = warehouse.find(model.layer, model.name)
    return ModelReport(
        model.name, SKIPPED, None if existing_df is None else existing_df.count()
    )


def _record(warehouse: Warehouse, reports: dict[str, ModelReport]) -> BuildReport:
    log_table = get_run_log_table(warehouse)
    build_report = BuildReport(
        log_table.state().version + 1, verdict(reports.values()), reports
    )
    entries = [
        {
            "run_no": build_report.run_no,
            "verdict": build_report.verdict,
            "model": name,
            "layer": MODELS[name].layer,
            "status": report.status,
            "row_count": report.row_count,
            "violations": report.violations,
            "checks": [result._asdict() for result in report.results],
        }
        for name, report in reports.items()
    ]
    log_table.record(entries, _RUN_LOG_SCHEMA)
    log.info("run %d: %s", build_report.run_no, build_report.verdict)
    return build_report
