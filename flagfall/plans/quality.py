"""Data quality checks for each warehouse model."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from flagfall.functions.amounts import is_mismatched
from flagfall.operators import checks
from flagfall.operators.checks import FAIL, PASS, WARN, Check, CheckResult, Models
from flagfall.operators.dimensions import DIMENSION_KEYS, FOREIGN_KEYS

log = logging.getLogger(__name__)

ACCEPTED_PAYMENT_TYPES = range(7)

OK, FAILED, SKIPPED = "ok", "failed", "skipped"


def _primary_key_checks(column: str) -> list[Check]:
    return [checks.not_null(column), checks.unique(column)]


CHECKS: dict[str, list[Check]] = {
    "stg_yellow_trips": [checks.not_null("pickup_at"), checks.not_null("dropoff_at")],
    "stg_taxi_zones": _primary_key_checks("zone_id"),
    "dim_date": _primary_key_checks("date_key"),
    "dim_zone": _primary_key_checks("zone_id"),
    "dim_vendor": _primary_key_checks("vendor_id"),
    "dim_payment_type": [
        *_primary_key_checks("payment_type_id"),
        checks.accepted_values("payment_type_id", ACCEPTED_PAYMENT_TYPES),
    ],
    "dim_rate_code": _primary_key_checks("rate_code_id"),
    "fct_trips": [
        *_primary_key_checks("trip_key"),
        *(
            checks.relationship(key, dim, DIMENSION_KEYS[dim])
            for key, dim in FOREIGN_KEYS.items()
        ),
        # Vendors omit surcharges from their totals. This cannot be fixed here, so only warn.
        checks.RowCheck(
            "amount_total", "total_amount", lambda _: is_mismatched(), severity=WARN
        ),
    ],
    "agg_daily_kpis": [checks.rollup_total("fct_trips")],
    "agg_pickup_zone": [checks.rollup_total("fct_trips")],
    "agg_hour_of_day": [checks.rollup_total("fct_trips")],
}


class CheckFailure(RuntimeError):
    """Raised when stored data fails a blocking data quality check."""


@dataclass(frozen=True)
class ModelReport:
    """A model's status and check results. `row_count` is None if the model does not exist."""

    model: str
    status: str
    row_count: int | None
    results: list[CheckResult] = field(default_factory=list)

    @property
    def violations(self) -> int | None:
        """Total violations across all checks, or None if the checks were skipped."""
        return (
            None if self.status == SKIPPED else sum(r.violations for r in self.results)
        )

    @property
    def is_sound(self) -> bool:
        """Whether downstream models may be built. Warnings are non-blocking."""
        return self.status in (OK, WARN)

    def require_sound(self) -> None:
        """Raise `CheckFailure` if the model failed a check or was skipped."""
        if not self.is_sound:
            failures = [result for result in self.results if result.status == FAIL]
            raise CheckFailure(f"{self.model} is {self.status}: {failures}")


def check_model(
    name: str, models: Models, only: Collection[str] | None = None
) -> ModelReport:
    """Run a model's checks, optionally limited to those named in `only`, and log any violations."""
    selected_checks = [
        check for check in CHECKS[name] if only is None or check.name in only
    ]
    row_count, results = checks.run_checks(models[name], selected_checks, models)
    for result in results:
        if result.status != PASS:
            level = logging.ERROR if result.status == FAIL else logging.WARNING
            log.log(level, "%s.%s: %s has %d violations (%s)", name, *result)
    check_statuses = {result.status for result in results}
    status = (
        FAILED if FAIL in check_statuses else WARN if WARN in check_statuses else OK
    )
    return ModelReport(name, status, row_count, results)


def verdict(reports: Iterable[ModelReport]) -> str:
    """Return `PASS` if every model was built and none failed a check, otherwise `FAIL`."""
    return PASS if all(report.is_sound for report in reports) else FAIL
