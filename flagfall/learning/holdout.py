"""Train and save a model, then evaluate it on a time-based holdout set."""

import logging
from collections.abc import Mapping
from datetime import date
from typing import Protocol
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.learning.features import FeatureSpec
from flagfall.session import cached
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import Table
from flagfall.sources.warehouse import ANALYTICS, Warehouse

log = logging.getLogger(__name__)

_METRICS_LOG_SCHEMA = {
    "model": "string",
    "location": "string",
    "trained_before": "date",
    "metric": "string",
    "value": "double",
}


class TripModel(Protocol):
    """A model that makes per-trip predictions."""

    name: str

    def training_cells(self, trips: DataFrame) -> DataFrame:
        """Return the aggregated training data: features, `label` and `weight`."""

    def train(self, cells: DataFrame, total_weight: float, location: str) -> None:
        """Fit the model and save it to `location`."""

    def score(self, trips: DataFrame, location: str | None) -> DataFrame:
        """Return each trip's key, actual value and prediction; empty if `location` is None."""

    def quality(self, scored: DataFrame) -> Mapping[str, float | None]:
        """Compute evaluation metrics for the predictions."""


def split_by_date(fact: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before `cutoff` and those on or after it."""
    is_before_cutoff = F.col("pickup_date") < cutoff
    return fact.filter(is_before_cutoff), fact.filter(~is_before_cutoff)


def ridge_penalty(prior_weight: float, total_weight: float) -> float:
    """Return an L2 penalty that shrinks with more data, floored to keep the system solvable."""
    return max(prior_weight / total_weight, 1e-7)


def fit_and_save(
    features: FeatureSpec, cells: DataFrame, location: str, *stages: Estimator
) -> None:
    """Fit a pipeline of the feature encoders followed by `stages`, and save it to `location`."""
    with cached(features.nominal(cells)) as train_df:
        Pipeline(stages=[*features.stages(train_df), *stages]).fit(train_df).save(
            location
        )


def predict_with_saved_model(
    location: str, features: FeatureSpec, df: DataFrame
) -> DataFrame:
    """Add a saved model's predictions to `df`, which must contain its feature columns."""
    return PipelineModel.load(location).transform(features.nominal(df))


def get_metrics_table(warehouse: Warehouse) -> Table:
    """Return the table of holdout metrics, with one row per saved model and metric."""
    return warehouse.table(ANALYTICS, "model_quality")


def log_model_metrics(
    warehouse: Warehouse,
    model_name: str,
    location: str,
    cutoff: date,
    metrics: Mapping[str, float | None],
) -> None:
    """Log a model's holdout metrics and record them in the metrics table."""
    log.info("%s on trips from %s: %s", model_name, cutoff, dict(metrics))
    metadata = {"model": model_name, "location": location, "trained_before": cutoff}
    entries = [
        {**metadata, "metric": metric, "value": value}
        for metric, value in metrics.items()
    ]
    get_metrics_table(warehouse).record(entries, _METRICS_LOG_SCHEMA)


def train_and_score(
    warehouse: Warehouse,
    model: TripModel,
    train_df: DataFrame,
    test_df: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on `train_df`, the trips before `cutoff`; store and return predictions for `test_df`.

    If there is no training data, no model is saved and the result is empty.
    """
    cells = materialize(model.training_cells(train_df), "training-cells")
    [(total_weight,)] = cells.agg(F.sum("weight")).collect()
    if not total_weight:
        return model.score(test_df, None)
    location = warehouse.folder(ANALYTICS, f"{model.name}/{uuid4().hex}")
    model.train(cells, total_weight, location)
    scored = warehouse.store(
        ANALYTICS, f"{model.name}_scores", model.score(test_df, location)
    )
    log_model_metrics(warehouse, model.name, location, cutoff, model.quality(scored))
    return scored
