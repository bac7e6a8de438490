"""Ridge regression models for fare and duration, fitted in one pass via the normal equations."""

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import HOURS_PER_DAY, is_weekend, trip_seconds
from flagfall.functions.identity import NATURAL_KEY
from flagfall.functions.numbers import is_finite
from flagfall.functions.validity import MAX_TRIP_SECONDS
from flagfall.learning.features import (
    Category,
    CodeFeature,
    FeatureSpec,
    log_bucket,
    zone_category,
)
from flagfall.learning.holdout import (
    predict_with_saved_model,
    fit_and_save,
    ridge_penalty,
)
from flagfall.sources.scratch import materialize

STANDARD_RATE = 1

# Fares above this multiple of their rate code's median for the trip size are downweighted.
_FARE_OUTLIER_FACTOR = 4.0
# Rate codes with fewer cells than this have no reliable median and use the global one.
_MIN_TARIFF_CELLS = 3
_MAX_LOG_BUCKETS = 1025


@dataclass(frozen=True)
class Regression:
    """A `TripModel` for a target that the validation rules bound between 0 and `largest_valid`.

    `prior_weight` is the sample weight at which a rare zone's or code's effect is shrunk by half.
    `reweigh` optionally adjusts the weights of the training cells.
    """

    name: str
    actual: Column
    actual_name: str
    predicted_name: str
    features: FeatureSpec
    weight: Column
    prior_weight: float
    logarithmic: bool = False
    largest_valid: float = sys.float_info.max
    reweigh: Callable[[DataFrame], DataFrame] | None = None

    def training_cells(self, trips: DataFrame) -> DataFrame:
        target = self.actual.cast("double")
        label = F.log1p(target) if self.logarithmic else target
        cells = self.features.cells(
            trips.filter(is_finite(self.actual)), label, self.weight
        )
        return self.reweigh(cells) if self.reweigh else cells

    def train(self, cells: DataFrame, total_weight: float, location: str) -> None:
        # Drop zero-variance features: indicators of unseen values would make the system singular.
        selector = VarianceThresholdSelector(
            featuresCol="features", outputCol="varying_features"
        )
        regression = LinearRegression(
            featuresCol=selector.getOutputCol(),
            weightCol="weight",
            regParam=ridge_penalty(self.prior_weight, total_weight),
            standardization=False,
        )
        fit_and_save(self.features, cells, location, selector, regression)

    def score(self, trips: DataFrame, location: str | None) -> DataFrame:
        base_columns = [*NATURAL_KEY, self.actual.alias(self.actual_name)]
        if location is None:
            return trips.filter(F.lit(False)).select(
                *base_columns, F.lit(0.0).alias(self.predicted_name)
            )
        inputs = trips.select(*base_columns, *self.features.columns())
        prediction = F.expm1("prediction") if self.logarithmic else F.col("prediction")
        clipped = F.least(F.greatest(prediction, F.lit(0.0)), F.lit(self.largest_valid))
        scored = predict_with_saved_model(location, self.features, inputs)
        return scored.select(
            *NATURAL_KEY, self.actual_name, clipped.alias(self.predicted_name)
        )

    def quality(self, scored: DataFrame) -> Mapping[str, float | None]:
        actual = F.col(self.actual_name)
        valid_df = scored.filter(is_finite(actual))
        median = valid_df.agg(F.percentile_approx(actual, 0.5, accuracy=1000)).scalar()
        errors = valid_df.withColumn("median", median).agg(
            F.avg(F.abs(actual - F.col(self.predicted_name))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(actual - F.col("median"))).alias("error_of_best_constant"),
        )
        return errors.first().asDict()


def fare_regression() -> Regression:
    """Model the fare as a base price plus per-mile and per-minute prices for each rate code."""
    miles = F.col("trip_distance")
    minutes = trip_seconds() / 60
    return Regression(
        name="fare_model",
        actual=F.col("fare_amount"),
        actual_name="fare_amount",
        predicted_name="predicted_fare",
        features=FeatureSpec(
            numbers={"miles": miles, "minutes": minutes},
            codes={"rate": CodeFeature("rate_code_id", usual=STANDARD_RATE)},
            bands=[
                *(
                    log_bucket(amount, per_doubling=4, bands=36)
                    for amount in (miles, minutes)
                ),
                # Isolate mistyped fares in their own cells so they do not skew other cells' means.
                log_bucket("fare_amount", per_doubling=1, bands=_MAX_LOG_BUCKETS),
            ],
            slopes_by="rate",
        ),
        # Errors grow with trip length; without weights the few long trips would dominate the fit.
        weight=1 / _trip_size(miles, minutes),
        prior_weight=0.01,
        reweigh=_downweight_fare_outliers,
    )


def _trip_size(miles: Column, minutes: Column) -> Column:
    return 1 + miles + minutes / 10


def _downweight_fare_outliers(cells: DataFrame) -> DataFrame:
    """Downweight fares far above their rate code's median price for a trip of that size.

    The weight falls with the square of the excess ratio, so a mistyped fare has less influence the
    larger it is. Only ratios matter, so a uniformly expensive rate code is not penalized.
    """
    unit_price = (F.col("label") + 1) / _trip_size(F.col("miles"), F.col("minutes"))
    cells = materialize(cells.filter(is_finite(F.col("label"))), "fare-cells")
    median = F.percentile_approx(unit_price, 0.5)
    rate_median = F.when(F.count("*") >= _MIN_TARIFF_CELLS, median)
    medians_by_rate = cells.groupBy("rate").agg(rate_median.alias("usual"))
    baseline_price = F.coalesce("usual", cells.agg(median).scalar())
    weight_factor = (
        F.least(_FARE_OUTLIER_FACTOR * baseline_price / unit_price, F.lit(1.0)) ** 2
    )
    reweighted = cells.join(medians_by_rate, "rate").withColumn(
        "weight", F.col("weight") * weight_factor
    )
    return reweighted.filter(F.col("weight") > 0).drop("usual")


def duration_regression() -> Regression:
    """Model log duration as a cubic in log distance plus effects for both zones and the hour."""
    log_miles = F.log1p("trip_distance")
    # Weekend hours are separate categories from weekday hours.
    hour = F.col("pickup_hour") + is_weekend("pickup_date").cast("int") * HOURS_PER_DAY
    return Regression(
        name="duration_model",
        actual=trip_seconds(),
        actual_name="duration_seconds",
        predicted_name="predicted_seconds",
        largest_valid=float(MAX_TRIP_SECONDS),
        features=FeatureSpec(
            numbers={f"log_miles_{power}": log_miles**power for power in (1, 2, 3)},
            categories={
                "origin": zone_category("pickup_location_id"),
                "destination": zone_category("dropoff_location_id"),
                "hour": Category(hour, 2 * HOURS_PER_DAY),
            },
            bands=[log_bucket("trip_distance", per_doubling=1, bands=7)],
        ),
        weight=F.lit(1.0),
        prior_weight=2.0,
        logarithmic=True,
    )
