"""Predict the probability that a rider who pays by card tips at least 20% of the fare."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import HOURS_PER_DAY
from flagfall.functions.identity import NATURAL_KEY
from flagfall.functions.numbers import is_finite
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
from flagfall.operators.marts import CARD_PAYMENT

_PRIOR_WEIGHT = 15.0
# The L2 penalty makes the loss strictly convex, so the solver always converges to this tolerance.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 2**31 - 1
_PROBABILITY_DIGITS = 4


class TipClassifier:
    """A `TripModel` using logistic regression on pickup zone, hour, vendor and fare bucket."""

    name = "tip_model"

    def __init__(self) -> None:
        fare_bucket = log_bucket("fare_amount", per_doubling=3, bands=24)
        self.features = FeatureSpec(
            numbers={"fare_level": fare_bucket.value},
            categories={
                "origin": zone_category("pickup_location_id"),
                "hour": Category(F.col("pickup_hour"), HOURS_PER_DAY),
                "fare_band": fare_bucket,
            },
            codes={"vendor": CodeFeature("vendor_id")},
        )

    def _card_trips(self, trips: DataFrame) -> DataFrame:
        """Filter to valid card payments and add the `generous` label; cash tips are not recorded."""
        fare = F.col("fare_amount")
        tip = F.col("tip_amount")
        is_card_payment = F.col("payment_type_id") == CARD_PAYMENT
        valid_df = trips.filter(
            is_card_payment & is_finite(fare) & (fare > 0) & is_finite(tip)
        )
        return valid_df.withColumn("generous", tip * 5 >= fare)

    def training_cells(self, trips: DataFrame) -> DataFrame:
        label = F.col("generous").cast("double")
        return self.features.cells(self._card_trips(trips), label, weight=F.lit(1.0))

    def train(self, cells: DataFrame, total_weight: float, location: str) -> None:
        regression = LogisticRegression(
            weightCol="weight",
            regParam=ridge_penalty(_PRIOR_WEIGHT, total_weight),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        # A cell's label is its fraction of positives, so expand it into one weighted row per class.
        stack_expr = (
            "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
        )
        train_df = cells.selectExpr("* EXCEPT (label, weight)", stack_expr).filter(
            "weight > 0"
        )
        fit_and_save(self.features, train_df, location, regression)

    def score(self, trips: DataFrame, location: str | None) -> DataFrame:
        df = self._card_trips(trips).select(
            *NATURAL_KEY, "generous", *self.features.columns()
        )
        if location is None:
            df = df.filter(F.lit(False)).withColumn("probability", F.lit(0.0))
        else:
            df = predict_with_saved_model(location, self.features, df)
            df = df.withColumn("probability", vector_to_array(F.col("probability"))[1])
        return df.select(*NATURAL_KEY, "generous", "probability")

    def quality(self, scored: DataFrame) -> Mapping[str, float | None]:
        if scored.isEmpty():
            return {"area_under_roc": None}
        histogram = scored.groupBy(
            F.round("probability", _PROBABILITY_DIGITS).alias("rawPrediction"),
            F.col("generous").cast("double").alias("label"),
        ).count()
        evaluator = BinaryClassificationEvaluator(weightCol="count", numBins=0)
        return {"area_under_roc": evaluator.evaluate(histogram)}
