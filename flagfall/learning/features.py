"""Build feature vectors from columns. No encoder needs a pass over the trip data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.validity import MAX_ZONE_ID

_MISSING = "missing"


class Category(NamedTuple):
    """A categorical expression with `size` zero-based values. Null means the value is missing."""

    value: Column
    size: int

    def number(self) -> Column:
        """Return the integer category index, mapping null to `size`."""
        return F.coalesce(self.value, F.lit(self.size)).cast("int")


def zone_category(column: str) -> Category:
    """Return a categorical feature for a zone ID column of validated trips."""
    return Category(F.col(column), MAX_ZONE_ID + 1)


class CodeFeature(NamedTuple):
    """A column of lookup codes, one-hot encoded over null and the codes seen in training.

    Unseen codes are treated as the `usual` code.
    """

    column: str
    usual: int | None = None

    def label(self) -> Column:
        """Return the code as a string, with a placeholder for null."""
        return F.coalesce(F.col(self.column).cast("string"), F.lit(_MISSING))

    def indexer(self, cells: DataFrame, name: str) -> StringIndexerModel:
        """Build an indexer for column `name`; `usual` and unseen labels share the last index."""
        seen_labels = {label for (label,) in cells.select(name).distinct().collect()}
        labels = sorted(seen_labels - {str(self.usual)} | {_MISSING})
        return StringIndexerModel.from_labels(labels, name, f"{name}_number", "keep")


def log_bucket(amount: Column | str, per_doubling: int, bands: int) -> Category:
    """Bucket a non-negative number on a log scale; the last bucket has no upper bound."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return Category(
        F.least(F.floor(F.log2(amount + 1) * per_doubling), F.lit(bands - 1)), bands
    )


@dataclass(frozen=True)
class FeatureSpec:
    """The input features of a linear model.

    The feature named by `slopes_by` is interacted with every numeric feature, giving each of its
    values separate slopes. `bands` bucket the numeric features for `cells`, and must be fine enough
    to estimate those slopes.
    """

    numbers: Mapping[str, Column]
    categories: Mapping[str, Category] = field(default_factory=dict)
    codes: Mapping[str, CodeFeature] = field(default_factory=dict)
    bands: Sequence[Category] = ()
    slopes_by: str | None = None

    def columns(self) -> list[Column]:
        """Return the feature columns before one-hot encoding."""
        numeric_columns = [
            value.cast("double").alias(name) for name, value in self.numbers.items()
        ]
        return [*numeric_columns, *self._category_columns()]

    def cells(self, trips: DataFrame, label: Column, weight: Column) -> DataFrame:
        """Aggregate trips by category and bucket into weighted means and a total `weight`.

        Each resulting cell holds the means of the numeric features and of `label`. A linear model
        fits nearly the same on cells as on raw trips. The cell count depends on the distinct feature
        values, so the solver's cost does not grow with the number of trips that share them.
        """
        bucket_columns = (
            bucket.number().alias(f"band_{i}") for i, bucket in enumerate(self.bands)
        )
        weighted_means = (
            (F.sum(value * F.col("weight")) / F.sum("weight")).alias(name)
            for name, value in {**self.numbers, "label": label}.items()
        )
        return (
            trips.withColumn("weight", weight)
            .groupBy(*self._category_columns(), *bucket_columns)
            .agg(*weighted_means, F.sum("weight").alias("weight"))
        )

    def nominal(self, df: DataFrame) -> DataFrame:
        """Attach category cardinalities as column metadata, so MLlib need not scan for them."""
        for name, category in self.categories.items():
            ml_attr = {"type": "nominal", "num_vals": category.size + 1}
            df = df.withMetadata(name, {"ml_attr": ml_attr})
        return df

    def stages(self, cells: DataFrame) -> list[Estimator | Transformer]:
        """Return the stages that build the sparse `features` vector from the output of `nominal`."""
        indexers = [code.indexer(cells, name) for name, code in self.codes.items()]
        encoder_inputs = [
            *self.categories,
            *(indexer.getOutputCol() for indexer in indexers),
        ]
        encoder_outputs = [
            f"{name}_indicators" for name in (*self.categories, *self.codes)
        ]
        interactions = [
            Interaction(
                inputCols=[f"{self.slopes_by}_indicators", name],
                outputCol=f"{name}_slope",
            )
            for name in (self.numbers if self.slopes_by else ())
        ]
        assembler_inputs = [
            *self.numbers,
            *encoder_outputs,
            *(stage.getOutputCol() for stage in interactions),
        ]
        return [
            *indexers,
            OneHotEncoder(inputCols=encoder_inputs, outputCols=encoder_outputs),
            *interactions,
            VectorAssembler(inputCols=assembler_inputs, outputCol="features"),
        ]

    def _category_columns(self) -> list[Column]:
        index_columns = [
            category.number().alias(name) for name, category in self.categories.items()
        ]
        return [
            *index_columns,
            *(code.label().alias(name) for name, code in self.codes.items()),
        ]
