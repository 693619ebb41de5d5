"""Risk labels and two ways to handle class imbalance: class weights and resampling."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, size

from emberline.functions.columns import constant, quote
from emberline.functions.names import require_columns
from emberline.functions.numbers import parse_risk_class
from emberline.operators.sampling import uniform_hash
from emberline.schema import N_CLASSES, RISK_CLASSES, RISK_TARGET, SEED

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def filter_labelled(cases: DataFrame, target: str = RISK_TARGET) -> DataFrame:
    """Keep rows whose target is a class from 1 to 10, and convert the target to an integer ``label`` column."""
    require_columns(cases.columns, [target], "the training table")
    label = col(quote(target))
    if dict(cases.dtypes)[target] not in _INTEGER_TYPES:
        label = parse_risk_class(label.cast("string"))
    labelled_df = cases.filter(label.between(1, N_CLASSES))
    return labelled_df.withColumn(target, label.cast("int")).withColumnRenamed(
        target, "label"
    )


@dataclass(frozen=True)
class ClassBalance:
    """Row counts for the ten classes, and the class weights derived from them."""

    counts: list[int]

    @classmethod
    def fit(cls, df: DataFrame) -> "ClassBalance":
        """Count the rows per ``label``."""
        label_counts = dict(df.groupBy("label").count().collect())
        return cls([label_counts.get(label, 0) for label in RISK_CLASSES])

    @property
    def balanced(self) -> list[float]:
        """Inverse-frequency class weights whose sum over all rows is the row count. Empty classes get weight 1."""
        n_present = sum(count > 0 for count in self.counts)
        return [
            sum(self.counts) / (n_present * count) if count else 1.0
            for count in self.counts
        ]

    @property
    def normalised(self) -> list[float]:
        """The balanced weights, scaled to a mean of 1 across the ten classes."""
        mean = sum(self.balanced) / N_CLASSES
        return [weight / mean for weight in self.balanced]

    def weight(self, *, normalised: bool = False) -> Column:
        """Return the class weight for each row's ``label``."""
        weights = self.normalised if normalised else self.balanced
        return element_at(constant(weights, "array<double>"), col("label"))

    def n_draws(self, seed: int = SEED) -> Column:
        """Return the number of times each row is drawn in a class-balanced resample with replacement.

        Each count is Poisson-distributed with the row's balanced weight as its mean, so rows are sampled independently.
        """
        cdf_tables = constant(
            [_poisson_cdf_table(weight) for weight in self.balanced],
            "array<struct<least:bigint, cumulative:array<double>>>",
        )
        cdf_table = element_at(cdf_tables, col("label"))
        uniform_draw = uniform_hash(seed=seed)
        return cdf_table["least"] + size(
            F.filter(cdf_table["cumulative"], lambda prob: prob <= uniform_draw)
        )


def _poisson_cdf_table(mean: float) -> dict:
    """Build a Poisson CDF lookup table, truncating tails with negligible probability."""
    half_width = 8 * math.sqrt(mean) + 8
    min_count = max(0, math.floor(mean - half_width))
    log_ratios = np.log(mean / np.arange(min_count + 1, math.ceil(mean + half_width)))
    log_mass = np.concatenate([[0.0], np.cumsum(log_ratios)])
    mass = np.exp(log_mass - log_mass.max())
    return {"least": min_count, "cumulative": (np.cumsum(mass) / mass.sum()).tolist()}
