"""Business rules on scores: predicted classes, risk levels, churn segments and ranked reasons."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from emberline.functions.columns import name_at

# Inclusive lower bounds for churn segments and inclusive upper bounds for risk levels.
HIGH_CHURN_THRESHOLD = 0.7
MID_CHURN_THRESHOLD = 0.4
LOW_RISK_MAX_CLASS = 3
MEDIUM_RISK_MAX_CLASS = 7

N_REASONS = 3


def most_probable_class(probs: Column) -> Column:
    """Return the one-based class with the highest probability, choosing the lowest class on ties."""
    return array_position(probs, array_max(probs)).cast("int")


def risk_level(score: Column) -> Column:
    """Map a risk score to ``Low``, ``Medium`` or ``High``, preserving nulls."""
    return (
        when(score <= LOW_RISK_MAX_CLASS, "Low")
        .when(score <= MEDIUM_RISK_MAX_CLASS, "Medium")
        .when(score.isNotNull(), "High")
    )


def churn_segment(p_churn: Column) -> Column:
    """Map a churn probability to ``High``, ``Mid`` or ``Low``, preserving nulls."""
    return (
        when(p_churn >= HIGH_CHURN_THRESHOLD, "High")
        .when(p_churn >= MID_CHURN_THRESHOLD, "Mid")
        .when(p_churn.isNotNull(), "Low")
    )


def argsort_by_magnitude(values: Column) -> Column:
    """Return an array's indices sorted by descending absolute value, with lower indices first on ties."""
    sort_keys = transform(
        values,
        lambda value, index: struct((-F.abs(value)).alias("size"), index.alias("at")),
    )
    return sort_array(sort_keys)["at"]


def rank_by_magnitude(values: Column, index: Column, n_values: int) -> Column:
    """Return the one-based rank of ``index`` in :func:`argsort_by_magnitude` order, for an array without nulls.

    Counts the elements that rank ahead of it, since that supports Spark codegen whereas a sort is interpreted.
    """
    magnitude, rank = F.abs(values[index]), lit(1)
    for other_index in range(n_values):
        other_magnitude = F.abs(values[other_index])
        rank += (
            when(index > other_index, other_magnitude >= magnitude)
            .otherwise(other_magnitude > magnitude)
            .cast("int")
        )
    return rank


def strongest(values: Column, names: Sequence[str], count: int = N_REASONS) -> Column:
    """Return the names of the top ``count`` elements of ``values`` by absolute value."""
    return transform(
        F.slice(argsort_by_magnitude(values), 1, count),
        lambda index: name_at(names, index),
    )
