"""Cleaning of typed columns: sentinel removal, outlier clipping, null imputation and type downcasting."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, rint, when, zip_with

from emberline.functions.columns import (
    constant,
    name_at,
    pack_columns,
    quote,
    sql_literal,
)
from emberline.functions.text import SENTINEL_NUMBERS
from emberline.operators.quantiles import SKETCH_ACCURACY
from emberline.operators.wide import (
    melt,
    aggregate_per_column,
    unpack_array,
    with_expressions,
)

CLIP_QUANTILES = (0.01, 0.99)

# Maximum absolute error allowed when downcasting a column to 32-bit floats.
FLOAT_TOLERANCE = 0.0005
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def nullify_sentinels(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace missing-value sentinels with null in the given numeric columns."""
    return with_expressions(
        df,
        {
            name: f"IF({quote(name)} IN {SENTINEL_NUMBERS}, NULL, {quote(name)})"
            for name in names
        },
    )


def clip(df: DataFrame, bounds: Mapping[str, Sequence[float | None]]) -> DataFrame:
    """Clip each column to its ``(low, high)`` bounds. Nulls are preserved, and None leaves that side unbounded."""

    def clip_value(value: Column, limits: Column) -> Column:
        return (
            when(value < limits[0], limits[0])
            .when(value > limits[1], limits[1])
            .otherwise(value)
        )

    bounds_array = constant(list(bounds.values()), "array<array<double>>")
    return unpack_array(
        df,
        zip_with(pack_columns(bounds, "double"), bounds_array, clip_value),
        list(bounds),
    )


def fill_nulls(
    df: DataFrame, fill_values: Mapping[str, float | str | datetime | None]
) -> DataFrame:
    """Replace nulls in each given column with its fill value."""
    return with_expressions(
        df,
        {
            name: f"coalesce({quote(name)}, {sql_literal(value)})"
            for name, value in fill_values.items()
        },
    )


def most_frequent_timestamps(
    df: DataFrame, names: Sequence[str]
) -> dict[str, datetime | None]:
    """Return the most frequent timestamp in each given column, choosing the earliest on ties."""
    counts_df = (
        melt(df, names, "timestamp_ntz").dropna().groupBy("position", "value").count()
    )
    modes = dict(
        counts_df.groupBy("position")
        .agg(expr("min_by(value, struct(-count, value))"))
        .collect()
    )
    return {name: modes.get(position) for position, name in enumerate(names)}


def estimate_clip_bounds(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float] = CLIP_QUANTILES
) -> DataFrame:
    """Estimate each column's clipping bounds and median, then take an exact count of the out-of-bounds values."""
    long_df = melt(df, names, "double")
    value = col("value")
    quantiles_agg = percentile_approx(
        value, [probabilities[0], 0.5, probabilities[1]], SKETCH_ACCURACY
    )
    quantiles = dict(long_df.groupBy("position").agg(quantiles_agg).collect())
    quantile_lookup = constant(
        [quantiles.get(position) for position in range(len(names))],
        "array<array<double>>",
    )
    low, median, high = (quantile_lookup[col("position")][i] for i in range(3))
    counts = {
        "n_values": value.isNotNull(),
        "n_clipped": (value < low) | (value > high),
    }
    return aggregate_per_column(long_df, names, counts=counts).select(
        name_at(names, col("position")).alias("feature"),
        "n_values",
        low.alias("low_bound"),
        median.alias("fill_value"),
        high.alias("high_bound"),
        "n_clipped",
    )


def infer_downcast_types(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the minimum and maximum of each given double column and the narrowest type that fits its values."""
    value = col("value")
    stats_df = aggregate_per_column(
        melt(df, names, "double"),
        names,
        counts={
            "n_fractions": value != rint(value),
            "n_blurred": F.abs(value - value.cast("float").cast("double"))
            > FLOAT_TOLERANCE,
        },
        min_value=F.min(value),
        max_value=F.max(value),
    )
    target_type = when(col("min_value").isNull(), "tinyint")
    for dtype, bits in _INTEGER_BITS.items():
        limit = sql_literal(2 ** (bits - 1))
        target_type = target_type.when(
            expr(f"n_fractions = 0 AND min_value >= -{limit} AND max_value < {limit}"),
            dtype,
        )
    target_type = target_type.when(col("n_blurred") == 0, "float").otherwise("double")
    feature = name_at(names, col("position")).alias("feature")
    return stats_df.select(
        feature, "min_value", "max_value", target_type.alias("narrow_type")
    )
