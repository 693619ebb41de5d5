"""Cumulative sums and row numbers over a whole table, without moving it into a single window partition."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    struct,
)

from emberline.execution import get_shuffle_partitions
from emberline.sources.tables import materialize

RANGES_PER_TASK = 4


def quantile_boundaries(df: DataFrame, column: Column, n_buckets: int) -> list:
    """Return the ``n_buckets - 1`` boundaries that split a numeric column into roughly equal-frequency buckets."""
    if n_buckets < 2:
        return []
    probabilities = expr(
        f"array({', '.join(f'{i / n_buckets!r}D' for i in range(1, n_buckets))})"
    )
    return (
        df.agg(percentile_approx(column, probabilities, 10 * n_buckets)).first()[0]
        or []
    )


def with_range_bucket(
    df: DataFrame, order: str, output_col: str, n_buckets: int
) -> DataFrame:
    """Split the numeric column ``order`` into at most ``n_buckets`` quantile buckets, numbered from 0.

    The boundaries are fixed values, so bucket assignment is deterministic across scans and task retries.
    """
    edges = sorted(
        {
            edge + 0.0
            for edge in quantile_boundaries(df, col(order).cast("double"), n_buckets)
        }
    )
    if not edges:
        return df.withColumn(output_col, lit(0))
    bucketed_df = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol=order, outputCol=output_col
    ).transform(df)
    return bucketed_df.withColumn(output_col, col(output_col).cast("int"))


def with_cumulative_sums(
    df: DataFrame, order: str, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``values``.

    ``order`` must be a numeric column that is unique within each ``by`` group. Rows are range-bucketed on it;
    a window sums within each bucket, and the totals of all preceding buckets are added as an offset.
    ``df`` is scanned three times, so it should be materialized.
    """
    bucketed_df = with_range_bucket(
        df, order, "_range", RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    bucketed_df = bucketed_df.withColumn(
        "_range", struct(*by, col("_range").alias("_number"))
    )

    offset_window = (
        Window.partitionBy(*(col("_range")[name] for name in by))
        .orderBy("_range._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = bucketed_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_cols = [
        coalesce(F.sum(name).over(offset_window), lit(0)).alias(name) for name in values
    ]
    offsets_df = totals_df.select("_range", struct(*offset_cols).alias("_offset"))

    bucket_window = (
        Window.partitionBy("_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: col("_offset")[name] + F.sum(value).over(bucket_window)
        for name, value in values.items()
    }
    return (
        bucketed_df.join(offsets_df, "_range")
        .withColumns(sums)
        .drop("_range", "_offset")
    )


def with_row_number(
    df: DataFrame, order: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by the unique numeric column ``order``."""
    return with_cumulative_sums(df, order, {output_col: lit(1)}, by)


def rank_rows(
    df: DataFrame, order: Sequence[Column], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number rows like :func:`with_row_number` in any sort order, at the cost of a materialized distributed sort."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    return with_row_number(sorted_df, "_place", output_col, by).drop("_place")


def share_of_total(count_col: str) -> Column:
    """Return each row's fraction of the column total. Use only on summaries with a small, fixed number of rows."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy())
