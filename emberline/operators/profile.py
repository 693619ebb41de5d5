"""Data profiling for raw tables: fingerprints, types, distinct counts and null counts for all columns at once."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    when,
    xxhash64,
)

from emberline.functions.columns import (
    constant,
    name_at,
    quote,
    safe_divide,
    sql_literal,
)
from emberline.functions.dates import parse_date
from emberline.functions.numbers import parse_grouped_number
from emberline.functions.text import null_if_placeholder, tidy
from emberline.operators.quantiles import (
    SKETCH_ACCURACY,
    OrderStatistics,
    order_statistics,
)
from emberline.operators.wide import (
    add_missing_positions,
    transform_text_columns,
    melt,
    aggregate_per_column,
)
from emberline.schema import ROW_ID

# A column is numeric or a date if at least this fraction of all rows parses, and categorical if within both limits.
PARSE_RATE_THRESHOLD = 0.85
MAX_CATEGORIES = 1000
MAX_CARDINALITY_RATIO = 0.5

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_DISTINCT_SKETCH_BITS = 14
# 64-bit hashes are summed in chunks of this many bits, so the sums can't overflow below four trillion rows.
_HASH_CHUNK_BITS = 21


def clean_cells(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Normalise the text in the given columns and replace placeholders with null."""
    return transform_text_columns(df, names, tidy, null_if_placeholder)


def melt_clean_cells(
    df: DataFrame, names: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the given columns to one row per cell, cleaned as in :func:`clean_cells`."""
    long_df = melt(df, names, "string", *id_columns).withColumn(
        "value", tidy(col("value"))
    )
    return long_df.withColumn("value", null_if_placeholder(col("value")))


def infer_type_from_counts(
    n_numbers: Column, n_dates: Column, n_rows: Column
) -> Column:
    """Return ``numeric`` or ``date`` if that type's parse rate meets the threshold, otherwise ``text``."""
    return (
        when(safe_divide(n_numbers, n_rows) >= PARSE_RATE_THRESHOLD, "numeric")
        .when(safe_divide(n_dates, n_rows) >= PARSE_RATE_THRESHOLD, "date")
        .otherwise("text")
    )


def is_categorical(n_distinct: Column, n_rows: Column) -> Column:
    """Check whether a text column's cardinality is low enough to treat it as categorical."""
    return (n_distinct <= MAX_CATEGORIES) & (
        n_distinct <= n_rows * MAX_CARDINALITY_RATIO
    )


@dataclass(frozen=True)
class ColumnSummary:
    """Summary of a column's values. Columns with the same values, in any row order, share a fingerprint."""

    fingerprint: tuple = ()
    is_constant: bool = True
    kind: str = "text"


def summarize_columns(
    df: DataFrame,
    names: Sequence[str],
    *,
    with_kinds: bool = False,
    rowwise: bool = False,
) -> dict[str, ColumnSummary]:
    """Summarise each column's cleaned values in a single pass that shuffles only partial aggregates.

    With ``rowwise``, the fingerprint also depends on each value's row ID.
    """
    value, digest = col("value"), col("digest")
    hash_sql = f"xxhash64(digest, {ROW_ID})" if rowwise else "digest"
    mask = 2**_HASH_CHUNK_BITS - 1
    chunk_sums = (
        f"sum(shiftright({hash_sql}, {chunk * _HASH_CHUNK_BITS}) & {mask})"
        for chunk in range(3)
    )
    aggs = [F.expr(f"struct({', '.join(chunk_sums)})"), F.min(digest) == F.max(digest)]
    if with_kinds:
        aggs.append(
            infer_type_from_counts(
                F.count(parse_grouped_number(value)),
                F.count(parse_date(value)),
                F.count("*"),
            )
        )
    long_df = melt_clean_cells(df, names, ROW_ID).withColumn("digest", xxhash64(value))
    summaries = {
        row[0]: ColumnSummary(*row[1:])
        for row in long_df.groupBy("position").agg(*aggs).collect()
    }
    return {
        name: summaries.get(position, ColumnSummary())
        for position, name in enumerate(names)
    }


def group_duplicate_candidates(summaries: dict[str, ColumnSummary]) -> list[list[str]]:
    """Group non-constant columns by fingerprint, preserving column order."""
    groups: dict[tuple, list[str]] = {}
    for name, summary in summaries.items():
        if not summary.is_constant:
            groups.setdefault(summary.fingerprint, []).append(name)
    return list(groups.values())


def compare_rowwise(df: DataFrame, groups: Sequence[Sequence[str]]) -> DataFrame:
    """For each pair of columns in a group, count the rows where their cleaned values differ."""
    pairs = [pair for group in groups for pair in itertools.combinations(group, 2)]
    counts_sql = ", ".join(
        f"struct({sql_literal(left)}, {sql_literal(right)}, count_if(NOT {quote(left)} <=> {quote(right)}))"
        for left, right in pairs
    )
    pair_type = (
        "array<struct<first_column:string, second_column:string, n_differing:bigint>>"
    )
    cleaned_df = clean_cells(df, sorted(set(itertools.chain(*pairs))))
    diff_df = cleaned_df.agg(
        F.expr(f"CAST(array({counts_sql}) AS {pair_type}) AS pairs")
    ).select(inline("pairs"))
    return diff_df.withColumn("is_true_copy", col("n_differing") == 0)


def infer_types(
    df: DataFrame, names: Sequence[str], *, ignore_nulls: bool = False
) -> DataFrame:
    """Return each column's inferred type, parse rates and exact distinct count.

    Nulls count as parse failures unless ``ignore_nulls`` is set. Each distinct value is parsed only once.
    """
    value, count = col("value"), col("count")
    value_counts_df = melt_clean_cells(df, names).groupBy("position", "value").count()
    totals_df = value_counts_df.groupBy("position").agg(
        F.sum(count).alias("n_rows"),
        F.sum(when(value.isNotNull(), count)).alias("n_filled"),
        F.sum(when(parse_grouped_number(value).isNotNull(), count)).alias("n_numbers"),
        F.sum(when(parse_date(value).isNotNull(), count)).alias("n_dates"),
        F.count(value).alias("n_distinct"),
    )
    denominator = col("n_filled" if ignore_nulls else "n_rows")
    inferred_type = infer_type_from_counts(
        col("n_numbers"), col("n_dates"), denominator
    )
    is_category = (inferred_type == "text") & is_categorical(
        col("n_distinct"), col("n_rows")
    )
    return (
        add_missing_positions(totals_df, names)
        .fillna(0)
        .select(
            name_at(names, col("position")).alias("column_name"),
            safe_divide(col("n_numbers"), denominator).alias("number_share"),
            safe_divide(col("n_dates"), denominator).alias("date_share"),
            "n_distinct",
            when(is_category, "category").otherwise(inferred_type).alias("kind"),
        )
    )


def approx_column_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute exact non-null counts and approximate distinct counts and medians in one pass with fixed-size state."""
    value, number = col("value"), col("number")
    profile_df = aggregate_per_column(
        melt_clean_cells(df, names).withColumn("number", parse_grouped_number(value)),
        names,
        counts={"n_filled": value.isNotNull(), "n_numbers": number.isNotNull()},
        distinct_estimate=hll_sketch_estimate(
            hll_sketch_agg(value, _DISTINCT_SKETCH_BITS)
        ),
        median_estimate=percentile_approx(number, 0.5, SKETCH_ACCURACY),
    ).fillna(0, ["distinct_estimate"])
    return profile_df.select(
        name_at(names, col("position")).alias("column_name"), "*"
    ).drop("position")


def null_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count the null and NaN values in each column, and flag whether the table has any."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    exprs = (
        f"nanvl({quote(name)}, NULL)" if name in float_cols else quote(name)
        for name in names
    )
    counts_df = df.selectExpr(
        "count(*) AS n_rows",
        f"array({', '.join(f'count_if({expr} IS NULL)' for expr in exprs)}) AS nulls",
    )
    return counts_df.select(
        "*", posexplode("nulls").alias("position", "n_nulls")
    ).select(
        name_at(names, col("position")).alias("column_name"),
        "n_rows",
        "n_nulls",
        (array_max("nulls") > 0).alias("table_has_nulls"),
    )


def row_bucket(df: DataFrame, n_buckets: int) -> Column:
    """Return each row's bucket index when the table is split into ``n_buckets`` equal parts in ``row_no`` order."""

    def get_boundary_ranks(count: int) -> list[int]:
        ranks = (-(-bucket * count // n_buckets) for bucket in range(1, n_buckets))
        return [rank for rank in ranks if rank < count]

    stats = order_statistics(df.select(lit(0), ROW_ID), get_boundary_ranks).get(
        0, OrderStatistics()
    )
    boundaries = constant(
        [stats.at[rank] for rank in get_boundary_ranks(stats.count)], "array<bigint>"
    )
    return size(F.filter(boundaries, lambda boundary: boundary <= col(ROW_ID)))


def null_counts_by_bucket(
    df: DataFrame, names: Sequence[str], bucket: Column
) -> DataFrame:
    """Count null and placeholder values per column and row bucket."""
    long_df = melt_clean_cells(df.withColumn("band", bucket), names, "band", ROW_ID)
    counts_df = long_df.groupBy("position", "band").agg(
        F.min(ROW_ID).alias("first_row_no"),
        F.count("*").alias("n_rows"),
        count_if(col("value").isNull()).alias("n_nulls"),
    )
    return counts_df.select(
        name_at(names, col("position")).alias("column_name"), "*"
    ).drop("position")
