"""Exact order statistics and quantiles, without sorting or shuffling the input rows.

Spark's exact ``percentile`` collects a column's distinct values in one task. Here each pass only builds a
histogram with map-side aggregation, and the next pass refines the buckets that contain a target rank.
A pass narrows a bucket 4,096-fold, so millions of values usually take two passes and billions three. Skew
towards a single value is harmless: its bucket has equal bounds and is resolved immediately.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    log2,
    map_from_entries,
    signum,
)

from emberline.functions.columns import constant
from emberline.operators.wide import melt

BUCKETS_PER_DOUBLING = 16
FAN_OUT = 4096
# Buckets up to this size are grouped by exact value, which resolves all of their ranks.
SMALL_BUCKET = 32_768

# Accuracy for ``percentile_approx``: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000

_BUCKET_AGGREGATES = ("min(value) AS low", "max(value) AS high", "count(*) AS size")


@dataclass
class OrderStatistics:
    """A group's value count and its values at the zero-based target ranks."""

    count: int = 0
    at: dict[int, float] = field(default_factory=dict)

    def quantile(
        self, probability: float, transform: Callable[[float], float] = float
    ) -> float | None:
        """Return the linearly interpolated quantile, optionally applying a monotonic ``transform`` first."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = transform(self.at[math.floor(position)])
        upper = transform(self.at[math.ceil(position)])
        # Halve before subtracting so that the difference of two very large values can't overflow.
        return lower + (upper / 2 - lower / 2) * (position % 1) * 2


class _Bucket(NamedTuple):
    """A histogram bucket covering a group's values from ``low`` to ``high``, with the target ranks it contains."""

    group: int
    low: float
    high: float
    size: int
    first_rank: int
    wanted: list[int]


def quantile_ranks(count: int, probabilities: Iterable[float]) -> set[int]:
    """Return the ranks needed to interpolate the given quantiles of ``count`` values."""
    return {
        round_fn(p * (count - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }


def order_statistics(
    values: DataFrame, ranks_fn: Callable[[int], Iterable[int]]
) -> dict[int, OrderStatistics]:
    """Find the values at the target ranks for each of a small number of groups.

    ``values`` has two columns: an integer group key, such as a column position or class label, and a finite
    double or a bigint. Null values are ignored. ``ranks_fn`` maps a group's size to its target ranks.
    """
    values = values.toDF("group", "value").filter("value IS NOT NULL")
    stats, buckets = {}, []
    for group, histogram in _coarse_histograms(values).items():
        stats[group] = OrderStatistics(sum(size for _, _, size in histogram))
        buckets += _build_buckets(group, histogram, set(ranks_fn(stats[group].count)))
    while buckets := list(_resolve_boundary_ranks(stats, buckets)):
        buckets = _refine_buckets(values, buckets)
    return stats


def exact_quantiles(
    rows: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles for the given columns in shared passes. Quantiles of an all-null column are None."""
    stats = order_statistics(
        melt(rows, names, "double"), lambda count: quantile_ranks(count, probabilities)
    )
    return {
        name: [stats.get(i, OrderStatistics()).quantile(p) for p in probabilities]
        for i, name in enumerate(names)
    }


def exact_medians(rows: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each given column."""
    return {
        name: median for name, (median,) in exact_quantiles(rows, names, [0.5]).items()
    }


def _coarse_histograms(values: DataFrame) -> dict[int, list[tuple]]:
    """Build a ``(low, high, size)`` histogram per group, using a log scale to bound the number of buckets."""
    magnitude = floor(log2(F.abs(col("value").cast("double"))) * BUCKETS_PER_DOUBLING)
    histograms = defaultdict(list)
    for row in (
        values.groupBy("group", signum("value"), magnitude)
        .agg(*map(expr, _BUCKET_AGGREGATES))
        .collect()
    ):
        histograms[row[0]].append(row[-3:])
    return histograms


def _build_buckets(
    group: int, histogram: list[tuple], wanted: set[int]
) -> Iterator[_Bucket]:
    first_rank = 0
    for low, high, size in sorted(histogram):
        yield _Bucket(
            group,
            low,
            high,
            size,
            first_rank,
            [rank for rank in wanted if 0 <= rank - first_rank < size],
        )
        first_rank += size


def _resolve_boundary_ranks(
    stats: dict[int, OrderStatistics], buckets: list[_Bucket]
) -> Iterator[_Bucket]:
    """Update ``stats`` with the ranks determined by bucket bounds, and yield the buckets with unresolved ranks."""
    for bucket in buckets:
        resolved = stats[bucket.group].at
        for rank in bucket.wanted:
            if rank == bucket.first_rank or bucket.low == bucket.high:
                resolved[rank] = bucket.low
            elif rank == bucket.first_rank + bucket.size - 1:
                resolved[rank] = bucket.high
        if unresolved := [rank for rank in bucket.wanted if rank not in resolved]:
            yield bucket._replace(wanted=unresolved)


def _refine_buckets(values: DataFrame, parents: list[_Bucket]) -> list[_Bucket]:
    """Split each parent into a bounded number of narrower buckets, and return those containing a target rank."""
    dtype = dict(values.dtypes)["value"]
    parents_by_group = defaultdict(list)
    for i, parent in enumerate(parents):
        parents_by_group[parent.group].append({"number": i, **parent._asdict()})
    parent_ranges = constant(
        [
            {"key": group, "value": entries}
            for group, entries in parents_by_group.items()
        ],
        f"array<struct<key:int, value:array<struct<number:int, low:{dtype}, high:{dtype}, size:bigint>>>>",
    )
    child_key = expr(
        f"IF(size <= {SMALL_BUCKET}, value, floor((value - low) / (high - low) * {FAN_OUT}))"
    )
    children_df = (
        values.select("value", inline(map_from_entries(parent_ranges)[col("group")]))
        .filter("value >= low AND value <= high")
        .groupBy("number", child_key)
        .agg(*map(expr, _BUCKET_AGGREGATES))
    )
    parent_lookup = constant(
        [parent._asdict() for parent in parents],
        "array<struct<group:int, first_rank:bigint, wanted:array<bigint>>>",
    )
    ranked_df = children_df.withColumn(
        "parent", parent_lookup[col("number")]
    ).selectExpr(
        "*",
        "parent.first_rank + sum(size) OVER (PARTITION BY number ORDER BY low) - size AS first_rank",
    )
    targets = expr(
        "filter(parent.wanted, it -> it >= first_rank AND it < first_rank + size)"
    )
    matched_df = ranked_df.filter(F.size(targets) > 0).select(
        "parent.group", "low", "high", "size", "first_rank", targets
    )
    return [_Bucket(*row) for row in matched_df.collect()]
