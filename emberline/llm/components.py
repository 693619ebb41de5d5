"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

Each edge points from a ``child`` to a ``parent`` with a smaller id. Both steps preserve connectivity and never
increase the edge count. Each uses one aggregation and one salted join, so no task ever holds a whole component.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emberline.llm.corpus import checkpoint_stage
from emberline.operators.keys import lookup_join


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = lookup_join(edges, _min_parents(edges, "child"), ["child"], "parent")
    return joined.selectExpr(
        "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined = lookup_join(
        edges, _min_parents(edges, "parent"), ["parent"], "child", "left"
    )
    return joined.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr(
        "stack(2, child, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable id.

    The smallest node of each component is omitted from the result.
    """
    oriented = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
    )
    edges = checkpoint_stage(oriented.distinct())
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = checkpoint_stage(next(steps)(edges).distinct())
    return edges.toDF("node", "component")
