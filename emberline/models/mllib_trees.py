"""Grown trees as MLlib models, which score in the JVM and are saved and loaded like any other."""

import json
import uuid
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession

from emberline.models.growing import CLASS_WEIGHTS, GrownTree, Split, SplitRules, means
from emberline.schema import N_CLASSES
from emberline.sources import storage
from emberline.sources.tables import create_small_dataframe

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_NO_SPLIT = (-1.0, -1, -1, (-1, [], -1))


def _to_mllib_split(split: Split, rules: SplitRules) -> tuple:
    """A split in terms of the feature vector, in which a category is one entry or an indicator per value."""
    edges = rules.bins.edges
    sizes = rules.bins.vocabulary_sizes
    if split.feature < len(edges):
        return split.feature, [edges[split.feature][split.moved.start - 1]], -1
    if rules.by_sets:
        return (
            split.feature,
            np.flatnonzero(~split.moved).astype(float).tolist(),
            len(split.moved),
        )
    return (
        len(edges) + sum(sizes[: split.feature - len(edges)]) + split.moved.start,
        [0.5],
        -1,
    )


def _mean_statistics(sums: np.ndarray) -> tuple:
    """A regression node's prediction, impurity and sums. Its variance isn't measured and is given as 0."""
    mean = float(means(sums))
    return mean, 0.0, [sums[1], sums[0], sums[0] * mean]


def _class_statistics(sums: np.ndarray) -> tuple:
    shares = means(sums, CLASS_WEIGHTS)
    return float(shares.argmax()), 1 - shares @ shares, sums[CLASS_WEIGHTS].tolist()


def _flatten_tree(
    tree: GrownTree, rules: SplitRules, statistics: Callable[[np.ndarray], tuple]
) -> list[tuple]:
    """A tree's nodes, parents before their children."""
    node_of_leaf, branches = [0], {}
    for at, split in enumerate(tree.splits):
        branches[node_of_leaf[split.leaf]] = (
            split.gain,
            2 * at + 1,
            2 * at + 2,
            _to_mllib_split(split, rules),
        )
        node_of_leaf[split.leaf] = 2 * at + 1
        node_of_leaf.append(2 * at + 2)
    sums = np.zeros((2 * len(tree.splits) + 1, len(tree.sums)))
    sums[node_of_leaf] = tree.sums.T
    for node, (_, left, right, _) in reversed(branches.items()):
        sums[node] = sums[left] + sums[right]
    return [
        (node, *statistics(own), int(own[-1]), *branches.get(node, _NO_SPLIT))
        for node, own in enumerate(sums)
    ]


def as_mllib[Model](
    spark: SparkSession,
    kind: type[Model],
    trees: Sequence[GrownTree],
    rules: SplitRules,
    **params: str | int,
) -> Model:
    """A model of ``trees``. MLlib takes trees from outside only as the tables in which it saves its own."""

    def metadata(model: type, params: dict, **facts: int) -> str:
        name = f"{model.__module__.replace('pyspark', 'org.apache.spark')}.{model.__name__}"
        header = {
            "class": name,
            "timestamp": 0,
            "sparkVersion": version,
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
        }
        return json.dumps(header | {"paramMap": params, "defaultParamMap": {}} | facts)

    folder = storage.create_scratch_dir(spark)
    version = spark.version
    sizes = rules.bins.vocabulary_sizes
    n_features = len(rules.bins.edges) + (len(sizes) if rules.by_sets else sum(sizes))
    facts = {"numFeatures": n_features, "numTrees": len(trees)}
    if kind is RandomForestClassificationModel:
        member, impurity, statistics = (
            DecisionTreeClassificationModel,
            "gini",
            _class_statistics,
        )
        facts["numClasses"] = N_CLASSES
    else:
        member, impurity, statistics = (
            DecisionTreeRegressionModel,
            "variance",
            _mean_statistics,
        )
    described = metadata(kind, params | {"impurity": impurity}, **facts)
    storage.write_bytes(spark, f"{folder}/metadata/part-00000", described.encode())
    weights = [(at, metadata(member, {}), tree.weight) for at, tree in enumerate(trees)]
    create_small_dataframe(
        spark, weights, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    nodes = [
        (at, node)
        for at, tree in enumerate(trees)
        for node in _flatten_tree(tree, rules, statistics)
    ]
    create_small_dataframe(spark, nodes, _NODES_SCHEMA).write.parquet(f"{folder}/data")
    return kind.load(folder)
