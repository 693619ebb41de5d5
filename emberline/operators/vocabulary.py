"""Vocabularies and integer encoding for categorical features.

A feature's cardinality can approach the row count, so full vocabularies stay in DataFrames and are only used
in joins. Capped vocabularies have a bounded size and are embedded as literals.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    desc,
    expr,
    get,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    size,
    struct,
    when,
    zip_with,
)

from emberline.functions.columns import constant, name_at, pack_columns, quote
from emberline.functions.text import hash_bucket, tidy
from emberline.operators.keys import lookup_join
from emberline.operators.ordering import with_row_number
from emberline.operators.wide import add_missing_positions, melt, with_expressions
from emberline.schema import MISSING_TOKEN, ROW_ID

# Features with at most MAX_ONE_HOT_VALUES distinct values are one-hot encoded; the rest are hashed into HASH_BINS bins.
MAX_ONE_HOT_VALUES = 128
HASH_BINS = 32
# For rank limits up to this value, Spark applies a per-task top-k before the shuffle.
MAX_VOCABULARY_SIZE = 1000


def category_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``first_row_no`` for each feature ``position`` and normalized ``category``."""
    category = coalesce(tidy(col("value")), lit(MISSING_TOKEN))
    return (
        melt(df, names, "string", ROW_ID)
        .groupBy("position", category.alias("category"))
        .agg(count("*").alias("n_rows"), F.min(ROW_ID).alias("first_row_no"))
    )


def full_vocabulary(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assign a code to every category: 0 for the missing token, then 1, 2, ... in order of first appearance."""
    is_missing = col("category") == MISSING_TOKEN
    encoded = with_row_number(
        counts.filter(~is_missing), "first_row_no", "code", by=["position"]
    )
    missing = add_missing_positions(counts.filter(is_missing), names).fillna(
        {"category": MISSING_TOKEN, "n_rows": 0}
    )
    return encoded.unionByName(missing.withColumn("code", lit(0))).select(
        name_at(names, col("position")).alias("feature"), "category", "code", "n_rows"
    )


def nullify_unseen_categories(
    df: DataFrame, counts: DataFrame, names: Sequence[str], id_column: str
) -> DataFrame:
    """Replace normalized categories that are absent from ``counts`` with null. Supports any vocabulary size."""
    cells = (
        melt(df, names, "string", id_column)
        .dropna()
        .withColumnRenamed("value", "category")
    )
    join_keys = ["position", "category"]
    unseen = lookup_join(
        cells, counts.select(join_keys), join_keys, id_column, "left_anti"
    )
    unseen_by_row = unseen.groupBy(id_column).agg(
        collect_list("position").alias("_unseen")
    )
    expressions = {
        name: f"IF(array_contains(_unseen, {i}), NULL, {quote(name)})"
        for i, name in enumerate(names)
    }
    return with_expressions(
        df.join(unseen_by_row, id_column, "left"), expressions
    ).drop("_unseen")


def capped_vocabulary(counts: DataFrame, names: Sequence[str], cap: int) -> DataFrame:
    """Return the :meth:`CategoryCoder.capped` vocabularies as a DataFrame, with the row count for each code."""
    encoder = CategoryCoder.capped(counts, names, cap)
    position = col("position")
    vocabularies = constant(list(encoder.vocabularies.values()), "array<array<string>>")
    code = _encode_category(col("category"), encoder.lookups()[position]).alias("code")
    code_counts = counts.groupBy(position, code).agg(F.sum("n_rows").alias("n_rows"))
    by_feature = code_counts.groupBy("position").agg(
        map_from_entries(collect_list(struct("code", "n_rows"))).alias("taken")
    )
    entries = add_missing_positions(by_feature, names).select(
        "position",
        "taken",
        posexplode(vocabularies[position]).alias("code", "category"),
    )
    return entries.select(
        name_at(names, col("position")).alias("feature"),
        "category",
        "code",
        expr("coalesce(taken[code], 0)").alias("n_rows"),
    )


@dataclass(frozen=True)
class CategoryCoder:
    """Encodes categorical features as integers. A feature whose vocabulary is None is hashed instead."""

    vocabularies: dict[str, list[str] | None]

    @classmethod
    def capped(
        cls, counts: DataFrame, names: Sequence[str], cap: int
    ) -> "CategoryCoder":
        """Build vocabularies of at most ``cap`` entries, including the missing token.

        If all of a feature's values fit, they are ordered by first appearance. Otherwise, only the most
        frequent are kept.
        """
        if not 1 < cap <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"a cap must lie from 2 to {MAX_VOCABULARY_SIZE}; larger vocabularies are tables"
            )
        vocabularies = {}
        for name, top_rows in _most_frequent(counts, names, cap).items():
            selected = (
                sorted(top_rows, key=lambda row: row.first_row_no)
                if len(top_rows) < cap
                else top_rows[:-1]
            )
            vocabularies[name] = list(
                dict.fromkeys([*(row.category for row in selected), MISSING_TOKEN])
            )
        return cls(vocabularies)

    @classmethod
    def one_hot_or_hashed(
        cls, counts: DataFrame, names: Sequence[str]
    ) -> "CategoryCoder":
        """Build sorted vocabularies for low-cardinality features and use feature hashing for the rest."""
        vocabularies = {}
        for name, top_rows in _most_frequent(
            counts, names, MAX_ONE_HOT_VALUES + 1
        ).items():
            use_one_hot = len(top_rows) <= MAX_ONE_HOT_VALUES
            vocabularies[name] = (
                sorted({MISSING_TOKEN, *(row.category for row in top_rows)})
                if use_one_hot
                else None
            )
        return cls(vocabularies)

    @property
    def hashed(self) -> list[str]:
        """The names of the hashed features, which have no vocabulary."""
        return [name for name, values in self.vocabularies.items() if not values]

    @property
    def sizes(self) -> list[int]:
        """The number of codes for each feature."""
        return [
            len(values) if values else HASH_BINS
            for values in self.vocabularies.values()
        ]

    @property
    def indicator_names(self) -> list[list[str]]:
        """The indicator names for each feature, indexed by code."""
        return [
            (
                [f"{name}__oh__{value}" for value in values]
                if values
                else [f"{name}__h{bin_index}" for bin_index in range(HASH_BINS)]
            )
            for name, values in self.vocabularies.items()
        ]

    def lookups(self) -> Column:
        """Return an array with one :func:`_build_bucketed_lookup` result per feature, null for hashed features."""
        entries = [
            values and _build_bucketed_lookup(values)
            for values in self.vocabularies.values()
        ]
        return constant(
            entries, "array<struct<buckets:array<map<string,int>>, missing:int>>"
        )

    def codes(self) -> Column:
        """Encode a row's normalized categorical columns. Null and unknown values are treated as missing."""

        def encode(value: Column, lookup: Column) -> Column:
            value = coalesce(value, lit(MISSING_TOKEN))
            return when(lookup.isNull(), hash_bucket(value, HASH_BINS)).otherwise(
                _encode_category(value, lookup)
            )

        return zip_with(
            pack_columns(self.vocabularies, "string"), self.lookups(), encode
        )

    def indicators(self, codes: Column) -> Column:
        """Map each of a row's :meth:`codes` to its indicator name."""
        return zip_with(
            constant(self.indicator_names, "array<array<string>>"), codes, get
        )


def _build_bucketed_lookup(vocabulary: list[str]) -> dict:
    """Bucket a vocabulary's codes into small maps by CRC32, because Spark map lookups are linear scans."""
    buckets = [{} for _ in vocabulary]
    for code, value in enumerate(vocabulary):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = code
    return {"buckets": buckets, "missing": vocabulary.index(MISSING_TOKEN)}


def _encode_category(value: Column, lookup: Column) -> Column:
    bucket = get(
        lookup["buckets"], (crc32(value) % size(lookup["buckets"])).cast("int")
    )
    return coalesce(bucket[value], lookup["missing"])


def _most_frequent(
    counts: DataFrame, names: Sequence[str], limit: int
) -> dict[str, list[Row]]:
    """Collect each feature's ``limit`` most frequent values, breaking ties by first appearance."""
    by_frequency = Window.partitionBy("position").orderBy(
        desc("n_rows"), "first_row_no"
    )
    ranked = counts.withColumn("place", row_number().over(by_frequency)).filter(
        col("place") <= limit
    )
    top_rows_by_feature = {name: [] for name in names}
    for row in sorted(ranked.collect(), key=lambda row: row.place):
        top_rows_by_feature[names[row.position]].append(row)
    return top_rows_by_feature
