"""Test that quantiles, row numbers and keyed operators stay exact and balanced under skew (one value in 1/3 of rows)."""

import numpy as np
import pytest
from pyspark.sql.functions import asc, desc, lit, spark_partition_id

from emberline.operators import quantiles
from emberline.operators.keys import keep_latest, lookup_join
from emberline.operators.ordering import with_row_number, rank_rows

QUANTILES = [0, 0.01, 0.25, 0.5, 0.99, 1]


@pytest.fixture
def unhelped(spark):
    """Return a session with automatic broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize(
    ("fan_out", "small_bucket"), [(quantiles.FAN_OUT, quantiles.SMALL_BUCKET), (16, 8)]
)
def test_quantiles_are_exact_regardless_of_pass_count(
    spark, monkeypatch, fan_out, small_bucket
):
    monkeypatch.setattr(quantiles, "FAN_OUT", fan_out)
    monkeypatch.setattr(quantiles, "SMALL_BUCKET", small_bucket)
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, 1.5, randn(1)) AS hot",
        "1e9 + rand(2) AS narrow",
        "exp(randn(3) * 100) * sign(randn(4)) AS vast",
        "IF(id = 9, -2D, NULL) AS single",
        "double(NULL) AS empty",
    )
    actual = quantiles.exact_quantiles(df, df.columns, QUANTILES)
    pdf = df.toPandas()
    assert actual.pop("empty") == [None] * len(QUANTILES)
    for name, values in actual.items():
        assert values == pytest.approx(np.nanquantile(pdf[name], QUANTILES), rel=1e-14)


def test_order_statistics_preserve_64_bit_precision(spark):
    df = spark.range(2**62, 2**62 + 1000).select(lit(0), "id")
    assert quantiles.order_statistics(df, lambda count: [1, count // 2])[0].at == {
        1: 2**62 + 1,
        500: 2**62 + 500,
    }


def test_row_numbers_are_consecutive_within_each_group(spark):
    df = (
        spark.range(3000)
        .selectExpr("id * id - 500 AS place", "nullif(least(id % 5, 2), 0) AS kind")
        .repartition(7)
    )
    numbered = (
        with_row_number(df, "place", "number", by=["kind"])
        .toPandas()
        .sort_values("place")
    )
    assert list(numbered.number) == list(
        numbered.groupby("kind", dropna=False).cumcount() + 1
    )


def test_rank_rows_applies_mixed_sort_order_across_partitions(unhelped):
    df = unhelped.range(3000).selectExpr(
        "id % 2 AS kind", "id % 7 AS weight", "string(id) AS name"
    )
    ranked = rank_rows(
        df, [desc("weight"), asc("name")], "place", by=["kind"]
    ).toPandas()
    ranked = ranked.sort_values(["weight", "name"], ascending=[False, True])
    assert list(ranked.place) == list(ranked.groupby("kind").cumcount() + 1)


def test_keep_latest_returns_entire_row_and_groups_null_keys(spark):
    versions = [(1, 1, "old"), (1, 2, None), (None, 4, "b"), (None, 3, "a")]
    df = spark.createDataFrame(versions, "key int, at int, value string")
    assert set(keep_latest(df, ["key"], ["at"]).collect()) == {
        (1, 2, None),
        (None, 4, "b"),
    }


@pytest.fixture
def facts_and_lookup(unhelped):
    facts_df = unhelped.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    return facts_df, unhelped.range(4000).selectExpr("int(id) AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts_and_lookup, how):
    facts_df, lookup_df = facts_and_lookup
    salted_df = lookup_join(facts_df, lookup_df, ["key"], "id", how)
    unsalted_df = facts_df.join(lookup_df, "key", how)
    assert sorted(salted_df.collect(), key=repr) == sorted(
        unsalted_df.collect(), key=repr
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(facts_and_lookup):
    joined_df = lookup_join(*facts_and_lookup, ["key"], "id", "left")
    partition_sizes = (
        joined_df.select(spark_partition_id().alias("task"), "found")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < partition_sizes.sum() / 6
