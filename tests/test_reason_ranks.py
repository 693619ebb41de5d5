"""Tests for ranking the reasons within a row."""

from itertools import product

from pyspark.sql.functions import col

from emberline.functions.scores import rank_by_magnitude
from emberline.sources.tables import create_small_dataframe


def test_rank_by_magnitude_breaks_ties_by_index_and_uses_codegen(spark):
    df = create_small_dataframe(
        spark,
        [(values,) for values in product([-2.0, -0.0, 0.0, 1.0, 2.0], repeat=3)],
        "sizes array<double>",
    )
    exploded_df = df.selectExpr("sizes", "explode(array(0, 1, 2)) AS at")
    ranked_df = exploded_df.withColumn(
        "rank_no", rank_by_magnitude(col("sizes"), col("at"), 3)
    )
    for values, index, rank_no in ranked_df.collect():
        assert (
            sorted((-abs(value), i) for i, value in enumerate(values))[rank_no - 1][1]
            == index
        )
    assert ranked_df._jdf.queryExecution().executedPlan().toString().startswith("*(")
