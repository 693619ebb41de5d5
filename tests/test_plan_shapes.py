"""Test that physical plans use operators that scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, lit

from emberline.operators.churn_features import current_policies, training_terms
from emberline.plans import features
from emberline.schema import POLICY_DATES, POLICY_NUMBERS
from emberline.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_current_policies_deduplicates_with_partial_aggregation(
    spark, tiny_dir, plan_of
):
    plan = plan_of(current_policies(read_table(spark, tiny_dir, "policies")))
    assert "partial_max_by" in plan and "Window" not in plan


def test_training_terms_parses_values_without_higher_order_functions(spark, plan_of):
    raw_values = "-1", "0", "2.5", "x", "3", "1969-12-31", "", "1970/1/2"
    record = dict(zip(POLICY_NUMBERS + POLICY_DATES, raw_values, strict=True))
    terms_df = training_terms(
        spark.range(1)
        .toDF("row_no")
        .withColumns({name: lit(record[name]) for name in record})
    )
    assert terms_df.first().measures == [None, 0, 2.5, None, 3, -86_400, None, 86_400]
    non_constant_df = (
        spark.range(9)
        .toDF("row_no")
        .withColumns(dict.fromkeys(record, col("row_no").cast("string")))
    )
    assert "lambdafunction" not in plan_of(training_terms(non_constant_df))
