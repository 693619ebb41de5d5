"""Test that batch merges into a stored table are idempotent, order-independent and atomic."""

from pathlib import Path

import pytest
from emberline.plans import upserts, upserts_sql
from tests.support import (
    assert_same_rows,
    read_json_file,
    collect_as_dicts,
    run_duckdb_query,
)


def counts(spark, n_keys):
    return spark.range(n_keys).selectExpr("id AS key", "1L AS n")


def test_interrupted_backfill_resumes_with_missing_months(spark, odd_dir, out):
    table = upserts.policy_table(spark, out)
    policies_df = spark.read.parquet(f"{odd_dir}/policies.parquet")
    *_, (batch_name, last_month_df) = upserts.split_into_monthly_batches(
        policies_df, "exported_at", "row_no"
    )
    table.merge(last_month_df, batch_name)
    result_df = upserts.policy_upsert(spark, odd_dir, out)
    assert_same_rows(
        collect_as_dicts(result_df),
        run_duckdb_query(upserts_sql.CURRENT_POLICIES, odd_dir),
    )
    merged_batches = read_json_file(max(Path(table.path, "versions").glob("0*.json")))[
        "deliveries"
    ]
    assert (
        merged_batches[0] == batch_name
        and len(merged_batches) == len(set(merged_batches)) > 1
    )
    assert set(result_df.inputFiles()) == set(
        upserts.policy_upsert(spark, odd_dir, out).inputFiles()
    )
