"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from emberline.streaming import cases, cases_sql, quality, quality_sql
from emberline.streaming.runner import Pace
from tests.restarts import run_stream_with_restart
from tests.support import assert_same_rows, collect_as_dicts, run_duckdb_query

EXPECTED_SQL_BY_JOB = {
    cases.stream_latest_churn_scores: cases_sql.CUSTOMER_SCORES,
    cases.stream_vote: cases_sql.CASE_VOTES,
    cases.stream_input_blocks: cases_sql.PAIRED_RESULTS,
    quality.stream_export_cleaning: quality_sql.CELL_COUNTS,
    quality.stream_reply_quality: quality_sql.DAILY_REPLY_QUALITY,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_restart_after_merge_is_idempotent(spark, odd_dir, out, job):
    result_df = run_stream_with_restart(job, spark, odd_dir, out, after_merge=True)
    assert_same_rows(
        collect_as_dicts(result_df), run_duckdb_query(EXPECTED_SQL_BY_JOB[job], odd_dir)
    )


def test_restart_before_merge_preserves_pending_cases(spark, odd_dir, out):
    result_df = run_stream_with_restart(
        cases.stream_vote, spark, odd_dir, out, after_merge=False
    )
    assert_same_rows(
        collect_as_dicts(result_df), run_duckdb_query(cases_sql.CASE_VOTES, odd_dir)
    )


def test_processing_time_trigger_ingests_files_as_they_arrive(
    spark, odd_dir, tmp_path, out
):
    input_dir = tmp_path / "voter_scores.parquet"
    input_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            cases.stream_vote, spark, str(tmp_path), out, pace=Pace("100 milliseconds")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for file in Path(odd_dir, input_dir.name).iterdir():
                Path(shutil.copy(file, tmp_path)).rename(input_dir / file.name)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        collect_as_dicts(future.result()),
        run_duckdb_query(cases_sql.CASE_VOTES, odd_dir),
    )
