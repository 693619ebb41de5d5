"""Check that approximate statistics stay within their documented error bounds."""

import pytest

from emberline.operators import metrics
from emberline.plans import archive, archive_sql, export, export_sql, replies
from tests import brute_force
from tests.support import collect_by_key, run_duckdb_query


def test_approx_column_profiles_are_within_tolerance(spark, data_dir):
    profiles = collect_by_key(
        export.profile_columns_approx(spark, data_dir), "column_name"
    )
    sql = f"WITH {export_sql.EXPORT_CELLS_CTE} SELECT feature, list(cell) AS cells FROM cells GROUP BY 1"
    columns = run_duckdb_query(sql, data_dir)
    assert len(profiles) == len(columns)
    for column in columns:
        profile, cells = profiles[column["feature"]], [
            cell for cell in column["cells"] if cell
        ]
        numbers = [
            value
            for cell in cells
            if (value := brute_force.number(cell.replace(",", ""))) is not None
        ]
        assert (profile["n_filled"], profile["n_numbers"]) == (len(cells), len(numbers))
        assert profile["distinct_estimate"] == pytest.approx(
            len(set(cells)), rel=0.05, abs=2
        )
        median = profile["median_estimate"]
        assert (
            brute_force.is_quantile_estimate(median, numbers, 0.5)
            if numbers
            else median is None
        )


def test_approx_clipping_bounds_are_within_tolerance(spark, data_dir):
    bounds_by_feature = collect_by_key(
        archive.clean_cap_bounds_approx(spark, data_dir), "feature"
    )
    sql = f"WITH {archive_sql.CASE_CELLS_CTE} SELECT feature, list(number) AS numbers FROM numbers GROUP BY 1"
    for column in run_duckdb_query(sql, data_dir):
        row, values = bounds_by_feature.pop(column["feature"]), [
            value for value in column["numbers"] if value is not None
        ]
        assert row["n_values"] == len(values)
        assert row["n_clipped"] == sum(
            not row["low_bound"] <= value <= row["high_bound"] for value in values
        )
        for name, quantile in {
            "low_bound": 0.01,
            "fill_value": 0.5,
            "high_bound": 0.99,
        }.items():
            assert (
                brute_force.is_quantile_estimate(row[name], values, quantile)
                if values
                else row[name] is None
            )
    assert not bounds_by_feature


def test_approx_latency_percentiles_are_within_tolerance(spark, data_dir):
    latency_by_model = collect_by_key(
        replies.generation_latency_approx(spark, data_dir), "model"
    )
    timed_replies_sql = (
        "SELECT DISTINCT * FROM advisor_replies WHERE seconds > 0 AND isfinite(seconds)"
    )
    for model in run_duckdb_query(
        f"SELECT model, list(seconds) AS times FROM ({timed_replies_sql}) GROUP BY 1",
        data_dir,
    ):
        row = latency_by_model.pop(model["model"])
        assert row["n_timed"] == len(model["times"])
        for percentile in 50, 95, 99:
            assert brute_force.is_quantile_estimate(
                row[f"p{percentile}_seconds"], model["times"], percentile / 100
            )
    assert not latency_by_model


def test_heavily_tied_scores_do_not_fall_back_to_exact_metrics(spark, monkeypatch):
    scores_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0.7D, rand(1)) AS score", "rand(2) AS luck"
    )
    labeled_df = scores_df.selectExpr("score", "luck < score AS positive")
    exact = metrics.ranking_metrics(labeled_df).first()
    monkeypatch.delattr(metrics, "ranking_metrics")
    assert list(
        metrics.approx_ranking_metrics(labeled_df, 0.005).first()
    ) == pytest.approx(exact[:4], abs=0.005)


def test_scores_too_close_to_bin_fall_back_to_exact_metrics(spark):
    labeled_df = spark.range(200).selectExpr(
        "0.3D + id * 1e-9 AS score", "id >= 150 AS positive"
    )
    estimate = metrics.approx_ranking_metrics(labeled_df, 0.005).first()
    assert (estimate.auc, estimate.average_precision) == (1, 1)
