"""Test that samples, splits and folds have exact sizes, are unbiased and do not depend on partitioning."""

import math
from collections import Counter

import pytest

from emberline.operators import sampling
from emberline.operators.labels import ClassBalance
from emberline.plans import export
from tests.support import collect_by_key, read_csv_rows, table


@pytest.fixture(scope="module")
def uneven_classes(spark):
    return spark.range(20_003).selectExpr(
        "id * 3 AS row_no", "IF(id = 0, 9, IF(id % 50 = 0, 2, 1)) AS label"
    )


def test_fraction_to_count_rounds_half_to_even():
    assert [sampling.fraction_to_count(count, 0.1) for count in (5, 15, 25, 35)] == [
        0,
        2,
        2,
        4,
    ]


def test_exported_samples_have_exact_sizes_and_all_columns(spark, data_dir, out):
    flags = collect_by_key(export.risk_export_samples(spark, data_dir, out), "row_no")
    source_rows = table(data_dir, "risk_export")
    assert len(flags) == len(source_rows)
    for flag, divisor in ("in_10_pct", 10), ("in_5_pct", 20):
        written_rows = read_csv_rows(f"{out}/{flag}")
        assert len(written_rows) == round(len(source_rows) / divisor)
        assert {int(row["row_no"]) for row in written_rows} == {
            key for key, row in flags.items() if row[flag]
        }
        assert list(written_rows[0]) == list(source_rows[0])


def test_stratified_split_depends_on_seed_but_not_partitioning(uneven_classes):
    split = set(sampling.with_stratified_split(uneven_classes).collect())
    assert (
        set(sampling.with_stratified_split(uneven_classes.repartition(7)).collect())
        == split
    )
    assert (
        set(sampling.with_stratified_split(uneven_classes, seed=1).collect()) != split
    )


def test_sample_is_uniform_across_row_numbers(uneven_classes):
    sampled_rows = (
        sampling.with_sample_flags(uneven_classes, {"drawn": 0.25})
        .filter("drawn")
        .collect()
    )
    decile_counts = Counter(row.row_no * 10 // 60_009 for row in sampled_rows)
    assert all(
        abs(decile_counts[decile] - 500) < 4 * math.sqrt(500) for decile in range(10)
    )


def test_resampling_balances_classes_including_single_row_class(uneven_classes):
    draws_df = uneven_classes.withColumn(
        "n_draws", ClassBalance.fit(uneven_classes).n_draws()
    )
    totals = dict(draws_df.groupBy("label").sum("n_draws").collect())
    assert totals == pytest.approx(
        dict.fromkeys([1, 2, 9], 20_003 / 3), abs=5 * math.sqrt(20_003 / 3)
    )
