"""Tests for CSV header detection, using synthetic files."""

from emberline.sources import files
from emberline.sources.files import read_csv


def test_detects_single_line_headers_in_one_scan_without_sorting(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_bytes(b"\nrow_no,name\n1,x\n")
    (tmp_path / "b.csv").write_bytes(b'row_no,name\n2,"y\nz"\n')
    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_plan_and_collect)
    layouts = files._detect_csv_layouts(spark, str(tmp_path))
    assert [layout[:2] for layout in layouts] == [
        ("row_no,name", False),
        ("row_no,name", True),
    ]
    (plan,) = plans
    assert plan.count("FileScan") == 1 and "Sort" not in plan


def test_multiline_headers_with_same_first_line_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(b'row_no,"roof\nage","roof\nkind"\n1,7,tile\n')
    (tmp_path / "b.csv").write_bytes(b'row_no,"roof\nkind","roof\nage"\n2,slate,9\n')
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["row_no", "roof\nage", "roof\nkind"]
    assert sorted(df.collect()) == [(1, "7", "tile"), (2, "9", "slate")]
