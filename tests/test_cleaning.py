"""Tests for the options and output files of the cleaning and feature jobs."""

import pyarrow.parquet as pq
import pytest

from emberline.operators.cleaning import clean_export
from emberline.operators.layout import FeatureLayout
from emberline.operators.preparation import CategoricalEncoding, Preparation
from emberline.operators.profile import infer_types
from emberline.plans import archive, features
from emberline.plans.export import write_clean_export
from tests.support import (
    collect_by_key,
    read_csv_rows,
    read_json_file,
    collect_as_dicts,
    table,
)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.range(20).selectExpr(
        "id AS row_no",
        "IF(id = 0, -999, id) AS `sum.insured`",
        "IF(id = 19, -999, 19 - id) AS reshuffled",
        "IF(id = 1, '?', IF(id % 2 = 0, ' brick', 'wood')) AS walls",
        "'v1' AS form",
        "string(id % 12) AS `Risk Class`",
    )


def test_writes_all_four_export_variants(raw, out):
    write_clean_export(clean_export(raw, {"walls": "دیوار"}), {"walls": "دیوار"}, out)
    variants = read_csv_rows(f"{out}/cleaned"), read_csv_rows(
        f"{out}/model_ready_ascii"
    )
    cleaned, model_ready = (
        sorted(rows, key=lambda row: int(row["row_no"])) for rows in variants
    )
    assert cleaned[:2] == [
        {"row_no": "0", "sum.insured": "", "دیوار": "brick", "Risk Class": ""},
        {"row_no": "1", "sum.insured": "1.18", "دیوار": "", "Risk Class": "1"},
    ]
    assert model_ready[:2] == [
        {"row_no": "0", "sum_insured": "10.0", "col": "brick", "target_risk_class": ""},
        {
            "row_no": "1",
            "sum_insured": "1.18",
            "col": "Missing",
            "target_risk_class": "1",
        },
    ]
    assert list(read_csv_rows(f"{out}/model_ready")[0]) == list(cleaned[0])
    assert list(read_csv_rows(f"{out}/cleaned_ascii")[0]) == list(model_ready[0])
    assert read_json_file(f"{out}/decisions.json")["categorical"] == ["walls"]


def test_only_true_copies_keeps_permuted_column(raw):
    column_types = clean_export(
        raw.withColumn("copy", raw["walls"]), only_true_copies=True
    ).kinds
    assert column_types == {
        "sum.insured": "numeric",
        "reshuffled": "numeric",
        "walls": "text",
    }


def test_target_column_is_required_by_default(raw):
    with pytest.raises(ValueError, match="no target column"):
        clean_export(raw.drop("Risk Class"))
    assert clean_export(raw.drop("Risk Class"), target_required=False).target is None


def test_type_inference_can_ignore_nulls(spark):
    sparse_df = spark.range(10).selectExpr("IF(id < 3, NULL, string(id)) AS amount")
    assert infer_types(sparse_df, ["amount"]).first().kind == "text"
    assert (
        infer_types(sparse_df, ["amount"], ignore_nulls=True).first().kind == "numeric"
    )


def test_null_check_writes_sample_and_target_values(spark, tiny_dir, out):
    archive.risk_table_null_check(spark, tiny_dir, out)
    cases = table(tiny_dir, "risk_cases")
    assert len(read_csv_rows(f"{out}/sample")) == round(len(cases) / 20)
    assert len(read_csv_rows(f"{out}/target_values")) == len(
        {row["target_risk_class"] for row in cases}
    )


def test_downcast_table_schema_matches_reported_types(spark, odd_dir, out):
    types = collect_by_key(
        features.feature_narrow_types(spark, odd_dir, out), "feature"
    )
    schema = pq.read_table(f"{out}/narrow_risk_cases.parquet").schema
    expected = {
        "col_6": ("tinyint", "int8"),
        "col_10": ("bigint", "int64"),
        "col_11": ("float", "float"),
    }
    assert {
        name: (types[name]["narrow_type"], str(schema.field(name).type))
        for name in expected
    } == expected


def test_saved_names_include_all_active_indicators(spark, odd_dir, out):
    rows = collect_as_dicts(features.feature_one_hot_hashed(spark, odd_dir, out))
    saved_names = set(read_json_file(f"{out}/indicator_names.json"))
    assert {name for row in rows for name in row["indicators"]} | {
        "col_8__oh__Missing"
    } <= saved_names


def test_preparation_on_inferred_layout_round_trips_and_fills_missing_columns(
    spark, out
):
    df = spark.createDataFrame(
        [
            (1, "1", "2024-01-31", "brick"),
            (2, "3", "soon", "wood"),
            (3, None, None, "brick"),
        ],
        "row_no bigint, floors string, built string, walls string",
    )
    layout = FeatureLayout.infer(df, ["floors", "built", "walls"])
    assert (layout.numbers, layout.dates, layout.categories) == (
        ["floors"],
        ["built"],
        ["walls"],
    )
    fitted = Preparation.fit(layout.typed(df), layout, CategoricalEncoding(cap=500))
    fitted.save(spark, out)
    assert Preparation.load(spark, out) == fitted
    encoded = fitted.transform(
        spark.sql("SELECT 'straw' AS walls, 'kept' AS extra")
    ).first()
    assert (
        encoded.extra,
        encoded.numerics[0],
        len(encoded.numerics),
        encoded.codes,
    ) == ("kept", 0, 8, [2])
    assert fitted.describe(spark).tail(1) == [("walls", "codes", 0, 3, 2)]
