"""Tests for the feature vector used by MLlib tree models."""

import pytest

from emberline.operators.layout import FeatureLayout
from emberline.operators.preparation import CategoricalEncoding, Preparation, Scaling
from emberline.operators.vocabulary import HASH_BINS, CategoryCoder
from emberline.schema import MISSING_TOKEN
from emberline.sources.tables import create_small_dataframe


@pytest.mark.parametrize("numbers", [[], ["age", "area"]])
def test_one_hot_encodes_codes_without_building_indicator_names(spark, numbers):
    coder = CategoryCoder({"roof": [MISSING_TOKEN, "slate", "tile"], "street": None})
    ones = dict.fromkeys(numbers, 1.0)
    layout = FeatureLayout([*numbers, "roof", "street"], [], ["roof", "street"])
    rows = [
        ([0.0, -1.5][: len(numbers)], [0, HASH_BINS - 1]),
        ([2.0, 0.25][: len(numbers)], [2, 0]),
    ]
    encoded_df = create_small_dataframe(
        spark, rows, "numerics array<double>, codes array<int>"
    )
    result_df = Preparation(
        layout, CategoricalEncoding(), Scaling(ones, ones, ones), coder
    ).with_vector(encoded_df)
    assert [row.features.toArray().tolist() for row in result_df.collect()] == [
        [
            *numerics,
            *(i == roof for i in range(3)),
            *(i == street for i in range(HASH_BINS)),
        ]
        for numerics, (roof, street) in rows
    ]
    assert "roof__oh__" not in result_df._jdf.queryExecution().analyzed().toString()
