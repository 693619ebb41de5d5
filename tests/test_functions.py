"""Check column functions against Python reference implementations. The corrupted strings are synthetic."""

import json
import random
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import parse_json

from emberline.functions import documents, names
from emberline.functions.dates import parse_date
from emberline.functions.numbers import parse_number, parse_risk_class
from emberline.functions.scores import churn_segment, risk_level, strongest
from emberline.functions.text import (
    INVISIBLE_MARKS,
    WHITE_SPACE,
    null_if_placeholder,
    tidy,
)
from tests import brute_force
from tests.odd_tables import (
    INVALID_DATES,
    INVALID_NUMBERS,
    INVALID_JSON_OBJECTS,
    VALID_DATES,
    VALID_NUMBERS,
    EDGE_CASE_STRINGS,
)
from tests.support import evaluate_column_function


def generate_typo_variants(texts, alphabet):
    """Return the input strings plus random variants with at most one character inserted, deleted or replaced."""
    rng = random.Random(0)
    variants = []
    for text in rng.choices([text for text in texts if text], k=1500):
        pos = rng.randrange(len(text) + 1)
        variants.append(
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
        )
    return [*texts, *variants]


def test_text_normalization_matches_python_and_is_idempotent(spark):
    texts = generate_typo_variants(EDGE_CASE_STRINGS, WHITE_SPACE + INVISIBLE_MARKS)
    normalized = evaluate_column_function(spark, tidy, texts)
    assert normalized == [brute_force.normalize_text(text) for text in texts]
    assert evaluate_column_function(spark, tidy, normalized) == normalized


def test_parse_number_matches_python(spark):
    texts = generate_typo_variants(
        VALID_NUMBERS + INVALID_NUMBERS, "019+-.eEdf,_ \n\x1c\xa0"
    )
    assert evaluate_column_function(spark, parse_number, texts) == [
        brute_force.number(text) for text in texts
    ]


def test_parse_date_matches_python(spark):
    texts = generate_typo_variants(VALID_DATES + INVALID_DATES, "012369-/:T \n\xa0")
    assert evaluate_column_function(spark, parse_date, texts) == [
        brute_force.moment(text) for text in texts
    ]


def test_parse_json_strict_accepts_only_complete_valid_json(spark):
    documents.allow_duplicate_json_keys(spark)
    valid = ['{"a": [1, -2.5e3, true, null], "a": {"b": "\\n}"}}', '["x", {}]', " 10 "]
    texts = generate_typo_variants(
        valid * 7 + INVALID_JSON_OBJECTS, '{}[]",:\\0.e- \t\xa0'
    )
    parsed = evaluate_column_function(
        spark, lambda text: documents.parse_json_strict(text).isNotNull(), texts
    )
    assert [
        text
        for text, is_json in zip(texts, parsed, strict=True)
        if is_json != brute_force.is_json(text)
    ] == []


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (documents.as_number, [7.0, 7.0, 7.0, 1.0, None, 2.0**63, None, None]),
        (documents.as_integer, [7, None, None, None, None, None, None, None]),
        (documents.as_text, [None, None, "7", None, None, None, None, "7d"]),
    ],
)
def test_field_conversion_depends_on_json_type(spark, read, expected):
    texts = [json.dumps(value) for value in (7, 7.0, "7", True, None, 2**63, [7], "7d")]
    assert (
        evaluate_column_function(spark, lambda text: read(parse_json(text)), texts)
        == expected
    )


def test_placeholder_matching_is_exact_and_case_sensitive_by_default(spark):
    texts = ["NULL", "Null", "-999", "-999.0", "n/a yet", ""]
    assert evaluate_column_function(spark, null_if_placeholder, texts) == [
        None,
        "Null",
        None,
        "-999.0",
        "n/a yet",
        None,
    ]
    assert evaluate_column_function(
        spark, partial(null_if_placeholder, ignore_case=True), ["Null", "Nil"]
    ) == [None, "Nil"]


def test_fractional_risk_class_returns_null_or_raises_in_strict_mode(spark):
    assert evaluate_column_function(
        spark, parse_risk_class, ["07", "7.0", "4.5", "0", "11", "x"]
    ) == [7, 7, None, None, None, None]
    with pytest.raises(PySparkException, match="fractional class: 4.5"):
        evaluate_column_function(spark, partial(parse_risk_class, strict=True), ["4.5"])


def test_score_band_thresholds_are_inclusive(spark):
    assert evaluate_column_function(
        spark, churn_segment, [0.39, 0.4, 0.7, None], "double"
    ) == ["Low", "Mid", "High", None]
    levels = evaluate_column_function(
        spark, risk_level, [3.0, 3.5, 7.0, 8.0, None], "double"
    )
    assert levels == ["Low", "Medium", "Medium", "High", None]


def test_reasons_are_ranked_by_magnitude_then_position(spark):
    get_top_reasons = partial(strongest, names=["a", "b", "c", "d"])
    reasons = evaluate_column_function(
        spark, get_top_reasons, [[1.0, -5.0, 0.0, -1.0], [0.0] * 4], "array<double>"
    )
    assert reasons == [["b", "a", "d"], ["a", "b", "c"]]


def test_duplicate_ascii_names_get_first_unused_suffix():
    headers = ["مبلغ", "col 1", "کد", " Sum (IRR) ", "x" * 90]
    assert names.unique_ascii_names(headers) == [
        "col",
        "col_1",
        "col_2",
        "Sum_IRR",
        "x" * 80,
    ]


def test_canonical_names_raises_on_collision():
    assert names.canonical_names(["sum insured", "a_b"]) == ["sum_insured", "a_b"]
    with pytest.raises(ValueError, match="a_b"):
        names.canonical_names(["a b", "a-b"])


def test_finds_target_column_by_normalized_header():
    assert names.find_column(["label", "Risk-\u200eScore "]) == "Risk-\u200eScore "
    assert names.find_column(["premium"]) is None
