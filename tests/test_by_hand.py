"""Check job results and output files against hand-computed values for small synthetic inputs."""

import math

import pytest

from emberline.plans import churn_features, retention, votes
from emberline.schema import CHURN_FEATURES
from tests.odd_tables import write_table
from tests.support import read_json_lines, read_parquet_rows


def make_class_probabilities(top_class, second_class):
    return [
        {top_class: 0.75, second_class: 0.25}.get(risk_class, 0.0)
        for risk_class in range(1, 11)
    ]


# Case ID -> (true class, top two classes per voter). Case 4 is missing voters 2 and 3.
CASES = {
    1: (1, [(1, 2), (1, 2), (2, 1)]),
    2: (2, [(1, 2), (2, 1), (2, 3)]),
    3: (2, [(2, 1), (8, 2), (9, 2)]),
    4: (1, [(1, 3)]),
}
# Customer ID, churn probability, top reasons, churn status. Customer 1 is scored twice.
SCORES = [
    (1, 0.1, "a", 0),
    (1, 0.9, "a, b", 1),
    (2, 0.7, "b,b", 0),
    (3, 0.4, None, 1),
    (4, 0.4, "c", 0),
]
# Customer ID, first policy date, last renewal date, expiration date, claim count. The third row supersedes the first.
POLICIES = [
    (1, "2020-01-01", "2024-01-01", "2024-01-11", "9"),
    (2, "2024-01-01", "bad", "2024-01-31", "-5"),
    (1, "2023-12-22", "2024/1/21", "2024-01-11", "2"),
    (3, None, "2024-01-11", "2024-01-21", "4"),
]


@pytest.fixture(scope="module")
def hand_dir(tmp_path_factory, tiny_dir):
    data_dir = tmp_path_factory.mktemp("hand")
    voter_scores = [
        {
            "case_id": case_id,
            "model_no": model_no,
            "split": "test",
            "true_class": label,
            "probs": make_class_probabilities(*classes),
        }
        for case_id, (label, voters) in CASES.items()
        for model_no, classes in enumerate(voters, 1)
    ]
    write_table(data_dir, "voter_scores", voter_scores, tiny_dir)
    columns = "row_no", "customer_id", "p_churn", "top_reasons", "churn_status"
    write_table(
        data_dir,
        "churn_scores",
        [dict(zip(columns, (i, *row))) for i, row in enumerate(SCORES)],
        tiny_dir,
    )
    date_columns = (
        "first_policy_date_gre",
        "last_renewal_date_gre",
        "last_expiration_date",
    )
    columns, defaults = (
        "row_no",
        "customer_id",
        *date_columns,
        "claim_count",
    ), dict.fromkeys(CHURN_FEATURES[:4], "1")
    write_table(
        data_dir,
        "policies",
        [defaults | dict(zip(columns, (i, *row))) for i, row in enumerate(POLICIES)],
        tiny_dir,
    )
    return str(data_dir)


def test_majority_vote_reports_predictions_missing_voters_and_accuracy(
    spark, hand_dir, out
):
    assert sorted(votes.vote_majority(spark, hand_dir, out).collect()) == [
        (1, [1, 1, 2], 1, 2 / 3, 1.75 / 3, "Low"),
        (2, [1, 2, 2], 2, 2 / 3, 1.75 / 3, "Low"),
        (3, [2, 8, 9], 2, 1 / 3, 1.25 / 3, "Low"),
    ]
    assert read_parquet_rows(f"{out}/lacking_voters") == [
        {"case_id": 4, "lacking": [2, 3]}
    ]
    accuracies = [("test", 1, 1, 1, 1, 0, 0), ("test", 2, 2, 1, 0.5, 1, 0.5)]
    assert sorted(votes.vote_versus_members(spark, hand_dir).collect()) == accuracies


def test_vote_explanation_includes_votes_and_probabilities(spark, hand_dir, out):
    row = (
        votes.vote_explain(spark, hand_dir, out)
        .filter("case_id = 2 AND risk_class = 1")
        .first()
    )
    assert row[2:] == (0.75, 0.25, 0, 1 / 3, 1, False)
    explanations = {
        document["case_id"]: document
        for document in read_json_lines(f"{out}/explanations")
    }
    classes = [f"class_{risk_class}" for risk_class in range(1, 11)]
    assert explanations.keys() == {1, 2, 3} and explanations[2]["risk_class"] == 2
    assert explanations[2]["votes"] == {"model_1": 1, "model_2": 2, "model_3": 2}
    assert explanations[2]["model_probabilities"]["model_3"] == dict(
        zip(classes, make_class_probabilities(2, 3))
    )
    assert explanations[2]["mean_probabilities"] == dict(
        zip(classes, [1 / 3, 1.75 / 3, 0.25 / 3, *[0] * 7])
    )


def test_churn_segment_summary_and_drivers(spark, hand_dir):
    assert sorted(retention.churn_segment_summary(spark, hand_dir).collect()) == [
        ("High", 2, 0.5, 0.8, 2, 0.5),
        ("Mid", 2, 0.5, 0.4, 2, 0.5),
    ]
    assert sorted(retention.churn_segment_drivers(spark, hand_dir).collect()) == [
        ("High", "a", 1, 1, 0.5, 2),
        ("High", "b", 2, 1, 1.0, 1),
        ("Mid", "c", 1, 1, 0.5, 1),
    ]


def test_churn_features_for_training_and_scoring(spark, hand_dir):
    columns = "row_no", "claim_count", *CHURN_FEATURES[5:]
    common_rows = [(2, 2, 40, 10, -20), (3, 4, 35, 20, -10)]
    training_df = churn_features.churn_training_features(spark, hand_dir)
    assert sorted(training_df.select(*columns).collect()) == [
        (1, 3, 30, 15, 0),
        *common_rows,
    ]
    bulk_df = churn_features.churn_bulk_features(spark, hand_dir)
    assert sorted(bulk_df.select(*columns).collect()) == [
        (0, 9, 1491, 30, -20),
        (1, -5, 30, 15, 0),
        *common_rows,
    ]
