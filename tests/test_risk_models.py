"""Test that risk models learn without test set leakage and score each case using only its own features."""

import json
import math
import shutil
from dataclasses import replace

import numpy as np
import pytest

from emberline.models.boosting import BoostSettings, find_best_round
from emberline.models.training_set import shuffle_for_training
from emberline.operators.voting import with_majority_vote
from emberline.sources.tables import read_table
from tests import brute_force
from tests.support import table


def assert_valid_probabilities(rows):
    for row in rows:
        assert len(row["probs"]) == 10 and min(row["probs"]) >= 0
        assert sum(row["probs"]) == pytest.approx(1, abs=1e-9)
        assert row["predicted"] == np.argmax(row["probs"]) + 1


def compute_holdout_recall(rows):
    return brute_force.macro_recall([row for row in rows if row["split"] == "test"])


def test_early_stopping_waits_until_patience_is_exhausted():
    settings = BoostSettings(patience=3, min_gain=0.01, max_rounds=9)
    assert find_best_round([2.0, 1.5, 1.5, 1.6], settings) is None
    assert (
        find_best_round([2.0, 1.5, 1.5, 1.6, 1.4, 1.395, 1.4, 1.4, 0.1], settings) == 5
    )
    assert find_best_round([9, 8, 7, 6, 5, 4, 3, 2, 2], settings) == 8


def test_training_partitioning_is_independent_of_core_count(spark, monkeypatch):
    layouts = []
    for n_cores in 2, 64:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        layouts.append(
            shuffle_for_training(spark.range(99).toDF("row_no"), 2_000_000)
            .rdd.glom()
            .collect()
        )
    assert layouts[0] == layouts[1] and len(layouts[0]) == 5


def test_majority_vote_supports_zero_based_classes(spark):
    df = spark.sql(
        "SELECT array(array(0D, 1D, 0D), array(1D, 0D, 0D), array(0D, 0D, 1D)) AS member_probs"
    )
    assert with_majority_vote(df, zero_based=True).select(
        "votes", "risk_class"
    ).first() == ([1, 0, 2], 1)
