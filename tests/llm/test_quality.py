"""Tests for the quality classifier on synthetic high- and low-quality documents."""

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import batches, word_vectors
from emberline.llm.calibration import fit_logistic, sigmoid
from emberline.llm.quality import (
    QualityModel,
    TrainingConfig,
    fit_quality_model,
    train_network,
)
from emberline.llm.word_vectors import DIMENSIONS, learn_word_vectors, pooled_vectors
from emberline.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def made_up_text(doc_id):
    words = random_words(30 + doc_id % 200, doc_id, vocabulary=300)
    return {0: [word + "#!" for word in words], 1: sorted(words[:4] * 20)}.get(
        doc_id % 5, words
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, map(made_up_text, range(600)))


@pytest.fixture(scope="module")
def model(spark, docs):
    valid_labels = [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (401, None),
        (402, 7),
        (403, 0),
        (403, 1),
        (10**6, 0),
        valid_labels[0],
    ]
    labels_df = create_small_dataframe(
        spark, valid_labels + edge_case_labels, LABELS_SCHEMA
    )
    return fit_quality_model(
        with_conflicting_columns(docs, "quality", "draw"),
        labels_df,
        TrainingConfig(max_rows=300),
    )


def test_classifies_unlabelled_documents(docs, model):
    rows = model.score(docs).filter("doc_id >= 400").collect()
    assert all(
        row.predicted == (row.doc_id % 5 > 1) == (row.score >= 0.7) for row in rows
    )


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (9, " ".join(random_words(1_000_000, 1))),
    ]
    scored_df = model.score(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), "score", "predicted"
        )
    )
    assert executed_plan(scored_df.filter("predicted = 1")).count("quality_score") == 1
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[-2] == scores[-3]


def test_save_and_load_preserves_scores(spark, docs, model, out):
    model.save(spark, out)
    assert sorted(QualityModel.load(spark, out).score(docs).collect()) == sorted(
        model.score(docs).collect()
    )


@pytest.mark.parametrize(("n_good", "expected"), [(0, 0.5), (8, 0.9)])
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, docs, n_good, expected
):
    model = fit_quality_model(
        docs,
        create_small_dataframe(
            spark, [(doc_id, 1) for doc_id in range(n_good)], LABELS_SCHEMA
        ),
    )
    assert [
        row.score for row in model.score(docs).select("score").distinct().collect()
    ] == [pytest.approx(expected)]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        fit_quality_model(
            empty_df, create_small_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
        )
        .score(empty_df)
        .isEmpty()
    )


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    docs = documents(spark, ["the cat sat", "the dog sat", "a comet fell", None] * 5)
    vectors = learn_word_vectors(docs)
    assert sorted(vectors.table.collect()) == sorted(
        learn_word_vectors(docs.coalesce(1)).table.collect()
    )
    cat, dog, comet = pooled_vectors(pa.array(["cat", "dog", "comet"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog > 0.5 > cat @ comet


def test_rare_word_vector_is_unaffected_by_vocabulary_size(spark):
    filler_text = " ".join(f"w{i} w{i}" for i in range(600_000))
    query_words = pa.array(["comet", "unseen"])
    small_vocab_vectors, large_vocab_vectors = (
        pooled_vectors(
            query_words,
            learn_word_vectors(documents(spark, ["a comet fell", *extra_texts])),
        )[:, :DIMENSIONS]
        for extra_texts in ([], [filler_text])
    )
    assert (
        np.array_equal(small_vocab_vectors, large_vocab_vectors)
        and large_vocab_vectors[0].any()
        and not large_vocab_vectors[1].any()
    )


def test_features_are_independent_of_task_key_limit_and_slice_size(
    spark, docs, monkeypatch
):
    texts = pa.array(
        [
            *(" ".join(made_up_text(doc_id)) for doc_id in range(20)),
            "",
            "Unseen, unseen unseen",
        ]
    )
    expected = pooled_vectors(texts, learn_word_vectors(docs))
    monkeypatch.setattr(word_vectors, "KEYS_PER_TASK", 0)
    monkeypatch.setattr(batches, "SLICE_SIZE", 500)
    assert pooled_vectors(texts, learn_word_vectors(docs)) == pytest.approx(
        expected, abs=1e-6
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = train_network(points[:800], labels[:800], TrainingConfig())
    assert np.mean((network.logits(points[800:]) > 0) == labels[800:]) > 0.95


def test_calibration_recovers_temperature_of_overconfident_scores():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    outcomes = (rng.random(len(logits)) < sigmoid(logits / 3)).astype(float)
    assert 1 / fit_logistic(logits[:, None], outcomes, 1 - outcomes, [1.0])[
        0
    ] == pytest.approx(3, rel=0.05)
