"""Tests for LSH nearest-neighbour search against brute-force search."""

from dataclasses import replace

import numpy as np
import pytest

from emberline.llm.neighbours import SearchConfig, exact_neighbours, nearest_neighbours
from emberline.llm.stable_hashing import HashFamily, HashTables, perturbation_sets
from emberline.sources.tables import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    ).repartition(3)


def find_exact_knn_pairs(vectors, query_ids, k):
    scores = vectors[query_ids].astype(float) @ vectors.T.astype(float)
    scores[range(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, vec_id)
        for query_id, query_scores in zip(query_ids, scores)
        for vec_id in np.argsort(-query_scores)[:k]
    }


def test_recall_with_varying_norms_is_independent_of_tile_size(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))).astype(
        np.float32
    )
    vectors_df = table(spark, vectors)
    config = SearchConfig(k=10, tuning_queries=60)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    expected_pairs = find_exact_knn_pairs(vectors, list(range(0, 3000, 10)), 10)
    assert {
        (row.query_id, row.vec_id)
        for row in exact_neighbours(queries_df, vectors_df, config).collect()
    } == expected_pairs

    actual = sorted(nearest_neighbours(queries_df, vectors_df, config).collect())
    assert [row.rank for row in actual] == list(range(1, 11)) * 300
    assert len(
        {(row.query_id, row.vec_id) for row in actual} & expected_pairs
    ) >= 0.9 * len(expected_pairs)
    expected_scores = [
        vectors[row.query_id].astype(float) @ vectors[row.vec_id].astype(float)
        for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-12)
    assert (
        sorted(
            nearest_neighbours(
                queries_df, vectors_df, replace(config, tile_values=10_000)
            ).collect()
        )
        == actual
    )


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 7)).astype(np.float32)
    vectors[::3] = 4.1
    vectors_df = table(spark, vectors)
    actual = nearest_neighbours(
        vectors_df.filter("vec_id IN (3, 900)"), vectors_df, SearchConfig(k=3)
    ).collect()
    assert [row.vec_id for row in sorted(actual)] == [0, 6, 9, 0, 3, 6]


def test_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [-3e38, 0.0]),
        (22, [0.0, 1e-40]),
        (23, [2.0, 5.0]),
        (23, [2.0, 5.0]),
    ]
    vectors_df = create_small_dataframe(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [9.0, 9.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, "norm", "score", "tile")
    actual = sorted(nearest_neighbours(vectors_df, vectors_df).collect())
    assert [row[:3] for row in actual[:3]] == [
        (20, 1, 23),
        (20, 2, 22),
        (20, 3, 21),
    ] and len(actual) == 4 * 3


@pytest.mark.parametrize(("n_queries", "n_rows"), [(0, 0), (0, 5), (5, 0), (1, 1)])
def test_returns_empty_without_queries_or_candidates(spark, n_queries, n_rows):
    assert nearest_neighbours(
        table(spark, np.ones((n_queries, 3))), table(spark, np.ones((n_rows, 3)))
    ).isEmpty()


def test_perturbation_sets_never_shift_a_coordinate_in_both_directions():
    perturbations = perturbation_sets(3, 1000)
    assert (
        len(np.unique(perturbations, axis=0)) == len(perturbations) == 3**3
        and not (perturbations & perturbations[:, ::-1]).any()
    )


def test_early_probes_yield_more_candidates_and_other_clusters_are_pruned():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 16))
    points = np.repeat(centres, 30, axis=0) + rng.normal(0, 0.1, (3000, 16))
    family = replace(
        HashFamily.draw(16, n_tables=2, n_lines=10, n_probes=64, seed=1), width=3.0
    )
    tables = HashTables(family.keys(points))
    probes = family.probes(centres)

    def mean_candidates(start, stop):
        return np.mean(
            [
                tables.candidates(query_probes[start:stop]).sum()
                for query_probes in probes
            ]
        )

    assert (
        mean_candidates(56, 64) < mean_candidates(2, 10)
        and mean_candidates(0, 2) < 0.8 * mean_candidates(0, 64)
        and 27 < mean_candidates(0, 64) < 33
    )
