"""Tests for near-duplicate detection against an all-pairs comparison, and for HyperMinHash and connected components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import hyperminhash
from emberline.llm.components import connected_components
from emberline.llm.hyperminhash import ShingleSets
from emberline.llm.near_dedup import NearDedupConfig, find_near_duplicates
from emberline.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    split,
    with_conflicting_columns,
)


def build_shingles(text, size):
    words = [word.encode().lower() for word in split(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


def assert_matches_brute_force(spark, texts, similarity):
    shingle_sets = [build_shingles(text, similarity.shingle_words) for text in texts]
    threshold_pct = round(100 * similarity.threshold)
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = find_connected_components(range(len(texts)), edges)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_duplicates(documents(spark, texts), similarity).collect(),
            )
        )
        == expected
    )
    return labels


@pytest.mark.parametrize("block_rows", [256, 4])
def test_matches_brute_force_with_many_pairs_near_threshold(spark, block_rows):
    base = random_words(200, 1)
    variants = [replace_random_words(base, 2 + seed % 6, seed) for seed in range(60)]
    derived_variants = [
        replace_random_words(variant, 4, 100 + seed)
        for seed, variant in enumerate(variants[::3])
    ]
    sliding_windows = [
        random_words(400, 2)[start : start + 200] for start in range(0, 200, 12)
    ]
    texts = [
        replace_random_words(base, 12, 99),
        *variants,
        *derived_variants,
        *sliding_windows,
        *[variants[0]] * 30,
    ]
    random.Random(0).shuffle(texts)
    labels = assert_matches_brute_force(
        spark, texts, NearDedupConfig(3, 0.85, block_rows=block_rows)
    )
    assert 10 < len(set(labels.values())) < 60


def test_edge_case_short_and_long_texts(spark):
    long_doc = random_words(100_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "É",
        "é",
        long_doc,
        replace_random_words(long_doc, 500, 2),
        long_doc[:60_000],
    ]
    assert_matches_brute_force(spark, texts, NearDedupConfig())


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        random_words(22, seed)[:n_words]
        for seed in range(40)
        for n_words in (22, 19 - seed % 2)
    ]
    assert (
        len(
            set(
                assert_matches_brute_force(
                    spark, texts, NearDedupConfig(3, 0.85)
                ).values()
            )
        )
        == 60
    )


def test_edge_case_ids_and_conflicting_columns(spark):
    docs = create_small_dataframe(
        spark,
        [(4, "a b"), (4, "a b"), (None, "a b"), (-2, "A  B"), (7, None)],
        DOCUMENT_SCHEMA,
    )
    result_df = find_near_duplicates(
        with_conflicting_columns(docs, "digest", "component", "group", "kept", "sketch")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (-2, 1, -2, True),
        (4, 1, -2, False),
        (7, 0, 7, True),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_register_encodes_leading_zeros_and_mantissa():
    bucket_5 = 5 << 56
    hashes = np.array(
        [bucket_5 | 0b0001_1010000001_11 << 40, bucket_5 | 1 << 55], np.uint64
    )
    (registers,) = hyperminhash.sketch(ShingleSets(hashes, np.array([0, 2])))
    assert (
        registers[5] == (3 + 1) << 10 | 0b1010000001
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_jaccard_estimates_are_unbiased_and_lsh_bands_find_pairs_at_threshold(size):
    word_lists = [
        [f"{pair_id}x{position}" for position in range(size)] for pair_id in range(60)
    ]
    shingle_sets = ShingleSets.of(
        pa.array(
            [
                " ".join(words[:end])
                for words in word_lists
                for end in (size, size * 4 // 5)
            ]
        ),
        1,
    )
    registers = hyperminhash.sketch(shingle_sets)
    estimates, n_used = hyperminhash.estimate_jaccard(
        registers[::2], registers[1::2], size, size * 0.8
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.015)
    assert hyperminhash.may_reach_threshold(estimates, n_used, 0.8, 1e-6).all()
    disjoint_estimates = hyperminhash.estimate_jaccard(
        registers[:-2], registers[2:], shingle_sets.sizes[:-2], shingle_sets.sizes[2:]
    )
    assert not hyperminhash.may_reach_threshold(*disjoint_estimates, 0.8, 1e-6).any()
    keys = NearDedupConfig().band_keys(registers)
    assert (keys[::2] == keys[1::2]).any(axis=1).all() and not (
        keys[:-2] == keys[2:]
    ).any()


def test_expected_collisions_match_observed_for_disjoint_sets():
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=(400, 5000), dtype=np.uint64)
    )
    registers = hyperminhash.sketch(ShingleSets(hashes.ravel(), np.arange(401) * 5000))
    mean_collisions = (
        (registers[:200, None] == registers[None, 200:]).sum(axis=-1).mean()
    )
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(5000, 5000), rel=0.1
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = list(pairwise(rng.sample(range(100), 100)))
    star = [(299, leaf) for leaf in range(100, 299)]
    edges = [
        *path,
        *star,
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)),
        (7, 7),
    ]
    expected = {
        node: label
        for node, label in find_connected_components(range(400), edges).items()
        if node != label
    }
    result_df = connected_components(
        create_small_dataframe(spark, edges, "x long, y long")
    )
    assert sorted(result_df.collect()) == sorted(expected.items())
