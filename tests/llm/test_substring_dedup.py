"""Tests for substring deduplication against a brute-force sliding-window comparison."""

import random

import pyarrow as pa
import pytest

from emberline.llm.substring_dedup import (
    find_duplicate_spans,
    remove_duplicate_spans,
    winnow,
)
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
from tests.support import collect_by_key


def brute_force_dedup_words(texts, window_size):
    seen = set()
    for words in map(split, texts):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        yield [word for position, word in enumerate(words) if position not in removed]


def assert_matches_brute_force(spark, texts, min_words, anchor_words):
    actual = collect_by_key(
        remove_duplicate_spans(documents(spark, texts), min_words, anchor_words),
        "doc_id",
    )
    assert len(actual) == len(texts)
    for doc_id, expected_words in enumerate(brute_force_dedup_words(texts, min_words)):
        row = actual[doc_id]
        n_words = len(split(texts[doc_id]))
        assert (split(row["text"]), row["n_words"], row["n_removed"]) == (
            expected_words,
            n_words,
            n_words - len(expected_words),
        )


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "vocabulary"), [(12, 3, 2), (8, 1, 3), (6, 6, 4)]
)
def test_overlapping_spans_with_small_vocabularies(
    spark, min_words, anchor_words, vocabulary
):
    texts = [
        random_words(random.Random(seed).randrange(90), seed, vocabulary)
        for seed in range(60)
    ]
    assert_matches_brute_force(spark, texts, min_words, anchor_words)


def test_production_settings_on_long_shared_and_periodic_texts(spark):
    long_doc = random_words(60_000, 1)
    shared_passage = random_words(70, 2)
    docs_with_passage = [
        [
            *random_words(30, seed),
            *shared_passage[seed % 9 : 70 - seed % 17],
            *random_words(5, -seed),
        ]
        for seed in range(10, 150)
    ]
    periodic_docs = [
        ["x", *["la"] * 3000],
        ["la"] * 49,
        ["la"] * 2000,
        ["a", "b"] * 40,
        ["b", "a"] * 40,
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            long_doc,
            replace_random_words(long_doc, 600, 3),
            *docs_with_passage,
            *periodic_docs,
            long_doc,
        ],
        50,
        16,
    )


def test_seed_count_for_periodic_text_is_independent_of_length():
    short_text_seeds, long_text_seeds = winnow(
        pa.array(["to fro " * 100, "to fro " * 5000]), 50, 16
    ).to_pylist()
    assert len(short_text_seeds) == len(long_text_seeds) <= 3
    assert max(seed["end"] + seed["reach"] for seed in long_text_seeds) == 10_000


@pytest.mark.parametrize(("min_words", "anchor_words"), [(9, 2), (5, 1)])
def test_partially_matching_periodic_runs(spark, min_words, anchor_words):
    patterns = [
        random_words(size, seed, 3) for size in range(1, 8) for seed in range(2)
    ]
    texts = [
        (pattern * 60)[:length]
        for length in (min_words, min_words + 1, 31, 60)
        for pattern in patterns
    ]
    assert_matches_brute_force(spark, texts, min_words, anchor_words)


def test_finds_span_shared_only_by_later_documents(spark):
    passage = random_words(50, 1)
    texts = [passage[:49], passage[1:], ["intro", *passage], [*passage, "outro"]]
    assert [
        tuple(row) for row in find_duplicate_spans(documents(spark, texts)).collect()
    ] == [(3, 0, 50, 2)]


def test_ignores_repeats_within_a_single_document(spark):
    assert find_duplicate_spans(
        documents(
            spark,
            [random_words(80, 1) * 3, random_words(80, 1)[:30] + random_words(40, 2)],
        )
    ).isEmpty()


def test_preserves_whitespace_and_extra_columns_with_edge_case_ids(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "x y a"),
        (5, " x\ty\na  b c d\n\nz "),
        (6, None),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "start",
        "seeds",
        "words",
        "row",
        "repeats",
        "n_words",
    )
    actual = collect_by_key(remove_duplicate_spans(docs, 3, 2), "doc_id")
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        1: "a b c d",
        5: " x\ty\nz ",
        6: None,
    }
    assert actual[5]["repeats"] == [{"start": 2, "end": 6, "source_id": 1}]
    assert (actual[5]["start"], actual[5]["n_words"], actual[6]["n_words"]) == (
        "extra",
        7,
        0,
    )


def test_empty_input(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
