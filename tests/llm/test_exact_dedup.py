"""Tests for chunk-based exact deduplication against a direct text comparison."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from emberline.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from emberline.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    split,
    with_conflicting_columns,
)

SENTENCES = [" ".join(random_words(6, seed)) + ". " for seed in range(20_000)]


def expected_rows(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split(text))].append(doc_id)
    for normalized_text, doc_ids in groups.items():
        keep_id = min(doc_ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(doc_ids), doc_id == keep_id, digest)
            for doc_id in doc_ids
        )


@pytest.mark.parametrize("name_bits", [64, 2])
def test_groups_are_exact_despite_chunk_hash_collisions(spark, name_bits):
    long_text = "".join(SENTENCES)
    swapped_text = "".join([SENTENCES[1], SENTENCES[0], *SENTENCES[2:]])
    whitespace_variants = [
        "a b",
        "ab",
        "a\x0b\x0cb",
        "a  b",
        "a\u00a0b",
        "AB",
        "😀 😀",
        "😀😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_variants,
        long_text,
        long_text + "\n",
        long_text + "x",
        swapped_text,
        "z" * 50_000,
        *SENTENCES[:40],
        *["hot."] * 60,
    ]
    result_df = find_exact_duplicates(documents(spark, texts), name_bits=name_bits)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected_rows(texts))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [
        "".join(SENTENCES[:2000]),
        "".join(["Something new. ", *SENTENCES[:2000]]),
        "😀" * 10_000,
    ]
    chunks = dict(
        documents(spark, texts)
        .select("doc_id", content_defined_chunks(col("text")))
        .collect()
    )
    assert ["".join(chunks[doc_id]) for doc_id in range(3)] == texts
    assert len(chunks[0]) > 80 and len(set(chunks[1]) - set(chunks[0])) == 1


def test_whitespace_sensitive_deduplication(spark):
    assert (
        find_exact_duplicates(
            documents(spark, ["a b", "ab", "a b"]), ignore_white_space=False
        )
        .filter("kept")
        .count()
        == 2
    )


def test_edge_case_ids_and_conflicting_columns(spark):
    docs = create_small_dataframe(
        spark,
        [(4, "a"), (4, "a"), (None, "a "), (-2, "a"), (7, "b"), (7, "c")],
        DOCUMENT_SCHEMA,
    )
    result_df = find_exact_duplicates(
        with_conflicting_columns(docs, "n_chars", "recipe", "kept", "chunks", "row")
    )
    assert sorted(row[:4] for row in result_df.collect()) == [
        (-2, -2, 2, True),
        (4, -2, 2, False),
        (7, 7, 1, True),
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
