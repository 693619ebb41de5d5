"""Tests for lossless round trips and corruption detection in the rANS codec and token archive."""

from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from emberline.llm import rans
from emberline.llm.jobs import WORD_TOKENIZER, load_tokenizer_json
from emberline.llm.token_archive import hf_token_ids, read_archive, write_archive
from emberline.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    random_words,
    with_conflicting_columns,
)

TOKEN_IDS_SCHEMA = "doc_id long, ids array<int>"


def generate_zipf_ids(count, vocab_size=70_000, seed=0):
    return np.random.default_rng(seed).zipf(1.2, count) % vocab_size


def build_coder(ids):
    return rans.RansCodec(rans.scale_counts(np.bincount(ids, minlength=1)))


@pytest.mark.parametrize(
    "count",
    [0, 1, 63, 64, 65, rans.BLOCK_IDS, rans.BLOCK_IDS + 1, 3 * rans.BLOCK_IDS - 7],
)
@pytest.mark.parametrize("vocab_size", [1, 2, 70_000])
def test_rans_round_trip(count, vocab_size):
    ids = generate_zipf_ids(count, vocab_size)
    assert np.array_equal(build_coder(ids).decode(build_coder(ids).encode(ids)), ids)


def test_blocks_compress_near_entropy_and_decode_in_any_order():
    ids = generate_zipf_ids(5 * rans.BLOCK_IDS + 100, 5000)
    probabilities = np.unique_counts(ids).counts / len(ids)
    blocks = build_coder(ids).encode(ids)
    assert 8 * sum(map(len, blocks)) / len(ids) < 1.02 * -(
        probabilities @ np.log2(probabilities)
    )
    expected = np.concatenate([ids[-100:], ids[rans.BLOCK_IDS : 2 * rans.BLOCK_IDS]])
    assert np.array_equal(build_coder(ids).decode([blocks[5], blocks[1]]), expected)


def test_rejects_corrupted_blocks():
    ids = generate_zipf_ids(20_000)
    (block,) = build_coder(ids).encode(ids)
    # Simulate corruption by flipping bits in the count, checksum, states and words, and by truncating the block.
    flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 64]) + block[offset + 1 :]
        for offset in (0, 3, 5, 9, 5000)
    ]
    for corrupted_block in [*flipped_blocks, block[:100], block[:-1], block[:-400]]:
        with pytest.raises(ValueError, match="damaged"):
            build_coder(ids).decode([corrupted_block])


def test_archive_is_sorted_by_doc_id_across_frames_and_files(spark, out):
    lengths = {doc_id: doc_id % 3000 for doc_id in range(-5000, 40_000, 131)} | {
        7: 400_000,
        2**62: 3,
        2**62 + 1: 0,
    }
    ids_by_doc = {
        doc_id: generate_zipf_ids(length, seed=length).tolist()
        for doc_id, length in sorted(lengths.items())
    }
    write_archive(
        create_small_dataframe(spark, ids_by_doc.items(), TOKEN_IDS_SCHEMA).repartition(
            5
        ),
        col("ids"),
        70_000,
        out,
        30_000,
        100_000,
    )

    actual = read_archive(spark, out).toArrow().sort_by("doc_id").to_pydict()
    start_offsets = [0, *accumulate(map(len, ids_by_doc.values()))][:-1]
    assert actual == {
        "doc_id": list(ids_by_doc),
        "start": start_offsets,
        "ids": list(ids_by_doc.values()),
    }
    frames_per_file = [
        pq.read_table(path)["doc_ids"].to_pylist()
        for path in sorted(Path(out, "frames").glob("*.parquet"))
    ]
    assert len(frames_per_file) > 5 and max(map(len, frames_per_file)) > 1
    assert [
        doc_id for frames in frames_per_file for frame in frames for doc_id in frame
    ] == list(ids_by_doc)


def test_adjacent_spans_partition_documents_and_push_down_filters(spark, out):
    input_rows = [(doc_id, [doc_id] * (doc_id % 3 * 5)) for doc_id in range(31)]
    write_archive(
        create_small_dataframe(spark, input_rows, TOKEN_IDS_SCHEMA),
        col("ids"),
        31,
        out,
        frame_ids=30,
    )
    all_rows = sorted(read_archive(spark, out).collect())
    for start, stop in pairwise([0, 30, 30, 97, 151]):
        span_df = read_archive(spark, out, span=range(start, stop))
        assert sorted(span_df.collect()) == [
            row for row in all_rows if start <= row.start < stop
        ]
    assert "GreaterThanOrEqual(start,90)" in executed_plan(span_df)


def test_edge_case_doc_ids_null_arrays_and_conflicting_columns(spark, out):
    docs = create_small_dataframe(
        spark,
        [(3, [1, 2]), (3, [1, 2]), (None, [5]), (1, None), (9, [0])],
        TOKEN_IDS_SCHEMA,
    )
    write_archive(
        with_conflicting_columns(docs, "packed", "shard", "length", "start"),
        col("ids"),
        10,
        out,
    )
    assert sorted(map(tuple, read_archive(spark, out).collect())) == [
        (1, 0, []),
        (3, 0, [1, 2]),
        (9, 2, [0]),
    ]


@pytest.mark.parametrize("bad_id", [10, -1, None])
def test_rejects_out_of_vocabulary_ids(spark, out, bad_id):
    with pytest.raises(PythonException, match="between 0 and 9"):
        write_archive(
            create_small_dataframe(spark, [(1, [4, bad_id])], TOKEN_IDS_SCHEMA),
            col("ids"),
            10,
            out,
        )


def test_empty_archive_is_readable_and_not_overwritten(spark, out):
    write_archive(
        create_small_dataframe(spark, [], TOKEN_IDS_SCHEMA), col("ids"), 10, out
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archive(
            create_small_dataframe(spark, [(1, [1])], TOKEN_IDS_SCHEMA),
            col("ids"),
            10,
            out,
        )
    assert read_archive(spark, out).isEmpty()


@pytest.mark.parametrize("by_word", [True, False])
def test_hf_token_ids_match_reference_and_append_eos(spark, by_word):
    definition = load_tokenizer_json(spark, WORD_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(30_000, 1)), "x ^ 2^"]
    tokenizer = Tokenizer.from_str(definition)
    result_df = documents(spark, texts).select(
        "doc_id", hf_token_ids(col("text"), definition, 2, by_word)
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert sorted(map(tuple, result_df.collect())) == list(enumerate(expected))
