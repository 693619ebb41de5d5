"""Tests for the prefix dynamic programming BPE encoder against the merge-based encoder of the tokenizers library."""

import json
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from emberline.llm import bpe
from emberline.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, load_tokenizer_json
from emberline.llm.segments import SegmentEncoder, pack
from emberline.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    random_words,
    with_conflicting_columns,
)

CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!<aB7é\u0301Σ語😀"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "the", "<|endoftext|>", "<|startoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def definition(spark):
    return load_tokenizer_json(spark, BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def codec(definition):
    return bpe.BytePairCodec(definition)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_toy_tokenizer(merges):
    tokens = [
        *sorted(pre_tokenizers.ByteLevel.alphabet()),
        *dict.fromkeys(map("".join, merges)),
    ]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    ids = [codec.encode(text) for text in texts]
    assert ids == reference_token_ids(library, texts)
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_segment_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr("emberline.llm.segments.CACHE_BYTES", 50_000)
    tokenizer = Tokenizer.from_str(load_tokenizer_json(spark, name))
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encoder = SegmentEncoder(
        lambda segments: map(pack, reference_token_ids(tokenizer, segments)),
        added_tokens,
    )

    @HYPOTHESIS_SETTINGS
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        assert encoder.encode(
            pa.array(["cut off", *texts])[1:]
        ).to_pylist() == reference_token_ids(tokenizer, texts)

    assert_matches_reference()


def test_overlapping_and_unreachable_merges():
    merges = [
        "a a",
        "a b",
        "b a",
        "aa a",
        "a aa",
        "a ab",
        "ab ab",
        "b ba",
        "aa aa",
        "aa b",
        "ba b",
    ]
    tokenizer = make_toy_tokenizer([tuple(merge.split()) for merge in merges])
    texts = [
        "".join(letters)
        for length in range(1, 12)
        for letters in product("ab", repeat=length)
    ]
    assert list(
        map(bpe.BytePairCodec(tokenizer.to_str()).encode, texts)
    ) == reference_token_ids(tokenizer, texts)


def test_rejects_unsupported_tokenizers(spark, definition):
    out_of_order = make_toy_tokenizer([("ab", "c"), ("a", "b")]).to_str()
    with_normalizer = json.dumps(
        json.loads(definition) | {"normalizer": {"type": "NFC"}}
    )
    for unsupported in (
        out_of_order,
        with_normalizer,
        load_tokenizer_json(spark, WORD_TOKENIZER),
    ):
        with pytest.raises(ValueError):
            bpe.BytePairCodec(unsupported)


def test_dataframe_round_trip_with_edge_case_long_and_duplicate_texts(
    spark, codec, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 200_000,
        " " * 50_000,
        " ".join(random_words(400_000, 1)),
        "x<|endoftext|>y",
    ]
    encoded_df = with_conflicting_columns(documents(spark, texts), "ids").withColumn(
        "ids", bpe.encode(col("text"), codec)
    )
    decoded_df = encoded_df.withColumn("text", bpe.decode(col("ids"), codec)).filter(
        "size(ids) >= 0"
    )
    assert executed_plan(decoded_df).count("bpe_encode") == 1
    actual = decoded_df.toArrow().sort_by("doc_id").to_pydict()
    assert actual["ids"] == reference_token_ids(library, texts)
    assert actual["text"] == [text or "" for text in texts]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, codec, library):
    partial_emoji_ids = codec.encode("😀")[:1]
    ids_df = create_small_dataframe(
        spark,
        [(None,), ([],), ([64, None, -1, 10**6, 65],), (partial_emoji_ids,)],
        "ids array<int>",
    )
    decoded = [
        text for (text,) in ids_df.select(bpe.decode(col("ids"), codec)).collect()
    ]
    assert decoded == ["", "", "ab", library.decode(partial_emoji_ids)]


def test_empty_input(spark, codec):
    assert (
        documents(spark, [])
        .select(bpe.decode(bpe.encode(col("text"), codec), codec))
        .collect()
        == []
    )
