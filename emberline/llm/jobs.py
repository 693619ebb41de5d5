"""Job entry points that run each corpus operator on a directory of Parquet tables.

Jobs process full tables with production settings. When an operator's output is large, its job returns counts and
digests that can be used to compare runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2
from tokenizers import Tokenizer

from emberline.llm import bpe
from emberline.llm.corpus import text_or_empty, words
from emberline.llm.exact_dedup import find_exact_duplicates
from emberline.llm.html_text import extract_main_text
from emberline.llm.mixing import build_mixing_schedule
from emberline.llm.near_dedup import NearDedupConfig, find_near_duplicates
from emberline.llm.neighbours import nearest_neighbours
from emberline.llm.quality import fit_quality_model
from emberline.llm.substring_dedup import remove_duplicate_spans
from emberline.llm.token_archive import hf_token_ids, read_archive, write_archive
from emberline.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from emberline.models.language import read_tokenizer
from emberline.sources import storage
from emberline.sources.tables import read_table, repartition_small_input

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
QUERY_SAMPLE_INTERVAL = 20
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def load_tokenizer_json(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> str:
    """Read a tokenizer file from a local directory or URI, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder of {name} in tokenizer_dir or the environment variable TOKENIZER_DIR"
        )
    return read_tokenizer(
        spark,
        (
            f"{folder}/{name}"
            if ":/" in folder
            else f"file:{Path(folder, name).absolute()}"
        ),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word span that also occurs in an earlier document, and hash the remaining words."""
    digest = sha2(array_join(words(text_or_empty()), " "), 256).alias("kept_sha256")
    return remove_duplicate_spans(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL using ``URL_RULES``, falling back to language models trained on rule-matched URLs."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_allow"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(
        repartition_small_input(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", "n_chars")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        _documents(spark, data_dir), NearDedupConfig(shingle_words=3, threshold=0.85)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash the token ids and decoded text."""
    codec = bpe.BytePairCodec(load_tokenizer_json(spark, BYTE_TOKENIZER, tokenizer_dir))
    results = _documents(spark, data_dir).select(
        "doc_id", bpe.round_trip(text_or_empty(), codec).alias("coded")
    )
    return results.select("doc_id", "coded.*").selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample from sources with smoothed weights, using the corpus word count as the budget."""
    return build_mixing_schedule(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on labels outside the holdout set, and score every document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace, and select one to keep per group."""
    return find_exact_duplicates(_documents(spark, data_dir))


def token_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to an archive in ``out_dir``, read it back, and return each document's offset, length and CRC."""
    tokenizer_json = load_tokenizer_json(spark, WORD_TOKENIZER, tokenizer_dir)
    path = storage.resolve_output_dir(spark, out_dir, "token_archive")
    ids = hf_token_ids(text_or_empty(), tokenizer_json, END_OF_DOCUMENT, by_word=True)
    write_archive(
        _documents(spark, data_dir),
        ids,
        Tokenizer.from_str(tokenizer_json).get_vocab_size(),
        path,
    )
    archive = read_archive(spark, path, binary=True)
    return archive.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 other embeddings by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )
