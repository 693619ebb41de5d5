"""End-to-end tests for the corpus jobs on the supplied tables."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from emberline.llm import jobs, jobs_sql
from emberline.llm.url_filter import apply_rules, fit_url_model, classify_urls
from tests.llm.corpora import split
from tests.llm.test_neighbours import find_exact_knn_pairs
from tests.support import collect_by_key


def columns(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pydict()


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP_SQL),
        (jobs.near_dedup, jobs_sql.NEAR_DEDUP_SQL),
        (jobs.exact_dedup, jobs_sql.EXACT_DEDUP_SQL),
    ],
    ids=["substrings", "near", "exact"],
)
def test_deduplication_matches_reference_sql(spark, small_dir, job, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        result_df = job(spark, small_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_url_model_predicts_rule_verdicts_on_held_out_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    model = fit_url_model(apply_rules(pages.filter("page_id % 4 != 0"), jobs.URL_RULES))
    rows = (
        classify_urls(pages.filter("page_id % 4 = 0"), jobs.URL_RULES, model)
        .drop("html")
        .collect()
    )
    assert (
        np.mean(
            [
                (row.p_allow >= 0.5) == (row.verdict == "allow")
                for row in rows
                if row.rule
            ]
        )
        > 0.9
    )


def test_url_filter_classifies_every_page(spark, small_dir):
    rows = jobs.url_filter(spark, small_dir).collect()
    assert sorted(row.page_id for row in rows) == columns(small_dir, "pages")["page_id"]
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}


def test_html_extraction_returns_article_text(spark, small_dir):
    pages = columns(small_dir, "pages")
    actual = collect_by_key(jobs.html_extraction(spark, small_dir), "page_id")
    for page_id, markup in zip(pages["page_id"], pages["html"], strict=True):
        fragments = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        assert actual[page_id]["text"] == "\n\n".join(filter(None, blocks))


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, small_dir):
    docs = columns(small_dir, "documents")
    tokenizer = Tokenizer.from_str(jobs.load_tokenizer_json(spark, jobs.BYTE_TOKENIZER))
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    ]
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(as_bytes(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in zip(
            docs["doc_id"],
            token_ids,
            tokenizer.decode_batch(token_ids, skip_special_tokens=False),
        )
    ]
    assert (
        sorted(map(tuple, jobs.bpe_round_trip(spark, small_dir).collect())) == expected
    )


def test_token_archive_matches_reference_tokenizer(spark, small_dir):
    docs = columns(small_dir, "documents")
    tokenizer = Tokenizer.from_str(jobs.load_tokenizer_json(spark, jobs.WORD_TOKENIZER))
    token_ids = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    ]
    lengths = list(map(len, token_ids))
    expected = zip(
        docs["doc_id"],
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, map(as_bytes, token_ids)),
    )
    assert sorted(map(tuple, jobs.token_archive(spark, small_dir).collect())) == list(
        expected
    )


def test_source_mixing_budgets_sum_to_corpus_size(spark, small_dir):
    budgets = (
        jobs.source_mixing(spark, small_dir)
        .select("source", "budget", "exponent")
        .distinct()
        .collect()
    )
    n_words = sum(len(split(text)) for text in columns(small_dir, "documents")["text"])
    assert sum(row.budget for row in budgets) == pytest.approx(
        n_words, abs=len(budgets)
    )
    assert 0 < budgets[0].exponent < 1


def test_quality_classifier_predicts_held_out_labels_without_leakage(
    spark, small_dir, tmp_path
):
    scored = collect_by_key(jobs.quality_classifier(spark, small_dir), "doc_id")
    labels = columns(small_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    labelled = zip(map(scored.get, labels["doc_id"]), labels["quality"])
    held_out = [(row, label) for row, label in labelled if row["held_out"]]
    assert np.mean([row["predicted"] == label for row, label in held_out]) >= 0.97
    assert np.mean([(row["score"] - label) ** 2 for row, label in held_out]) < 0.02

    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    train_labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").filter(
        ~jobs.is_held_out()
    )
    train_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        collect_by_key(jobs.quality_classifier(spark, str(tmp_path)), "doc_id")
        == scored
    )


def test_neighbour_search_recall_is_at_least_90_percent(spark, small_dir):
    embeddings = columns(small_dir, "embeddings")
    query_indices = [
        index for index, vec_id in enumerate(embeddings["vec_id"]) if vec_id % 20 == 0
    ]
    expected = {
        (embeddings["vec_id"][a], embeddings["vec_id"][b])
        for a, b in find_exact_knn_pairs(
            np.array(embeddings["embedding"]), query_indices, 20
        )
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.neighbour_search(spark, small_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
