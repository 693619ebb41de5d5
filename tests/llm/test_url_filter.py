"""Tests for URL rules and character n-gram models, using a Python reference and held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from emberline.llm.jobs import URL_RULES
from emberline.llm.url_filter import (
    Rule,
    UrlModel,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from emberline.sources.tables import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns

EXAMPLES_SCHEMA = "url string, verdict string"
TOPICS_BY_VERDICT = {
    "allow": ["library", "science", "museum", "recipes"],
    "block": ["casino", "bets", "pills", "jackpot"],
}


def generate_labeled_urls(count, seed):
    rng = random.Random(seed)
    for verdict in rng.choices(["allow", "block"], [3, 1], k=count):
        host_topic, path_topic = rng.choices(TOPICS_BY_VERDICT[verdict], k=2)
        yield f"https://{host_topic}{rng.randrange(99)}.example.com/{path_topic}/{rng.randrange(10**6)}", verdict


def compute_witten_bell_score(train_addresses, address, max_order):
    def iter_contexts(text):
        padded = b"\xff" * max_order + text.encode() + b"\xff"
        for end in range(max_order, len(padded)):
            yield [padded[end - order : end] for order in range(max_order + 1)], padded[
                end
            ]

    counts_by_context = defaultdict(Counter)
    log_probs = []
    for contexts, symbol in (
        pair for text in train_addresses for pair in iter_contexts(text)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    for contexts, symbol in iter_contexts(address):
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/x?q=/en/1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123#top": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org:80/": ("example.org:80", "/", None, None),
        "a://É.com?u=http://b.org/": ("É.com", "", None, None),
        "x\n://a.com/fr/\n://b": ("a.com", "/fr/\n://b", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        create_small_dataframe(spark, [(url,) for url in expected], "url string"),
        URL_RULES,
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_block_takes_precedence_for_equal_length_rules(spark):
    page_df = create_small_dataframe(spark, [("x://a.org/b/c",)], "url string")
    rules = [Rule("allow", "a.org", "/"), Rule("block", "ORG", "/b/")]
    assert (
        apply_rules(page_df, rules).first().verdict
        == apply_rules(page_df, rules[::-1]).first().verdict
        == "block"
    )


def test_log_likelihoods_match_witten_bell_reference(spark):
    rows = [*generate_labeled_urls(60, 1), *generate_labeled_urls(5, 1)]
    model = fit_url_model(
        create_small_dataframe(spark, rows, EXAMPLES_SCHEMA).repartition(3), max_order=3
    )
    train_addresses = [
        url.removeprefix("https://") for url, verdict in rows if verdict == "allow"
    ]
    test_addresses = [train_addresses[0], "casino.example.net/é", ""]
    expected = [
        compute_witten_bell_score(train_addresses, address, 3)
        for address in test_addresses
    ]
    assert model.accepted.log_likelihoods(pa.array(test_addresses)) == pytest.approx(
        expected
    )


def test_pruned_model_has_bounded_size_and_classifies_unseen_urls(spark):
    model = fit_url_model(
        create_small_dataframe(spark, generate_labeled_urls(2000, 1), EXAMPLES_SCHEMA),
        min_share=1e-3,
    )
    assert len(model.accepted.grams) <= 6 / 1e-3
    holdout_df = create_small_dataframe(
        spark, generate_labeled_urls(300, 2), "url string, truth string"
    )
    rows = classify_urls(holdout_df, [], model).collect()
    assert all(
        row.verdict == row.truth and abs(row.p_allow - (row.truth == "allow")) < 0.1
        for row in rows
    )
    assert {
        row.verdict
        for row in classify_urls(holdout_df, [Rule("allow", "com")], model).collect()
    } == {"allow"}


@pytest.mark.parametrize("min_share", [1e-3, 1.0])
def test_scores_include_rare_ngrams_regardless_of_min_share(spark, out, min_share):
    rows = [
        *generate_labeled_urls(1000, 1),
        *((f"https://zqxw.kv/{page}", "block") for page in range(3)),
    ]
    fit_url_model(
        create_small_dataframe(spark, rows, EXAMPLES_SCHEMA), min_share=min_share
    ).save(spark, out)
    allowed, blocked = (
        [url.removeprefix("https://") for url, label in rows if label == verdict]
        for verdict in TOPICS_BY_VERDICT
    )
    test_addresses = ["zqxw.kv/7", allowed[0], "casino.example.net/é", ""]
    pages_df = create_small_dataframe(
        spark,
        [(f"https://{address}", address) for address in test_addresses],
        "url string, address string",
    )
    results = {
        row.address: row
        for row in classify_urls(pages_df, [], UrlModel.load(spark, out)).collect()
    }
    expected = [
        compute_witten_bell_score(allowed, address, 5)
        - compute_witten_bell_score(blocked, address, 5)
        for address in test_addresses
    ]
    assert [results[address].log_ratio for address in test_addresses] == pytest.approx(
        expected
    )
    assert results["zqxw.kv/7"].verdict == "block"


def test_save_and_load_preserves_predictions(spark, out):
    model = fit_url_model(
        create_small_dataframe(spark, generate_labeled_urls(200, 1), EXAMPLES_SCHEMA)
    )
    model.save(spark, f"{out}/urls.npz")
    holdout_df = create_small_dataframe(
        spark, generate_labeled_urls(30, 2), EXAMPLES_SCHEMA
    )
    loaded_model = UrlModel.load(spark, f"{out}/urls.npz")
    assert (
        classify_urls(holdout_df, [], loaded_model).collect()
        == classify_urls(holdout_df, [], model).collect()
    )


def test_classifies_malformed_long_and_duplicate_urls(spark):
    urls = [
        None,
        "",
        "http://a.org/",
        "http://a.com/de/",
        "http://a.net/" + "é" * 300_000,
        "x://y",
        "x://y",
    ]
    pages_df = create_small_dataframe(
        spark, [(None, url) for url in urls], "page_id long, url string"
    )
    pages_df = with_conflicting_columns(pages_df, "host", "rule", "verdict", "given")
    rows = classify_urls(pages_df, URL_RULES).collect()
    assert [row.url for row in rows] == urls and all(
        row.verdict in ("allow", "block") for row in rows
    )
    assert (
        rows[0][2:] == rows[1][2:]
        and rows[-1] == rows[-2]
        and len(rows[4].path) == 300_001
    )


@pytest.mark.parametrize(
    "urls", [[], ["http://a.net/"], ["http://a.net/", "http://a.org/"]]
)
def test_allows_all_urls_without_blocked_examples(spark, urls):
    classified_df = classify_urls(
        create_small_dataframe(spark, [(url,) for url in urls], "url string"), URL_RULES
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow"] * len(urls)
