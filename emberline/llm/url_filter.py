"""Classify URLs with allow and block rules, falling back to two character-level language models.

One model is trained on accepted URLs and one on rejected URLs. Both are variable-order Markov models over the
UTF-8 bytes of host and path, with Witten-Bell smoothing: each observed context is interpolated with the next
shorter one. A URL's score is the per-character log-likelihood ratio of the two models, calibrated into a
probability on held-out URLs.

Each model is a table of all its n-grams. Frequent n-grams are shipped with the tasks; the rest are looked up by a join.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    lit,
    regexp_extract,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from emberline.functions.columns import constant
from emberline.llm import batches
from emberline.llm.calibration import fit_logistic
from emberline.llm.corpus import checkpoint_stage, text_or_empty
from emberline.llm.lookups import map_with_lookups
from emberline.models.arrays import as_lists
from emberline.sources import storage

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Sentinel marking the start and end of every URL. This byte never occurs in UTF-8.
BOUNDARY = 0xFF
N_SYMBOLS = 256
# An n-gram must fit in a 64-bit integer: a leading 1, the context bytes, then the next byte.
MAX_CONTEXT_LENGTH = 6
CALIBRATION_INTERVAL = 5
# Keep address blocks small: every byte may need an n-gram lookup and a context lookup for each order.
BLOCK_BYTES = 2**18


class Rule(NamedTuple):
    """A ``verdict`` for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the longest matching ``rule`` and its ``verdict``, or nulls.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z lower-cased, and the path from there
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Block rules win ties on length. The
    rules are embedded in the query plan, which is suitable for up to a few thousand of them.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in sorted_rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    rule_dicts = [
        rule._replace(host=rule.host.encode().lower().decode())._asdict()
        for rule in sorted_rules
    ]
    host, path = (
        regexp_extract(text_or_empty("url"), HOST_AND_PATH, group) for group in (1, 2)
    )

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    best_rule = F.get(
        F.filter(
            constant(
                rule_dicts, "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )
    matched_df = pages.withColumns(
        {"host": _lower_ascii(host), "path": path}
    ).withColumn("rule", best_rule)
    return matched_df.withColumns(
        {"rule": concat("rule.host", "rule.path"), "verdict": col("rule.verdict")}
    )


def _extract_ngrams(
    addresses: pa.Array, max_order: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each byte and end sentinel, lowest order first, and each address's offset."""
    data, offsets = batches.raw_bytes(addresses)
    lengths = np.diff(offsets)
    padded_offsets = batches.lengths_to_offsets(max_order + lengths + 1)
    padded = np.full(padded_offsets[-1], BOUNDARY, np.uint8)
    padded[batches.concat_ranges(padded_offsets[:-1] + max_order, lengths)] = data
    positions = batches.concat_ranges(padded_offsets[:-1] + max_order, lengths + 1)

    def iter_ngrams_by_order() -> Iterator[np.ndarray]:
        encoded = np.zeros(len(positions), np.int64)
        for order in range(max_order + 1):
            encoded |= padded[positions - order].astype(np.int64) << 8 * order
            yield encoded | N_SYMBOLS << 8 * order

    return iter_ngrams_by_order(), batches.lengths_to_offsets(lengths + 1)


class Shares(NamedTuple):
    """An in-memory lookup over a subset of a model's table, sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Shares":
        """Build the lookup from an Arrow table with ``key`` and ``share`` columns."""
        return cls(
            *(
                column.to_numpy()
                for column in table.select(["key", "share"]).sort_by("key").columns
            )
        )

    def get(self, query_keys: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        """Return the share for each query key, or ``default`` where the key is missing."""
        if not len(self.keys):
            return np.full(len(query_keys), default)
        indices = self.keys.searchsorted(query_keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


def _context_keys(ngrams: np.ndarray) -> np.ndarray:
    return -(ngrams >> 8)


@dataclass(frozen=True)
class MarkovModel:
    """A ``table`` of ``key``, ``share`` and ``is_frequent``, with one row per observed n-gram and context.

    An n-gram's share is its discounted probability. A context's key is negated, and its share is its backoff weight.
    """

    max_order: int
    table: DataFrame

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, max_order: int, min_share: float
    ) -> "MarkovModel":
        """Build a smoothed model from ``gram`` and ``count`` columns.

        An n-gram is frequent if its relative frequency is at least ``min_share``.
        """
        counts_df = counts_df.groupBy("gram").agg(F.sum("count").alias("count"))
        n_symbols = (
            counts_df.filter(col("gram") < 2 * N_SYMBOLS).agg(F.sum("count")).first()[0]
            or 0
        )
        context = -shiftright("gram", 8)
        denominator = F.sum(col("count") + 1)
        is_frequent = col("count") >= min_share * n_symbols
        ngram_df = counts_df.select(
            "gram",
            col("count") / denominator.over(Window.partitionBy(context)),
            is_frequent,
        )
        backoff_df = counts_df.groupBy(context).agg(
            count("*") / denominator, bool_or(is_frequent)
        )
        return cls(
            max_order,
            checkpoint_stage(
                ngram_df.union(backoff_df).toDF("key", "share", "is_frequent")
            ),
        )

    @cached_property
    def frequent(self) -> Shares:
        """The frequent rows, collected to the driver to be shipped with the tasks."""
        return Shares.of(self.table.filter("is_frequent").toArrow())

    @property
    def grams(self) -> np.ndarray:
        """The frequent n-grams in ascending order."""
        return self.frequent.keys[self.frequent.keys > 0]

    def log_likelihoods(self, addresses: pa.Array) -> np.ndarray:
        """Return each address's mean log probability over its bytes and end sentinel. For small inputs only."""
        addresses_df = self.table.sparkSession.createDataFrame(
            pa.table({"address": addresses})
        )
        scores_by_address = dict(_log_likelihoods(addresses_df, [self]).collect())
        return np.array(
            [scores_by_address[address][0] for address in addresses.to_pylist()]
        )


def _log_likelihoods(
    addresses_df: DataFrame, models: Sequence[MarkovModel]
) -> DataFrame:
    """Return each distinct ``address`` with its mean log ``likelihoods``. All models must have the same order."""
    max_order = models[0].max_order
    frequent_shares = [model.frequent for model in models]

    def find_missing_keys(block: pa.Array) -> np.ndarray:
        ngrams = np.concatenate(
            [
                pa.array(ngrams).unique()
                for ngrams in _extract_ngrams(block, max_order)[0]
            ]
        )
        keys = np.concatenate([ngrams, pa.array(_context_keys(ngrams)).unique()])
        return keys[
            np.isnan([frequent.get(keys, np.nan) for frequent in frequent_shares]).any(
                axis=0
            )
        ]

    def compute_mean_log_probs(
        block: pa.Array, frequent: Shares, rare: Shares
    ) -> np.ndarray:
        ngrams_by_order, offsets = _extract_ngrams(block, max_order)
        probabilities = 1 / N_SYMBOLS
        for ngrams in ngrams_by_order:
            contexts = _context_keys(ngrams)
            backoff_weights = frequent.get(contexts, rare.get(contexts, 1.0))
            probabilities = (
                frequent.get(ngrams, rare.get(ngrams, 0.0))
                + backoff_weights * probabilities
            )
        return np.add.reduceat(np.log(probabilities), offsets[:-1]) / np.diff(offsets)

    def score_block(block: pa.Array, matches: pa.Table) -> pa.Table:
        rare_shares = (
            Shares.of(matches.filter(matches["model"].to_numpy() == i))
            for i in range(len(frequent_shares))
        )
        log_probs = np.stack(
            [
                compute_mean_log_probs(block, *shares)
                for shares in zip(frequent_shares, rare_shares, strict=True)
            ],
            axis=1,
        )
        return pa.table({"address": block, "likelihoods": as_lists(log_probs)})

    tables = (model.table.withColumn("model", lit(i)) for i, model in enumerate(models))
    rare_df = (
        reduce(DataFrame.union, tables).filter("NOT is_frequent").drop("is_frequent")
    )
    schema = "address string, likelihoods array<double>"
    return checkpoint_stage(
        map_with_lookups(
            checkpoint_stage(addresses_df.distinct()),
            rare_df,
            find_missing_keys,
            score_block,
            schema,
            BLOCK_BYTES,
        )
    )


def _with_log_ratio(
    df: DataFrame, accepted: MarkovModel, rejected: MarkovModel
) -> DataFrame:
    address = concat("host", "path")
    scores_df = _log_likelihoods(
        df.select(address.alias("address")), [accepted, rejected]
    )
    ratios_df = scores_df.selectExpr(
        "address", "likelihoods[0] - likelihoods[1] AS log_ratio"
    )
    nested_df = df.drop("log_ratio").select(
        struct("*").alias("row"), address.alias("address")
    )
    return nested_df.join(ratios_df, "address", "left").select("row.*", "log_ratio")


@dataclass(frozen=True)
class UrlModel:
    """The two language models, and the linear calibration from their log-likelihood ratio to log odds of acceptance."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory for reuse on later crawls."""
        self.accepted.table.write.parquet(f"{path}/{ALLOW}")
        self.rejected.table.write.parquet(f"{path}/{BLOCK}")
        record = {
            "max_order": self.accepted.max_order,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        storage.write_json_record(spark, f"{path}/model.json", record)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlModel":
        """Read a model written by :meth:`save`."""
        record = storage.read_json_record(spark, f"{path}/model.json")
        models = (
            MarkovModel(record["max_order"], spark.read.parquet(f"{path}/{name}"))
            for name in (ALLOW, BLOCK)
        )
        return cls(*models, record["slope"], record["intercept"])


def _count_ngrams(labelled_df: DataFrame, max_order: int) -> DataFrame:
    """Count n-grams by ``verdict`` and ``calibrates``, pre-aggregating each batch in the Python worker."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            groups = (
                pa.table(batch)
                .group_by(["verdict", "calibrates"])
                .aggregate([("address", "list")])
            )
            for verdict, is_calibration, addresses in zip(*groups.columns, strict=True):
                ngrams_by_slice = (
                    _extract_ngrams(chunk, max_order)[0]
                    for chunk in batches.iter_slices(addresses.values)
                )
                for ngrams in chain.from_iterable(ngrams_by_slice):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    keys = (
                        pa.repeat(key, len(counts)) for key in (verdict, is_calibration)
                    )
                    yield pa.record_batch(
                        [*keys, unique_ngrams, counts],
                        ["verdict", "calibrates", "gram", "count"],
                    )

    addresses_df = labelled_df.select(
        "verdict", "calibrates", concat("host", "path").alias("address")
    )
    counts_df = addresses_df.mapInArrow(
        count_partition, "verdict string, calibrates boolean, gram long, count long"
    )
    return checkpoint_stage(
        counts_df.groupBy("verdict", "calibrates", "gram").agg(
            F.sum("count").alias("count")
        )
    )


def fit_url_model(
    examples: DataFrame, max_order: int = 5, min_share: float = 4e-6
) -> UrlModel:
    """Train on every ``url`` whose ``verdict`` is ``allow`` or ``block``; other rows are ignored.

    Contexts have up to ``max_order`` characters. No n-grams are pruned. Those with a relative frequency of at least
    ``min_share``, at most ``(max_order + 1) / min_share`` per model, are shipped with the tasks; this does not affect
    results. URLs are not deduplicated. A fifth of the URLs are held out to calibrate models fitted on the rest; the
    final models use all URLs. If the held-out set lacks a class, the log ratio is used uncalibrated. If the whole
    input lacks a class, every URL is allowed.
    """
    if not 0 <= max_order <= MAX_CONTEXT_LENGTH:
        raise ValueError(f"max_order must lie between 0 and {MAX_CONTEXT_LENGTH}")
    valid_df = examples.filter(col("verdict").isin(ALLOW, BLOCK)).selectExpr(
        "url", "verdict AS given"
    )
    labelled_df = apply_rules(valid_df, [])
    is_calibration = xxhash64("host", "path") % CALIBRATION_INTERVAL == 0
    labelled_df = labelled_df.select(
        "host",
        "path",
        col("given").alias("verdict"),
        is_calibration.alias("calibrates"),
    )
    counts_df = _count_ngrams(labelled_df, max_order)

    def fit_class_models(df: DataFrame) -> list[MarkovModel]:
        class_dfs = (df.filter(col("verdict") == verdict) for verdict in (ALLOW, BLOCK))
        return [
            MarkovModel.from_counts(class_df, max_order, min_share)
            for class_df in class_dfs
        ]

    accepted, rejected = fit_class_models(counts_df)
    if accepted.table.isEmpty() or rejected.table.isEmpty():
        return UrlModel(accepted, rejected, 0.0, 0.0)
    held_out_df = _with_log_ratio(
        labelled_df.filter("calibrates"),
        *fit_class_models(counts_df.filter("NOT calibrates")),
    )
    # Per-character log ratios lie within a few dozen of 0, so rounding bounds the rows collected to the driver.
    rounded_ratio = F.round("log_ratio", 3).alias("evidence")
    class_counts = (count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK))
    histogram_df = (
        held_out_df.select("verdict", rounded_ratio)
        .groupBy("evidence")
        .agg(*class_counts)
    )
    ratios, n_allowed, n_blocked = (
        column.to_numpy()
        for column in histogram_df.toArrow().sort_by("evidence").columns
    )
    if not (n_allowed.any() and n_blocked.any()):
        return UrlModel(accepted, rejected, 1.0, 0.0)
    coefficients = fit_logistic(
        np.stack([ratios, np.ones_like(ratios)], axis=1),
        n_allowed,
        n_blocked,
        prior=[1.0, 0.0],
    )
    return UrlModel(accepted, rejected, *coefficients.tolist())


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run :func:`apply_rules`, add ``log_ratio`` and ``p_allow``, and use the model's ``verdict`` if no rule matches.

    If no ``model`` is given, one is trained on the pages that match a rule. The model allows a URL when ``p_allow``
    is at least ``threshold``. Every row is kept, regardless of its id. Null or malformed URLs are scored as the empty
    address, long URLs are not truncated, and duplicate URLs get the same verdict. The new columns overwrite existing
    columns of the same name.
    """
    labelled_df = apply_rules(pages, rules)
    model = model or fit_url_model(labelled_df)
    scored_df = _with_log_ratio(labelled_df, model.accepted, model.rejected)
    scored_df = scored_df.withColumn(
        "p_allow", 1 / (1 + exp(-model.slope * col("log_ratio") - model.intercept))
    )
    model_verdict = when(col("p_allow") >= threshold, ALLOW).otherwise(BLOCK)
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))
