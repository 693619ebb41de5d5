"""Temperature-based sampling for mixing data sources.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 keeps the natural
distribution and 0 makes it uniform. The weight determines the source's share of the token budget. Its documents are
hash-partitioned into blocks, every pass over the source (an *epoch*) reads the blocks in a new random order, and
sampling stops when the budget is reached. No document is repeated until all others in its source have been sampled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from emberline.llm.corpus import (
    deduplicate_by_id,
    checkpoint_stage,
    text_or_empty,
    words,
)
from emberline.operators.keys import lookup_join
from emberline.operators.ordering import with_cumulative_sums

# Tolerance for comparing floating-point sums, so that rounding error does not reject a target that is met exactly.
TOLERANCE_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    ``target_entropy`` is the minimum entropy of the weights, in bits; by default it lies three quarters of the way
    from the entropy of the natural distribution to that of the uniform one. ``max_epochs`` caps the passes over a
    source, and takes precedence if the two conflict. ``budget`` is the number of tokens to sample; it defaults to
    the total token count.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 42


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` that satisfies a monotone predicate, given that ``feasible`` does."""
    if predicate(target):
        return target
    while abs(target - feasible) > 1e-12:
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def solve_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, budget: int, config: MixtureConfig
) -> float:
    """Solve for the sampling exponent, given ``n_sources[i]`` sources of ``sizes[i]`` tokens each.

    A lower exponent raises the entropy and repeats the smallest source more often. The result is the highest
    exponent that reaches the target entropy, or the lowest that respects the epoch limit if that is higher.
    An unreachable target entropy falls back to uniform weights.
    """
    if budget > config.max_epochs * (n_sources @ sizes):
        raise ValueError(
            f"{budget} tokens can't be drawn in {config.max_epochs} epochs"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -n_sources @ (weights(exponent) * np.log2(weights(exponent)))

    target = (
        (entropy(1) + 3 * entropy(0)) / 4
        if config.target_entropy is None
        else config.target_entropy
    )

    def meets_entropy_target(exponent: float) -> bool:
        return entropy(exponent) * TOLERANCE_FACTOR >= target

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            budget * weights(exponent) / sizes
        ).max() <= config.max_epochs * TOLERANCE_FACTOR

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0),
        _bisect(is_within_epoch_limit, 1.0, 0.0),
    )


def compute_source_budgets(
    token_counts: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute each source's ``available`` tokens, ``weight`` and ``budget`` from ``(source, n_tokens)`` rows.

    Only the distinct source sizes are collected to the driver. ``n`` distinct sizes sum to at least ``n**2 / 2``
    tokens, so there are at most a few million even if every website is a source.
    """
    sources = checkpoint_stage(
        token_counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("available"))
        .filter("available > 0")
    )
    histogram = sources.groupBy("available").count().toArrow().sort_by("available")
    sizes, n_sources = (column.to_numpy() for column in histogram.columns)
    budget = int(n_sources @ sizes) if config.budget is None else config.budget
    exponent = solve_exponent(sizes, n_sources, budget, config) if len(sizes) else 1.0
    weight = F.pow("available", exponent) / float(n_sources @ sizes**exponent)
    source_budget = floor(
        least(F.round(weight * budget), col("available") * config.max_epochs)
    )
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": source_budget}
    )


def _sample_documents(
    docs: DataFrame, n_tokens: Column | None, config: MixtureConfig
) -> DataFrame:
    n_tokens = size(words(text_or_empty())) if n_tokens is None else n_tokens
    # Wrap the source in a struct to make the join key null-safe.
    token_counts = docs.select(
        "doc_id",
        struct("source").alias("source"),
        n_tokens.cast("long").alias("n_tokens"),
    )
    token_counts = checkpoint_stage(token_counts).filter("n_tokens > 0")
    block = pmod(
        xxhash64(lit(config.seed), "doc_id"),
        ceil(col("available") / config.block_tokens),
    )
    doc_blocks = lookup_join(
        token_counts, compute_source_budgets(token_counts, config), ["source"], "doc_id"
    ).withColumn("block", block)
    doc_blocks = checkpoint_stage(doc_blocks.filter("budget > 0"))

    blocks = doc_blocks.groupBy("source", "available", "budget", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    block_reads = blocks.withColumn(
        "epoch", expr("explode(sequence(0, int((budget - 1) DIV available)))")
    )
    # For a fixed source and epoch this hash is one-to-one in the block number, so the sort key has no ties.
    block_reads = checkpoint_stage(
        block_reads.withColumn(
            "turn", xxhash64(lit(config.seed), "source", "epoch", "block")
        )
    )
    block_reads = with_cumulative_sums(
        block_reads, "turn", {"read": col("size")}, by=["source", "epoch"]
    )
    block_reads = block_reads.withColumn(
        "start", expr("epoch * available + read - size")
    ).filter("start < budget")

    sampled = doc_blocks.join(
        block_reads.select("source", "block", "epoch", "start"), ["source", "block"]
    )
    sort_key = xxhash64(lit(config.seed), "epoch", "doc_id")
    block_window = Window.partitionBy("source", "block", "epoch").orderBy(sort_key)
    position = col("start") + F.sum("n_tokens").over(block_window) - col("n_tokens")
    sampled = sampled.withColumn("position", position).filter("position < budget")
    progress = ((col("position") + col("n_tokens") / 2) / col("budget")).alias(
        "progress"
    )
    source_columns = "exponent", "weight", "budget"
    return sampled.select(
        "doc_id",
        "source.source",
        "n_tokens",
        "epoch",
        "position",
        progress,
        *source_columns,
    )


def build_mixing_schedule(
    docs: DataFrame,
    n_tokens: Column | None = None,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Build a schedule with one row for each time a document is sampled, without shuffling any text.

    Returns ``doc_id``, ``source``, ``n_tokens``, the zero-based ``epoch``, the ``position`` of the document in its
    source's token stream, and the source's ``exponent``, ``weight`` and ``budget``. Sorting by ``progress``
    interleaves the sources evenly. ``n_tokens`` defaults to the word count of ``text``.

    Documents are never truncated, so a source may exceed its budget by less than the length of its last document.
    Null is treated as a separate source, and sources of equal size get equal weights. A null or empty text has no
    tokens and is never sampled. Other columns are ignored, empty input returns no rows, and null or duplicate ids
    are handled by :func:`emberline.llm.corpus.deduplicate_by_id`. Sampling depends on the seed, not on how the
    input is partitioned.
    """
    return _sample_documents(deduplicate_by_id(docs), n_tokens, config)


def mix_documents(
    docs: DataFrame,
    n_tokens: Column | None = None,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once for each time :func:`build_mixing_schedule` samples them."""
    docs = deduplicate_by_id(docs)
    return docs.join(
        _sample_documents(docs, n_tokens, config).select("doc_id").hint("merge"),
        "doc_id",
    ).select(docs["*"])
