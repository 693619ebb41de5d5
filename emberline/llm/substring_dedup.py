"""Exact substring deduplication across documents using seed-and-extend matching.

Each window of ``min_words`` words selects its lowest-hash n-gram of ``anchor_words`` words as its *anchor*
(winnowing). The selection depends only on the window, so identical windows select the same anchor at the same offset.
A *seed* is one occurrence of an anchor, and its *context* (the ``stretch`` column) spans all windows that selected it.
Periodic text repeats the same context; such a run is collapsed into one seed, whose ``reach`` is the offset of its
last context. Consecutive contexts in a run are at most one window apart, so a match in the first can be extended by
``reach`` without gaps.

1. Join each seed to its *source*, the earliest seed with the same anchor. This yields one pair per seed, regardless
   of anchor frequency.
2. Extend the match in both directions. Contexts with the same digest match in full and no text is shuffled;
   otherwise their words are compared outwards from the anchor.
3. Compare the windows not covered by the extension against each other, since later documents may still match each
   other after diverging from the source. This ensures no duplicates are missed.
4. Merge overlapping or adjacent matches into maximal duplicate spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    md5,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from emberline.functions.columns import let
from emberline.llm import batches
from emberline.llm.corpus import (
    deduplicate_by_id,
    checkpoint_stage,
    text_or_empty,
    words,
)
from emberline.operators.keys import lookup_join

SEEDS_SCHEMA = "array<struct<anchor: long, digest: long, at: int, start: int, end: int, reach: int>>"
MATCH_COLUMNS = ("doc_id", "start", "end", "source_id")
POSITION_BITS = 32


def winnow(texts: pa.Array, min_words: int, anchor_words: int) -> pa.ListArray:
    """Extract each text's seeds: anchor hash and position, context digest and bounds, and ``reach``."""
    tokenized = batches.Words.of(texts)
    ngram_hashes = batches.rolling_hashes(
        tokenized.vocabulary_hashes()[tokenized.codes], anchor_words
    )
    ngrams_per_window = min_words - anchor_words + 1
    # Pack the position into the low bits so that ties on the minimum hash resolve to the leftmost n-gram.
    keys = ngram_hashes << POSITION_BITS | np.arange(len(ngram_hashes), dtype=np.uint64)
    windows = batches.concat_ranges(
        tokenized.offsets[:-1],
        np.maximum(np.diff(tokenized.offsets) - min_words + 1, 0),
    )
    selected = (
        batches.rolling_reduce(keys, ngrams_per_window, np.minimum)[windows]
        % 2**POSITION_BITS
    ).astype(np.int64)

    run_starts = batches.run_starts(selected)
    anchor_pos = selected[run_starts]
    first_window = windows[run_starts]
    n_windows = np.diff(run_starts, append=len(selected))
    last_window = first_window + n_windows - 1
    # A context's first and last windows overlap, so together with its length they uniquely identify it.
    window_hashes = batches.rolling_hashes(ngram_hashes, ngrams_per_window)
    digests = (
        batches.mix64(window_hashes[first_window] + n_windows.astype(np.uint64))
        + window_hashes[last_window]
    )

    text_numbers = np.searchsorted(tokenized.offsets, first_window, side="right")
    heads = np.union1d(batches.run_starts(digests), batches.run_starts(text_numbers))
    reach = (
        first_window[heads + np.diff(heads, append=len(first_window)) - 1]
        - first_window[heads]
    )
    anchor_pos = anchor_pos[heads]
    first_window = first_window[heads]
    last_window = last_window[heads]
    digests = digests[heads]

    offsets = np.searchsorted(first_window, tokenized.offsets)
    text_starts = np.repeat(tokenized.offsets[:-1], np.diff(offsets))
    positions = {
        "at": anchor_pos,
        "start": first_window,
        "end": last_window + min_words,
    }
    seeds = batches.as_structs(
        anchor=ngram_hashes[anchor_pos].view(np.int64),
        digest=digests.view(np.int64),
        **{
            name: (position - text_starts).astype(np.int32)
            for name, position in positions.items()
        },
        reach=reach.astype(np.int32),
    )
    return batches.as_lists(seeds, offsets)


def _find_shared_seeds(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Find seeds whose anchor occurs in multiple documents and compare each with its source seed."""

    @batches.batch_udf(SEEDS_SCHEMA)
    def extract_seeds(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (winnow(texts, min_words, anchor_words) for texts in slices)

    seeds_by_doc = docs.select("doc_id", extract_seeds(text_or_empty()).alias("seeds"))
    seeds = checkpoint_stage(seeds_by_doc.select("doc_id", inline("seeds")))
    anchor_stats = seeds.groupBy("anchor").agg(
        F.min(struct("doc_id", "at", "digest")).alias("source"),
        F.max("doc_id").alias("last_id"),
        (F.min("digest") != F.max("digest")).alias("varies"),
        (count("*") > 2).alias("has_rivals"),
    )
    pairs = lookup_join(
        seeds, anchor_stats.filter("source.doc_id < last_id"), ["anchor"], "doc_id"
    )
    comparison_cols = {
        "source_id": col("source.doc_id"),
        "is_source": expr("doc_id = source.doc_id AND at = source.at"),
        "is_whole": expr("digest = source.digest"),
    }
    return checkpoint_stage(
        pairs.withColumns(comparison_cols).drop("source", "digest", "last_id")
    )


def _with_seed_words(seeds: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each seed's context as ``stretch``. Each text is shuffled and split once, regardless of its seed count."""
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        collect_list(struct(*seeds.drop("doc_id").columns)).alias("seeds")
    )
    tokenized = docs.join(seeds_by_doc, "doc_id").select(
        "doc_id", "seeds", words(text_or_empty()).alias("words")
    )
    context = expr("array_join(slice(words, start + 1, end - start), ' ')")
    return (
        tokenized.select("doc_id", "words", inline("seeds"))
        .withColumn("stretch", context)
        .drop("words")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """Extend each seed's match with its source word by word, and fingerprint the unmatched windows into ``open``."""
    seeds = seeds.withColumn("lead", col("at") - col("start"))
    sources = seeds.filter("is_source").selectExpr(
        "anchor", "stretch AS source_stretch", "lead AS source_lead"
    )
    pairs = lookup_join(seeds.filter("NOT is_source"), sources, ["anchor"], "doc_id")
    pairs = pairs.withColumns(
        {name: split(name, " ") for name in ("stretch", "source_stretch")}
    )

    sides = [(col("stretch"), col("lead")), (col("source_stretch"), col("source_lead"))]
    left_length = _common_prefix_length(
        *(reverse(F.slice(context, 1, offset)) for context, offset in sides)
    )
    right_length = _common_prefix_length(
        *(F.slice(context, offset + 1, size(context)) for context, offset in sides)
    )
    extended = pairs.withColumns(
        {"low": col("at") - left_length, "high": col("at") + right_length}
    )

    def needs_fingerprint(start: Column) -> Column:
        return col("has_rivals") & ~start.between(col("low"), col("high") - min_words)

    def fingerprint_window(start: Column) -> Column:
        window_text = array_join(
            F.slice("stretch", start - col("start") + 1, min_words), " "
        )
        return struct(
            start.alias("start"), unhex(md5(window_text)).alias("fingerprint")
        )

    unmatched = transform(
        F.filter(sequence("start", col("end") - min_words), needs_fingerprint),
        fingerprint_window,
    )
    output_exprs = "doc_id", "low AS start", "high AS end", "source_id", "reach", "open"
    return extended.withColumn("open", unmatched).selectExpr(*output_exprs)


def _match_windows(windows: DataFrame, min_words: int) -> DataFrame:
    """Match each window to the first document with the same fingerprint."""
    sources = windows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    matched = lookup_join(
        windows, sources.filter("source_id < last_id"), ["fingerprint"], "doc_id"
    )
    return matched.withColumn("end", col("start") + min_words).select(
        *MATCH_COLUMNS, "reach"
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("is_new", col("start") > prev_max_end)
    numbered = flagged.withColumn("run", count_if("is_new").over(window_spec))
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
    ]
    return numbered.groupBy("doc_id", "run").agg(*agg_exprs).select(*MATCH_COLUMNS)


def _find_duplicate_spans(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    docs = docs.select("doc_id", "text")
    shared_seeds = _find_shared_seeds(docs, min_words, anchor_words)
    seeds_to_extend = checkpoint_stage(
        _with_seed_words(
            shared_seeds.filter("varies AND (is_source OR NOT is_whole)"), docs
        )
    )
    extended = checkpoint_stage(_extend_seeds(seeds_to_extend, min_words))
    matches = (
        shared_seeds.filter("is_whole")
        .select(*MATCH_COLUMNS, "reach")
        .union(
            extended.filter(col("end") - col("start") >= min_words).select(
                *MATCH_COLUMNS, "reach"
            )
        )
        .union(
            _match_windows(
                extended.select("doc_id", "reach", inline("open")), min_words
            )
        )
    )
    return _merge_overlapping_matches(
        matches.filter("source_id < doc_id").withColumn(
            "end", col("end") + col("reach")
        )
    )


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Find maximal spans covered by windows of ``min_words`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, the word offsets ``start`` (zero-based) and ``end`` (exclusive), and ``source_id``, the first
    document containing any of the span's windows. ``anchor_words`` affects only performance, never the result.

    Null and short texts yield no spans, and neither does repetition confined to a single document. Texts are never
    truncated. Other columns are ignored, empty input returns no rows, and null or duplicate ids are handled by
    :func:`emberline.llm.corpus.deduplicate_by_id`.
    """
    return _find_duplicate_spans(deduplicate_by_id(docs), min_words, anchor_words)


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from ``text``, including their trailing whitespace.

    Returns every document with ``n_words`` (before removal), ``n_removed`` and ``repeats``, overwriting existing
    columns with those names. Among identical texts, the first is kept intact. A null text stays null and has a word
    count of 0.
    """
    docs = deduplicate_by_id(docs)
    sorted_spans = array_sort(collect_list(struct("start", "end", "source_id"))).alias(
        "repeats"
    )
    spans_by_doc = (
        _find_duplicate_spans(docs, min_words, anchor_words)
        .groupBy("doc_id")
        .agg(sorted_spans)
    )

    def remove_spans(spaced_words: Column) -> Column:
        starts = array_prepend("repeats.end", 0)
        ends = array_append("repeats.start", size(spaced_words))
        retained_slices = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(spaced_words, start + 1, end - start),
        )
        return array_join(flatten(retained_slices), "")

    deduplicated_text = let(
        regexp_extract_all(text_or_empty(), lit(r"\s*\S+\s*"), 0), remove_spans
    )
    joined = docs.drop("repeats").join(spans_by_doc, "doc_id", "left")
    return joined.withColumn("repeats", coalesce("repeats", array())).withColumns(
        {
            "n_words": size(words(text_or_empty())).cast("long"),
            "n_removed": expr(
                "aggregate(repeats, 0L, (total, span) -> total + span['end'] - span['start'])"
            ),
            "text": when(size("repeats") > 0, deduplicated_text).otherwise(col("text")),
        }
    )
