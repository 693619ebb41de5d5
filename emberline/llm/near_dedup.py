"""Near-duplicate clustering with HyperMinHash LSH and exact verification on the full shingle sets.

Documents with identical sets are represented by the one with the smallest id. Representatives that match on a band
of registers share a *bucket*. A bucket's pairs are never materialized. Instead, its members are partitioned into
*blocks* of bounded size, and a task processes a *tile* of two blocks: it filters candidate pairs by their sketches,
then verifies against the texts only as many as are needed to determine the connected components.

1. Buckets with the same smallest id form a group, and each block of the group is compared with that document. This
   resolves every group that fits in one block, and connects most of a large near-duplicate cluster.
2. For a larger bucket that still spans several components, the members outside the largest component are compared
   with all of its other blocks. Only this pass can be quadratic, in the number of similar but unconnected documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from emberline.llm import batches, hyperminhash
from emberline.llm.components import connected_components
from emberline.llm.corpus import deduplicate_by_id, checkpoint_stage, text_or_empty
from emberline.llm.hyperminhash import N_BUCKETS, ShingleSets
from emberline.operators.keys import lookup_join


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    ``miss_rate`` is the approximate false negative rate of banding, or of the Jaccard estimate, for a pair exactly
    at ``threshold``; it falls steeply above it. A block holds about ``block_rows`` documents or ``block_bytes`` of
    text, whichever is less.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_rows: int = 256
    block_bytes: int = 8 * 2**20

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys of each sketch."""
        return hyperminhash.band_keys(
            registers, *hyperminhash.choose_band_params(self.threshold, self.miss_rate)
        )


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's ``n_bytes``, ``n_shingles``, ``registers`` and shingle set ``digest`` (null if empty)."""

    @batches.batch_udf("n_shingles long, digest binary, registers binary")
    def compute_sketches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            sets = ShingleSets.of(texts, shingle_words)
            digests = [
                xxhash.xxh3_128_digest(sets.hashes[start:end]) if start < end else None
                for start, end in pairwise(sets.offsets)
            ]
            registers = pa.array(
                [row.tobytes() for row in hyperminhash.sketch(sets)], pa.binary()
            )
            yield batches.as_structs(
                n_shingles=sets.sizes,
                digest=pa.array(digests, pa.binary()),
                registers=registers,
            )

    sketches = docs.select(
        "doc_id",
        octet_length("text").alias("n_bytes"),
        compute_sketches(text_or_empty()).alias("sketch"),
    )
    return sketches.select("doc_id", "n_bytes", "sketch.*")


def _unpack_registers(registers: pa.Array) -> np.ndarray:
    return batches.raw_bytes(registers)[0].view("<u2").reshape(-1, N_BUCKETS)


def _find_candidate_buckets(
    sketches: DataFrame, similarity: NearDedupConfig
) -> DataFrame:
    """Return the members of all non-singleton buckets, with each bucket's smallest ``doc_id`` as ``group``."""

    @batches.batch_udf("array<long>")
    def compute_band_keys(register_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for registers in register_batches:
            keys = similarity.band_keys(_unpack_registers(registers))
            yield batches.as_lists(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )

    doc_buckets = checkpoint_stage(
        sketches.select("doc_id", compute_band_keys(col("registers")).alias("buckets"))
    )
    members = doc_buckets.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("group"), count("*").alias("size")
    )
    return checkpoint_stage(
        lookup_join(
            members, buckets.filter("size > 1").drop("size"), ["bucket"], "doc_id"
        )
    )


def _assign_blocks(
    members: DataFrame, sketches: DataFrame, similarity: NearDedupConfig
) -> DataFrame:
    """Join ``(group, doc_id, component)`` rows to their sketches and assign each to a block.

    A group's core is the members whose ``component`` equals ``group``. Non-core members go to the blocks in
    ``[0, n_outer)``, and core members to those in ``[n_outer, n_blocks)``.
    """
    members = checkpoint_stage(
        members.distinct().hint("merge").join(sketches, "doc_id")
    )
    in_core = col("component") == col("group")
    row_bytes = greatest(
        "n_bytes", lit(similarity.block_bytes // similarity.block_rows)
    )
    n_outer, n_core = (
        ceil(F.sum(when(condition, row_bytes)) / similarity.block_bytes)
        for condition in (~in_core, in_core)
    )
    block_counts = members.groupBy("group").agg(
        n_outer.alias("n_outer"), (n_outer + n_core).alias("n_blocks")
    )
    member_hash = xxhash64("group", "doc_id")
    core_block = col("n_outer") + pmod(member_hash, col("n_blocks") - col("n_outer"))
    block = when(in_core, core_block).otherwise(pmod(member_hash, col("n_outer")))
    return lookup_join(members, block_counts, ["group"], "doc_id").withColumn(
        "block", block
    )


def _build_tiles(members: DataFrame, *fields: str) -> DataFrame:
    """Aggregate to one row per tile, with its members sorted by ``doc_id``."""
    return members.groupBy("tile").agg(
        sort_array(collect_list(struct("doc_id", *fields))).alias("members")
    )


def _filter_candidates(
    tiles: Iterator[pa.RecordBatch], similarity: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Keep members with candidate matches in their tile, encoded as a ``partners`` bitmap over the retained members."""
    for batch in tiles:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        registers = _unpack_registers(members.field("registers"))
        n_shingles = members.field("n_shingles").to_numpy()
        keys = similarity.band_keys(registers)
        components = members.field("component").to_numpy()
        keep_mask = np.zeros(len(members), bool)
        bitmaps = []
        for start, end in pairwise(batches.lengths_to_offsets(sizes)):
            candidate_matrix = np.zeros((end - start, end - start), bool)
            for i in range(start + 1, end):
                is_candidate = (components[start:i] != components[i]) & (
                    keys[start:i] == keys[i]
                ).any(axis=1)
                candidates = start + np.flatnonzero(is_candidate)
                if len(candidates):
                    estimates = hyperminhash.estimate_jaccard(
                        registers[i],
                        registers[candidates],
                        n_shingles[i],
                        n_shingles[candidates],
                    )
                    may_match = hyperminhash.may_reach_threshold(
                        *estimates, similarity.threshold, similarity.miss_rate
                    )
                    candidate_matrix[i - start, candidates - start] = candidate_matrix[
                        candidates - start, i - start
                    ] = may_match
            keep_mask[start:end] = has_candidates = candidate_matrix.any(axis=1)
            bitmaps += [
                row.tobytes()
                for row in np.packbits(
                    candidate_matrix[has_candidates][:, has_candidates], axis=1
                )
            ]
        yield pa.record_batch(
            {
                "tile": batch["tile"].take(
                    np.repeat(np.arange(len(sizes)), sizes)[keep_mask]
                ),
                "doc_id": members.field("doc_id").filter(keep_mask),
                "component": components[keep_mask],
                "partners": pa.array(bitmaps, pa.binary()),
            }
        )


def _tile_components(
    members: pa.StructArray, similarity: NearDedupConfig
) -> np.ndarray:
    """Return a tile's component labels after exact Jaccard verification, skipping pairs that are already connected."""
    sets = ShingleSets.of(members.field("text"), similarity.shingle_words)
    shingles, shingle_ids = np.unique(sets.hashes, return_inverse=True)
    sizes = sets.sizes
    in_current_doc = np.zeros(len(shingles), bool)
    bitmaps = batches.raw_bytes(members.field("partners"))[0].reshape(len(members), -1)
    components = members.field("component").to_numpy().copy()
    threshold = Fraction(similarity.threshold).limit_denominator()
    for i, candidate_mask in enumerate(
        np.triu(np.unpackbits(bitmaps, axis=1, count=len(members)))
    ):
        candidates = np.flatnonzero(candidate_mask & (components != components[i]))
        if not len(candidates):
            continue
        current_shingle_ids = shingle_ids[sets.offsets[i] : sets.offsets[i + 1]]
        in_current_doc[current_shingle_ids] = True
        hits = in_current_doc[
            shingle_ids[
                batches.concat_ranges(sets.offsets[candidates], sizes[candidates])
            ]
        ]
        in_current_doc[current_shingle_ids] = False
        n_shared = np.add.reduceat(
            hits, batches.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            n_shared * threshold.denominator
            >= (sizes[i] + sizes[candidates] - n_shared) * threshold.numerator
        ]
        if len(matches):
            components_to_merge = components[[i, *matches]]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
    return components


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], similarity: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one edge per member, from its previous component to its component after verifying the tile."""
    for batch in tiles:
        new_components = np.concatenate(
            [_tile_components(tile.values, similarity) for tile in batch["members"]]
        )
        yield pa.record_batch(
            {
                "node": batch["members"].flatten().field("component"),
                "component": new_components,
            }
        )


def _find_duplicate_edges(
    doc_blocks: DataFrame,
    paired_blocks: Column,
    texts: DataFrame,
    similarity: NearDedupConfig,
) -> DataFrame:
    """Find edges by tiling each member's block with its ``paired_blocks``. Texts are joined only after sketch filtering."""
    tile_members = doc_blocks.withColumn("other", explode(paired_blocks)).filter(
        "other != block"
    )
    tile_members = tile_members.withColumn(
        "tile", array("group", least("block", "other"), greatest("block", "other"))
    )
    candidates = _build_tiles(
        tile_members, "component", "n_shingles", "registers"
    ).mapInArrow(
        partial(_filter_candidates, similarity=similarity),
        "tile array<long>, doc_id long, component long, partners binary",
    )
    # Force a sort-merge join: candidates grow with the corpus and must not be broadcast, however well they compress.
    with_texts = checkpoint_stage(candidates).hint("merge").join(texts, "doc_id")
    return _build_tiles(with_texts, "component", "partners", "text").mapInArrow(
        partial(_verify_candidates, similarity=similarity), "node long, component long"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with each bucket's largest component as ``group``."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest_component = min_by("component", struct(-col("count"), "component"))
    buckets = component_sizes.groupBy("bucket").agg(
        largest_component.alias("group"), count("*").alias("n_parts")
    )
    unresolved = lookup_join(
        members, buckets.filter("n_parts > 1"), ["bucket"], "doc_id"
    )
    return unresolved.select("group", "doc_id", "component")


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: NearDedupConfig
) -> DataFrame:
    """Find the connected components among documents with distinct shingle sets."""
    buckets = _find_candidate_buckets(sketches, similarity)
    # The corpus is shuffled only here. Both passes work on the documents that share a bucket, usually a small subset.
    candidate_docs = buckets.select("doc_id").distinct().hint("merge")
    candidate_docs = checkpoint_stage(
        candidate_docs.join(sketches.drop("digest"), "doc_id")
        .hint("merge")
        .join(texts, "doc_id")
    )
    sketches = candidate_docs.drop("text")
    texts = candidate_docs.select("doc_id", "text")
    doc_blocks = _assign_blocks(
        buckets.selectExpr("group", "doc_id", "doc_id AS component"),
        sketches,
        similarity,
    )
    first_pass_blocks = expr(
        "IF(block < n_outer, sequence(n_outer, n_blocks - 1), sequence(0, n_outer - 1))"
    )
    components = connected_components(
        _find_duplicate_edges(doc_blocks, first_pass_blocks, texts, similarity)
    )

    multi_block_groups = checkpoint_stage(
        doc_blocks.filter("n_outer > 1").select("group").distinct()
    )
    if multi_block_groups.isEmpty():
        return components
    multi_block_members = lookup_join(
        buckets, multi_block_groups, ["group"], "doc_id", "left_semi"
    ).drop("group")
    doc_blocks = _assign_blocks(
        _find_unresolved_members(
            checkpoint_stage(_with_component(multi_block_members, components))
        ),
        sketches,
        similarity,
    )
    second_pass_blocks = expr("sequence(0, IF(block < n_outer, n_blocks, n_outer) - 1)")
    return connected_components(
        components.union(
            _find_duplicate_edges(doc_blocks, second_pass_blocks, texts, similarity)
        )
    )


def find_near_duplicates(
    docs: DataFrame, similarity: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster documents into connected components, linking pairs whose shingle sets meet the Jaccard threshold.

    Returns, for every document, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept`` (whether ``doc_id`` equals ``component_id``). The threshold is inclusive.

    A null or blank text has no shingles and matches nothing. Texts are compared in full, without truncation. Other
    columns are ignored, empty input returns no rows, and null or duplicate ids are handled by
    :func:`emberline.llm.corpus.deduplicate_by_id`.
    """
    texts = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sketches = checkpoint_stage(sketch_documents(texts, similarity.shingle_words))
    first_doc = F.min(struct("doc_id", "n_bytes", "n_shingles", "registers")).alias(
        "first"
    )
    representatives = checkpoint_stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )
    labels = _with_component(
        representatives.select("digest", "doc_id"),
        _find_components(representatives, texts, similarity),
    )
    labelled = lookup_join(
        sketches, labels.drop("doc_id"), ["digest"], "doc_id", "left"
    )
    component = coalesce("component", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )
