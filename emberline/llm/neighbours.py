"""Maximum inner product search using multi-probe LSH and exact reranking.

Corpus vectors are scaled into the unit ball and mapped onto the unit sphere by appending one coordinate, which is 0
for queries. The largest inner product is then the smallest Euclidean distance (Neyshabur and Srebro, 2015).

The corpus is hash-partitioned into shards by id, which spreads a skewed bucket across all of them, and queries are
partitioned into blocks. A task builds one shard's hash tables, probes them for one block, and emits only each
query's top-k results.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from emberline.llm.corpus import deduplicate_by_id, checkpoint_stage
from emberline.llm.stable_hashing import HashFamily, HashTables

log = logging.getLogger(__name__)

# Number of vectors hashed at a time. A smaller shard is not worth the task overhead.
CHUNK_ROWS = 256
# Cell widths to try, on the unit sphere. At the largest width, nearly all points share every bucket.
CANDIDATE_CELL_WIDTHS = 0.05 * 1.05 ** np.arange(200)

# Takes a shard's ids and vectors and the query vectors, and yields each query's candidate row indices in the shard.
CandidateFinder = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Iterator[np.ndarray | slice]
]


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the LSH index.

    The cell width is tuned to the smallest value at which a sample of ``tuning_queries`` queries reaches
    ``target_recall`` against the full corpus. A shard or block holds about ``tile_values`` numeric values.
    """

    k: int = 20
    n_tables: int = 32
    n_lines: int = 12
    n_probes: int = 1024
    target_recall: float = 0.96
    tuning_queries: int = 200
    tile_values: int = 2**22
    seed: int = 42


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate by id, add ``norm``, and drop vectors that are null, zero, or have null or non-finite components."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = deduplicate_by_id(
        df.select("vec_id", "embedding"), "vec_id"
    ).withColumn("norm", sqrt(squared_norm))
    checkpointed = checkpoint_stage(
        with_norm.withColumn("vec_id", col("vec_id").cast("long"))
    )
    return checkpointed.filter((col("norm") > 0) & (col("norm") < math.inf))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _augment_vectors(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    return _augment_vectors(vectors, np.linalg.norm(vectors, axis=1, keepdims=True))


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(CHUNK_ROWS, len(vectors), CHUNK_ROWS))


@dataclass(frozen=True)
class _Space:
    """The validated query and corpus vectors for a search."""

    queries: DataFrame
    rows: DataFrame
    n_rows: int
    dimensions: int
    search: SearchConfig

    @classmethod
    def of(
        cls, queries: DataFrame, corpus: DataFrame, config: SearchConfig
    ) -> "_Space":
        corpus, length = _filter_valid_vectors(corpus), size("embedding")
        length_counts = corpus.groupBy(length.alias("length")).count()
        dimensions, n_rows = length_counts.orderBy(
            desc("count"), desc("length")
        ).first() or (0, 0)
        queries, corpus = (
            vectors.filter(length == dimensions)
            for vectors in (_filter_valid_vectors(queries), corpus)
        )
        return cls(queries, corpus, n_rows, dimensions, config)

    def top(self, find_candidates: CandidateFinder) -> DataFrame:
        """Return each query's top ``k`` candidates, ranked by exact inner product."""
        k = self.search.k
        tile_rows = self.search.tile_values / (self.dimensions + self.search.n_tables)
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(self.n_rows / tile_rows),
            min(n_cores, self.n_rows // CHUNK_ROWS),
            1,
        )
        n_blocks = max(math.ceil(self.queries.count() / tile_rows), 1)

        def rerank(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(block) and len(shard):
                ids = shard["vec_id"].to_numpy()
                vectors = _to_matrix(shard["embedding"])
                query_ids = block["vec_id"].to_numpy()
                query_vectors = _to_matrix(block["embedding"])
                for query_id, query, candidates in zip(
                    query_ids,
                    query_vectors,
                    find_candidates(ids, vectors, query_vectors),
                    strict=True,
                ):
                    # Unlike a matrix product, einsum gives identical vectors identical scores regardless of position.
                    top_ids, scores = _top_k(
                        ids[candidates],
                        np.einsum("ij,j->i", vectors[candidates], query),
                        query_id,
                        k,
                    )
                    results.append((np.full(len(scores), query_id), top_ids, scores))
            return pa.table(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score"],
            )

        def hash_partition(n_partitions: int) -> Column:
            return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")

        def replicate(n_partitions: int) -> Column:
            return explode(sequence(lit(0), lit(n_partitions - 1)))

        def partition_by_tile(
            vectors: DataFrame, block: Column, shard: Column
        ) -> DataFrame:
            assigned = vectors.select(
                "vec_id", "embedding", block.alias("block"), shard.alias("shard")
            )
            return assigned.selectExpr(
                "vec_id", "embedding", f"block * {n_shards} + shard AS tile"
            ).repartition(n_blocks * n_shards, "tile")

        blocks = partition_by_tile(
            self.queries, hash_partition(n_blocks), replicate(n_shards)
        ).groupBy("tile")
        shards = partition_by_tile(
            self.rows, replicate(n_blocks), hash_partition(n_shards)
        ).groupBy("tile")
        scored = blocks.cogroup(shards).applyInArrow(
            rerank, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, query_id: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores, excluding the query's own id and breaking ties by smallest id."""
    cutoff = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
    candidates = np.flatnonzero((scores >= cutoff) & (ids != query_id))
    top_indices = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
    return ids[top_indices], scores[top_indices]


def _brute_force_candidates(
    ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray
) -> Iterator[slice]:
    return (slice(None) for _ in queries)


def _fit_hash_family(space: _Space, radius: float) -> HashFamily:
    """Fit a hash family with the smallest cell width that reaches the target recall on a sample of queries."""
    config = space.search
    family = HashFamily.draw(
        space.dimensions + 1,
        config.n_tables,
        config.n_lines,
        config.n_probes,
        config.seed,
    )
    sample = checkpoint_stage(
        space.queries.orderBy(xxhash64(lit(config.seed), "vec_id")).limit(
            config.tuning_queries
        )
    )
    ground_truth = replace(space, queries=sample).top(_brute_force_candidates)
    neighbours = (
        space.rows.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )
    if not len(neighbours):
        return family
    query_table = sample.toArrow().sort_by("vec_id")
    queries = _augment_queries(_to_matrix(query_table["embedding"]))
    targets = _augment_vectors(_to_matrix(neighbours["embedding"]), radius)
    query_indices = (
        query_table["vec_id"].to_numpy().searchsorted(neighbours["query_id"].to_numpy())
    )

    def recall(width: float) -> float:
        trial_family = replace(family, width=width)
        keys = trial_family.keys(targets)
        probes = enumerate(trial_family.probes(queries))
        hit_masks = (
            np.isin(keys[query_indices == i], probed_keys).any(axis=1)
            for i, probed_keys in probes
        )
        return sum(hits.sum() for hits in hit_masks) / len(targets)

    width = CANDIDATE_CELL_WIDTHS[
        bisect_left(CANDIDATE_CELL_WIDTHS[:-1], config.target_recall, key=recall)
    ]
    log.info(
        "cells of width %.3f find %.3f of the neighbours of %d queries",
        width,
        recall(width),
        len(queries),
    )
    return replace(family, width=width)


def exact_neighbours(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find exact neighbours by brute force, as ground truth for measuring the recall of :func:`nearest_neighbours`."""
    return _Space.of(queries, corpus, config).top(_brute_force_candidates)


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate top ``k`` corpus vectors by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, the one-based
    ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision. Ties are broken by smallest id.
    The vectors with the largest norms are always candidates, so a query gets ``k`` results, or all rows if there
    are fewer.

    Vectors are dropped if they are null, empty or zero, have null or non-finite components, or do not match the
    corpus's most common dimension. Empty inputs return no rows, and null or duplicate ids are handled by
    :func:`emberline.llm.corpus.deduplicate_by_id`. The result does not depend on the number of shards.
    """
    space = _Space.of(queries, corpus, config)
    top_norm_rows = (
        space.rows.select("vec_id", "norm")
        .orderBy(desc("norm"), "vec_id")
        .take(config.k + 1)
    )
    top_norm_ids = [row.vec_id for row in top_norm_rows]
    radius = top_norm_rows[0].norm if top_norm_rows else 1.0
    family = _fit_hash_family(space, radius)

    def probe_tables(
        ids: np.ndarray, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        tables = HashTables(
            np.concatenate(
                [
                    family.keys(_augment_vectors(chunk, radius))
                    for chunk in _split_into_chunks(vectors)
                ]
            )
        )
        top_norm_mask = np.isin(ids, top_norm_ids)
        for chunk in _split_into_chunks(query_vectors):
            for probes in family.probes(_augment_queries(chunk)):
                yield np.flatnonzero(tables.candidates(probes) | top_norm_mask)

    return space.top(probe_tables)
