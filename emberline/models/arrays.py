"""Convert between fixed-width Arrow list columns and numpy matrices, and run passes over RDDs of numpy blocks."""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

_RESULTS_PER_REDUCER = 64
_STEPS_PER_CHECKPOINT = 25
_WORKING_BYTES = 16 * 2**20


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per list. Lists must have length ``width`` and no nulls."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_blocks(df: DataFrame, to_block: Callable[[pa.RecordBatch], tuple]) -> RDD:
    """Convert ``df`` to an RDD with one numpy block per Arrow batch, so that repeated passes avoid row conversion."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [pickle.dumps(to_block(batch))]})
            for batch in batches
        )

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def batch_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], min_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``min_size``, then any remainder."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= min_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


@cache
def _freeze_modules(n_modules: int) -> None:
    gc.collect()
    gc.freeze()


def _with_gc_freeze(blocks: Iterable) -> Iterable:
    """Exclude the worker's loaded modules from future garbage collections, and return ``blocks`` unchanged.

    A worker runs GC after every task, and traversing the numpy and pandas objects takes longer than most passes.
    """
    _freeze_modules(len(sys.modules))
    # Raise glibc's trim threshold (twice the largest array freed so far) to avoid new page faults on every block.
    np.empty(_WORKING_BYTES, np.uint8)
    return blocks


def _add_elementwise(ours: tuple, theirs: tuple) -> tuple:
    return tuple(map(np.add, ours, theirs))


def sum_over_partitions[Sums](
    blocks: RDD,
    map_fn: Callable[[int, Iterable], Iterable[Sums]],
    reduce_fn: Callable[[Sums, Sums], Sums] = _add_elementwise,
) -> Sums:
    """Apply ``map_fn`` to each indexed partition and tree-reduce the results, by default summing tuples of arrays."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _RESULTS_PER_REDUCER)))
    return (
        blocks.mapPartitions(_with_gc_freeze)
        .mapPartitionsWithIndex(map_fn)
        .treeReduce(reduce_fn, depth)
    )


class IterativeBlockCache:
    """A cache for blocks that are updated between passes, such as row scores as trees are added.

    Each RDD is derived from the previous one, with periodic checkpoints to truncate the lineage.
    """

    def __init__(self, blocks: RDD) -> None:
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._n_steps = 0

    def carry(self, update_fn: Callable[[tuple], tuple]) -> None:
        """Lazily apply ``update_fn`` to every block. The next pass computes and caches the result."""
        self._cached.append(
            self._cached[-1].map(update_fn).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )
        self._n_steps += 1
        if self._n_steps % _STEPS_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()

    def run[Result](self, action: Callable[[RDD], Result]) -> Result:
        """Run ``action`` on the latest blocks, then unpersist the earlier RDDs."""
        result = action(self._cached[-1].mapPartitions(_with_gc_freeze))
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return result

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        while self._cached:
            self._cached.pop().unpersist()
