"""Arrow batches inside tasks: slices of bounded size, their words, and hashes of runs of words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Working arrays are many times the size of their input, so Spark's batches are taken in smaller slices.
SLICE_SIZE = 2 * 2**20

Kernel = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Texts or lists in slices of about ``SLICE_SIZE`` bytes or entries. No value is ever cut."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1]
    for first, end in pairwise([*run_starts(starts // SLICE_SIZE), len(values)]):
        yield values[first:end]


def batch_udf(returns: str) -> Callable[[Kernel], Callable[[Column], Column]]:
    """Make a column function of a generator that maps a task's slices to as many result rows."""

    def decorate(kernel: Kernel) -> Callable[[Column], Column]:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from kernel(
                values for batch in batches for values in iter_slices(batch)
            )

        run.__name__ = kernel.__name__
        # The mark stops the optimiser from copying the call into filters, which would run it twice.
        return lambda column: arrow_udf(run, returns).asNondeterministic()(column)

    return decorate


def cache_per_worker[Value](build: Callable[[], Value]) -> Callable[[], Value]:
    """Wrap ``build`` so that a Python worker calls it once, and all its tasks share the result and its caches.

    Spark unpacks a task's function anew each time, but keeps a broadcast value until a task comes that lacks it.
    What ``build`` holds must be of bounded size, and no result may depend on what an earlier task left behind.
    """
    sent = SparkSession.active().sparkContext.broadcast(
        {"build": cloudpickle.dumps(build)}
    )

    def built() -> Value:
        held = sent.value
        if "result" not in held:
            held["result"] = cloudpickle.loads(held["build"])()
        return held["result"]

    return built


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Flat values as one list per pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like :func:`as_lists`, with the bytes of each list as one value, which Spark moves far more cheaply."""
    buffers = (offsets * values.itemsize).astype(np.int32), values
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.record_batch(fields).to_struct_array()


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of lists of numbers, and each list's offset among them. A null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values without copying them, and each value's offset among them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine every run of ``length`` neighbours by doubling. The two halves of a run may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` neighbouring hashes."""
    return mix64(
        rolling_reduce(hashes, length, lambda left, right: mix64(left) + right)
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts at ASCII white space, as :func:`emberline.llm.corpus.words` does."""
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        coded = lists.flatten().dictionary_encode()
        counts = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            coded.dictionary, coded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
