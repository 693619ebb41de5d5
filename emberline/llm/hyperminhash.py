"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017).

The high bits of a shingle's hash select a bucket. Each bucket stores its minimum hash in a 16-bit *register*, encoded
like a floating-point number: the leading zero count, then the bits after the first set bit. 0 means empty.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm import batches

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 2**BUCKET_BITS
# Hash bits used for ordering within a bucket, limited to what a double represents exactly.
RANKED_BITS = 53
# Row i is the fixed pseudorandom probe sequence used to fill bucket i when it is empty.
DENSIFICATION_ORDER = np.uint8(
    batches.mix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(N_BUCKETS, -1)
    .argsort()
)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes: set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Hash the distinct word shingles of each text after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words yields one shingle; an empty text yields none.
        """
        tokenized = batches.Words.of(pc.ascii_lower(texts))
        n_words = np.diff(tokenized.offsets)
        padded_starts = batches.lengths_to_offsets(np.maximum(n_words, shingle_words))
        padded = np.ones(padded_starts[-1], np.uint64)
        padded[batches.concat_ranges(padded_starts[:-1], n_words)] = (
            tokenized.vocabulary_hashes()[tokenized.codes]
        )
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        hashes = batches.rolling_hashes(padded, shingle_words)[
            batches.concat_ranges(padded_starts[:-1], n_shingles)
        ]

        offsets = batches.lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)


def sketch(sets: ShingleSets) -> np.ndarray:
    """Compute HyperMinHash sketches, with one row of registers per set."""
    buckets = (sets.hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    register_idx = (
        np.repeat(np.arange(len(sets.sizes)) * N_BUCKETS, sets.sizes) + buckets
    )
    min_idx = batches.run_starts(register_idx)
    fraction, exponent = np.frexp(
        (sets.hashes[min_idx] << BUCKET_BITS >> (64 - RANKED_BITS) | 1).astype(
            np.float64
        )
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(sets.sizes), N_BUCKETS), "<u2")
    registers.ravel()[register_idx[min_idx]] = (
        RANKED_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_params(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return (count, width) of the widest LSH bands with a false negative rate <= ``miss_rate`` at ``threshold``."""
    for width in range(N_BUCKETS, 0, -1):
        if (1 - threshold**width) ** (N_BUCKETS // width) <= miss_rate:
            return N_BUCKETS // width, width
    raise ValueError(
        f"{N_BUCKETS} registers can't find a similarity of {threshold} that reliably"
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones so that short texts don't match on empty buckets alone."""
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in DENSIFICATION_ORDER.T:
        fill_values = densified[rows, buckets] = registers[rows, probe_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
        if not len(rows):
            break
    return densified


def band_keys(registers: np.ndarray, n_bands: int, width: int) -> np.ndarray:
    """Compute a 64-bit key for each LSH band of each sketch."""
    bands = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = batches.mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for index in range(width):
        keys = batches.mix64(keys + bands[:, :, index])
    return keys.view(np.int64)


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets due to rounding.

    With ``a`` and ``b`` shingles per bucket, the minima are approximately exponential, and a register near ``x`` has
    an average width of ``x / (2 ln 2 * 2**MANTISSA_BITS)``. The formula integrates that width over both densities.
    """
    a, b = size_a / N_BUCKETS, size_b / N_BUCKETS
    overlap = a * b / (a + b) ** 2 * (1 - np.exp(-a - b) * (1 + a + b))
    return N_BUCKETS * overlap / (2 * math.log(2) * 2**MANTISSA_BITS)


def estimate_jaccard(
    sketch_a: np.ndarray, sketch_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of buckets used. The sets must be non-empty."""
    n_used = np.count_nonzero(sketch_a | sketch_b, axis=-1)
    n_equal = n_used - np.count_nonzero(sketch_a != sketch_b, axis=-1)
    return (n_equal - expected_collisions(size_a, size_b)) / n_used, n_used


def may_reach_threshold(
    estimate: np.ndarray, n_used: np.ndarray, threshold: float, miss_rate: float
) -> np.ndarray:
    """Return whether a pair at ``threshold`` could score this low with probability >= ``miss_rate`` (Chernoff bound)."""
    target = min(threshold, 1 - 1e-3)
    observed = np.clip(estimate, 1e-9, target)
    kl_divergence = observed * np.log(observed / target) + (1 - observed) * np.log(
        (1 - observed) / (1 - target)
    )
    return n_used * kl_divergence <= -math.log(miss_rate)
