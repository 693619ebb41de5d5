"""Tokenization with a per-segment cache of token ids.

Tokenizers pre-tokenize on whitespace and punctuation before applying merges, so a text can be split at those
boundaries into *segments* whose concatenated encodings equal the encoding of the full text. Most segments in a
corpus are duplicates.
"""

import string
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from emberline.llm import batches

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
SENTENCE_MARKS = b",.;:!?"
# Frequent segments appear early, so the cache stops admitting entries once full. The input language may change, so
# the cache is reset once the cumulative size of cache misses exceeds CACHE_LIFE times its capacity.
CACHE_BYTES = 48 * 2**20
CACHE_LIFE = 8
BYTES_PER_ENTRY = 128


def _bytes_isin(data: np.ndarray, values: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(values)] = 1
    return np.frombuffer(bytearray(data).translate(table.tobytes()), bool)


def pack(ids: Iterable[int]) -> bytes:
    """Serialize token ids as 32-bit integers, the format used by the segment cache."""
    return array("i", ids).tobytes()


class SegmentEncoder:
    """Encodes texts segment by segment, calling ``encode_segments`` only for cache misses.

    The segment boundaries are valid for byte-level tokenizers with the standard split pattern, and for tokenizers
    that discard whitespace. ``added_tokens`` are the strings the tokenizer extracts before pre-tokenization.
    """

    def __init__(
        self,
        encode_segments: Callable[[list[str]], Iterable[bytes]],
        added_tokens: Sequence[str],
    ):
        self._encode_segments = encode_segments
        added_lead_bytes = {token.encode()[0] for token in added_tokens}
        self._word_starts = (
            set(range(ord("!"), 256)) - set(UNICODE_SPACE_LEAD_BYTES) - added_lead_bytes
        )
        self._known: dict[str, bytes] = {}
        self._n_bytes = 0
        if len(self._cut(pa.array(added_tokens, pa.string()))[0]) > len(added_tokens):
            raise ValueError(
                "added tokens that hold white space or sentence marks are not supported"
            )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of segments and return it with each text's offset into that array.

        The last whitespace character before a word starts a segment. A space stays attached to the word; any other
        whitespace character becomes its own segment. Sentence punctuation after a letter also starts a segment.
        """
        data, offsets = batches.raw_bytes(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[offsets] = True
        left = data[:-1]
        right = data[1:]
        inner_mask = split_mask[1:-1]
        precedes_word = (
            _bytes_isin(left, string.whitespace.encode())
            & _bytes_isin(right, self._word_starts)
            & ~inner_mask
        )
        inner_mask |= precedes_word & (left != ord(" "))
        inner_mask |= _bytes_isin(left, string.ascii_letters.encode()) & _bytes_isin(
            right, SENTENCE_MARKS
        )
        split_mask[:-2] |= precedes_word
        boundaries = np.flatnonzero(split_mask)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return segments, np.searchsorted(boundaries, offsets)

    def _packed_ids(self, segments: list[str]) -> list[bytes]:
        packed = list(map(self._known.get, segments))
        miss_indices = [idx for idx, ids in enumerate(packed) if ids is None]
        uncached_segments = [segments[idx] for idx in miss_indices]
        for idx, ids in zip(
            miss_indices, self._encode_segments(uncached_segments), strict=True
        ):
            packed[idx] = ids
        if self._n_bytes > CACHE_LIFE * CACHE_BYTES:
            self._known, self._n_bytes = {}, 0
        if self._n_bytes < CACHE_BYTES:
            self._known.update(
                zip(
                    uncached_segments,
                    map(packed.__getitem__, miss_indices),
                    strict=True,
                )
            )
        self._n_bytes += BYTES_PER_ENTRY * len(uncached_segments) + 3 * sum(
            map(len, uncached_segments)
        )
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments, offsets = self._cut(texts)
        dict_array = segments.dictionary_encode()
        packed = pa.array(
            self._packed_ids(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.large_binary(),
        )
        data, byte_offsets = batches.raw_bytes(packed.take(dict_array.indices))
        return batches.as_lists(data.view(np.int32), byte_offsets[offsets] // 4)
