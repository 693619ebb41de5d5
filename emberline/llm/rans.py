"""Static range asymmetric numeral systems (rANS; Duda, 2013), interleaved as described by Giesen (2014).

Token ids are encoded in independent *blocks* using a shared frequency table. Within a block, the id at index ``i``
belongs to lane ``i % N_LANES``. Each lane has its own 64-bit state, and all lanes share one stream of 32-bit words.
The block layout (little-endian) is::

    uint32 number of ids | uint32 CRC-32 of the ids as uint32 | uint64 state of each lane | uint32 words ...

The header stores the initial decoder states, so each block can be decoded independently. Every coding step is
vectorized with numpy across all lanes of all input blocks.
"""

import zlib
from collections.abc import Sequence

import numpy as np

from emberline.llm.batches import lengths_to_offsets

N_LANES = 64
BLOCK_IDS = 2**16
# States stay in [2**31, 2**63). Each lane is initialized to the lower bound and must return to it after decoding.
LOWER_BOUND_BITS = 31
STATE_LOWER_BOUND = 2**LOWER_BOUND_BITS
HEADER = np.dtype([("n_ids", "<u4"), ("crc32", "<u4"), ("states", "<u8", N_LANES)])


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize token counts to frequencies that sum to a power of two. Every observed id gets at least 1."""
    observed = counts > 0
    total = 2 ** max(16, int(observed.sum()).bit_length() + 4)
    frequencies = observed + (
        counts / max(counts.sum(), 1) * (total - observed.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False))


class RansCodec:
    """Encodes and decodes token ids using a frequency table from :func:`scale_counts`."""

    def __init__(self, frequencies: Sequence[int]):
        starts = lengths_to_offsets(frequencies)
        self._total = int(starts[-1])
        self._bits = self._total.bit_length() - 1
        self._id_at = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)
        # An extra symbol pads the last block. It spans the full range, so it leaves the state unchanged and costs no bits.
        self._padding = len(frequencies)
        self._frequencies = np.append(frequencies, self._total).astype(np.uint64)
        self._starts = np.append(starts[:-1], 0).astype(np.uint64)

    def encode(self, ids: np.ndarray) -> list[bytes]:
        """Encode ids into consecutive blocks of ``BLOCK_IDS`` ids each; the last block may be shorter."""
        n_blocks = -(-len(ids) // BLOCK_IDS)
        n_steps = -(-min(len(ids), BLOCK_IDS) // N_LANES)
        padded_ids = np.full((n_blocks, n_steps, N_LANES), self._padding, np.int32)
        padded_ids.ravel()[: len(ids)] = ids
        words = np.empty(padded_ids.shape, "<u4")
        emitted = np.empty(padded_ids.shape, bool)
        states = np.full((n_blocks, N_LANES), STATE_LOWER_BOUND, np.uint64)
        for step in reversed(range(n_steps)):
            symbols = padded_ids[:, step].astype(np.intp)
            frequency = self._frequencies[symbols]
            needs_renorm = emitted[:, step] = states >= frequency << (
                LOWER_BOUND_BITS + 32 - self._bits
            )
            words[:, step] = states
            quotient, remainder = np.divmod(
                np.where(needs_renorm, states >> 32, states), frequency
            )
            states = (quotient << self._bits) + remainder + self._starts[symbols]

        blocks = []
        for block_idx in range(n_blocks):
            token_ids = ids[block_idx * BLOCK_IDS : (block_idx + 1) * BLOCK_IDS]
            header = np.array(
                (len(token_ids), checksum(token_ids), states[block_idx]), HEADER
            )
            blocks.append(
                header.tobytes() + words[block_idx][emitted[block_idx]].tobytes()
            )
        return blocks

    def decode(self, blocks: Sequence[bytes]) -> np.ndarray:
        """Decode any sequence of blocks and concatenate their ids. Raises ``ValueError`` if a block is corrupt."""
        if not blocks:
            return np.empty(0, "<u4")
        if any(len(block) < HEADER.itemsize or len(block) % 4 for block in blocks):
            raise ValueError("a block of token ids is damaged: it is cut short")
        headers = np.frombuffer(
            b"".join(block[: HEADER.itemsize] for block in blocks), HEADER
        )
        streams = [block[HEADER.itemsize :] for block in blocks]
        words = np.frombuffer(b"".join([*streams, bytes(4)]), "<u4")
        cursors = lengths_to_offsets([len(stream) // 4 for stream in streams])[:-1]
        states = headers["states"].copy()
        padded_ids = np.empty(
            (
                len(blocks),
                -(-min(int(headers["n_ids"].max()), BLOCK_IDS) // N_LANES),
                N_LANES,
            ),
            "<u4",
        )
        for step in range(padded_ids.shape[1]):
            slots = states & (self._total - 1)
            symbols = padded_ids[:, step] = self._id_at[slots.view(np.intp)].astype(
                np.intp
            )
            states = (
                self._frequencies[symbols] * (states >> self._bits)
                + slots
                - self._starts[symbols]
            )
            # Renormalize: lanes below the lower bound read the next words from their block's stream, in lane order.
            renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
            block_indices = renorm_lanes // N_LANES
            words_read = np.bincount(block_indices, minlength=len(blocks))
            cursors += words_read
            word_indices = (cursors - words_read.cumsum())[block_indices] + np.arange(
                len(renorm_lanes)
            )
            states.ravel()[renorm_lanes] = states.ravel()[
                renorm_lanes
            ] << 32 | words.take(word_indices, mode="clip")

        decoded = [
            block.ravel()[:n_ids]
            for block, n_ids in zip(padded_ids, headers["n_ids"], strict=True)
        ]
        if list(map(checksum, decoded)) != headers["crc32"].tolist():
            raise ValueError("a block of token ids is damaged: its checksum is wrong")
        return np.concatenate(decoded)
