"""Histograms of statistics by leaf and bin, used to find tree splits."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_MAX_JOINT_CELLS = 32_768
_ROWS_PER_JOINT_CELL = 4
# Above this fraction of selected rows, zeroing the unselected rows is faster than filtering them out.
_SELECTED_FRACTION_THRESHOLD = 0.7
_QUANTIZATION_STEP = 2.0**-20
# For this many rows with a mean weight up to 2, one double holds both the row count and the total weight exactly.
_ROWS_PER_CHUNK = 65_000


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to a step of about 1e-6, so that their sums are exact and independent of order."""
    return np.rint(values * (1 / _QUANTIZATION_STEP)) * _QUANTIZATION_STEP


def group_narrow_columns(widths: Sequence[int], max_cells: int) -> Iterator[list[int]]:
    """Group column indices, narrowest first, so each group has at most ``max_cells`` bin combinations or one column."""
    group, n_cells = [], 1
    for i in sorted(range(len(widths)), key=widths.__getitem__):
        if group and n_cells * widths[i] > max_cells:
            yield group
            group, n_cells = [], 1
        group.append(i)
        n_cells *= widths[i]
    yield group


def _pack_as_complex(stats: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Pack pairs of statistics into complex arrays, so that one pass over the rows sums both."""
    for real, imaginary in zip(stats[::2], [*stats, 0][1::2], strict=True):
        pair = np.empty(len(real), complex)
        pair.real, pair.imag = real, imaginary
        yield pair


def build_histograms(
    columns: Sequence[np.ndarray],
    widths: Sequence[int],
    leaves: np.ndarray,
    n_leaves: int,
    stats: Sequence[np.ndarray],
    row_mask: np.ndarray,
) -> np.ndarray:
    """Aggregate the rows in ``row_mask`` by leaf and bin, returning the sum of each of ``stats``, then the row count.

    The bins of all ``columns`` are concatenated along the last axis. Columns with few bins share a joint
    histogram that is marginalized afterwards, which avoids most of the passes over the rows.
    """
    return _sums(columns, widths, leaves, n_leaves, [*stats, row_mask], row_mask)


def build_quantized_histograms(
    columns: Sequence[np.ndarray],
    widths: Sequence[int],
    leaves: np.ndarray,
    n_leaves: int,
    stats: Sequence[np.ndarray],
    row_mask: np.ndarray,
) -> np.ndarray:
    """Like :func:`build_histograms`, for residuals and optional weights. Weights must come from :func:`quantize`.

    Each weight is shifted by an offset larger than the total weight, so a single sum encodes weight and row count.
    """
    if len(stats) == 1:
        return build_histograms(columns, widths, leaves, n_leaves, stats, row_mask)
    if len(leaves) > _ROWS_PER_CHUNK:

        def aggregate_chunk(rows: slice) -> np.ndarray:
            chunk_columns = [column[rows] for column in columns]
            chunk_stats = [stat[rows] for stat in stats]
            return build_quantized_histograms(
                chunk_columns,
                widths,
                leaves[rows],
                n_leaves,
                chunk_stats,
                row_mask[rows],
            )

        return aggregate_chunk(slice(len(leaves) // 2)) + aggregate_chunk(
            slice(len(leaves) // 2, None)
        )
    residuals, weights = stats
    offset = 2.0 ** math.frexp(weights.sum())[1]
    if (weights < 0).any() or (len(weights) + 1) * offset > 2**53 * _QUANTIZATION_STEP:
        return build_histograms(columns, widths, leaves, n_leaves, stats, row_mask)
    residual_sums, packed_sums = _sums(
        columns, widths, leaves, n_leaves, [residuals, weights + offset], row_mask
    )
    counts = np.floor(packed_sums / offset)
    return np.array([residual_sums, packed_sums - counts * offset, counts])


def _sums(
    columns: Sequence[np.ndarray],
    widths: Sequence[int],
    leaves: np.ndarray,
    n_leaves: int,
    stats: Sequence[np.ndarray],
    row_mask: np.ndarray,
) -> np.ndarray:
    rows, n_selected = slice(None), np.count_nonzero(row_mask)
    if n_selected < _SELECTED_FRACTION_THRESHOLD * len(row_mask):
        rows = np.flatnonzero(row_mask)
    elif n_selected < len(row_mask):
        leaves, stats = leaves * row_mask, [stat * row_mask for stat in stats]
    pairs = list(_pack_as_complex([stat[rows] for stat in stats]))
    offsets = [0, *accumulate(widths)]
    sums = np.empty((len(pairs), offsets[-1], 2 * n_leaves))
    for group in group_narrow_columns(
        widths, min(_MAX_JOINT_CELLS, n_selected // _ROWS_PER_JOINT_CELL) // n_leaves
    ):
        n_cells = n_leaves * math.prod(widths[i] for i in group)
        cell_idx = columns[group[0]].astype(np.min_scalar_type(n_cells))
        for column, width in [
            *((columns[i], widths[i]) for i in group[1:]),
            (leaves, n_leaves),
        ]:
            cell_idx *= width
            np.add(cell_idx, column, out=cell_idx, casting="unsafe")
        cell_idx = cell_idx[rows].astype(np.intp)
        joint = np.zeros((len(pairs), 2 * n_cells))
        for pair_sums, pair in zip(joint.view(complex), pairs, strict=True):
            np.add.at(pair_sums, cell_idx, pair)
        for i in group[:-1]:
            joint = joint.reshape(len(pairs), widths[i], -1, 2 * n_leaves)
            sums[:, offsets[i] : offsets[i + 1]] = np.ones(joint.shape[2]) @ joint
            joint = joint.sum(axis=1)
        sums[:, offsets[group[-1]] : offsets[group[-1] + 1]] = joint.reshape(
            len(pairs), -1, 2 * n_leaves
        )
    by_stat = (
        sums.reshape(len(pairs), -1, n_leaves, 2)
        .transpose(0, 3, 2, 1)
        .reshape(-1, n_leaves, offsets[-1])
    )
    return np.ascontiguousarray(by_stat[: len(stats)])


class LazyHistogram(NamedTuple):
    """A histogram stored as partial ``sums`` plus raw ``rows``, left unaggregated while that uses less memory.

    Each entry of ``rows`` is a (columns, leaves, stats) tuple, as expected by :func:`build_quantized_histograms`.
    """

    widths: Sequence[int]
    n_leaves: int
    rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    sums: np.ndarray | int = 0


def is_sparse(n_rows: int, widths: Sequence[int], n_leaves: int, n_stats: int) -> bool:
    """Return whether the raw rows use less than half the memory of their histogram, as is typical deep in a tree."""
    row_bytes = len(widths) * np.min_scalar_type(max(widths)).itemsize + 8 * n_stats
    return 2 * n_rows * row_bytes < 8 * (n_stats + 1) * n_leaves * sum(widths)


def materialize_histogram(histogram: np.ndarray | LazyHistogram) -> np.ndarray:
    """Aggregate any buffered rows and return a dense histogram."""
    if not isinstance(histogram, LazyHistogram):
        return histogram
    columns, leaves, stats = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*histogram.rows, strict=True)
    )
    return histogram.sums + build_quantized_histograms(
        columns,
        histogram.widths,
        leaves,
        histogram.n_leaves,
        stats,
        np.ones(len(leaves), bool),
    )


def add_sums(
    ours: np.ndarray | LazyHistogram | int, theirs: np.ndarray | LazyHistogram
) -> np.ndarray | LazyHistogram:
    """Merge two partial histograms. Buffered rows are aggregated once no longer sparse, which bounds memory use."""
    if not isinstance(ours, LazyHistogram):
        return (
            theirs._replace(sums=theirs.sums + ours)
            if isinstance(theirs, LazyHistogram)
            else ours + theirs
        )
    if not isinstance(theirs, LazyHistogram):
        return add_sums(theirs, ours)
    merged = ours._replace(rows=ours.rows + theirs.rows, sums=ours.sums + theirs.sums)
    n_rows = sum(len(leaves) for _, leaves, _ in merged.rows)
    n_stats = len(merged.rows[0][-1])
    return (
        merged
        if is_sparse(n_rows, merged.widths, merged.n_leaves, n_stats)
        else materialize_histogram(merged)
    )
