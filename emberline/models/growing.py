"""Level-wise, histogram-based growth of decision trees over binned features."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from emberline.models.bins import Bins

# Smaller gains are rounding errors.
_MIN_SPLIT_GAIN = 1e-10
# In a random forest, leaf sums also include per-class weights, between the total weight and the row count.
CLASS_WEIGHTS = slice(2, -1)
# For levels with more splits than this, look up each row's split instead of evaluating every split on every row.
_MAX_CANDIDATE_SPLITS = 32
# Leaf membership is tracked in bitsets for up to this many of a tree's first splits.
_MAX_BITSET_SPLITS = 63


class Split(NamedTuple):
    """A split that moves some rows of ``leaf`` to a new leaf, the right child. Leaves are numbered in creation order.

    A row goes right if its bin for ``feature`` is selected by ``moved``. ``gain`` is the leaf's variance reduction.
    """

    leaf: int
    feature: int
    moved: range | np.ndarray
    gain: float

    def moves(self, column: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that go right. A range must be a single bin or extend to the last bin."""
        if not isinstance(self.moved, range):
            return self.moved.take(column)
        return (
            column == self.moved.start
            if len(self.moved) == 1
            else column >= self.moved.start
        )


def _group_splits_by_level(
    splits: Sequence[Split],
) -> Iterator[tuple[int, Sequence[Split]]]:
    """Group consecutive splits of distinct, pre-existing leaves, yielding (prior leaf count, splits) per level."""
    start, split_leaves = 0, set()
    for i, split in enumerate(splits):
        if split.leaf > start or split.leaf in split_leaves:
            yield start + 1, splits[start:i]
            start, split_leaves = i, set()
        split_leaves.add(split.leaf)
    yield start + 1, splits[start:]


def _leaf_index_deltas(
    level: Sequence[Split], n_leaves: int, leaves: np.ndarray, binned: np.ndarray
) -> np.ndarray:
    """Return the increase in each row's leaf index from applying one level of range splits."""
    split_leaves, features, bin_ranges, _ = zip(*level, strict=True)
    split_leaves, leaf_idx = np.array(split_leaves), leaves.astype(np.intp)

    def gather(values: Sequence[int], dtype: np.dtype) -> np.ndarray:
        by_leaf = np.zeros(n_leaves, dtype)
        by_leaf[split_leaves] = values
        return by_leaf.take(leaf_idx)

    bins = binned.take(
        gather(np.array(features) * len(leaf_idx), leaf_idx.dtype)
        + np.arange(len(leaf_idx))
    )
    low = gather([span[0] for span in bin_ranges], bins.dtype)
    high = gather([span[-1] for span in bin_ranges], bins.dtype)
    return gather(n_leaves + np.arange(len(level)) - split_leaves, leaves.dtype) * (
        (low <= bins) & (bins <= high)
    )


def _lookup_leaf_values(
    splits: Sequence[Split], binned: np.ndarray, leaf_values: np.ndarray
) -> np.ndarray:
    """Return the ``leaf_values`` entry for each row's leaf. Splits operate on bitsets of eight rows per byte."""
    n_rows, leaf_values = binned.shape[1], leaf_values.tolist()
    leaf_bitsets = [np.full((n_rows + 7) // 8, 255, np.uint8)]
    bit_planes = [
        leaf_bitsets[0] * (leaf_values[0] >> bit & 1)
        for bit in range(max(leaf_values).bit_length())
    ]
    for new_leaf, split in enumerate(splits, 1):
        goes_right = np.packbits(split.moves(binned[split.feature]), bitorder="little")
        goes_right &= leaf_bitsets[split.leaf]
        leaf_bitsets[split.leaf] ^= goes_right
        leaf_bitsets.append(goes_right)
        for bit, plane in enumerate(bit_planes):
            if (leaf_values[split.leaf] ^ leaf_values[new_leaf]) >> bit & 1:
                plane ^= goes_right
    row_values = np.zeros(n_rows, np.uint8)
    for plane in reversed(bit_planes):
        row_values += row_values
        row_values += np.unpackbits(plane, count=n_rows, bitorder="little")
    return row_values


def assign_leaves(splits: Sequence[Split], binned: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row. ``binned`` has shape (n_features, n_rows)."""
    leaf_dtype = np.min_scalar_type(len(splits)).type
    deep_levels = [
        (n_leaves, level)
        for n_leaves, level in _group_splits_by_level(splits)
        if n_leaves - 1 + len(level) > _MAX_BITSET_SPLITS
    ]
    n_upper = deep_levels[0][0] if deep_levels else len(splits) + 1
    leaves = _lookup_leaf_values(
        splits[: n_upper - 1], binned, np.arange(n_upper)
    ).astype(leaf_dtype, copy=False)
    for n_leaves, level in deep_levels:
        if len(level) > _MAX_CANDIDATE_SPLITS and all(
            isinstance(split.moved, range) for split in level
        ):
            leaves += _leaf_index_deltas(level, n_leaves, leaves, binned)
            continue
        for new_leaf, split in enumerate(level, n_leaves):
            goes_right = (leaves == split.leaf) & split.moves(binned[split.feature])
            leaves += goes_right.view(np.uint8) * leaf_dtype(new_leaf - split.leaf)
    return leaves


class GrownTree(NamedTuple):
    """A fitted tree, scaled by ``weight``. ``sums`` holds each leaf's weighted residual, weight and row count."""

    splits: tuple[Split, ...]
    sums: np.ndarray
    weight: float

    def scores(self, binned: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's score: the leaf's mean residual times the tree weight."""
        return (self.weight * means(self.sums)).take(assign_leaves(self.splits, binned))


def means(sums: np.ndarray, targets: int | slice = 0) -> np.ndarray:
    """Return the weighted means of ``targets`` in ``sums`` (the residual by default), or 0 where there are no rows."""
    return sums[targets] / np.where(sums[1] > 0, sums[1], 1)


class SplitCandidate(NamedTuple):
    """A split with the sums of its left (``staying``) and right (``moving``) children."""

    split: Split
    staying: np.ndarray
    moving: np.ndarray


class Stem(NamedTuple):
    """A partially grown tree for the model output at index ``output``. Only its ``open_leaves`` may be split."""

    output: int
    depth: int = 0
    splits: tuple[Split, ...] = ()
    open_leaves: tuple[int, ...] = (0,)

    @property
    def n_places(self) -> int:
        """The number of distinct slots that :meth:`places` can return."""
        return min(len(self.open_leaves), len(self.splits)) + 1

    def places(self, binned: np.ndarray) -> np.ndarray:
        """Return each row's slot: its leaf's index in ``open_leaves``, or ``len(open_leaves)`` for a closed leaf."""
        n_open = len(self.open_leaves)
        slots = np.full(len(self.splits) + 1, n_open, np.min_scalar_type(n_open))
        slots[list(self.open_leaves)] = range(n_open)
        if len(self.splits) <= _MAX_BITSET_SPLITS:
            return _lookup_leaf_values(self.splits, binned, slots)
        return slots.take(assign_leaves(self.splits, binned))

    def deepened(
        self, candidates: Sequence[SplitCandidate], leaf_minimums: np.ndarray
    ) -> "Stem":
        """Return the partial tree with one more level. ``leaf_minimums`` is a leaf's minimum weight and row count."""
        child_sums = {
            candidate.split.leaf: candidate.staying for candidate in candidates
        }
        child_sums |= {
            leaf: candidate.moving
            for leaf, candidate in enumerate(candidates, len(self.splits) + 1)
        }
        splittable = tuple(
            leaf
            for leaf, sums in child_sums.items()
            if sums[1] >= 2 * leaf_minimums[0] and sums[-1] >= 2 * leaf_minimums[1]
        )
        return Stem(
            self.output,
            self.depth + 1,
            (*self.splits, *(candidate.split for candidate in candidates)),
            splittable,
        )

    def finished(
        self, candidates: Sequence[SplitCandidate], totals: np.ndarray, weight: float
    ) -> GrownTree:
        """Apply the final level of splits and return the fitted tree. ``totals`` holds the current per-leaf sums."""
        sums = np.column_stack(
            [totals, *(candidate.moving for candidate in candidates)]
        )
        for candidate in candidates:
            sums[:, candidate.split.leaf] = candidate.staying
        return GrownTree(
            (*self.splits, *(candidate.split for candidate in candidates)), sums, weight
        )


class SplitRules(NamedTuple):
    """Split constraints. Categorical splits are one-vs-rest, or use subsets of categories if ``by_sets`` is true."""

    bins: Bins
    by_sets: bool
    least: np.ndarray
    min_gain: float
    targets: slice = slice(0, 1)

    def choose(
        self, leaves: Sequence[int], features: np.ndarray, sums: np.ndarray
    ) -> list[SplitCandidate]:
        """Find the best valid split, if any, for each leaf from its histogram over ``features``."""
        widths = self.bins.widths[features]
        bin_features = features.repeat(widths)
        offsets = (widths.cumsum() - widths).repeat(widths)
        is_categorical = bin_features >= len(self.bins.edges)
        if self.by_sets:
            # With categories sorted by mean, the optimal subset is a prefix or suffix.
            order = np.lexsort(
                [means(sums) * is_categorical, np.broadcast_to(offsets, sums.shape[1:])]
            )
            sums = np.take_along_axis(sums, order[None], axis=2)
        parent = sums[:, :, : widths[0]].sum(axis=2, keepdims=True)
        prefix_sums = sums.cumsum(axis=2) - sums
        right = np.where(
            is_categorical & (not self.by_sets),
            sums,
            parent - (prefix_sums - prefix_sums.take(offsets, axis=2)),
        )
        left = parent - right
        min_child_sums = np.minimum(left, right)
        distances = ((means(left, self.targets) - means(right, self.targets)) ** 2).sum(
            axis=0
        )
        gains = distances * left[1] * right[1] / np.where(parent[1], parent[1], 1) ** 2
        gains *= (min_child_sums[1] >= self.least[0]) & (
            min_child_sums[-1] >= self.least[1]
        )

        candidates = []
        for i, best_bin in enumerate(gains.argmax(axis=1).tolist()):
            if gains[i, best_bin] < max(self.min_gain, _MIN_SPLIT_GAIN):
                continue
            start = int(offsets[best_bin])
            width = int(self.bins.widths[bin_features[best_bin]])
            right_bins = range(
                best_bin - start,
                best_bin - start + 1 if is_categorical[best_bin] else width,
            )
            if is_categorical[best_bin] and self.by_sets:
                right_bins = np.isin(
                    np.arange(width), order[i, best_bin : start + width] - start
                )
            split = Split(
                leaves[i],
                int(bin_features[best_bin]),
                right_bins,
                float(gains[i, best_bin]),
            )
            candidates.append(
                SplitCandidate(
                    split, left[:, i, best_bin].copy(), right[:, i, best_bin].copy()
                )
            )
        return candidates
