"""Gradient boosting with early stopping, using one pass over the data per round.

Rows are binned once and cached with their scores. Tree growth is pipelined: each tree is one level behind the
previous one, so every pass adds a level to all of them and completes the oldest. A tree's final splits and leaf
values use the residuals of all preceding trees; its upper splits were chosen a few rounds earlier. The same pass
computes the validation loss, so training stops as soon as patience is exhausted. No rows are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from emberline.models.arrays import (
    IterativeBlockCache,
    as_blocks,
    batch_by_size,
    sum_over_partitions,
)
from emberline.models.bins import Bins
from emberline.models.growing import (
    SplitCandidate,
    GrownTree,
    Split,
    SplitRules,
    Stem,
    assign_leaves,
)
from emberline.models.histograms import (
    LazyHistogram,
    add_sums,
    materialize_histogram,
    build_quantized_histograms,
    is_sparse,
    group_narrow_columns,
    quantize,
)
from emberline.models.objectives import Objective
from emberline.operators.metrics import MIN_PROBABILITY
from emberline.schema import SEED

_ROWS_PER_BLOCK = 120_000
# Rounds between refreshes of the cached scores. In between, each pass applies the trees added since the last refresh.
_ROUNDS_PER_CACHE = 6
# Larger histograms, typical of deep trees, are merged and searched for splits on reducers, in chunks of leaves.
_MAX_COLLECTED_CELLS = 100_000
_LEAVES_PER_CHUNK = 64
# Shallow partial trees share a joint histogram while their leaves have at most this many combinations.
_SHARED_LEAVES = 16
_TOTALS_KEY = -1
_LOSS, _MOMENTS = (-1, -1), (-2, -1)


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting hyperparameters.

    A round becomes the new best if its validation log loss is more than ``min_gain`` below the previous best.
    Training stops ``patience`` rounds after the best round, or at ``max_rounds``.
    """

    learning_rate: float = 0.25
    max_depth: int = 3
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    min_leaf_rows: int = 10
    min_leaf_share: float = 0.0
    min_split_gain: float = 0.0
    max_bins: int = 32
    max_rounds: int = 2500
    patience: int = 10
    min_gain: float = 0.001


def find_best_round(losses: Sequence[float], settings: BoostSettings) -> int | None:
    """Return the best round (1-based), or None if no stopping criterion has been met yet."""
    best_round, best_loss = 1, losses[0]
    for round_number, loss in enumerate(losses, 1):
        if loss < best_loss - settings.min_gain:
            best_round, best_loss = round_number, loss
        elif round_number - best_round >= settings.patience:
            return best_round
    return best_round if len(losses) >= settings.max_rounds else None


class _Block(NamedTuple):
    """A block of either training or validation rows, with their ``scores`` after ``n_rounds``."""

    is_val: bool
    binned: np.ndarray
    labels: np.ndarray
    weights: np.ndarray | None
    scores: np.ndarray
    n_rounds: int


def _batches_to_blocks(n_outputs: int, batches: Iterable[tuple]) -> Iterator[tuple]:
    for group in batch_by_size(batches, lambda batch: len(batch[1]), _ROWS_PER_BLOCK):
        binned, is_val, labels, *weights = (
            np.concatenate(parts, axis=-1) for parts in zip(*group, strict=True)
        )
        for is_val_block in np.unique(is_val).tolist():
            row_idx = np.flatnonzero(is_val == is_val_block)
            quantized = quantize(weights[0][row_idx]) if weights else None
            scores = np.zeros((n_outputs, len(row_idx)))
            yield is_val_block, binned.take(row_idx, axis=1), labels[row_idx].astype(
                np.uint8
            ), quantized, scores, 0


def binned_blocks(rows: DataFrame, bins: Bins, n_outputs: int) -> RDD:
    """Bin the rows into large blocks, using one or two bytes per feature, with scores initialized to 0."""
    extra_columns = [
        name for name in ("is_val", "label", "weight") if name in rows.columns
    ]

    def bin_batch(batch: pa.RecordBatch) -> tuple:
        numerics, codes, *others = batch.columns
        return bins.by_feature(numerics, codes), *(
            column.to_numpy(zero_copy_only=False) for column in others
        )

    return as_blocks(
        rows.select("numerics", "codes", *extra_columns), bin_batch
    ).mapPartitions(partial(_batches_to_blocks, n_outputs))


class BinnedRows(NamedTuple):
    """The ``bins`` fitted on the training rows, and the training and validation rows as :func:`binned_blocks`."""

    bins: Bins
    blocks: RDD


@contextmanager
def binned_folds(
    rows: DataFrame, n_folds: int, max_bins: int, n_outputs: int
) -> Iterator[list[BinnedRows]]:
    """Yield a list with one binned dataset per ``fold``, each holding out that fold for validation.

    Rows must be equally weighted and have no categorical features. Each fold has its own bins, but the rows are
    counted and transferred to Python only once for all folds.
    """
    fold_bins = Bins.outside_folds(rows, n_folds, max_bins)

    def bin_batch(batch: pa.RecordBatch) -> tuple:
        numerics, codes, *others = batch.columns
        folds, labels = (
            column.to_numpy(zero_copy_only=False).astype(np.uint8) for column in others
        )
        return [bins.by_feature(numerics, codes) for bins in fold_bins], folds, labels

    def build_fold_blocks(fold: int, batches: Iterable[tuple]) -> Iterator[tuple]:
        return _batches_to_blocks(
            n_outputs,
            (
                (binned[fold], folds == fold, labels)
                for binned, folds, labels in batches
            ),
        )

    shared_rdd = as_blocks(rows.select("numerics", "codes", "fold", "label"), bin_batch)
    try:
        shared_rdd.persist(StorageLevel.DISK_ONLY).count()
        yield [
            BinnedRows(bins, shared_rdd.mapPartitions(partial(build_fold_blocks, fold)))
            for fold, bins in enumerate(fold_bins)
        ]
    finally:
        shared_rdd.unpersist()


def _update_scores(
    recent: dict[int, list[GrownTree]], n_rounds: int, n_judged: int, block: tuple
) -> tuple:
    """Return the block with scores updated through ``n_rounds``, or ``n_judged`` rounds for a validation block."""
    block = _Block(*block)
    scores = block.scores.copy()
    target_rounds = n_judged if block.is_val else n_rounds
    for round_idx in range(block.n_rounds, target_rounds):
        for output_scores, tree in zip(scores, recent[round_idx], strict=True):
            output_scores += tree.scores(block.binned)
    return *block[:-2], scores, target_rounds


@dataclass(frozen=True)
class _BoostingPass:
    """One pass over the data. Results are keyed by (stem index, leaf chunk offset or ``_TOTALS_KEY``).

    Validation lags by one round because its loss needs the ``moments`` aggregated in the previous pass.
    """

    number: int
    advance: partial
    stems: list[Stem]
    features: list[np.ndarray]
    moments: np.ndarray | None
    objective: Objective
    rules: SplitRules
    settings: BoostSettings

    @property
    def _n_leaves(self) -> int:
        return sum(len(stem.open_leaves) for stem in self.stems)

    @property
    def _has_reducers(self) -> bool:
        return self._n_leaves * self.rules.bins.widths.sum() > _MAX_COLLECTED_CELLS

    def run(self, blocks: RDD) -> dict:
        """Return the loss, the moments, the leaf totals of trees completed in this pass, and each tree's new splits."""
        if not self._has_reducers:
            sums = sum_over_partitions(
                blocks, lambda *partition: [self._sums(*partition)], _add_by_key
            )
            return dict(map(self._decided, sums.items()))
        partial_sums = blocks.mapPartitionsWithIndex(
            lambda *partition: self._sums(*partition).items()
        )
        n_reducers = min(
            blocks.getNumPartitions(), self._n_leaves // _LEAVES_PER_CHUNK + 1
        )
        results_rdd = partial_sums.reduceByKey(add_sums, n_reducers).map(self._decided)
        results = dict(results_rdd.collect())
        results_rdd.cleanShuffleDependencies()
        return results

    def _decided(self, item: tuple) -> tuple:
        (stem_idx, offset), sums = item
        if offset == _TOTALS_KEY:
            return item
        leaves = self.stems[stem_idx].open_leaves[offset : offset + _LEAVES_PER_CHUNK]
        candidates = self.rules.choose(
            leaves, self.features[stem_idx], materialize_histogram(sums)
        )
        return (stem_idx, offset), [
            (tuple(split), *child_sums) for split, *child_sums in candidates
        ]

    def _sums(self, partition_id: int, blocks: Iterable[tuple]) -> dict:
        rng = np.random.default_rng([SEED, self.number, partition_id])
        totals = defaultdict(int)
        for block in map(_Block._make, map(self.advance, blocks)):
            for key, sums in (
                self._val_sums(block) if block.is_val else self._train_sums(block, rng)
            ):
                totals[key] = add_sums(totals[key], sums)
        return dict(totals)

    def _val_sums(self, block: _Block) -> Iterator[tuple]:
        if block.n_rounds:
            likelihoods = self.objective.likelihoods(
                block.labels, block.scores, self.moments
            )
            yield _LOSS, np.array(
                [
                    -np.log(np.maximum(likelihoods, MIN_PROBABILITY)).sum(),
                    len(likelihoods),
                ]
            )

    def _train_sums(self, block: _Block, rng: np.random.Generator) -> Iterator[tuple]:
        _, binned, labels, weights, scores, n_rounds = block
        yield _MOMENTS, self.objective.moments(labels, scores)
        residuals = (
            self.objective.residuals(labels, scores)
            if n_rounds
            else self.objective.targets(labels)
        )
        residuals = quantize(residuals if weights is None else residuals * weights)
        row_mask = np.ones(len(labels), bool)
        if self.settings.row_fraction < 1:
            row_mask = rng.random(len(labels), np.float32) < self.settings.row_fraction
        for output, residual in enumerate(residuals):
            yield from self._output_sums(
                output,
                binned,
                [residual] if weights is None else [residual, weights],
                row_mask,
            )

    def _output_sums(
        self, output: int, binned: np.ndarray, stats: list, row_mask: np.ndarray
    ) -> Iterator[tuple]:
        stem_indices = [i for i, stem in enumerate(self.stems) if stem.output == output]
        active_indices = [
            i
            for i in stem_indices
            if self.stems[i].open_leaves and self.settings.max_depth
        ]
        histograms = dict(self._histograms(active_indices, binned, stats, row_mask))
        yield from histograms.items()
        for i in stem_indices:
            if self.stems[i].depth + 1 >= self.settings.max_depth:
                yield (i, _TOTALS_KEY), self._totals(
                    i, histograms.get((i, 0)), binned, stats, row_mask
                )

    def _totals(
        self,
        stem_idx: int,
        first_chunk: np.ndarray | LazyHistogram | None,
        binned: np.ndarray,
        stats: list,
        row_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a partial tree's per-leaf sums. Reuse a histogram that covers all leaves to avoid a row scan."""
        stem = self.stems[stem_idx]
        n_leaves = len(self.stems[stem_idx].splits) + 1
        if isinstance(first_chunk, np.ndarray) and first_chunk.shape[1] == n_leaves:
            width = self.rules.bins.widths[self.features[stem_idx][0]]
            return first_chunk[:, np.argsort(stem.open_leaves), :width].sum(axis=2)
        leaves = assign_leaves(stem.splits, binned)
        return build_quantized_histograms(
            [leaves], [n_leaves], leaves * 0, 1, stats, row_mask
        )[:, 0]

    def _histograms(
        self,
        active_indices: list[int],
        binned: np.ndarray,
        stats: list,
        row_mask: np.ndarray,
    ) -> Iterator[tuple]:
        stem_slots = [(i, self.stems[i].places(binned)) for i in active_indices]
        for group in group_narrow_columns(
            [self.stems[i].n_places for i, _ in stem_slots], _SHARED_LEAVES
        ):
            if len(group) > 1:
                yield from self._shared_sums(
                    dict(stem_slots[member] for member in group),
                    binned,
                    stats,
                    row_mask,
                )
            elif group:
                yield from self._own_sums(
                    *stem_slots[group[0]], binned, stats, row_mask
                )

    def _shared_sums(
        self, stem_slots: dict, binned: np.ndarray, stats: list, row_mask: np.ndarray
    ) -> Iterator[tuple]:
        """Yield histograms for several partial trees by marginalizing one joint histogram over their leaves."""
        shape = [self.stems[i].n_places for i in stem_slots]
        joint_slots = 0
        for slots, n_slots in zip(stem_slots.values(), shape, strict=True):
            joint_slots = joint_slots * n_slots + slots
        features = np.unique(np.concatenate([self.features[i] for i in stem_slots]))
        columns = [binned[feature] for feature in features]
        widths = self.rules.bins.widths[features].tolist()
        sums = build_quantized_histograms(
            columns, widths, joint_slots, math.prod(shape), stats, row_mask
        )
        for axis, stem_idx in enumerate(stem_slots):
            marginal = sums.reshape(
                len(sums), math.prod(shape[:axis]), shape[axis], -1, sum(widths)
            ).sum(axis=(1, 3))
            is_sampled = np.isin(features, self.features[stem_idx]).repeat(widths)
            yield (stem_idx, 0), marginal[
                :, : len(self.stems[stem_idx].open_leaves)
            ].compress(is_sampled, axis=2)

    def _own_sums(
        self,
        stem_idx: int,
        slots: np.ndarray,
        binned: np.ndarray,
        stats: list,
        row_mask: np.ndarray,
    ) -> Iterator[tuple]:
        features = self.features[stem_idx]
        n_open = len(self.stems[stem_idx].open_leaves)
        columns = [binned[feature] for feature in features]
        widths = self.rules.bins.widths[features].tolist()
        active_mask = row_mask & (slots < n_open)
        offsets = range(0, n_open, _LEAVES_PER_CHUNK)
        if not (
            self._has_reducers
            and is_sparse(np.count_nonzero(active_mask), widths, n_open, len(stats))
        ):
            sums = build_quantized_histograms(
                columns, widths, slots, n_open, stats, active_mask
            )
            yield from (
                ((stem_idx, offset), sums[:, offset : offset + _LEAVES_PER_CHUNK])
                for offset in offsets
            )
            return
        rows = np.flatnonzero(active_mask)
        rows = rows[np.argsort(slots[rows] // _LEAVES_PER_CHUNK, kind="stable")]
        chunk_ends = np.searchsorted(
            slots[rows] // _LEAVES_PER_CHUNK, range(1, len(offsets))
        )
        chunks = (
            np.split(np.take(array, rows, axis=-1), chunk_ends, axis=-1)
            for array in (columns, slots, stats)
        )
        for offset, chunk_columns, chunk_slots, chunk_stats in zip(
            offsets, *chunks, strict=True
        ):
            n_leaves = min(_LEAVES_PER_CHUNK, n_open - offset)
            yield (stem_idx, offset), LazyHistogram(
                widths, n_leaves, [(chunk_columns, chunk_slots - offset, chunk_stats)]
            )


def _add_by_key(ours: dict, theirs: dict) -> dict:
    return {key: ours.get(key, 0) + theirs.get(key, 0) for key in ours | theirs}


def _iter_rounds(
    blocks: IterativeBlockCache,
    objective: Objective,
    rules: SplitRules,
    settings: BoostSettings,
) -> Iterator[tuple[list[GrownTree], np.ndarray, float]]:
    """Yield each round's trees (one per output) with the resulting moments and validation loss, indefinitely."""
    rng = np.random.default_rng(SEED)
    n_features = len(rules.bins.widths)
    rounds, stems, moments, n_sampled = (
        [],
        [],
        None,
        math.ceil(settings.feature_fraction * n_features),
    )
    n_cached = n_judged = n_reported = 0
    for pass_idx in count():
        # Finish the first trees before pipelining: they fit the labels, which say nothing about later trees' splits.
        if rounds or not stems:
            stems += map(Stem, range(objective.n_outputs))
        update_fn = partial(
            _update_scores,
            dict(enumerate(rounds[n_cached:], n_cached)),
            len(rounds),
            n_judged,
        )
        if n_judged - n_cached >= _ROUNDS_PER_CACHE:
            blocks.carry(update_fn)
            n_cached = n_judged
        features = [np.sort(rng.permutation(n_features)[:n_sampled]) for _ in stems]
        results = blocks.run(
            _BoostingPass(
                pass_idx,
                update_fn,
                stems,
                features,
                moments,
                objective,
                rules,
                settings,
            ).run
        )
        if n_judged > n_reported:
            loss, n_val = results.get(_LOSS, (0, 1))
            yield rounds[n_judged - 1], moments, float(loss / n_val)
        moments = results[_MOMENTS]
        n_reported = n_judged
        n_judged = len(rounds)

        active_stems, completed_trees = [], []
        for i, stem in enumerate(stems):
            chunks = (
                results.get((i, offset), [])
                for offset in range(0, len(stem.open_leaves), _LEAVES_PER_CHUNK)
            )
            candidates = [
                SplitCandidate(Split(*split), *child_sums)
                for chunk in chunks
                for split, *child_sums in chunk
            ]
            if (i, _TOTALS_KEY) in results:
                completed_trees.append(
                    stem.finished(
                        candidates,
                        results[i, _TOTALS_KEY],
                        settings.learning_rate if rounds else 1.0,
                    )
                )
            else:
                active_stems.append(stem.deepened(candidates, rules.least))
        stems = active_stems
        if completed_trees:
            rounds.append(completed_trees)


class BoostResult(NamedTuple):
    """The retained trees per output, their split ``rules`` and score ``moments``, and every round's validation loss."""

    ensembles: list[tuple[GrownTree, ...]]
    rules: SplitRules
    moments: np.ndarray
    val_losses: list[float]


def boost(
    rows: DataFrame,
    objective: Objective,
    settings: BoostSettings,
    *,
    vocabulary_sizes: Sequence[int] = (),
    by_sets: bool = False,
    n_rounds: int | None = None,
    binned: BinnedRows | None = None,
) -> BoostResult:
    """Train boosted trees with early stopping on the log loss of ``is_val`` rows, or for exactly ``n_rounds`` if given.

    ``rows`` must have ``numerics``, ``codes``, ``label`` and ``is_val`` columns; ``weight`` is optional.
    Passing precomputed ``binned`` data saves two passes.
    """
    if binned is None:
        bins = Bins.between_values(
            rows.filter("NOT is_val"), vocabulary_sizes, settings.max_bins
        )
        binned = BinnedRows(bins, binned_blocks(rows, bins, objective.n_outputs))
    with closing(IterativeBlockCache(binned.blocks)) as blocks:
        total_weight = settings.min_leaf_share and blocks.run(
            lambda rdd: rdd.map(_train_weight).sum()
        )
        leaf_minimums = np.array(
            [settings.min_leaf_share * total_weight, max(settings.min_leaf_rows, 1)]
        )
        rules = SplitRules(binned.bins, by_sets, leaf_minimums, settings.min_split_gain)
        rounds = []
        losses = []
        for *round_result, loss in islice(
            _iter_rounds(blocks, objective, rules, settings), n_rounds
        ):
            rounds.append(round_result)
            losses.append(loss)
            if not n_rounds and (best_round := find_best_round(losses, settings)):
                del rounds[best_round:]
                break
    trees, moments = zip(*rounds, strict=True)
    return BoostResult(list(zip(*trees, strict=True)), rules, moments[-1], losses)


def _train_weight(block: tuple) -> float:
    is_val, _, labels, weights, *_ = block
    return 0 if is_val else len(labels) if weights is None else weights.sum()
