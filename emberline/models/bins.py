"""Bin preprocessed features for histogram-based tree training."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode

from emberline.models.arrays import as_matrix

# Histogram cells about 0.5% wide, down to 1e-4 standard deviations: a few thousand cells for a standardised feature.
_CELL_EXPR = "floor(asinh(value * 1e4) * 200)"


def _cell_extents(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Return the min, max and row count per histogram cell of each feature in ``numerics``, grouped by ``keys``."""
    values_df = df.select(*keys, posexplode("numerics").alias("feature", "value"))
    aggs = (
        F.min("value").alias("bottom"),
        F.max("value").alias("top"),
        count("*").alias("n_rows"),
    )
    return (
        values_df.groupBy(*keys, "feature", expr(_CELL_EXPR).alias("cell"))
        .agg(*aggs)
        .toArrow()
        .to_pandas()
    )


def _compute_bin_edges(cells: pd.DataFrame, max_bins: int) -> list[list[float]]:
    edges = []
    for _, histogram in cells.sort_values("top").groupby("feature"):
        midpoints = (
            histogram["top"].to_numpy()[:-1] / 2
            + histogram["bottom"].to_numpy()[1:] / 2
        )
        bin_positions = (
            (histogram["n_rows"].cumsum() - histogram["n_rows"] / 2)
            / histogram["n_rows"].sum()
            * max_bins
        ).tolist()[1:]
        edges.append(feature_edges := [])
        for edge, bin_position in zip(midpoints.tolist(), bin_positions, strict=True):
            if len(histogram) <= max_bins or bin_position > len(feature_edges) + 1:
                feature_edges.append(edge)
    return edges


@dataclass(frozen=True)
class Bins:
    """A global bin index across all features: numeric bins bounded by ``edges``, then one bin per category code."""

    edges: list[list[float]]
    vocabulary_sizes: list[int]

    @classmethod
    def fit(cls, df: DataFrame, vocabulary_sizes: list[int], max_bins: int) -> "Bins":
        """Split each feature in ``numerics`` into at most ``max_bins`` roughly equal-frequency bins, using all rows."""
        cells = df.select(posexplode("numerics").alias("feature", "value")).groupBy(
            "feature", expr(_CELL_EXPR)
        )
        cell_stats = (
            cells.agg(F.max("value").alias("top"), count("*").alias("n_rows"))
            .toArrow()
            .to_pandas()
        )
        edges = []
        for _, histogram in cell_stats.sort_values("top").groupby("feature"):
            cdf = histogram["n_rows"].cumsum().to_numpy() / histogram["n_rows"].sum()
            edge_indices = np.unique(
                cdf.searchsorted(np.arange(1, max_bins) / max_bins)
            )
            edges.append(histogram["top"].iloc[edge_indices].tolist())
        return cls(edges, list(vocabulary_sizes))

    @classmethod
    def between_values(
        cls, df: DataFrame, vocabulary_sizes: Sequence[int], max_bins: int
    ) -> "Bins":
        """Like :meth:`fit`, but with edges midway between values. Bins unused by frequent values go to rare ones."""
        return cls(
            _compute_bin_edges(_cell_extents(df), max_bins), list(vocabulary_sizes)
        )

    @classmethod
    def outside_folds(cls, df: DataFrame, n_folds: int, max_bins: int) -> list["Bins"]:
        """For each ``fold``, fit numeric bins on all other folds as in :meth:`between_values`, using a single pass."""
        cells = _cell_extents(df, "fold")
        aggs = {"bottom": "min", "top": "max", "n_rows": "sum"}
        train_cells_by_fold = (
            cells[cells["fold"] != fold].groupby(["feature", "cell"]).agg(aggs)
            for fold in range(n_folds)
        )
        return [
            cls(_compute_bin_edges(train_cells, max_bins), [])
            for train_cells in train_cells_by_fold
        ]

    @property
    def widths(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array(
            [len(edges) + 1 for edges in self.edges] + self.vocabulary_sizes
        )

    def by_feature(self, numerics: pa.Array, codes: pa.Array) -> np.ndarray:
        """Return the rows' zero-based bin indices for each feature. A value on an edge falls in the lower bin."""
        numeric_bins = map(
            np.searchsorted, self.edges, as_matrix(numerics, len(self.edges)).T
        )
        local_bins = np.vstack(
            [*numeric_bins, as_matrix(codes, len(self.vocabulary_sizes)).T]
        )
        return local_bins.astype(np.min_scalar_type(self.widths.max()), order="C")

    def assign(self, numerics: pa.Array, codes: pa.Array) -> np.ndarray:
        """Return the global bin index for each row and feature."""
        local_bins = self.by_feature(numerics, codes).T
        return (local_bins + self.widths.cumsum() - self.widths).astype(
            np.min_scalar_type(self.widths.sum()), order="F"
        )

    def tests(self) -> np.ndarray:
        """Return one candidate split per bin as a ``(feature, low, high)`` range.

        A numeric split covers the feature's bins up to and including that bin; a categorical split covers only that bin.
        """
        feature = np.repeat(np.arange(len(self.widths)), self.widths)
        high = np.arange(len(feature))
        low = np.where(feature < len(self.edges), feature.searchsorted(feature), high)
        return np.column_stack([feature, low, high])
