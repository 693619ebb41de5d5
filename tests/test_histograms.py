"""Check histograms against a row-by-row reference implementation."""

import numpy as np
import pytest

from emberline.models.histograms import build_histograms


@pytest.mark.parametrize("n_terms", [1, 2, 5])
@pytest.mark.parametrize(
    ("n_leaves", "share"), [(1, 1.0), (5, 0.6), (300, 0.9), (2, 0.0)]
)
def test_aggregates_term_sums_and_row_counts_by_leaf_and_bin(n_terms, n_leaves, share):
    rng = np.random.default_rng(0)
    bins_per_column = [7, 2, 256, 1, 3, 16]
    n_rows = 1500
    columns = [
        rng.integers(n_bins, size=n_rows, dtype=np.uint16) for n_bins in bins_per_column
    ]
    leaf_ids = rng.integers(n_leaves, size=n_rows, dtype=np.uint16)
    row_mask = rng.random(n_rows) < share
    terms = rng.normal(size=(n_terms, n_rows))
    expected = np.zeros((n_terms + 1, n_leaves, sum(bins_per_column)))
    for column, offset in zip(
        columns, np.cumsum(bins_per_column) - bins_per_column, strict=True
    ):
        for row in np.flatnonzero(row_mask):
            expected[:, leaf_ids[row], offset + column[row]] += [*terms[:, row], 1]
    np.testing.assert_allclose(
        build_histograms(columns, bins_per_column, leaf_ids, n_leaves, terms, row_mask),
        expected,
        atol=1e-9,
    )
