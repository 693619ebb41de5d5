"""Deterministic samples, splits and folds of exact size.

Each row gets a seeded hash of its ID. The hashes at the split boundaries are found with
:func:`~emberline.operators.quantiles.order_statistics`, and each row is assigned to a split by comparing its
hash with these few thresholds. Rows are never sorted or shuffled, class skew adds no cost, and the result
doesn't depend on partitioning or row order.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from emberline.functions.columns import quote
from emberline.operators.quantiles import order_statistics
from emberline.schema import ROW_ID, SEED


def _seeded_hash_sql(id_column: str, seed: int) -> str:
    """Return SQL for a seeded hash of the ID. It is one-to-one on 64-bit integers, so distinct IDs never collide."""
    return f"xxhash64({seed}L, CAST({quote(id_column)} AS bigint))"


def uniform_hash(id_column: str = ROW_ID, seed: int = SEED) -> Column:
    """Hash each ID to a deterministic value in [0, 1). Threshold it for single-pass or streaming sampling."""
    return expr(
        f"shiftrightunsigned({_seeded_hash_sql(id_column, seed)}, 11) / {2**53}D"
    )


def fraction_to_count(
    count: int, fraction: float, round_fn: Callable[[Fraction], int] = round
) -> int:
    """Convert a fraction of ``count`` to a row count using exact arithmetic. Rounds half to even by default."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not {fraction}")
    return round_fn(count * Fraction(str(fraction)))


def assign_random_splits(
    df: DataFrame,
    sizes_fn: Callable[[int], Sequence[int]],
    *,
    id_column: str = ROW_ID,
    stratum: str | None = None,
    seed: int = SEED,
) -> Column:
    """Randomly assign rows to splits of exact size, and return an expression for each row's split index.

    For a stratum of n rows, ``sizes_fn(n)`` returns the sizes of splits 0, 1, ...; the remaining rows form a
    final split. ``id_column`` must contain unique integers, and ``stratum`` small integer class labels.
    """

    def get_boundary_ranks(count: int) -> list[int]:
        return [rank for rank in itertools.accumulate(sizes_fn(count)) if rank < count]

    hash_sql = _seeded_hash_sql(id_column, seed)
    group_sql = quote(stratum) if stratum else "0"
    stats_by_stratum = order_statistics(
        df.selectExpr(f"CAST({group_sql} AS int)", hash_sql), get_boundary_ranks
    )
    branches = []
    for label, stats in sorted(stats_by_stratum.items()):
        threshold_checks = [
            f"int({hash_sql} >= {stats.at[rank]}L)"
            for rank in get_boundary_ranks(stats.count)
        ]
        branches.append(f"WHEN {label} THEN {' + '.join(threshold_checks) or 0}")
    return expr(f"CASE {group_sql} {' '.join(branches)} END") if branches else lit(0)


def exact_sample_flag(
    df: DataFrame, sample_size: int, *, id_column: str = ROW_ID, seed: int = SEED
) -> Column:
    """Return a flag that is true for exactly ``sample_size`` random rows, or for all rows if there are fewer."""
    return (
        assign_random_splits(
            df, lambda _: [sample_size], id_column=id_column, seed=seed
        )
        == 0
    )


def with_sample_flags(
    df: DataFrame,
    fractions: Mapping[str, float],
    *,
    id_column: str = ROW_ID,
    seed: int = SEED,
) -> DataFrame:
    """Add a flag column per entry in ``fractions``, marking exactly that fraction of rows. The samples are nested."""
    names = sorted(fractions, key=fractions.get)

    def get_split_sizes(count: int) -> list[int]:
        boundaries = [0, *(fraction_to_count(count, fractions[name]) for name in names)]
        return [end - start for start, end in itertools.pairwise(boundaries)]

    split_index = assign_random_splits(
        df, get_split_sizes, id_column=id_column, seed=seed
    )
    return df.withColumns(
        {name: split_index <= names.index(name) for name in fractions}
    )


def with_holdout(
    df: DataFrame, fraction: float, *, id_column: str, seed: int
) -> DataFrame:
    """Add a ``split`` column: ``validation`` for ``fraction`` of the rows, rounded up, and ``train`` for the rest."""
    split_index = assign_random_splits(
        df,
        lambda n: [fraction_to_count(n, fraction, math.ceil)],
        id_column=id_column,
        seed=seed,
    )
    return df.withColumn(
        "split", when(split_index == 0, "validation").otherwise("train")
    )


def with_stratified_split(
    df: DataFrame,
    *,
    val_share: float = 0.15,
    test_share: float = 0.15,
    tuning_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Split rows into ``train``, ``val`` and ``test``, stratified by ``label``, and flag a tuning subset.

    Adds ``split`` and ``in_tuning``. The tuning subset contains ``tuning_share`` of both train and val.
    """

    def get_split_sizes(count: int) -> list[int]:
        n_test = fraction_to_count(count, test_share)
        n_val = fraction_to_count(count, val_share)
        n_tuning = fraction_to_count(count - n_test, tuning_share)
        n_tuning_val = fraction_to_count(n_val, tuning_share)
        return [n_test, n_val - n_tuning_val, n_tuning_val, n_tuning - n_tuning_val]

    split_cols = {
        "split": expr("array('test', 'val', 'val', 'train', 'train')[_part]"),
        "in_tuning": expr("array(false, false, true, true, false)[_part]"),
    }
    assigned_df = df.withColumn(
        "_part", assign_random_splits(df, get_split_sizes, stratum="label", seed=seed)
    )
    return assigned_df.withColumns(split_cols).drop("_part")


def with_stratified_folds(
    df: DataFrame, *, test_share: float = 0.2, n_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Hold out ``test_share`` of the rows and split the rest into equal folds, stratified by ``label``.

    Adds ``split`` (``train`` or ``test``) and ``fold``, which is zero-based and null for test rows.
    """

    def get_split_sizes(count: int) -> list[int]:
        n_test = fraction_to_count(count, test_share)
        return [
            n_test,
            *(len(range(fold, count - n_test, n_folds)) for fold in range(n_folds - 1)),
        ]

    split_cols = {
        "split": expr("IF(_part = 0, 'test', 'train')"),
        "fold": expr("nullif(_part, 0) - 1"),
    }
    assigned_df = df.withColumn(
        "_part", assign_random_splits(df, get_split_sizes, stratum="label", seed=seed)
    )
    return assigned_df.withColumns(split_cols).drop("_part")
