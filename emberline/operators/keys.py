"""Keyed aggregations and joins that handle data skew."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from emberline.execution import get_shuffle_partitions
from emberline.functions.columns import quote
from emberline.operators.ordering import quantile_boundaries

SALTS_PER_TASK = 4
MAX_SALTS = 2000


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by the ``order`` columns. Null keys are treated as equal.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    value_cols_sql = ", ".join(quote(name) for name in rows.columns if name not in keys)
    latest = expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(map(quote, order))})) AS _last"
    )
    columns = [
        quote(name) if name in keys else f"_last.{quote(name)}" for name in rows.columns
    ]
    return rows.groupBy(*map(quote, keys)).agg(latest).selectExpr(*columns)


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def _salt_counts(fact_df: DataFrame, key_hash: str) -> dict[int, int]:
    """Map each hot key's hash to a salt count proportional to its fraction of the rows.

    The fraction is estimated from the number of evenly spaced quantile boundaries equal to that hash.
    """
    n_buckets = min(
        SALTS_PER_TASK * get_shuffle_partitions(fact_df.sparkSession), MAX_SALTS
    )
    boundary_counts = Counter(quantile_boundaries(fact_df, expr(key_hash), n_buckets))
    return {key: count for key, count in boundary_counts.items() if count > 1}


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df`` to a lookup table of any size with one row per join key, salting the hot keys.

    One pass over the fact keys detects skew. Rows with a hot key are distributed across tasks by hashing the id
    column ``salt_by``. Only the lookup rows for hot keys are replicated, up to ``MAX_SALTS`` copies in total.
    Adaptive query execution (AQE) can't handle this skew on its own when the lookup side is an aggregation.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_hash = f"hash({', '.join(map(quote, keys))})"
    hot_keys = _salt_counts(fact_df, key_hash)
    if not hot_keys:
        return fact_df.join(lookup_df, list(keys), how)
    map_entries_sql = ", ".join(f"{key}, {count}" for key, count in hot_keys.items())
    n_salts_sql = f"IF({key_hash} IN ({', '.join(map(str, hot_keys))}), map({map_entries_sql})[{key_hash}], 1)"
    key_types = dict(fact_df.dtypes)
    salted_df = fact_df.withColumn(
        "_salt", expr(f"pmod(xxhash64({quote(salt_by)}), {n_salts_sql})")
    )
    replicated_df = lookup_df.withColumns(
        {key: col(quote(key)).cast(key_types[key]) for key in keys}
    ).withColumn("_salt", expr(f"explode(sequence(0L, {n_salts_sql} - 1))"))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
