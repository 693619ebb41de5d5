"""Apply a single expression to many columns of a wide table.

Repeating an expression for every column makes plans slow to build and generated methods too large for the
JVM to compile. These helpers keep the plan size independent of the number of columns.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, posexplode

from emberline.functions.columns import pack_columns, quote


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns, given as SQL expressions, in a single projection."""
    projection = {name: quote(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{sql} AS {quote(name)}" for name, sql in projection.items())
    )


def unpack_array(df: DataFrame, values: Column, names: Sequence[str]) -> DataFrame:
    """Unpack the elements of an array into the named columns, in order."""
    expressions = {name: f"_packed[{position}]" for position, name in enumerate(names)}
    return with_expressions(df.withColumn("_packed", values), expressions).drop(
        "_packed"
    )


def transform_text_columns(
    df: DataFrame, names: Sequence[str], *transforms: Callable[[Column], Column]
) -> DataFrame:
    """Cast the named columns to strings and apply ``transforms`` to each, in order."""
    if not names:
        return df
    values = pack_columns(names, "string")
    for transform in transforms:
        values = _map_entries(values, transform)
    return unpack_array(df, values, names)


def _map_entries(values: Column, transform: Callable[[Column], Column]) -> Column:
    # Wrap in a lambda: Spark inspects the signature and would reject a function with optional parameters.
    return F.transform(values, lambda value: transform(value))


def melt(
    df: DataFrame, names: Sequence[str], value_type: str, *id_columns: str
) -> DataFrame:
    """Unpivot the named columns to one row per cell: ``id_columns``, the column ``position`` and the ``value``."""
    return df.select(
        *id_columns,
        posexplode(pack_columns(names, value_type)).alias("position", "value"),
    )


def aggregate_per_column(
    cells: DataFrame,
    names: Sequence[str],
    *,
    counts: Mapping[str, Column],
    **measures: Column,
) -> DataFrame:
    """Aggregate unpivoted cells into exactly one row per column ``position``, even if the input is empty.

    ``counts`` maps output names to conditions to count. For a column with no cells, the counts are 0 and the
    ``measures`` are null.
    """
    aggregates = {
        name: count_if(condition) for name, condition in counts.items()
    } | measures
    column_stats = cells.groupBy("position").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return add_missing_positions(column_stats, names).fillna(0, list(counts))


def add_missing_positions(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a null row for each missing column ``position``. ``df`` must have at most one row per position."""
    positions = df.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return positions.join(broadcast(df), "position", "left")
