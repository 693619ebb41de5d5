"""Helpers for building expressions over many columns and over fitted constants."""

import json
from collections.abc import Callable, Iterable
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    transform,
    try_divide,
)


def quote(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: float | str | datetime | None) -> str:
    """Format a number, string, timestamp or ``None`` as an SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{float(value)!r}')"


def constant(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, which Spark constant-folds once regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def pack_columns(names: Iterable[str], element_type: str) -> Column:
    """Pack the named columns into an array so that a single expression can process them all."""
    return expr(
        f"array({', '.join(f'CAST({quote(name)} AS {element_type})' for name in names)})"
    ).cast(f"array<{element_type}>")


def name_at(names: Iterable[str], index: Column) -> Column:
    """Return the element of ``names`` at a zero-based index."""
    return get(constant(list(names), "array<string>"), index)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in several branches."""
    return transform(array(value), body)[0]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def empty_string_array() -> Column:
    """Return an empty ``array<string>``."""
    return array().cast("array<string>")
