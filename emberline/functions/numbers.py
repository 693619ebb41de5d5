"""Numeric string parsing and handling of non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nanvl, raise_error, replace, rint, when

from emberline.functions.columns import let
from emberline.functions.text import SPACE, trim_for_cast
from emberline.schema import N_CLASSES

# Stricter than Spark's cast, which also accepts "5d", "inf" and hexadecimal floats.
_NUMBER = rf"\A{SPACE}*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{SPACE}*+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null in a double column."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating ``value`` only once.
    return nanvl(value % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string with ASCII digits as a finite double, or return null."""
    return finite_or_null(when(text.rlike(_NUMBER), trim_for_cast(text).cast("double")))


def parse_grouped_number(text: Column) -> Column:
    """Like :func:`parse_number`, but ignore commas used as thousands separators."""
    return parse_number(replace(text, lit(",")))


def parse_risk_class(text: Column, *, strict: bool = False) -> Column:
    """Parse a string as an integer risk class from 1 to 10, or return null.

    With ``strict``, a non-integer value within that range fails the job instead of becoming null.
    """

    def to_risk_class(number: Column) -> Column:
        risk_class = when(number == rint(number), number.cast("int"))
        if strict:
            risk_class = risk_class.otherwise(
                raise_error(concat(lit("fractional class: "), text))
            )
        return when(number.between(1, N_CLASSES), risk_class)

    return let(parse_number(text), to_risk_class)
