"""Strict JSON parsing and typed field access using Spark's variant type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    is_variant_null,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from emberline.functions.columns import let, quote, sql_literal
from emberline.functions.numbers import finite_or_null, parse_number


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped
    in a JSON array with its own hash as a sentinel. The sentinel is parsed as the second element only if the
    value has no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap(pair: Column) -> Column:
        is_fully_parsed = try_variant_get(pair, "$[1]", "string") == sentinel
        return when(is_fully_parsed, try_variant_get(pair, "$[0]", "variant"))

    return let(wrapped, unwrap)


def with_parsed_json(df: DataFrame, text: Column, name: str = "document") -> DataFrame:
    """Parse ``text`` as strict JSON and add the result as column ``name``.

    The value is wrapped in ``explode`` to block predicate pushdown, so downstream filters reuse the parsed
    value instead of parsing the text again.
    """
    allow_duplicate_json_keys(df.sparkSession)
    return df.withColumn(name, explode(array(parse_json_strict(text))))


def _json_path(keys: Iterable[str]) -> str:
    return "$" + "".join(f'["{key}"]' for key in keys)


def field(document: Column, *keys: str) -> Column:
    """Extract the variant at a key path. A missing path gives SQL null; an explicit JSON null is preserved."""
    return try_variant_get(document, _json_path(keys), "variant")


def fields(column_name: str, keys: Iterable[str]) -> Column:
    """Extract several top-level keys from a variant column as an array of variants."""
    lookups = (
        f"try_variant_get({quote(column_name)}, {sql_literal(_json_path([key]))}, 'variant')"
        for key in keys
    )
    return expr(f"CAST(array({', '.join(lookups)}) AS array<variant>)")


def coalesce_variant(preferred: Column, fallback: Column) -> Column:
    """Return ``preferred``, or ``fallback`` if it is SQL null or JSON null."""
    return when(preferred.isNull() | is_variant_null(preferred), fallback).otherwise(
        preferred
    )


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. The result is never null."""
    return value.try_cast("struct<>").isNotNull()


def as_list(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Other types become null."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Cast a JSON string to an SQL string. Other types become null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_string_array(value: Column) -> Column:
    """Cast a JSON array to an array of strings. Non-string elements and non-array inputs become null."""
    return transform(as_list(value), as_text)


def as_integer(value: Column) -> Column:
    """Cast a JSON integer of at most 64 bits to bigint. Anything else, including ``7.0`` and ``"7"``, becomes null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_json_number(value: Column) -> Column:
    """Cast a JSON number to double. Other types become null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_number(value: Column) -> Column:
    """Coerce a JSON number, boolean (1 or 0) or numeric string to a finite double, or return null."""
    parsed = parse_number(value.cast("string"))
    return when(schema_of_variant(value) == "STRING", parsed).otherwise(
        finite_or_null(value.try_cast("double"))
    )


def json_text(value: Column) -> Column:
    """Serialize a struct or map to JSON, including null fields and leaving non-ASCII text unescaped."""
    return to_json(value, {"ignoreNullFields": "false"})
