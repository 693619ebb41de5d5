"""Extraction, repair and validation of the JSON advice in LLM replies."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_size,
    col,
    expr,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from emberline.functions.columns import let
from emberline.functions.documents import (
    as_json_number,
    as_list,
    as_text,
    field,
    with_parsed_json,
)
from emberline.functions.text import SPACE

PLAN_STEPS = 4

# Models that write Persian sometimes put an Arabic comma between two JSON strings.
_ARABIC_COMMA_PATTERN = f'"\\u060c{SPACE}++"'


def _from_first_brace(reply: Column) -> Column:
    start = instr(reply, "{")
    return when(start > 0, substr(reply, start))


def outer_stretch(reply: Column) -> Column:
    """Extract the text from the first ``{`` through the last ``}``; empty if reversed, null if either is missing."""

    def trim_after_last_brace(text: Column) -> Column:
        return left(text, length(text) - length(substring_index(text, "}", -1)))

    return when(
        reply.contains("}"), let(_from_first_brace(reply), trim_after_last_brace)
    )


def balanced_stretch(reply: Column) -> Column:
    """Extract the text from the first ``{`` through its matching ``}``, or null if there is no match.

    Braces inside strings also count. The text is split on ``}`` and scanned by segment rather than by character.
    """

    def merge(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + length(segment) - length(replace(segment, lit("{"))) - 1
        next_acc = struct(
            depth.alias("depth"), (acc["length"] + length(segment) + 1).alias("length")
        )
        return when((acc["depth"] == 0) & (acc["length"] > 0), acc).otherwise(next_acc)

    def trim_after_matching_brace(text: Column) -> Column:
        def finish(acc: Column) -> Column:
            return when(acc["length"] <= length(text), left(text, acc["length"]))

        return aggregate(
            split(text, "}"), expr("struct(0 AS depth, 0 AS length)"), merge, finish
        )

    return let(_from_first_brace(reply), trim_after_matching_brace)


def with_parsed_advice(
    replies_df: DataFrame, extract_json: Callable[[Column], Column] = outer_stretch
) -> DataFrame:
    """Add each reply's repaired ``json_text``, parsed ``advice`` and parse ``status``.

    The status is ``no_object`` if there is no opening brace, ``incomplete`` if the object is never closed,
    ``invalid`` if the extracted text isn't valid JSON, and ``ok`` otherwise.
    """
    reply = col("reply")
    json_text = col("json_text")
    status = (
        when(col("advice").isNotNull(), "ok")
        .when(json_text.isNotNull(), "invalid")
        .when(reply.contains("{"), "incomplete")
        .otherwise("no_object")
    )
    repaired_df = replies_df.withColumn(
        "json_text", regexp_replace(extract_json(reply), _ARABIC_COMMA_PATTERN, '", "')
    )
    return with_parsed_json(repaired_df, json_text, "advice").withColumn(
        "status", status
    )


def get_advice_field(key: str) -> Column:
    """Return a top-level string field of ``advice``, or null if it is missing or not a string."""
    return as_text(field(col("advice"), key)).alias(key)


def with_schema_check(advice_df: DataFrame) -> DataFrame:
    """Validate the ``advice`` schema, adding ``faulty_keys``, a ``plan_steps`` count and a ``conforms`` flag."""
    parsers = {
        "summary": as_text,
        "retention_plan": as_list,
        "underwriting_notes": as_list,
        "cx_message_short": as_text,
    }
    values = {key: parse(field(col("advice"), key)) for key, parse in parsers.items()}
    invalid_keys = array_compact(
        array(*(when(value.isNull(), key) for key, value in values.items()))
    )

    def is_valid_step(entry: Column, index: Column) -> Column:
        has_expected_number = as_json_number(field(entry, "step")).eqNullSafe(index + 1)
        return has_expected_number & as_text(field(entry, "action")).isNotNull()

    plan = values["retention_plan"]
    is_complete = (size("faulty_keys") == 0) & (col("plan_steps") == PLAN_STEPS)
    checked_df = advice_df.withColumns(
        {"faulty_keys": invalid_keys, "plan_steps": array_size(plan)}
    )
    return checked_df.withColumn(
        "conforms", is_complete & array_min(transform(plan, is_valid_step))
    )
