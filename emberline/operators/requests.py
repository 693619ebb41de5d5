"""Validation, feature extraction and result serialisation for JSON scoring requests."""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    nullif,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    substr,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from emberline.functions.columns import constant, let
from emberline.functions.documents import (
    as_number,
    as_text,
    field,
    fields,
    is_object,
    json_text,
    with_parsed_json,
)
from emberline.operators.layout import FeatureLayout
from emberline.operators.wide import unpack_array
from emberline.schema import POLICY_DATE_FIELDS, POLICY_NUMBER_FIELDS

# Captures (1) the text from the end of the previous match to the next number outside a string, and (2) that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def deduplicate_requests(requests_df: DataFrame, kind: str) -> DataFrame:
    """Filter to requests of the given kind and deduplicate redeliveries by ``request_id``."""
    return requests_df.filter(col("kind") == kind).dropDuplicates(["request_id"])


def parse_envelopes(df: DataFrame, *, optional: bool = False) -> DataFrame:
    """Parse each ``body`` into ``fields``, setting ``problem`` to an error message, or null on success.

    Fields are read from the ``values`` object. With ``optional``, the body itself is used if that key is missing.
    """
    document = col("document")
    values = (
        coalesce(field(document, "values"), document)
        if optional
        else field(document, "values")
    )
    error = when(~is_object(document), "the body is not a JSON object").when(
        ~is_object(col("fields")), "the body has no values object"
    )
    parsed_df = with_parsed_json(df, col("body")).withColumn("fields", values)
    return parsed_df.withColumn("problem", error).drop("document")


def parse_risk_requests(requests_df: DataFrame) -> DataFrame:
    """Parse risk requests, for which the ``values`` envelope is optional."""
    return parse_envelopes(requests_df, optional=True)


def parse_churn_requests(requests_df: DataFrame) -> DataFrame:
    """Parse churn requests, which require the ``values`` envelope and all eight policy keys."""
    keys = POLICY_DATE_FIELDS + POLICY_NUMBER_FIELDS
    missing_keys = zip_with(
        constant(keys, "array<string>"),
        fields("fields", keys),
        lambda key, value: when(value.isNull(), key),
    )
    missing_keys_error = concat(
        lit("values lacks "), nullif(array_join(missing_keys, ", "), lit(""))
    )
    return parse_envelopes(requests_df).withColumn(
        "problem", coalesce("problem", missing_keys_error)
    )


def with_risk_features(parsed_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add a raw column for each feature in ``layout``.

    An explicit JSON null in a numeric field is treated as 0. A field that is missing or has the wrong type
    becomes null, so the fitted defaults apply.
    """

    def parse_number(value: Column) -> Column:
        return when(is_variant_null(value), 0.0).otherwise(as_number(value))

    df = unpack_array(
        parsed_df,
        transform(fields("fields", layout.numbers), parse_number),
        layout.numbers,
    )
    string_cols = [*layout.dates, *layout.categories]
    return unpack_array(
        df, transform(fields("fields", string_cols), as_text), string_cols
    )


def _sort_request_entries(request: Column) -> Column:
    """Sort a request's ``entries``: ``col``, then ``col_N`` by number, then the rest in original (``sent``) order."""
    entries = request["entries"]

    def build_sort_key(key: Column, index: Column) -> Column:
        number = when(key == "col", -1.0).when(
            key.rlike(r"\Acol_\d+\z"), substr(key, lit(5)).cast("double")
        )
        return struct(
            number.otherwise(math.inf),
            array_position(request["sent"], key),
            index.alias("at"),
        )

    return transform(
        sort_array(transform(entries["key"], build_sort_key))["at"],
        lambda index: entries[index],
    )


def with_result_json(parsed_df: DataFrame, *score_cols: str) -> DataFrame:
    """Add ``result_json`` for valid requests: their fields followed by ``score_cols``, in a ``values`` envelope.

    Numbers pass through the parser as marker-prefixed strings, which preserves their formatting and precision.
    """
    marker = uuid.uuid4().hex
    document = try_parse_json(
        regexp_replace("body", _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')
    )
    entries = map_entries(
        let(document, lambda x: coalesce(field(x, "values"), x)).try_cast(
            "map<string,variant>"
        )
    )
    request = struct(
        F.filter(entries, lambda entry: ~entry["key"].isin(*score_cols)).alias(
            "entries"
        ),
        expr(
            "json_object_keys(coalesce(get_json_object(body, '$.values'), body)) AS sent"
        ),
    )
    scores = [
        struct(lit(name).alias("key"), col(name).cast("variant").alias("value"))
        for name in score_cols
    ]
    values = map_from_entries(
        concat(let(request, _sort_request_entries), array(scores))
    )
    result = regexp_replace(
        json_text(struct(values.alias("values"))), f'"{marker}([^"]*)"', "$1"
    )
    return parsed_df.withColumn("result_json", when(isnull("problem"), result))


def outcomes(scored_df: DataFrame, *score_cols: str) -> DataFrame:
    """Return one row per request: ``scored`` with its scores, or ``rejected`` with its error message and body."""
    return scored_df.selectExpr(
        "request_id",
        "case_id",
        "sent_at",
        "IF(problem IS NULL, 'scored', 'rejected') AS status",
        *(f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in score_cols),
        "problem",
        "IF(problem IS NULL, NULL, body) AS body",
    )


def rejected(df: DataFrame, id_column: str = "request_id") -> DataFrame:
    """Return the rows that failed validation, with the error message and raw body."""
    return df.filter("problem IS NOT NULL").select(
        id_column, "case_id", "sent_at", "problem", "body"
    )


def result_json_with_metadata() -> Column:
    """Prepend ``request_id``, ``case_id`` and ``sent_at`` to ``result_json`` for export as a standalone file."""
    metadata_json = json_text(
        struct("request_id", "case_id", col("sent_at").cast("string").alias("sent_at"))
    )
    return concat(
        rtrim(metadata_json, lit("}")), lit(","), substr("result_json", lit(2))
    )
