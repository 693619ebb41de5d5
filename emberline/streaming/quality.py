"""Streaming data quality metrics for raw export rows and LLM replies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from emberline.functions.columns import name_at, pack_columns
from emberline.operators.keys import add_up
from emberline.operators.profile import clean_cells
from emberline.operators.replies import with_parsed_advice
from emberline.operators.wide import add_missing_positions
from emberline.schema import EXPORT_COLUMNS
from emberline.sources.storage import resolve_output_dir
from emberline.sources.stored_table import StoredTable
from emberline.streaming.runner import Pace, deduplicate_stream, read_stream, run_stream

_REPLY_STATUSES = ("ok", "invalid", "incomplete", "no_object")

# Maps each metric to a SQL predicate on a cell's raw and cleaned values.
_CELL_COUNTS = {
    "n_rows": "true",
    "n_nulls": "cleaned IS NULL",
    "n_placeholders": "cleaned IS NULL AND raw IS NOT NULL",
    "n_tidied": "coalesce(cleaned != raw, false)",
}


def _count_cells(batch: DataFrame) -> DataFrame:
    cells = batch.select(
        "_raw",
        posexplode(pack_columns(EXPORT_COLUMNS, "string")).alias("position", "cleaned"),
    )
    count_exprs = (
        f"bigint({condition}) AS {name}" for name, condition in _CELL_COUNTS.items()
    )
    return cells.withColumn("raw", expr("_raw[position]")).selectExpr(
        "position", *count_exprs
    )


def _count_replies(batch: DataFrame) -> DataFrame:
    return batch.selectExpr(
        "date(finished_at) AS reply_day",
        "model",
        *(f"bigint(status = '{status}') AS n_{status}" for status in _REPLY_STATUSES),
        "bigint(finish_reason <=> 'length') AS n_cut",
        "coalesce(token_count, 0L) AS total_tokens",
    )


def stream_export_cleaning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append cleaned export rows to a stored table, and return cumulative cleaning metrics per column."""
    output_dir = resolve_output_dir(spark, out_dir, "stream-export-cleaning")
    raw = read_stream(spark, data_dir, "risk_export", pace).withColumn(
        "_raw", pack_columns(EXPORT_COLUMNS, "string")
    )
    counts = StoredTable(
        spark, f"{output_dir}/cell_counts", partial(add_up, keys=["position"])
    )
    routes = {
        StoredTable(spark, f"{output_dir}/cleaned"): lambda batch: batch.drop("_raw"),
        counts: _count_cells,
    }
    run_stream(clean_cells(raw, EXPORT_COLUMNS), routes, output_dir, pace)
    totals = add_missing_positions(counts.read(), EXPORT_COLUMNS).fillna(0)
    return totals.select(
        name_at(EXPORT_COLUMNS, col("position")).alias("column_name"), *_CELL_COUNTS
    )


def stream_reply_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain reply counts by JSON validation status for each day and model, and return them."""
    output_dir = resolve_output_dir(spark, out_dir, "stream-reply-quality")
    validated_df = with_parsed_advice(
        read_stream(spark, data_dir, "advisor_replies", pace)
    ).select(
        "reply_id", "finished_at", "model", "status", "finish_reason", "token_count"
    )
    daily_counts = StoredTable(
        spark,
        f"{output_dir}/daily_quality",
        partial(add_up, keys=["reply_day", "model"]),
    )
    run_stream(
        deduplicate_stream(validated_df, "reply_id"),
        {daily_counts: _count_replies},
        output_dir,
        pace,
    )
    return daily_counts.read()
