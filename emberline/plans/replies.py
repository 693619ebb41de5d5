"""Validation of language model replies, plus throughput and latency metrics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, percentile_approx, to_json, try_divide

from emberline.execution import run_concurrently
from emberline.operators.quantiles import SKETCH_ACCURACY
from emberline.operators.replies import (
    get_advice_field,
    balanced_stretch,
    outer_stretch,
    with_parsed_advice,
    with_schema_check,
)
from emberline.sources.storage import resolve_output_dir
from emberline.sources.tables import (
    materialize,
    read_table,
    repartition_small_input,
    write_table,
)

LATENCY_PERCENTILES = (50, 95, 99)

_HAS_DURATION = "seconds > 0 AND seconds < double('inf')"


def _read_distinct_replies(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "advisor_replies")
        .select("reply_id", *columns)
        .distinct()
    )


def validate_replies(
    replies: DataFrame, extract_span: Callable[[Column], Column], out_dir: str
) -> DataFrame:
    """Validate each reply, writing parsed advice to ``valid`` and invalid replies with their text to ``set_aside``."""
    validated = materialize(
        with_parsed_advice(replies, extract_span).select(
            "reply_id",
            "status",
            "json_text",
            get_advice_field("summary"),
            to_json("advice").alias("advice"),
            expr("IF(status = 'ok', NULL, reply) AS reply"),
        )
    )
    valid = validated.filter("status = 'ok'")
    invalid = validated.filter("status != 'ok'")
    run_concurrently(
        replies.sparkSession,
        lambda: write_table(
            valid.select("reply_id", "summary", "advice"), f"{out_dir}/valid"
        ),
        lambda: write_table(
            invalid.select("reply_id", "status", "reply"), f"{out_dir}/set_aside"
        ),
    )
    return validated.drop("advice", "reply")


def reply_validate_balanced(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether the first brace-balanced span of each reply is valid JSON after comma repair."""
    replies = _read_distinct_replies(spark, data_dir, "reply")
    return validate_replies(
        replies,
        balanced_stretch,
        resolve_output_dir(spark, out_dir, "replies-balanced"),
    )


def reply_validate_outer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether each reply, from its first to its last brace, is valid JSON after comma repair."""
    replies = _read_distinct_replies(spark, data_dir, "reply")
    return validate_replies(
        replies, outer_stretch, resolve_output_dir(spark, out_dir, "replies-outer")
    )


def reply_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid reply has the four required keys and a numbered four-step plan."""
    valid = with_parsed_advice(
        repartition_small_input(read_table(spark, data_dir, "advisor_replies"))
    ).filter("advice IS NOT NULL")
    return (
        with_schema_check(valid)
        .select("reply_id", "model", "faulty_keys", "plan_steps", "conforms")
        .distinct()
    )


def generation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reply counts, tokens, duration and throughput per language model and finish reason."""
    replies = _read_distinct_replies(
        spark, data_dir, "model", "finish_reason", "token_count", "seconds"
    )
    timed_filter = f"FILTER (WHERE token_count IS NOT NULL AND {_HAS_DURATION})"
    totals = replies.groupBy(
        "model", expr("coalesce(finish_reason, 'unknown') AS finish_reason")
    ).agg(
        count("*").alias("n_replies"),
        expr(f"count(*) {timed_filter} AS n_timed"),
        expr(f"coalesce(sum(token_count) {timed_filter}, 0) AS total_tokens"),
        expr(f"coalesce(sum(seconds) {timed_filter}, 0) AS total_seconds"),
        expr(f"max(token_count) {timed_filter} AS max_tokens"),
    )
    return totals.withColumn(
        "tokens_per_second", try_divide("total_tokens", "total_seconds")
    )


def generation_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latencies per language model."""
    timed_replies = _read_distinct_replies(spark, data_dir, "model", "seconds").filter(
        _HAS_DURATION
    )
    percentiles = percentile_approx(
        "seconds", [percent / 100 for percent in LATENCY_PERCENTILES], SKETCH_ACCURACY
    )
    per_model = timed_replies.groupBy("model").agg(
        count("*").alias("n_timed"), percentiles.alias("times")
    )
    latency_exprs = (
        f"times[{index}] AS p{percent}_seconds"
        for index, percent in enumerate(LATENCY_PERCENTILES)
    )
    return per_model.selectExpr("model", "n_timed", *latency_exprs)
