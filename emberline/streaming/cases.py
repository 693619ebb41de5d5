"""Streaming jobs that maintain the latest score per customer, and the vote and input block per case."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from emberline.functions.numbers import finite_or_null
from emberline.functions.scores import churn_segment
from emberline.operators import blocks
from emberline.operators.requests import rejected
from emberline.operators.voting import (
    VOTERS,
    collect_voter_scores,
    is_valid_score,
    vote_on_complete_cases,
)
from emberline.schema import CHURN_FEATURES, ROW_ID
from emberline.sources.storage import resolve_output_dir
from emberline.sources.stored_table import StoredTable
from emberline.streaming.runner import (
    Pace,
    PendingRowBuffer,
    deduplicate_stream,
    read_stream,
    run_stream,
)


def _latest_score_and_count(rows: DataFrame) -> DataFrame:
    latest_score = max_by(struct(ROW_ID, "p_churn", "segment", "top_reasons"), ROW_ID)
    aggregated_df = rows.groupBy("customer_id").agg(
        latest_score.alias("last"), F.sum("n_scores").alias("n_scores")
    )
    return aggregated_df.select("customer_id", "last.*", "n_scores")


def stream_latest_churn_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each customer's latest churn score, segment and score count into a stored table, and return it."""
    output_dir = resolve_output_dir(spark, out_dir, "stream-latest-scores")
    p_churn = finite_or_null(col("p_churn"))
    scores = read_stream(spark, data_dir, "churn_scores", pace).select(
        "customer_id",
        ROW_ID,
        p_churn.alias("p_churn"),
        churn_segment(p_churn).alias("segment"),
        "top_reasons",
        expr("1L AS n_scores"),
    )
    table = StoredTable(spark, f"{output_dir}/customer_scores", _latest_score_and_count)
    run_stream(
        scores,
        {table: lambda batch: batch.filter("customer_id IS NOT NULL")},
        output_dir,
        pace,
    )
    return table.read()


def stream_vote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each case's ensemble vote to a stored table once all three voters have scored it, and return the table.

    Scores are deduplicated by case and voter, so duplicate rows never produce a second vote. Rows of incomplete cases
    are buffered in the ``waiting`` table; for completed cases, the streaming state retains only the keys.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream-vote")
    valid_df = read_stream(spark, data_dir, "voter_scores", pace).filter(
        is_valid_score()
    )
    deduped_df = deduplicate_stream(
        valid_df.select("case_id", "model_no", "probs", "scored_at"),
        "case_id",
        "model_no",
    )

    def compute_votes(pending_df: DataFrame) -> DataFrame:
        votes_df = vote_on_complete_cases(
            collect_voter_scores(pending_df, F.max("scored_at").alias("decided_at"))
        )
        return votes_df.select(
            "case_id", "risk_class", "agreement", "confidence", "decided_at"
        )

    def select_incomplete_cases(pending_df: DataFrame) -> DataFrame:
        counted_df = pending_df.withColumn(
            "n_voters", count("*").over(Window.partitionBy("case_id"))
        )
        return counted_df.filter(col("n_voters") < len(VOTERS)).drop("n_voters")

    votes_table = StoredTable(spark, f"{output_dir}/votes")
    buffer = PendingRowBuffer(
        StoredTable(spark, f"{output_dir}/waiting"), select_incomplete_cases
    )
    run_stream(
        deduped_df, {votes_table: compute_votes}, output_dir, pace, waiting=buffer
    )
    return votes_table.read()


def stream_input_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each case's latest risk and churn results into a stored table, and return the cases that have both.

    Incomplete cases are stored in the same table, so the missing result can arrive arbitrarily late.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream-input-blocks")
    cases_table = StoredTable(spark, f"{output_dir}/cases", blocks.latest_results)
    rejected_table = StoredTable(
        spark, f"{output_dir}/unreadable", lambda rows: rows.distinct()
    )
    routes = {
        cases_table: lambda parsed_df: parsed_df.select("case_id", "risk", "churn"),
        rejected_table: lambda parsed_df: rejected(parsed_df, "message_id"),
    }
    run_stream(
        blocks.parse_messages(read_stream(spark, data_dir, "scorer_messages", pace)),
        routes,
        output_dir,
        pace,
    )
    return blocks.complete_cases(cases_table.read()).drop(
        *CHURN_FEATURES, "top_reasons"
    )
