"""Churn segmentation, churn drivers per segment, and retention offers for reported cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    isnull,
    posexplode_outer,
    split,
    transform,
)

from emberline.functions.scores import churn_segment
from emberline.functions.text import trim
from emberline.operators.examples import pair_by_customer
from emberline.operators.ordering import rank_rows, share_of_total
from emberline.operators.reports import parse_report_lines
from emberline.operators.retention import DEFAULT_POLICY, RetentionPolicy, latest_scores
from emberline.schema import CHURN_LABEL, ROW_ID
from emberline.sources.tables import (
    materialize,
    read_table,
    read_tables,
    repartition_small_input,
)


def _read_segmented_customers(
    spark: SparkSession, data_dir: str, extra_column: str
) -> DataFrame:
    scores = read_table(spark, data_dir, "churn_scores").select(
        ROW_ID, "customer_id", "p_churn", extra_column
    )
    valid = latest_scores(scores).filter("p_churn >= 0 AND p_churn <= 1")
    return valid.withColumn("segment", churn_segment(col("p_churn")))


def churn_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean predicted churn and observed churn rate of each segment."""
    outcome = expr(f"IF({CHURN_LABEL} IN (0, 1), {CHURN_LABEL}, NULL)")
    segments = (
        _read_segmented_customers(spark, data_dir, CHURN_LABEL)
        .groupBy("segment")
        .agg(
            count("*").alias("n_customers"),
            avg("p_churn").alias("mean_p_churn"),
            count(outcome).alias("n_known"),
            avg(outcome).alias("churn_rate"),
        )
    )
    share = share_of_total("n_customers").alias("share")
    return segments.select(
        "segment", "n_customers", share, "mean_p_churn", "n_known", "churn_rate"
    )


def churn_segment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the churn reasons in each segment by customer count."""
    reasons = array_distinct(
        array_remove(transform(split("top_reasons", ","), trim), "")
    )
    customers = _read_segmented_customers(spark, data_dir, "top_reasons")
    # The outer explode gives every customer exactly one first row, even with no reasons; their count is the segment size.
    exploded = customers.select(
        "segment", posexplode_outer(reasons).alias("place", "reason")
    )
    counts = exploded.groupBy("segment", "reason").agg(
        count("*").alias("n_customers"),
        expr("count_if(coalesce(place, 0) = 0) AS n_first"),
    )
    # Reason cardinality is unbounded, so avoid ranking a whole segment in a single window partition.
    ranked = rank_rows(
        counts,
        [isnull("reason"), desc("n_customers"), asc("reason")],
        "rank_no",
        ["segment"],
    )
    segment_sizes = ranked.groupBy("segment").agg(F.sum("n_first").alias("size"))
    return (
        ranked.filter("reason IS NOT NULL")
        .join(broadcast(segment_sizes), "segment")
        .selectExpr(
            *counts.columns, "n_customers / size AS share", "int(rank_no) AS rank_no"
        )
    )


def retention_policy(
    spark: SparkSession, data_dir: str, *, policy: RetentionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the segment, discount cap and allowed actions for each report with both a risk and a churn score."""
    lines, scores = read_tables(spark, data_dir, "report_lines", "churn_scores")
    reports = materialize(
        parse_report_lines(repartition_small_input(lines)).select(
            "line_id", "customer_id", "risk_score"
        )
    )
    return pair_by_customer(reports.filter("risk_score IS NOT NULL"), scores).select(
        "line_id",
        "customer_id",
        "risk_score",
        "p_churn",
        "segment",
        policy.discount_cap(col("risk_score")).alias("max_discount_pct"),
        policy.allowed_actions(col("segment")).alias("allowed_actions"),
    )
