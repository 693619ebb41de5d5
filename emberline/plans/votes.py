"""Ensemble voting on the class probabilities logged by three risk models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, posexplode

from emberline.functions.scores import risk_level
from emberline.operators.voting import (
    VOTERS,
    vote_explanation_json,
    collect_voter_scores,
    is_rated,
    vote_on_complete_cases,
    with_majority_vote,
)
from emberline.sources.files import write_json_lines
from emberline.sources.storage import resolve_output_dir
from emberline.sources.tables import materialize, read_table, write_table


def vote_majority(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each case's majority-vote risk class, agreement, confidence and risk level.

    Cases with a missing voter are excluded and written to ``lacking_voters``.
    """
    voted = with_majority_vote(
        collect_voter_scores(read_table(spark, data_dir, "voter_scores"))
    )
    cases = materialize(
        voted.select(
            "case_id", "votes", "risk_class", "agreement", "confidence", "lacking"
        )
    )
    incomplete_cases = cases.filter("size(lacking) > 0").select("case_id", "lacking")
    write_table(
        incomplete_cases, f"{resolve_output_dir(spark, out_dir, 'vote')}/lacking_voters"
    )
    return (
        cases.filter("size(lacking) = 0")
        .drop("lacking")
        .withColumn("risk_level", risk_level(col("risk_class")))
    )


def vote_explain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each model's probability per case and class, and write a nested JSON explanation per case."""
    voted = materialize(
        vote_on_complete_cases(
            collect_voter_scores(read_table(spark, data_dir, "voter_scores"))
        )
    )
    write_json_lines(
        voted,
        vote_explanation_json(),
        f"{resolve_output_dir(spark, out_dir, 'vote-explain')}/explanations",
    )
    by_class = voted.withColumnRenamed("risk_class", "winner").select(
        "*", posexplode("mean_probs").alias("at", "p_mean")
    )
    return by_class.selectExpr(
        "case_id",
        "at + 1 AS risk_class",
        *(f"member_probs[{voter - 1}][at] AS p_model_{voter}" for voter in VOTERS),
        "p_mean",
        "size(votes) - size(array_remove(votes, at + 1)) AS n_votes",
        "winner = at + 1 AS is_voted",
    )


def vote_versus_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the ensemble and of each member, by split and number of agreeing members."""
    ground_truth = expr(
        f"first(IF(model_no = {VOTERS[0]}, struct(split, true_class), NULL), true) AS rating"
    )
    case_scores = collect_voter_scores(
        read_table(spark, data_dir, "voter_scores"), ground_truth
    ).select("*", "rating.*")
    voted = vote_on_complete_cases(
        case_scores.filter(is_rated(col("split"), col("true_class")))
    )
    return voted.groupBy("split", "winning_votes").agg(
        count("*").alias("n_cases"),
        expr("avg(int(risk_class = true_class)) AS accuracy_vote"),
        *(
            expr(f"avg(int(votes[{voter - 1}] = true_class)) AS accuracy_model_{voter}")
            for voter in VOTERS
        ),
    )
