"""Majority vote over the class probabilities of several risk models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, map_from_arrays, struct, transform, when

from emberline.functions.columns import constant
from emberline.functions.documents import json_text
from emberline.functions.scores import most_probable_class
from emberline.schema import N_CLASSES, RISK_CLASSES

VOTERS = (1, 2, 3)


def is_valid_score() -> Column:
    """Check that a score row comes from a known voter and has ten probabilities in [0, 1]. Never null."""
    in_range = " AND ".join(
        f"get(probs, {i}) >= 0 AND get(probs, {i}) <= 1" for i in range(N_CLASSES)
    )
    return expr(
        f"coalesce(model_no IN {VOTERS} AND size(probs) = {N_CLASSES} AND {in_range}, false)"
    )


def is_rated(split: Column, true_class: Column) -> Column:
    """Check that a score row belongs to a split and has a valid ground-truth label."""
    return split.isNotNull() & true_class.between(1, N_CLASSES)


def collect_voter_scores(scores: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate scores to one row per case, with ``member_probs`` in voter order plus any ``extra_aggs``.

    ``lacking`` lists the voters without a valid score; their ``member_probs`` entry is null. Duplicate rows
    are tolerated.
    """
    validated = scores.withColumn("probs", when(is_valid_score(), col("probs")))
    member_probs_sql = ", ".join(
        f"first(IF(model_no = {voter}, probs, NULL), true)" for voter in VOTERS
    )
    case_scores = validated.groupBy("case_id").agg(
        expr(f"array({member_probs_sql}) AS member_probs"), *extra_aggs
    )
    return case_scores.withColumn(
        "lacking",
        expr(f"filter(array{VOTERS}, (voter, at) -> member_probs[at] IS NULL)"),
    )


def with_majority_vote(df: DataFrame, *, zero_based: bool = False) -> DataFrame:
    """Compute the majority vote over each row's ``member_probs``, without a shuffle.

    Adds the members' ``votes``, the winning ``risk_class`` (ties go to the earliest member), its
    ``winning_votes`` and ``agreement``, the ``mean_probs`` and their maximum as ``confidence``. Class labels
    start at 1, or at 0 if ``zero_based`` is set.
    """
    votes = transform(
        "member_probs", lambda probs: most_probable_class(probs) - int(zero_based)
    )
    mean_probs = expr(
        "transform(member_probs[0], (unused, at) -> "
        "aggregate(member_probs, 0D, (total, probs) -> total + probs[at]) / size(member_probs))"
    )
    vote_counts = expr(
        "transform(votes, vote -> size(votes) - size(array_remove(votes, vote)))"
    )
    return (
        df.withColumns({"votes": votes, "mean_probs": mean_probs})
        .withColumn("_support", vote_counts)
        .selectExpr(
            "*",
            "element_at(votes, int(array_position(_support, array_max(_support)))) AS risk_class",
            "array_max(_support) AS winning_votes",
            "array_max(_support) / size(votes) AS agreement",
            "array_max(mean_probs) AS confidence",
        )
        .drop("_support")
    )


def vote_on_complete_cases(case_scores: DataFrame) -> DataFrame:
    """Compute the majority vote for cases from :func:`collect_voter_scores` that have a score from every voter."""
    return with_majority_vote(case_scores.filter("size(lacking) = 0"))


def vote_explanation_json() -> Column:
    """Serialize a case's vote as nested JSON, with class-to-probability maps for each voter and for the mean."""
    class_keys = constant([f"class_{label}" for label in RISK_CLASSES], "array<string>")
    voter_keys = constant([f"model_{voter}" for voter in VOTERS], "array<string>")
    probs_by_class = transform(
        "member_probs", lambda probs: map_from_arrays(class_keys, probs)
    )
    return json_text(
        struct(
            "case_id",
            "risk_class",
            "agreement",
            "confidence",
            map_from_arrays(voter_keys, "votes").alias("votes"),
            map_from_arrays(voter_keys, probs_by_class).alias("model_probabilities"),
            map_from_arrays(class_keys, "mean_probs").alias("mean_probabilities"),
        )
    )
