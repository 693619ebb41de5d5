"""Classification metrics per group.

All count-based metrics derive from one :func:`aggregate_confusion_counts` result, with at most 100 confusion
matrix cells per group. The ranking metrics are exact and need no global sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    rint,
    signum,
    struct,
    transform,
    when,
)

from emberline.functions.columns import constant, safe_divide
from emberline.operators.ordering import with_cumulative_sums
from emberline.schema import N_CLASSES, RISK_CLASSES
from emberline.sources.tables import materialize, create_small_dataframe

MIN_PROBABILITY = 1e-15
BINS_PER_LOGIT = 512


def row_log_loss(probs: Column, label: Column) -> Column:
    """Return the per-row log loss: the negative natural log of the true class's probability."""
    return -log(greatest(element_at(probs, label), lit(MIN_PROBABILITY)))


def aggregate_confusion_counts(
    scored_df: DataFrame, by: Sequence[str], loss: Column | None = None
) -> DataFrame:
    """Return one row per group with its total ``loss`` and ``cells``, the counts per ``label`` and ``predicted``."""
    counts_df = scored_df.groupBy(*by, "label", "predicted").agg(
        count("*").alias("n"), F.sum(lit(0.0) if loss is None else loss).alias("loss")
    )
    cells = collect_list(struct("label", "predicted", "n"))
    return counts_df.groupBy(*by).agg(cells.alias("cells"), F.sum("loss").alias("loss"))


def _count_where_sql(condition: str) -> str:
    """Build SQL that sums the counts of the confusion matrix cells matching a condition on ``cell``."""
    return f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, cell.n, 0L))"


def _per_class_metrics(classes: Sequence[int]) -> Column:
    counts = expr(
        f"transform(array({', '.join(map(str, classes))}), class -> struct(class AS label, "
        f"{_count_where_sql('cell.label = class')} AS support, {_count_where_sql('cell.predicted = class')} AS n_predicted, "
        f"{_count_where_sql('cell.label = class AND cell.predicted = class')} AS hits))"
    )

    def compute_metrics(entry: Column) -> Column:
        true_positives = entry["hits"]
        support = entry["support"]
        n_predicted = entry["n_predicted"]
        return struct(
            entry["label"].alias("label"),
            support.alias("support"),
            n_predicted.alias("n_predicted"),
            safe_divide(true_positives, n_predicted).alias("precision_score"),
            safe_divide(true_positives, support).alias("recall_score"),
            safe_divide(2 * true_positives, n_predicted + support).alias("f1_score"),
        )

    return transform(counts, compute_metrics)


def accuracy() -> Column:
    """Return the accuracy computed from the confusion counts, or 0 if there are no rows."""
    return safe_divide(
        expr(_count_where_sql("cell.label = cell.predicted")),
        expr(_count_where_sql("true")),
    )


def classification_report(
    counts_df: DataFrame, classes: Sequence[int] = RISK_CLASSES
) -> DataFrame:
    """Compute support, precision, recall and F1 for every class, including those that never occur."""
    return counts_df.select("*", inline(_per_class_metrics(classes))).drop(
        "cells", "loss"
    )


def wide_confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Return one row per group and ``true_class``, with a ``predicted_N`` column for each class."""
    cell_count_sql = _count_where_sql(
        "cell.label = true_class AND cell.predicted = class"
    )
    return (
        counts_df.withColumn(
            "true_class", explode(constant(RISK_CLASSES, "array<int>"))
        )
        .withColumn(
            "counts",
            expr(f"transform(sequence(1, {N_CLASSES}), class -> {cell_count_sql})"),
        )
        .selectExpr(
            "*",
            *(
                f"element_at(counts, {label}) AS predicted_{label}"
                for label in RISK_CLASSES
            ),
        )
        .drop("cells", "loss", "counts")
    )


def unpivot_confusion_matrix(wide_df: DataFrame) -> DataFrame:
    """Unpivot a :func:`wide_confusion_matrix` to one row per true and predicted class."""
    stack_args = ", ".join(f"{label}, predicted_{label}" for label in RISK_CLASSES)
    long_df = wide_df.selectExpr(
        "*", f"stack({N_CLASSES}, {stack_args}) AS (predicted_class, n_cases)"
    )
    return long_df.drop(*(f"predicted_{label}" for label in RISK_CLASSES))


def summary_metrics(counts_df: DataFrame) -> DataFrame:
    """Compute accuracy, log loss, and macro and weighted precision, recall and F1 over the observed classes."""

    def weighted_mean_sql(metric: str, weight: str) -> str:
        weighted_sum = f"aggregate(classes, 0D, (total, it) -> total + it.{metric}_score * {weight})"
        return (
            f"{weighted_sum} / aggregate(classes, 0D, (total, it) -> total + {weight})"
        )

    mean_exprs = [
        f"{weighted_mean_sql(metric, weight)} AS {metric}_{average}"
        for average, weight in (("macro", "1"), ("weighted", "it.support"))
        for metric in ("precision", "recall", "f1")
    ]
    observed = F.filter(
        _per_class_metrics(RISK_CLASSES),
        lambda entry: entry["support"] + entry["n_predicted"] > 0,
    )
    return (
        counts_df.withColumns(
            {
                "classes": observed,
                "n_samples": expr(_count_where_sql("true")),
                "accuracy": accuracy(),
            }
        )
        .selectExpr("*", *mean_exprs, "loss / n_samples AS log_loss")
        .drop("cells", "loss", "classes")
    )


def _count_by_threshold(
    scored_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_positive = col("positive")
    return scored_df.groupBy(*by, "threshold").agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        *extra_aggs,
    )


def _curve_areas() -> list[Column]:
    """Return aggregates over thresholds. ``hits`` and ``false_alarms`` are cumulative true and false positives."""
    n_pairs_sql = "double(sum(positives)) * sum(negatives)"
    return [
        expr("coalesce(sum(positives + negatives), 0) AS n_rows"),
        expr("coalesce(sum(positives), 0) AS n_positive"),
        expr(
            f"try_divide(sum(negatives * (hits - positives / 2)), {n_pairs_sql}) AS auc"
        ),
        expr(
            "try_divide(sum(hits / (hits + false_alarms) * positives), sum(positives)) AS average_precision"
        ),
    ]


def ranking_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC ``auc``, step-wise ``average_precision`` and ``brier`` of ``score`` against ``positive``.

    Rows are pre-aggregated by distinct score, so tied scores become a single row in later stages.
    """
    counts_df = materialize(
        _count_by_threshold(scored_df.withColumn("threshold", 0.0 - col("score")), by)
    )
    curve_df = with_cumulative_sums(
        counts_df,
        "threshold",
        {"hits": col("positives"), "false_alarms": col("negatives")},
        by,
    )
    squared_errors = "positives * pow(1 + threshold, 2) + negatives * pow(threshold, 2)"
    brier = expr(f"sum({squared_errors}) / sum(positives + negatives) AS brier")
    return curve_df.groupBy(*by).agg(*_curve_areas(), brier)


def _logit_bin(score: Column) -> Column:
    """Map a probability to one of a bounded number of bins, preserving order.

    Bins have equal width in log-odds. Multiples of 0.001, where ties are common, each get their own bin.
    """
    log_odds = log(greatest(score, lit(1e-30))) - log(greatest(1 - score, lit(1e-30)))
    thousandths = rint(score * 1000)
    return (
        floor(log_odds * BINS_PER_LOGIT)
        + 2 * thousandths
        + signum(score - thousandths / 1000)
    )


def approx_ranking_metrics(scored_df: DataFrame, tolerance: float) -> DataFrame:
    """Estimate ``auc`` and ``average_precision`` of probabilities to within ``tolerance``, usually in one pass.

    Scores are counted in narrow bins. The counts also bound the error caused by the unknown order within each
    bin. If that bound exceeds the tolerance, the exact metrics are computed instead.
    """
    binned_df = scored_df.withColumn("threshold", -_logit_bin(col("score")))
    counts_df = _count_by_threshold(
        binned_df,
        [],
        expr("IF(min(score) = max(score), 0, count_if(positive)) AS unordered"),
    )
    window = Window.orderBy("threshold")
    curve_df = counts_df.withColumns(
        {
            "hits": F.sum("positives").over(window),
            "false_alarms": F.sum("negatives").over(window),
        }
    )
    max_precision = "try_divide(hits, hits + false_alarms - negatives)"
    min_precision = "(hits - positives + 1) / (hits - positives + 1 + false_alarms)"
    error_bound = expr(
        "greatest(0D, "
        "try_divide(sum(unordered / 2 * negatives), double(sum(positives)) * sum(negatives)), "
        f"try_divide(sum(unordered * ({max_precision} - {min_precision})), sum(positives))) AS slack"
    )
    *metrics, max_error = curve_df.agg(*_curve_areas(), error_bound).first()
    if max_error > tolerance:
        return ranking_metrics(scored_df).drop("brier")
    schema = "n_rows bigint, n_positive bigint, auc double, average_precision double"
    return create_small_dataframe(scored_df.sparkSession, [metrics], schema)


def one_vs_rest_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact one-vs-rest ``auc`` for each class, and the ``macro_auc`` across classes."""
    one_vs_rest_df = scored_df.select(
        *by, "label", posexplode("probs").alias("at", "score")
    ).selectExpr(*by, "at + 1 AS risk_class", "score", "label = at + 1 AS positive")
    group_window = Window.partitionBy(*by)
    macro_auc = when(
        count("auc").over(group_window) == N_CLASSES, avg("auc").over(group_window)
    )
    metrics_df = ranking_metrics(one_vs_rest_df, [*by, "risk_class"])
    return metrics_df.select(
        *by, "risk_class", "n_positive", "auc", macro_auc.alias("macro_auc")
    )
