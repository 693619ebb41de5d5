"""DuckDB reference queries for the jobs in :mod:`emberline.plans.evaluation`.

These queries compute ROC AUC from mean ranks.
"""

from emberline.plans.cells_sql import is_probability
from emberline.plans.votes_sql import VALID_SCORES_CTE

_ONE_VS_REST_CTE = f"""
    {VALID_SCORES_CTE},
    contests AS (SELECT *, unnest(range(1, 11))::INT AS risk_class, unnest(probs) AS score FROM usable WHERE is_rated),
    classes AS (
        SELECT model_no, split, risk_class,
            count(*) FILTER (true_class = risk_class) AS support,
            count(*) FILTER (predicted = risk_class) AS n_predicted,
            count(*) FILTER (true_class = risk_class AND predicted = risk_class) AS hits,
            sum(-ln(greatest(score, 1e-15))) FILTER (true_class = risk_class) AS loss,
            hits / greatest(n_predicted, 1) AS precision_score, hits / greatest(support, 1) AS recall_score,
            2 * hits / greatest(n_predicted + support, 1) AS f1_score
        FROM contests GROUP BY model_no, split, risk_class
    )"""

_OUTCOMES_CTE = f"outcomes AS (FROM churn_scores WHERE {is_probability('p_churn')} AND churn_status IN (0, 1))"

CONFUSION_MATRIX = f"""
    WITH {_ONE_VS_REST_CTE}
    SELECT model_no, split, risk_class AS true_class, predicted_class,
        count(*) FILTER (pairs.true_class = risk_class AND predicted = predicted_class) AS n_cases
    FROM (SELECT *, unnest(range(1, 11))::INT AS predicted_class FROM contests) pairs
    GROUP BY model_no, split, risk_class, predicted_class"""

CLASS_REPORT = f"WITH {_ONE_VS_REST_CTE} SELECT * EXCLUDE (hits, loss) FROM classes"

SPLIT_METRICS = f"""
    WITH {_ONE_VS_REST_CTE}
    SELECT model_no, split, sum(support)::BIGINT AS n_samples, sum(hits)::BIGINT / n_samples AS accuracy,
        avg(precision_score) AS precision_macro, avg(recall_score) AS recall_macro, avg(f1_score) AS f1_macro,
        weighted_avg(precision_score, support) AS precision_weighted,
        weighted_avg(recall_score, support) AS recall_weighted, weighted_avg(f1_score, support) AS f1_weighted,
        sum(loss) / n_samples AS log_loss
    FROM classes WHERE support + n_predicted > 0 GROUP BY model_no, split"""

ONE_VS_REST_AUC = f"""
    WITH {_ONE_VS_REST_CTE},
    ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank FROM contests
        WINDOW rising AS (PARTITION BY model_no, split, risk_class ORDER BY score)
    ),
    areas AS (
        SELECT model_no, split, risk_class, count(*) FILTER (true_class = risk_class) AS n_positive,
            (sum(mean_rank) FILTER (true_class = risk_class) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * (count(*) - n_positive), 0) AS auc
        FROM ranked GROUP BY model_no, split, risk_class
    )
    SELECT *, IF(count(auc) OVER siblings = 10, avg(auc) OVER siblings, NULL) AS macro_auc FROM areas
    WINDOW siblings AS (PARTITION BY model_no, split)"""

CHURN_METRICS = f"""
    WITH {_OUTCOMES_CTE},
    ranked AS (
        SELECT *, (rank() OVER (ORDER BY p_churn) + count(*) OVER (ORDER BY p_churn)) / 2 AS mean_rank,
            avg(churn_status) OVER (ORDER BY p_churn DESC) AS precision_here
        FROM outcomes
    )
    SELECT count(*) AS n_rows, count(*) FILTER (churn_status = 1) AS n_churned,
        (sum(mean_rank * churn_status) - n_churned * (n_churned + 1) / 2)
            / nullif(n_churned * (n_rows - n_churned), 0) AS roc_auc,
        avg(precision_here) FILTER (churn_status = 1) AS average_precision,
        avg(pow(p_churn - churn_status, 2)) AS brier
    FROM ranked"""

THRESHOLD_REPORT = f"""
    WITH {_OUTCOMES_CTE},
    counts AS (
        SELECT status,
            (SELECT count(*) FROM outcomes WHERE churn_status = status) AS support,
            (SELECT count(*) FROM outcomes WHERE (p_churn >= 0.5)::INT = status) AS n_predicted,
            (SELECT count(*) FROM outcomes WHERE (p_churn >= 0.5)::INT = status AND churn_status = status) AS hits
        FROM (VALUES (0), (1)) statuses(status)
    )
    SELECT status AS churn_status, support, n_predicted, hits / greatest(n_predicted, 1) AS precision_score,
        hits / greatest(support, 1) AS recall_score, 2 * hits / greatest(n_predicted + support, 1) AS f1_score,
        (sum(hits) OVER () / greatest(sum(support) OVER (), 1))::DOUBLE AS accuracy
    FROM counts"""
