"""DuckDB reference queries for the :mod:`emberline.streaming.cases` tables after all input has been processed."""

from emberline.plans.cells_sql import (
    json_as_number,
    json_as_string,
    document,
    finite_or_null,
    json_field,
    level,
    segment,
)
from emberline.plans.retention_sql import LATEST_SCORES_CTE
from emberline.plans.votes_sql import VOTED_CASES_CTE

CUSTOMER_SCORES = f"""
    WITH {LATEST_SCORES_CTE}
    SELECT customer_id, row_no, score AS p_churn, {segment("score")} AS segment, top_reasons, n_scores
    FROM (SELECT *, {finite_or_null("p_churn")} AS score FROM latest)"""

CASE_VOTES = f"""
    WITH {VOTED_CASES_CTE}
    SELECT case_id, winner AS risk_class, winning_votes / 3 AS agreement, list_max(means) AS confidence, decided_at
    FROM voted"""

PAIRED_RESULTS = f"""
    WITH opened AS (
        SELECT *, {document("body")} AS body_json, {json_field("body_json", "values")} AS fields FROM scorer_messages
    ),
    latest AS (
        SELECT * FROM opened WHERE json_type(fields) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY case_id, kind ORDER BY sent_at DESC, message_id DESC) = 1
    )
    SELECT case_id, risk.message_id AS risk_message_id, churn.message_id AS churn_message_id,
        greatest(risk.sent_at, churn.sent_at) AS ready_at,
        {json_as_number(json_field("risk.fields", "risk_class_score"))} AS risk_score, {level("risk_score")} AS risk_level,
        {json_as_string(json_field("risk.fields", "col_44"))} AS coverage,
        coalesce({json_as_number(json_field("churn.fields", "p_churn"))}, 0) AS p_churn,
        CASE WHEN 'churn_segment' IN json_keys(churn.fields) THEN {json_as_string(json_field("churn.fields", "churn_segment"))}
            ELSE '' END AS segment
    FROM latest risk JOIN latest churn USING (case_id) WHERE risk.kind = 'risk' AND churn.kind = 'churn'"""
