"""DuckDB SQL equivalents of the jobs in :mod:`emberline.plans.retention`."""

from emberline.operators.retention import DEFAULT_ACTIONS
from emberline.plans.cells_sql import (
    finite_or_null,
    is_probability,
    segment,
    string_list_literal,
    trim,
)
from emberline.plans.reports_sql import TYPED_LINES_CTE

LATEST_SCORES_CTE = """
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_scores FROM churn_scores
        WHERE customer_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
    )"""

_CUSTOMERS_CTE = f"""
    {LATEST_SCORES_CTE},
    customers AS (
        SELECT *, {segment("p_churn")} AS segment, count(*) OVER (PARTITION BY segment) AS segment_size,
            list_filter([{trim("piece")} FOR piece IN string_split(top_reasons, ',')], lambda it: it != '') AS reasons
        FROM latest WHERE {is_probability("p_churn")}
    )"""

SEGMENT_SUMMARY = f"""
    WITH {_CUSTOMERS_CTE}
    SELECT segment, count(*) AS n_customers, count(*) / (SELECT count(*) FROM customers) AS share,
        avg(p_churn) AS mean_p_churn, count(*) FILTER (churn_status IN (0, 1)) AS n_known,
        avg(churn_status) FILTER (churn_status IN (0, 1)) AS churn_rate
    FROM customers GROUP BY segment"""

SEGMENT_DRIVERS = f"""
    WITH {_CUSTOMERS_CTE}
    SELECT segment, reason, count(*) AS n_customers, count(*) FILTER (reasons[1] = reason) AS n_first,
        count(*) / any_value(segment_size) AS share,
        (row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, reason))::INT AS rank_no
    FROM (SELECT *, unnest(list_distinct(reasons)) AS reason FROM customers) GROUP BY segment, reason"""

_ACTIONS = " ".join(
    f"WHEN '{name}' THEN {string_list_literal(actions)}"
    for name, actions in DEFAULT_ACTIONS.items()
)

RETENTION_OFFERS = f"""
    WITH {TYPED_LINES_CTE}, {LATEST_SCORES_CTE},
    scores AS (SELECT customer_id, coalesce({finite_or_null("p_churn")}, 0) AS p_churn FROM latest)
    SELECT line_id, customer_id, risk_score, p_churn, {segment("p_churn")} AS segment,
        IF(risk_score <= 60, 10, 6) AS max_discount_pct, CASE segment {_ACTIONS} END AS allowed_actions
    FROM typed JOIN scores USING (customer_id) WHERE risk_score IS NOT NULL"""
