"""DuckDB reference queries for the jobs in :mod:`emberline.plans.archive`."""

from emberline.plans.cells_sql import (
    finite_or_null,
    moment,
    string_list_literal,
    normalize_text,
    pivot_features,
)
from emberline.schema import RISK_CATEGORIES, RISK_DATES, RISK_FEATURES

RISK_NUMBERS = [
    name for name in RISK_FEATURES if name not in RISK_CATEGORIES + RISK_DATES
]

_IS_LABELLED_EXPR = "coalesce(target_risk_class BETWEEN 1 AND 10, false) AS is_labelled"

CASE_CELLS_CTE = f"""
    numbers AS (
        SELECT row_no, is_labelled, feature, {finite_or_null("raw")} AS number
        FROM (SELECT row_no, {_IS_LABELLED_EXPR}, COLUMNS({string_list_literal(RISK_NUMBERS)})::DOUBLE FROM risk_cases)
        UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^col')))
    ),
    strings AS (
        SELECT row_no, is_labelled, feature, {normalize_text("raw")} AS cell
        FROM (SELECT row_no, {_IS_LABELLED_EXPR}, COLUMNS({string_list_literal(RISK_CATEGORIES + RISK_DATES)}) FROM risk_cases)
        UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^col')))
    ),
    moments AS (SELECT *, {moment("cell")} AS moment FROM strings WHERE feature IN {string_list_literal(RISK_DATES)}),
    categories AS (
        SELECT *, coalesce(cell, 'Missing') AS category FROM strings WHERE feature IN {string_list_literal(RISK_CATEGORIES)}
    )"""

TYPED_FEATURES = ", ".join(
    pivot_features(
        [name],
        (
            "moment"
            if name in RISK_DATES
            else "category" if name in RISK_CATEGORIES else "number"
        ),
    )
    for name in RISK_FEATURES
)

NULL_COUNTS = f"""
    WITH gaps AS (
        SELECT coalesce(isnan(COLUMNS({string_list_literal(RISK_NUMBERS)})::DOUBLE), true),
            COLUMNS({string_list_literal([*RISK_CATEGORIES, *RISK_DATES, "target_risk_class"])}) IS NULL
        FROM risk_cases
    )
    SELECT column_name, count(*) AS n_rows, count(*) FILTER (is_gap) AS n_nulls,
        bool_or(bool_or(is_gap)) OVER () AS table_has_nulls
    FROM gaps UNPIVOT (is_gap FOR column_name IN (COLUMNS(*))) GROUP BY column_name"""

CAPPED_NUMBERS = f"""
    WITH {CASE_CELLS_CTE},
    bounds AS (
        SELECT feature, quantile_cont(number, 0.01) AS low, quantile_cont(number, 0.99) AS high
        FROM numbers GROUP BY feature
    )
    SELECT row_no, {pivot_features(RISK_NUMBERS, "CASE WHEN number < low THEN low WHEN number > high THEN high ELSE number END")}
    FROM numbers JOIN bounds USING (feature) GROUP BY row_no"""

IMPUTED_FEATURES = f"""
    WITH {CASE_CELLS_CTE},
    counted AS (SELECT *, count(moment) OVER (PARTITION BY feature, moment) AS frequency FROM moments),
    filled AS (
        SELECT row_no, feature, coalesce(number, median(number) OVER (PARTITION BY feature)) AS number FROM numbers
        UNION ALL BY NAME
        SELECT row_no, feature,
            coalesce(moment, first(moment) OVER (PARTITION BY feature ORDER BY frequency DESC, moment)) AS moment
        FROM counted
        UNION ALL BY NAME
        SELECT row_no, feature, category FROM categories
    )
    SELECT row_no, {TYPED_FEATURES} FROM filled GROUP BY row_no"""
