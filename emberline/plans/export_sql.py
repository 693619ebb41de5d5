"""DuckDB reference queries for the jobs in :mod:`emberline.plans.export`."""

from emberline.plans.cells_sql import (
    moment,
    number,
    string_list_literal,
    normalize_text,
    nullify_placeholder,
    pivot_features,
)
from emberline.schema import EXPORT_COLUMNS

EXPORT_CELLS_CTE = f"""
    cells AS (
        SELECT row_no, feature, list_position({string_list_literal(EXPORT_COLUMNS)}, feature) AS place, raw,
            {normalize_text("raw")} AS tidied, {nullify_placeholder("tidied")} AS cell
        FROM risk_export UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE row_no)))
    )"""

_COLUMN_STATUS_CTE = """
    contents AS (
        SELECT feature, place, list_sort(list(coalesce(cell, ''))) AS bag, bag[1] = bag[-1] AS is_constant
        FROM cells WHERE feature != 'risk_score' GROUP BY feature, place
    ),
    verdicts AS (
        SELECT *, first(feature) OVER (PARTITION BY bag ORDER BY place) AS original,
            CASE WHEN is_constant THEN 'constant' WHEN original = feature THEN 'kept' ELSE 'duplicate' END AS verdict
        FROM contents
    )"""

_INFERRED_TYPES_CTE = f"""
    parsed AS (SELECT *, {number("replace(cell, ',', '')")} AS number, {moment("cell")} AS moment FROM cells),
    kinds AS (
        SELECT feature, count(number) / count(*) AS number_share, count(moment) / count(*) AS date_share,
            count(DISTINCT cell) AS n_distinct,
            CASE WHEN number_share >= 0.85 THEN 'numeric' WHEN date_share >= 0.85 THEN 'date'
                WHEN n_distinct <= least(1000, count(*) / 2) THEN 'category' ELSE 'text' END AS kind
        FROM parsed WHERE feature != 'risk_score' GROUP BY feature
    )"""

_CLASSES_CTE = f"""
    classes AS (
        SELECT row_no, {number("cell")} AS score,
            CASE WHEN score BETWEEN 1 AND 10 AND score = floor(score) THEN score::INT END AS risk_class
        FROM cells WHERE feature = 'risk_score'
    )"""

CLEANED_CELLS = f"WITH {EXPORT_CELLS_CTE} SELECT row_no, {pivot_features(EXPORT_COLUMNS, 'cell')} FROM cells GROUP BY row_no"

LABEL_COUNTS = f"""
    WITH {EXPORT_CELLS_CTE}, {_CLASSES_CTE}
    SELECT coalesce(risk_class, 0) AS risk_class, risk_class - 1 AS zero_based, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM classes) AS share
    FROM classes GROUP BY classes.risk_class"""

COLUMN_NAMES = f"""
    WITH RECURSIVE {EXPORT_CELLS_CTE}, {_COLUMN_STATUS_CTE},
    stems AS (
        SELECT feature, row_number() OVER (ORDER BY place) AS turn,
            trim(regexp_replace(coalesce(header, feature), '[^0-9A-Za-z]+', '_', 'g'), '_') AS words,
            IF(words = '', 'col', left(words, 80)) AS stem
        FROM verdicts LEFT JOIN risk_headers ON column_name = feature WHERE verdict = 'kept'
    ),
    named AS (
        SELECT 0::BIGINT AS turn, 'risk_score' AS feature, ['target_risk_class'] AS taken
        UNION ALL
        SELECT stems.turn, stems.feature, list_append(taken, list_filter(
            [IF(n = 0, stem, stem || '_' || n) FOR n IN range(len(taken) + 1)], lambda name: name NOT IN taken)[1])
        FROM named JOIN stems ON stems.turn = named.turn + 1
    )
    SELECT feature AS column_name, coalesce(verdict, 'target') AS verdict,
        IF(verdict = 'duplicate', original, NULL) AS duplicate_of, taken[-1] AS ascii_name
    FROM verdicts FULL JOIN named USING (feature)"""

ROWWISE_DUPLICATES = f"""
    WITH {EXPORT_CELLS_CTE}, {_COLUMN_STATUS_CTE},
    pairs AS MATERIALIZED (
        SELECT one.feature AS first_column, other.feature AS second_column
        FROM contents one JOIN contents other ON one.bag = other.bag AND one.place < other.place
        WHERE NOT one.is_constant
    )
    SELECT first_column, second_column, count(*) FILTER (one.cell IS DISTINCT FROM other.cell) AS n_differing,
        n_differing = 0 AS is_true_copy
    FROM pairs
    JOIN cells one ON one.feature = first_column
    JOIN cells other ON other.feature = second_column AND other.row_no = one.row_no
    GROUP BY first_column, second_column"""

COLUMN_TYPES = f"WITH {EXPORT_CELLS_CTE}, {_INFERRED_TYPES_CTE} SELECT * RENAME (feature AS column_name) FROM kinds"

NULL_MAP = f"""
    WITH {EXPORT_CELLS_CTE},
    bands AS (
        SELECT row_no, (100 * (row_number() OVER (ORDER BY row_no) - 1) // count(*) OVER ())::INT AS band
        FROM risk_export
    )
    SELECT feature AS column_name, band, min(row_no) AS first_row_no, count(*) AS n_rows,
        count(*) - count(cell) AS n_nulls
    FROM cells JOIN bands USING (row_no) GROUP BY feature, band"""

MODEL_READY_CELLS = f"""
    WITH {EXPORT_CELLS_CTE}, {_COLUMN_STATUS_CTE}, {_INFERRED_TYPES_CTE}, {_CLASSES_CTE},
    bounds AS (
        SELECT feature, quantile_cont(number, 0.01) AS low, quantile_cont(number, 0.99) AS high
        FROM parsed GROUP BY feature
    ),
    clipped AS (
        SELECT * REPLACE (CASE WHEN number < low THEN low WHEN number > high THEN high ELSE number END AS number),
            count(moment) OVER (PARTITION BY feature, moment) AS frequency
        FROM parsed JOIN bounds USING (feature)
    ),
    fills AS (
        SELECT feature, median(number) AS middle, first(moment ORDER BY frequency DESC, moment) AS commonest
        FROM clipped GROUP BY feature
    )
    SELECT row_no, feature AS column_name,
        IF(kind = 'numeric', coalesce(number, middle), NULL) AS number_value,
        IF(kind = 'date', coalesce(moment, commonest), NULL) AS date_value,
        IF(kind IN ('category', 'text'), coalesce(cell, 'Missing'), NULL) AS text_value,
        CASE kind WHEN 'numeric' THEN number IS NULL WHEN 'date' THEN moment IS NULL
            ELSE cell IS NULL END AS was_filled,
        risk_class
    FROM clipped
    JOIN fills USING (feature) JOIN kinds USING (feature) JOIN classes USING (row_no)
    WHERE feature IN (SELECT feature FROM verdicts WHERE verdict = 'kept')"""
