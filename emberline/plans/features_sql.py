"""DuckDB SQL equivalents of the jobs in :mod:`emberline.plans.features`."""

from emberline.functions.dates import CALENDAR_PARTS, calendar_feature_names
from emberline.plans.archive_sql import CASE_CELLS_CTE, RISK_NUMBERS, TYPED_FEATURES
from emberline.plans.cells_sql import (
    json_as_number,
    json_as_string,
    collapse_whitespace,
    document,
    field,
    json_field,
    moment,
    string_list_literal,
    normalize_text,
    pivot_features,
)
from emberline.schema import RISK_CATEGORIES, RISK_DATES, RISK_FEATURES

_CALENDAR_COLUMNS = [
    part for name in RISK_DATES for part in calendar_feature_names(name)
]
_ORDER_BY_FEATURE_POSITION = f"ORDER BY list_position({string_list_literal([*RISK_FEATURES, *_CALENDAR_COLUMNS])}, feature)"

_CALENDAR_CTE = f"""
    calendar AS (
        SELECT row_no, is_labelled, feature || '__' || unnest({string_list_literal(CALENDAR_PARTS)}) AS feature,
            unnest([
                year(moment), month(moment), day(moment), isodow(moment) - 1, coalesce(hour(moment), 0),
                IF(day(moment) = 1, 1, 0), IF(moment::DATE = last_day(moment), 1, 0)
            ])::INT AS number
        FROM moments
    )"""

_CATEGORY_COUNTS_CTE = f"""
    seen AS (
        SELECT feature, category, count(*) AS n_rows, min(row_no) AS first_row_no,
            count(*) OVER (PARTITION BY feature) AS n_values
        FROM categories WHERE is_labelled GROUP BY feature, category
    ),
    tokens AS (SELECT unnest({string_list_literal(RISK_CATEGORIES)}) AS feature, 'Missing' AS category)"""

_REQUEST_FIELDS_CTE = f"""
    requests AS (
        SELECT request_id, {document("body")} AS body_json,
            coalesce({json_field("body_json", "values")}, body_json) AS fields
        FROM (SELECT DISTINCT * FROM case_requests WHERE kind = 'risk')
    ),
    given AS (
        SELECT request_id, feature, {field("fields", "feature")} AS value, {json_as_string("value")} AS raw,
            {normalize_text("raw")} AS cell
        FROM (SELECT *, unnest({string_list_literal(RISK_FEATURES)}) AS feature FROM requests WHERE json_type(fields) = 'OBJECT')
    ),
    known AS (SELECT feature, category FROM seen UNION SELECT feature, category FROM tokens)"""


def _capped_vocabulary_cte(cap: int) -> str:
    return f"""
    kept AS (
        SELECT feature, category,
            row_number() OVER (PARTITION BY feature ORDER BY IF(n_values < {cap}, 0, -n_rows), first_row_no) AS place
        FROM seen QUALIFY place < {cap}
    ),
    vocabulary AS (
        SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY place NULLS LAST) - 1)::INT AS code
        FROM kept FULL JOIN tokens USING (feature, category)
    ),
    coded AS (
        SELECT row_no, is_labelled, feature, coalesce(code, missing_code) AS code
        FROM categories
        LEFT JOIN vocabulary USING (feature, category)
        JOIN (SELECT feature, code AS missing_code FROM vocabulary WHERE category = 'Missing') USING (feature)
    )"""


def _standardized_cte(source: str) -> str:
    return f"""
    filled AS (
        SELECT *, coalesce(number, median(number) FILTER (is_labelled) OVER (PARTITION BY feature), 0) AS value
        FROM {source}
    ),
    moments_of AS (
        SELECT feature, coalesce(favg(value) FILTER (is_labelled), 0) AS mean,
            stddev_pop(value) FILTER (is_labelled) AS deviation
        FROM filled GROUP BY feature
    ),
    scaled AS (
        SELECT row_no, feature, (value - mean) / IF(deviation >= 0.000001, deviation, 1) AS number
        FROM filled JOIN moments_of USING (feature)
    )"""


DATE_DETECTION = rf"""
    WITH {CASE_CELLS_CTE}
    SELECT feature, count(*) FILTER (is_labelled AND regexp_matches(cell, '\d{{4}}[-/]\d\d?[-/]\d')) AS n_date_like,
        n_date_like / greatest(1, count(*) FILTER (is_labelled)) AS date_like_share, date_like_share > 0.2 AS is_date
    FROM strings GROUP BY feature"""

CALENDAR_FEATURES = f"""
    WITH {CASE_CELLS_CTE}, {_CALENDAR_CTE} SELECT row_no, {pivot_features(_CALENDAR_COLUMNS, "number")} FROM calendar GROUP BY row_no"""

DOWNCAST_TYPES = f"""
    WITH {CASE_CELLS_CTE},
    extremes AS (
        SELECT feature, min(number) AS min_value, max(number) AS max_value,
            bool_and(number = floor(number)) AS is_whole,
            bool_and(coalesce(abs(number - try_cast(number AS FLOAT)::DOUBLE) <= 0.0005, number IS NULL)) AS fits_float
        FROM numbers GROUP BY feature
    )
    SELECT feature, min_value, max_value,
        CASE WHEN min_value IS NULL OR is_whole AND min_value >= -128 AND max_value < 128 THEN 'tinyint'
            WHEN is_whole AND min_value >= -pow(2, 15) AND max_value < pow(2, 15) THEN 'smallint'
            WHEN is_whole AND min_value >= -pow(2, 31) AND max_value < pow(2, 31) THEN 'int'
            WHEN is_whole AND min_value >= -pow(2, 63) AND max_value < pow(2, 63) THEN 'bigint'
            WHEN fits_float THEN 'float' ELSE 'double' END AS narrow_type
    FROM extremes"""

FULL_VOCABULARY = f"""
    WITH {CASE_CELLS_CTE}, {_CATEGORY_COUNTS_CTE}
    SELECT feature, category,
        row_number() OVER (PARTITION BY feature ORDER BY category != 'Missing', first_row_no) - 1 AS code,
        coalesce(n_rows, 0) AS n_rows
    FROM seen FULL JOIN tokens USING (feature, category)"""

CAPPED_VOCABULARY = f"""
    WITH {CASE_CELLS_CTE}, {_CATEGORY_COUNTS_CTE}, {_capped_vocabulary_cte(200)}
    SELECT feature, category, code, count(*) FILTER (is_labelled) AS n_rows
    FROM vocabulary LEFT JOIN coded USING (feature, code) GROUP BY ALL"""

ONE_HOT_FEATURES = f"""
    WITH {CASE_CELLS_CTE}, {_CATEGORY_COUNTS_CTE},
    wide AS (SELECT feature FROM seen WHERE n_values > 128)
    SELECT row_no, list(
        IF(
            feature IN (FROM wide),
            feature || '__h' || ('0x' || left(sha1(category), 8))::BIGINT % 32,
            feature || '__oh__' || IF(n_rows > 0, category, 'Missing')
        ) {_ORDER_BY_FEATURE_POSITION}) AS indicators
    FROM categories LEFT JOIN seen USING (feature, category) GROUP BY row_no"""

STANDARDIZED_NUMBERS = f"""
    WITH {CASE_CELLS_CTE}, {_standardized_cte("numbers")}
    SELECT row_no, {pivot_features(RISK_NUMBERS, "number")} FROM scaled GROUP BY row_no"""

ASSEMBLED_FEATURES = f"""
    WITH {CASE_CELLS_CTE}, {_CALENDAR_CTE}, {_CATEGORY_COUNTS_CTE}, {_capped_vocabulary_cte(500)}, {_standardized_cte("(FROM numbers UNION ALL FROM calendar)")}
    SELECT row_no, numerics, codes
    FROM (SELECT row_no, list(number {_ORDER_BY_FEATURE_POSITION}) AS numerics FROM scaled GROUP BY row_no)
    JOIN (SELECT row_no, list(code {_ORDER_BY_FEATURE_POSITION}) AS codes FROM coded GROUP BY row_no) USING (row_no)"""

REQUEST_FEATURES = f"""
    WITH {CASE_CELLS_CTE}, {_CATEGORY_COUNTS_CTE}, {_REQUEST_FIELDS_CTE},
    medians AS (SELECT feature, median(number) AS middle FROM numbers WHERE is_labelled GROUP BY feature),
    typed AS (
        SELECT request_id, feature,
            IF(json_type(value) = 'NULL', 0, coalesce({json_as_number("value")}, middle, 0)) AS number,
            {moment("cell")} AS moment,
            IF(EXISTS (FROM known WHERE known.feature = given.feature AND category = cell), cell, 'Missing') AS category
        FROM given LEFT JOIN medians USING (feature)
    )
    SELECT request_id, {TYPED_FEATURES} FROM typed GROUP BY request_id"""

UNSEEN_CATEGORIES = f"""
    WITH {CASE_CELLS_CTE}, {_CATEGORY_COUNTS_CTE}, {_REQUEST_FIELDS_CTE},
    judged AS (
        SELECT feature, cell, {collapse_whitespace("raw")} AS marked, count(*) OVER (PARTITION BY feature, cell) AS frequency,
            NOT EXISTS (FROM known WHERE known.feature = given.feature AND category = cell) AS is_unseen
        FROM given WHERE raw IS NOT NULL
    )
    SELECT feature, count(cell) AS n_given, count(*) FILTER (is_unseen) AS n_unseen,
        first(cell ORDER BY frequency DESC, cell) FILTER (is_unseen) AS top_unseen,
        count(cell) - count(is_known) AS n_unseen_marks_kept
    FROM tokens
    LEFT JOIN judged USING (feature)
    LEFT JOIN (SELECT feature, category AS marked, true AS is_known FROM known) USING (feature, marked)
    GROUP BY feature"""
