"""DuckDB reference queries for the jobs in :mod:`emberline.plans.churn_features`."""

from emberline.plans.cells_sql import (
    json_as_number,
    json_as_string,
    document,
    field,
    json_field,
    moment,
    number,
    string_list_literal,
    trim,
    pivot_features,
)
from emberline.schema import (
    AS_OF,
    CHURN_FEATURES,
    POLICY_DATE_FIELDS,
    POLICY_NUMBER_FIELDS,
)

_FIELDS = POLICY_NUMBER_FIELDS + POLICY_DATE_FIELDS
_EXPIRY = "max(moment) FILTER (feature = 'days_to_expiration')"
_RAW_FEATURE = """
    CASE WHEN feature = 'days_to_expiration' THEN floor((epoch(moment) - epoch(reference_time)) / 86400)
        WHEN feature LIKE 'days%' THEN floor((epoch(reference_time) - epoch(moment)) / 86400) ELSE number END"""

_POLICY_FEATURES_CTE = f"""
    cells AS (
        SELECT row_no, customer_id, churn_status,
            row_no = max(row_no) OVER (PARTITION BY customer_id, last_expiration_date) AS is_current,
            unnest({string_list_literal(CHURN_FEATURES)}) AS feature, unnest([{", ".join(_FIELDS)}]) AS raw
        FROM policies
    ),
    parsed AS (SELECT *, {trim("raw")} AS cell, {number("cell")} AS number, {moment("cell")} AS moment FROM cells),
    features AS (
        SELECT *, {_RAW_FEATURE} AS value, IF(value < 0 AND feature NOT LIKE 'days%', NULL, value) AS plausible
        FROM (SELECT *, coalesce({_EXPIRY} OVER (), TIMESTAMP '{AS_OF}') AS reference_time FROM parsed)
    ),
    learned AS (
        SELECT feature, median(plausible) AS middle,
            CASE WHEN feature IN ('total_premium_paid', 'avg_claim_amount')
                    THEN quantile_cont(plausible, [0.005, 0.995])
                WHEN feature = 'days_since_first_policy' THEN [-1825, 18250]
                WHEN feature LIKE 'days%' THEN [-1825, 1825] END AS bounds
        FROM features WHERE is_current GROUP BY feature
    )"""

_CLIPPED = "CASE WHEN filled < bounds[1] THEN bounds[1] WHEN filled > bounds[2] THEN bounds[2] ELSE filled END"

TRAINING_FEATURES = f"""
    WITH {_POLICY_FEATURES_CTE}
    SELECT row_no, customer_id, {pivot_features(CHURN_FEATURES, _CLIPPED)}, churn_status
    FROM (SELECT *, coalesce(plausible, middle) AS filled FROM features JOIN learned USING (feature) WHERE is_current)
    GROUP BY row_no, customer_id, churn_status"""

BULK_FEATURES = f"""
    WITH {_POLICY_FEATURES_CTE}
    SELECT row_no, {pivot_features(CHURN_FEATURES, "coalesce(value, middle)")}, (8 - count(value))::INT AS n_filled
    FROM features JOIN learned USING (feature) GROUP BY row_no"""

CASE_REASONS = f"""
    WITH {_POLICY_FEATURES_CTE},
    requests AS (
        SELECT request_id, {document("body")} AS body_json, {json_field("body_json", "values")} AS fields
        FROM (SELECT DISTINCT * FROM case_requests WHERE kind = 'churn')
    ),
    asked AS (
        SELECT *, unnest({string_list_literal(CHURN_FEATURES)}) AS feature, unnest({string_list_literal(_FIELDS)}) AS name,
            unnest(range(8)) AS place
        FROM requests WHERE list_has_all(json_keys(fields), {string_list_literal(_FIELDS)})
    ),
    given AS (
        SELECT request_id, feature, place, {field("fields", "name")} AS value, {json_as_number("value")} AS number,
            {trim(json_as_string("value"))} AS cell, {moment("cell")} AS moment
        FROM asked
    ),
    dated AS (
        SELECT *, coalesce({_EXPIRY} OVER (PARTITION BY request_id), TIMESTAMP '{AS_OF}') AS reference_time FROM given
    )
    SELECT request_id, {pivot_features(CHURN_FEATURES, "filled")},
        list(feature ORDER BY abs(filled) DESC, place)[:3] AS top_reasons
    FROM (SELECT *, coalesce({_RAW_FEATURE}, middle, 0) AS filled FROM dated LEFT JOIN learned USING (feature))
    GROUP BY request_id"""
