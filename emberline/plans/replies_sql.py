"""DuckDB SQL equivalents of the jobs in :mod:`emberline.plans.replies`."""

from emberline.plans.cells_sql import (
    SPACE,
    json_as_list,
    json_as_string,
    document,
    json_field,
)

_REPLY_SUFFIXES_CTE = r"tails AS (SELECT DISTINCT *, nullif(regexp_extract(reply, '(?s)\{.*'), '') AS tail FROM advisor_replies)"

_OUTER_SPAN_CTE = r"""
    stretches AS (SELECT *, IF(contains(reply, '}'), regexp_extract(tail, '(?s).*\}'), NULL) AS stretch FROM tails)"""

_BALANCED_SPAN_CTE = r"""
    pieces AS (
        SELECT reply_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT reply_id, regexp_extract_all(tail, '[^{}]*[{}]') AS parts FROM tails)
    ),
    depths AS (
        SELECT reply_id, sum(IF(ends_with(piece, '{'), 1, -1)) OVER so_far AS depth, sum(length(piece)) OVER so_far AS n
        FROM pieces WINDOW so_far AS (PARTITION BY reply_id ORDER BY place)
    ),
    closings AS (SELECT reply_id, min(n)::BIGINT AS n_chars FROM depths WHERE depth = 0 GROUP BY reply_id),
    stretches AS (SELECT *, left(tail, n_chars) AS stretch FROM tails LEFT JOIN closings USING (reply_id))"""

_VALIDATION_CTE = rf"""
    judged AS (
        SELECT *, regexp_replace(stretch, '"\x{{60c}}{SPACE}+"', '", "', 'g') AS json_text,
            {document("json_text")} AS advice, {json_as_string(json_field("advice", "summary"))} AS summary,
            CASE WHEN tail IS NULL THEN 'no_object' WHEN stretch IS NULL THEN 'incomplete'
                WHEN advice IS NULL THEN 'invalid' ELSE 'ok' END AS status
        FROM stretches
    )"""

VALIDATED_REPLIES_CTE = f"{_REPLY_SUFFIXES_CTE}, {_OUTER_SPAN_CTE}, {_VALIDATION_CTE}"

OUTER_VALIDATION = f"WITH {VALIDATED_REPLIES_CTE} SELECT reply_id, status, json_text, summary FROM judged"

BALANCED_VALIDATION = f"WITH {_REPLY_SUFFIXES_CTE}, {_BALANCED_SPAN_CTE}, {_VALIDATION_CTE} SELECT reply_id, status, json_text, summary FROM judged"

_KEY_TYPES = {
    "summary": "VARCHAR",
    "retention_plan": "ARRAY",
    "underwriting_notes": "ARRAY",
    "cx_message_short": "VARCHAR",
}
_KEY_TYPE_CHECKS = ", ".join(
    f"IF(json_type({json_field('advice', key)}) = '{expected_type}', NULL, '{key}')"
    for key, expected_type in _KEY_TYPES.items()
)

SCHEMA_VALIDATION = f"""
    WITH {VALIDATED_REPLIES_CTE},
    plans AS (
        SELECT reply_id, model, list_filter([{_KEY_TYPE_CHECKS}], lambda it: it IS NOT NULL) AS faulty_keys,
            {json_as_list(json_field("advice", "retention_plan"))} AS plan,
            [{json_field("entry", "step")} FOR entry IN plan IF json_type({json_field("entry", "action")}) = 'VARCHAR'] AS steps
        FROM judged WHERE status = 'ok'
    )
    SELECT reply_id, model, faulty_keys, len(plan)::INT AS plan_steps,
        len(faulty_keys) = 0 AND plan_steps = 4
            AND [coalesce(try_cast(step::VARCHAR AS DOUBLE), 0) FOR step IN steps] = [1, 2, 3, 4] AS conforms
    FROM plans"""

GENERATION_TOTALS = """
    WITH replies AS (
        SELECT DISTINCT * REPLACE (coalesce(finish_reason, 'unknown') AS finish_reason),
            token_count IS NOT NULL AND seconds > 0 AND isfinite(seconds) AS is_timed
        FROM advisor_replies
    )
    SELECT model, finish_reason, count(*) AS n_replies, count(*) FILTER (is_timed) AS n_timed,
        sum(IF(is_timed, token_count, 0))::BIGINT AS total_tokens, sum(IF(is_timed, seconds, 0)) AS total_seconds,
        max(token_count) FILTER (is_timed) AS max_tokens, total_tokens / nullif(total_seconds, 0) AS tokens_per_second
    FROM replies GROUP BY model, finish_reason"""
