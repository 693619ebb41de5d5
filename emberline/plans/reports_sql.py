"""DuckDB SQL equivalents of the jobs in :mod:`emberline.plans.reports`."""

from emberline.plans.cells_sql import (
    json_as_list,
    json_as_number,
    json_as_string,
    document,
    json_field,
    trim,
)


def _strip_bom_and_trim(text: str) -> str:
    return trim(rf"regexp_replace({text}, '^\x{{feff}}', '')")


def _coalesce_json(preferred: str, fallback: str) -> str:
    return f"IF(json_type({preferred}) != 'NULL', {preferred}, {fallback})"


_REPORT_FIELDS = f"""
    {json_field("report", "input")} AS given,
    {_coalesce_json(json_field("given", "Customer_ID"), json_field("report", "Customer_ID"))} AS customer_key,
    IF(json_type(customer_key) LIKE '%BIGINT', try_cast(customer_key AS BIGINT), NULL) AS customer_id,
    {json_as_number(json_field("report", "risk_score"))} AS risk_score,
    {json_as_string(json_field("report", "short_summary"))} AS short_summary"""

TYPED_LINES_CTE = f"""
    lines AS (SELECT *, {_strip_bom_and_trim("line")} AS bare, {document("bare")} AS report FROM report_lines),
    typed AS (
        SELECT *, {_REPORT_FIELDS},
            CASE WHEN coalesce(bare, '') = '' OR bare LIKE '#%' OR bare LIKE '//%' THEN 'skipped'
                WHEN json_type(report) = 'OBJECT' THEN 'report' ELSE 'bad' END AS status
        FROM lines
    )"""

_TENURE = _coalesce_json(
    json_field("given", "years_with_company"), json_field("given", "Years_With_Company")
)
_CONDITIONS = f"[{json_as_string('entry')} FOR entry IN {json_as_list(json_field('report', 'recommended_conditions'))}]"

LINE_REPORTS = f"""
    WITH {TYPED_LINES_CTE}
    SELECT line_id, status, customer_id, {json_as_number("tenure")} AS years_with_company,
        {json_as_number(json_field("given", "total_premium_paid"))} AS total_premium_paid,
        {json_as_string(json_field("given", "coverage"))} AS coverage, risk_score,
        {json_as_string(json_field("report", "risk_level"))} AS risk_level, short_summary,
        IF(status = 'report', coalesce({_CONDITIONS}, []), NULL) AS conditions
    FROM (SELECT *, {_TENURE} AS tenure FROM typed)"""

FILE_REPORTS = rf"""
    WITH files AS (
        SELECT file_id, regexp_replace(content, '^\x{{feff}}', '') AS body, {trim("body")} AS whole,
            IF(starts_with(whole, '['), 'array', 'lines') AS file_format
        FROM report_files
    ),
    listed AS (
        SELECT file_id, file_format, {json_as_list("parsed")} AS entries
        FROM (SELECT *, {document("whole")} AS parsed FROM files WHERE file_format = 'array')
        UNION ALL
        SELECT file_id, file_format, [{document("bare")} FOR bare IN lines]
        FROM (SELECT *, [{_strip_bom_and_trim("line")} FOR line IN string_split_regex(body, '[\r\n]')] AS lines FROM files)
        WHERE file_format = 'lines'
    ),
    reports AS (
        SELECT file_id, file_format, unnest(objects) AS report, generate_subscripts(objects, 1)::INT AS report_no
        FROM (SELECT *, [entry FOR entry IN entries IF json_type(entry) = 'OBJECT'] AS objects FROM listed)
    )
    SELECT file_id, report_no, file_format, customer_id, risk_score, short_summary
    FROM (SELECT *, {_REPORT_FIELDS} FROM reports)"""

FILE_AUDIT = f"""
    WITH {TYPED_LINES_CTE}
    SELECT file_name, count(*) FILTER (status = 'skipped') AS n_skipped,
        count(*) FILTER (status = 'report') AS n_reports,
        count(*) FILTER (status = 'bad') AS n_bad, min(line_no) FILTER (status = 'bad') AS first_bad_line_no,
        n_bad = 0 AS passes_strict, count(customer_id) AS n_keyed,
        count(*) FILTER (customer_id IN (SELECT customer_id FROM churn_scores)) AS n_matched
    FROM typed GROUP BY file_name"""
