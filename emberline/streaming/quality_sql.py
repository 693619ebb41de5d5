"""DuckDB reference queries for the :mod:`emberline.streaming.quality` tables after all input has been processed."""

from emberline.plans.export_sql import EXPORT_CELLS_CTE
from emberline.plans.replies_sql import VALIDATED_REPLIES_CTE

CELL_COUNTS = f"""
    WITH {EXPORT_CELLS_CTE}
    SELECT feature AS column_name, count(*) AS n_rows, count(*) - count(cell) AS n_nulls,
        count(raw) - count(cell) AS n_placeholders, count(*) FILTER (cell != raw) AS n_tidied
    FROM cells GROUP BY feature"""

DAILY_REPLY_QUALITY = f"""
    WITH {VALIDATED_REPLIES_CTE}
    SELECT finished_at::DATE AS reply_day, model, count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'invalid') AS n_invalid, count(*) FILTER (status = 'incomplete') AS n_incomplete,
        count(*) FILTER (status = 'no_object') AS n_no_object, count(*) FILTER (finish_reason = 'length') AS n_cut,
        sum(coalesce(token_count, 0))::BIGINT AS total_tokens
    FROM judged GROUP BY reply_day, model"""
