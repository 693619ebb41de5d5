"""DuckDB SQL for the final state of the tables in :mod:`emberline.plans.upserts` after all batches are merged."""

from emberline.plans.cells_sql import json_as_string, json_field
from emberline.plans.replies_sql import VALIDATED_REPLIES_CTE

CURRENT_POLICIES = """
    SELECT * FROM policies QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id, last_expiration_date)"""

LATEST_ADVICE = f"""
    WITH {VALIDATED_REPLIES_CTE}
    SELECT case_id, reply_id, model, finished_at, summary,
        {json_as_string(json_field("advice", "cx_message_short"))} AS cx_message_short
    FROM judged WHERE status = 'ok' AND case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY finished_at DESC, reply_id DESC) = 1"""
