"""DuckDB SQL equivalents of the jobs in :mod:`emberline.plans.prompts` whose output has a unique representation."""

from emberline.plans.cells_sql import trim

PROMPTS = f"""
    WITH cases AS (
        SELECT example_id, coalesce(IF(messages[1].role = 'system', messages[1].content, NULL), '') AS system_text,
            '--- INPUT DATA ---\n'
                || [it.content FOR it IN messages IF it.role = 'user' AND it.content IS NOT NULL][1] AS case_text
        FROM chat_examples
    )
    SELECT example_id,
        '<bos><start_of_turn>user\n' || system_text || '\n\n' || {trim("case_text")}
            || '<end_of_turn>\n<start_of_turn>model\n' AS turn_prompt,
        '<|im_start|>developer\n' || system_text || '<|im_end|>\n<|im_start|>user\n' || case_text
            || '<|im_end|>\n<|im_start|>assistant\n' AS tagged_prompt,
        length(turn_prompt)::INT AS prompt_chars
    FROM cases WHERE case_text IS NOT NULL"""
