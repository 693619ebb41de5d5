"""DuckDB SQL equivalents of the jobs in :mod:`emberline.plans.finetuning` whose output has a unique representation."""

from emberline.plans.cells_sql import WORD

PROMPT_LENGTHS = f"""
    WITH prompts AS (
        SELECT list_position([it.role FOR it IN messages], 'assistant') AS answer_at,
            messages[:coalesce(answer_at - 1, len(messages))] AS asked,
            coalesce(list_sum([length(it.content) FOR it IN asked]), 0)::BIGINT AS size,
            coalesce(list_sum([len(regexp_extract_all(it.content, '{WORD}')) FOR it IN asked]), 0) AS words
        FROM chat_examples
    )
    SELECT size_limit, count(*) AS n_prompts, sum(words)::BIGINT AS total_words, max(size) AS max_chars,
        (sum(count(*)) OVER (ORDER BY size_limit) / sum(count(*)) OVER ())::DOUBLE AS share_within
    FROM (SELECT *, pow(2, ceil(log2(greatest(size, 1))))::BIGINT AS size_limit FROM prompts) GROUP BY size_limit"""
