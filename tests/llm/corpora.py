"""Synthetic texts and helpers for testing the corpus operators."""

import random

from emberline.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "no\u00a0break\u2003spaces \u3000 here\u0085 \x1c \x00",
    "İ ẞ É é e\u0301 ΟΔΟΣ 日本語。😀 \U0001f9d1\u200d\U0001f692",
    "it's 12,345.6!\n\n\nWe'll   see.\r\n \n",
]


def random_words(n_words, seed, vocabulary=5000):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_random_words(words, n_edits, seed):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"edit{seed}at{index}"
    return edited_words


def documents(spark, texts):
    """Create a DataFrame from strings or word lists, with 0-based IDs and rows shuffled across several partitions."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def split(text):
    """Split text into words on ASCII whitespace only. Word lists are returned unchanged."""
    return (
        text
        if isinstance(text, list)
        else [word.decode() for word in (text or "").encode().split()]
    )


def with_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def executed_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
