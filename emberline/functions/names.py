"""Column name helpers for target detection and ASCII header normalization. None triggers a Spark job."""

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from emberline.functions.text import INVISIBLE_MARKS

MAX_NAME_LENGTH = 80

# Common target column names, most specific first.
TARGET_NAMES = (
    "risk_score",
    "target_risk_class",
    "risk_class",
    "riskcategory",
    "risk_cat",
    "target",
    "label",
    "y",
    "class",
    "category",
)


def tokenize_header(header: str) -> tuple[str, ...]:
    """Tokenize a header so that comparisons ignore case, separators and invisible marks."""
    cleaned = header.translate(dict.fromkeys(map(ord, INVISIBLE_MARKS)))
    return tuple(re.findall(r"[^\s_-]+", cleaned.lower()))


def find_column(
    columns: Sequence[str], candidates: Iterable[str] = TARGET_NAMES
) -> str | None:
    """Return the column for the first matching candidate (common target names by default), or ``None``."""
    for candidate, column in itertools.product(candidates, columns):
        if tokenize_header(candidate) == tokenize_header(column):
            return column
    return None


def require_columns(
    columns: Sequence[str], required: Iterable[str], table: str
) -> None:
    """Raise a ``ValueError`` listing all missing required columns, if there are any."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{table} lacks the required column(s): {', '.join(missing)}")


def _to_ascii_name(header: str) -> str:
    return "_".join(re.findall("[0-9A-Za-z]+", header))


def unique_ascii_names(
    headers: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Return a unique ASCII name per header. Collisions get the first unused suffix ``_1``, ``_2``, ..."""
    used_names = set(reserved)
    names = []
    for header in headers:
        base_name = _to_ascii_name(header)[:MAX_NAME_LENGTH] or "col"
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(1))
        )
        names.append(
            next(candidate for candidate in candidates if candidate not in used_names)
        )
        used_names.add(names[-1])
    return names


def canonical_names(headers: Iterable[str]) -> list[str]:
    """Return ASCII names without truncation or suffixes. Raise ``ValueError`` on empty or duplicate names."""
    names = [_to_ascii_name(header) for header in headers]
    invalid_names = sorted(
        name for name, count in Counter(names).items() if count > 1 or not name
    )
    if invalid_names:
        raise ValueError(f"headers give empty or repeated names: {invalid_names}")
    return names
