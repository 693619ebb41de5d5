"""DuckDB expressions for reading cells and JSON, shared by the ``*_sql`` modules.

Each ``*_sql`` module restates the jobs beside it as plain single-node SQL, without any of their partitioning.
The tests compare the two.
"""

from collections.abc import Iterable

from emberline.functions.text import PLACEHOLDERS

SPACE = r"[\t-\r\x{85}\p{Z}]"
WORD = r"[^\t-\r\x{85}\p{Z}]+"

_INVISIBLE_MARKS = r"[\x{200c}\x{200e}\x{200f}]"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}(-\d\d?-|/\d\d?/)\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_JSON_STRING_PATTERN = r'"([^"\\]|\\.)*"'
# DuckDB takes trailing commas, NaN and infinities, which JSON doesn't have.
_JSON_EXTENSIONS_PATTERN = r"(?i),\s*[\]}]|nan|inf"


def string_list_literal(values: Iterable[str]) -> str:
    """A list literal of texts."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def trim(text: str) -> str:
    """Without white space at the ends."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    """With single spaces between words, and none at the ends."""
    return f"trim(regexp_replace({text}, '{SPACE}+', ' ', 'g'), ' ')"


def normalize_text(text: str) -> str:
    """Without invisible marks, and collapsed."""
    return collapse_whitespace(f"regexp_replace({text}, '{_INVISIBLE_MARKS}', '', 'g')")


def nullify_placeholder(tidy_text: str) -> str:
    """Null for a placeholder."""
    return f"CASE WHEN {tidy_text} NOT IN {string_list_literal(sorted(PLACEHOLDERS))} THEN {tidy_text} END"


def finite_or_null(value: str) -> str:
    """Null for NaN and infinities."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def is_probability(value: str) -> str:
    """From 0 to 1. DuckDB drops a bound that Parquet's statistics satisfy, which would let NaN through."""
    return f"isfinite({value}) AND {value} BETWEEN 0 AND 1"


def number(text: str) -> str:
    """The number that a text spells."""
    return finite_or_null(
        f"try_cast(regexp_extract({text}, '^{SPACE}*({_NUMBER_PATTERN}){SPACE}*$', 1) AS DOUBLE)"
    )


def moment(trimmed: str) -> str:
    """The timestamp that a trimmed text spells."""
    return f"""
        CASE WHEN regexp_full_match({trimmed}, '{_DATE_PATTERN}') AND left({trimmed}, 4) BETWEEN '1678' AND '2261'
        THEN try_strptime(translate({trimmed}, '/T', '- '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END"""


def document(text: str) -> str:
    """A text as JSON if it is strictly that."""
    return f"""
        CASE WHEN NOT regexp_matches(regexp_replace({text}, '{_JSON_STRING_PATTERN}', '""', 'g'), '{_JSON_EXTENSIONS_PATTERN}')
        THEN try_cast({text} AS JSON) END"""


def field(value: str, key: str) -> str:
    """The last value under a key, which is itself an expression."""
    return f"json_extract({value}, '$.*')[-list_position(list_reverse(json_keys({value})), {key})]"


def json_as_string(value: str) -> str:
    """The text of a JSON string."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_as_list(value: str) -> str:
    """The entries of a JSON array."""
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def json_as_number(value: str) -> str:
    """A JSON number, a boolean as 1 or 0, or a string that spells a number."""
    spelled = f"json_extract_string({value}, '$')"
    return f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN ({spelled} = 'true')::DOUBLE ELSE {number(spelled)} END"


def json_field(value: str, key: str) -> str:
    """The last value under a fixed key."""
    return field(value, f"'{key}'")


def segment(p_churn: str) -> str:
    """The churn segment of a probability."""
    return f"""
        CASE WHEN {p_churn} >= 0.7 THEN 'High' WHEN {p_churn} >= 0.4 THEN 'Mid' WHEN {p_churn} < 0.4 THEN 'Low' END"""


def level(score: str) -> str:
    """The level of a risk score."""
    return f"CASE WHEN {score} <= 3 THEN 'Low' WHEN {score} <= 7 THEN 'Medium' WHEN {score} > 7 THEN 'High' END"


def pivot_features(names: Iterable[str], value: str) -> str:
    """Aggregates that turn a row per ``feature`` back into a column per feature."""
    return ", ".join(
        f"any_value({value}) FILTER (feature = '{name}') AS {name}" for name in names
    )
