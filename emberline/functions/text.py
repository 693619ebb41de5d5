"""String cleaning for whitespace, invisible marks and null placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    conv,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    sha1,
    substr,
    substring,
    when,
)

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Zero-width non-joiner, left-to-right mark and right-to-left mark.
INVISIBLE_MARKS = "\u200c\u200e\u200f"
BYTE_ORDER_MARK = "\ufeff"

# Null tokens that spreadsheet and dataframe tools write to CSV.
CSV_NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Manually entered null tokens (matched in all lowercase or all uppercase) and numeric missing-value sentinels.
TYPED_NULL_TOKENS = ("na", "n/a", "none", "null", "nan", "?", "-", "--")
SENTINEL_NUMBERS = (-100, -999, 999999, -1000000000)
PLACEHOLDERS = frozenset(
    [
        *CSV_NULL_TOKENS,
        *TYPED_NULL_TOKENS,
        *map(str.upper, TYPED_NULL_TOKENS),
        *map(str, SENTINEL_NUMBERS),
    ]
)

# Two character ranges with no whitespace or invisible marks. They cover Latin and Arabic script and are fast to match.
_WORD = r"[!-~\xa1-\x{167f}]++"
_ALREADY_NORMALIZED = rf"\A{_WORD}(?: {_WORD})*+\z"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_for_cast(text: Column) -> Column:
    """Trim non-ASCII strings before a cast. Casts already ignore surrounding ASCII whitespace."""
    return when(octet_length(text) == length(text), text).otherwise(trim(text))


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim. Invisible marks are preserved."""
    return F.trim(regexp_replace(text, f"{SPACE}+", " "))


def tidy(text: Column) -> Column:
    """Remove invisible marks, collapse whitespace and trim.

    Most values are already normalized, so a fast path returns them unchanged after a single regex scan.
    """
    normalized = collapse_spaces(regexp_replace(text, f"[{INVISIBLE_MARKS}]", ""))
    return when(text.rlike(_ALREADY_NORMALIZED), text).otherwise(normalized)


def null_if_placeholder(tidy_text: Column, *, ignore_case: bool = False) -> Column:
    """Replace normalized strings that equal a placeholder with null. ``ignore_case`` also matches ``Null``, ``Na``."""
    if ignore_case:
        return when(
            ~lower(tidy_text).isin(sorted(set(map(str.lower, PLACEHOLDERS)))), tidy_text
        )
    return when(~tidy_text.isin(sorted(PLACEHOLDERS)), tidy_text)


def drop_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(f"[^{SPACE}]++"))


def hash_bucket(text: Column, n_buckets: int) -> Column:
    """Return a platform-independent hash bucket: the first 32 bits of the string's SHA-1, modulo ``n_buckets``."""
    return (conv(substring(sha1(text), 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )
