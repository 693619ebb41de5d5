"""Date parsing, day counts and calendar features, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    dayofmonth,
    expr,
    floor,
    hour,
    last_day,
    lit,
    month,
    octet_length,
    replace,
    weekday,
    when,
    year,
)

from emberline.functions.text import SPACE, trim_for_cast

SECONDS_PER_DAY = 86_400
CALENDAR_PARTS = ("year", "month", "day", "dow", "hour", "mstart", "mend")

# Matches years 1678 to 2261. Anything else is a typo or belongs to another calendar system.
_YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE = rf"\A{SPACE}*+{_YEAR}([-/])\d\d?\1\d\d?(?:[ T]{_TIME})?{SPACE}*+\z"


def parse_date(text: Column) -> Column:
    """Parse ``Y-M-D`` or ``Y/M/D`` with an optional ``HH:MM:SS`` as a timestamp, or return null."""
    normalized = replace(trim_for_cast(text), lit("/"), lit("-"))
    return when(
        (octet_length(text) >= len("2000-1-1")) & text.rlike(_DATE),
        normalized.try_cast("timestamp_ntz"),
    )


def parse_iso_date(text: Column) -> Column:
    """Like :func:`parse_date`, but accept only the exact format ``YYYY-MM-DD``."""
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), parse_date(text))


def looks_like_date(text: Column) -> Column:
    """Check whether a string contains a date-like pattern, without validating the date."""
    return text.rlike(r"\d{4}[-/]\d{1,2}[-/]\d")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to seconds since 1970-01-01."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def whole_days(seconds: Column) -> Column:
    """Convert elapsed seconds to days, rounding down (-1.5 days becomes -2)."""
    return floor(seconds / SECONDS_PER_DAY)


def calendar_parts(timestamp: Column) -> Column:
    """Extract a timestamp's :data:`CALENDAR_PARTS` as an array. Null input gives four nulls, then three zeros."""
    date = timestamp.cast("date")
    zero_filled_parts = hour(timestamp), dayofmonth(date) == 1, date == last_day(date)
    return array(
        year(date),
        month(date),
        dayofmonth(date),
        weekday(date),
        *(coalesce(part.cast("int"), lit(0)) for part in zero_filled_parts),
    )


def calendar_feature_names(feature: str) -> list[str]:
    """Return the names of the calendar features that replace a date feature."""
    return [f"{feature}__{part}" for part in CALENDAR_PARTS]
