"""Feature type inference (numeric, date or categorical) and casting of raw columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

from emberline.functions.columns import name_at, quote, safe_divide
from emberline.functions.dates import (
    calendar_feature_names,
    calendar_parts,
    looks_like_date,
    parse_date,
)
from emberline.functions.numbers import parse_number
from emberline.functions.text import tidy
from emberline.operators.wide import (
    transform_text_columns,
    melt,
    aggregate_per_column,
    unpack_array,
    with_expressions,
)
from emberline.schema import RISK_CATEGORIES, RISK_DATES, RISK_FEATURES

# A text feature is treated as a date if more than this fraction of its rows are date-like.
DATE_LIKE_THRESHOLD = 0.2


@dataclass(frozen=True)
class FeatureLayout:
    """Feature names in table order. Features not listed in ``dates`` or ``categories`` are numeric."""

    features: Sequence[str]
    dates: Sequence[str]
    categories: Sequence[str]

    @classmethod
    def infer(cls, df: DataFrame, features: Sequence[str]) -> "FeatureLayout":
        """Infer each feature's type from the schema and, for text columns, from the values.

        A text column is numeric if all its non-null values parse as numbers, and a date if enough are date-like.
        """
        dtypes = dict(df.dtypes)
        text_cols = [name for name in features if dtypes[name] == "string"]
        inferred_types = infer_text_types(df, text_cols).collect()
        date_like = {row.feature for row in inferred_types if row.is_date}
        categorical_cols = {
            row.feature for row in inferred_types if not (row.is_date or row.is_number)
        }
        date_cols = [
            name
            for name in features
            if name in date_like or dtypes[name].startswith(("date", "timestamp"))
        ]
        return cls(
            list(features),
            date_cols,
            [name for name in text_cols if name in categorical_cols],
        )

    @property
    def numbers(self) -> list[str]:
        """The numeric features, including booleans."""
        return [
            name
            for name in self.features
            if name not in (*self.dates, *self.categories)
        ]

    @property
    def calendar(self) -> list[str]:
        """The calendar features derived from the date columns."""
        return [part for name in self.dates for part in calendar_feature_names(name)]

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast numeric features to finite doubles, dates to timestamps and categories to normalized text.

        Invalid values become null, and missing features are added as null columns. Other columns pass through.
        """
        missing_cols = [name for name in self.features if name not in df.columns]
        df = (
            with_expressions(df, dict.fromkeys(missing_cols, "NULL"))
            if missing_cols
            else df
        )
        return transform_text_columns(
            cast_to_timestamps(cast_to_doubles(df, self.numbers), self.dates),
            self.categories,
            tidy,
        )


RISK_LAYOUT = FeatureLayout(
    list(RISK_FEATURES), list(RISK_DATES), list(RISK_CATEGORIES)
)


def _parse_number_or_boolean(text: Column) -> Column:
    return coalesce(
        parse_number(text),
        when(lower(text) == "true", 1.0).when(lower(text) == "false", 0.0),
    )


def cast_to_doubles(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, parsing text. Booleans become 0 or 1; NaN and infinities become null."""
    text_cols = [
        name for name, dtype in df.dtypes if name in names and dtype == "string"
    ]
    df = transform_text_columns(df, text_cols, _parse_number_or_boolean)
    cast_exprs = {name: f"double({quote(name)})" for name in names}
    return with_expressions(
        df,
        {
            name: f"IF(abs({sql}) < double('inf'), {sql}, NULL)"
            for name, sql in cast_exprs.items()
        },
    )


def cast_to_timestamps(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the given columns to ``timestamp_ntz``, normalizing and parsing text first."""
    text_cols = [
        name for name, dtype in df.dtypes if name in names and dtype == "string"
    ]
    df = transform_text_columns(df, text_cols, tidy, parse_date)
    return with_expressions(
        df, {name: f"CAST({quote(name)} AS timestamp_ntz)" for name in names}
    )


def with_calendar_features(df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Add seven calendar features for each of the given timestamp columns."""
    for name in date_cols:
        df = unpack_array(
            df, calendar_parts(col(quote(name))), calendar_feature_names(name)
        )
    return df


def infer_text_types(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count each text column's date-like values after normalization, and derive ``is_date`` and ``is_number``."""
    value = col("value")
    count_conditions = {
        "n_rows": lit(True),
        "n_date_like": looks_like_date(tidy(value)),
        "n_words": value.isNotNull() & _parse_number_or_boolean(value).isNull(),
    }
    date_like_fraction = safe_divide(col("n_date_like"), col("n_rows"))
    return aggregate_per_column(
        melt(df, names, "string"), names, counts=count_conditions
    ).select(
        name_at(names, col("position")).alias("feature"),
        "n_date_like",
        date_like_fraction.alias("date_like_share"),
        (date_like_fraction > DATE_LIKE_THRESHOLD).alias("is_date"),
        (col("n_words") == 0).alias("is_number"),
    )
