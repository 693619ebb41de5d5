"""End-to-end cleaning of a raw export: column selection, type inference, clipping and imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull
from pyspark.sql.types import BooleanType, NumericType

from emberline.execution import run_concurrently
from emberline.functions.columns import name_at, quote, sql_literal
from emberline.functions.dates import parse_date
from emberline.functions.names import TARGET_NAMES, find_column, unique_ascii_names
from emberline.functions.numbers import parse_grouped_number, parse_risk_class
from emberline.functions.text import null_if_placeholder, tidy
from emberline.operators import profile, repair
from emberline.operators.quantiles import exact_quantiles
from emberline.operators.wide import transform_text_columns, melt, with_expressions
from emberline.schema import MISSING_TOKEN, RISK_TARGET, ROW_ID
from emberline.sources.tables import materialize


class ColumnDecision(NamedTuple):
    """A column's classification (``target``, ``constant``, ``duplicate`` or ``kept``) and its new name."""

    column_name: str
    verdict: str
    duplicate_of: str | None = None
    ascii_name: str | None = None


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the row id."""
    return [name for name in df.columns if name != ROW_ID]


def resolve_target(
    columns: Sequence[str], target: str | None, *, required: bool
) -> str | None:
    """Find the column named ``target`` or, if none is given, one that matches ``TARGET_NAMES``."""
    candidates = [target] if target else TARGET_NAMES
    target_col = find_column(columns, candidates)
    if target_col is None and required:
        raise ValueError(
            f"the table has no target column; looked for: {', '.join(candidates)}"
        )
    return target_col


def classify_columns(
    summaries: dict[str, profile.ColumnSummary],
    headers: Mapping[str, str],
    target: str | None,
) -> list[ColumnDecision]:
    """Classify the columns in table order, and derive ASCII names for the retained ones from their headers."""
    canonical = {
        name: group[0]
        for group in profile.group_duplicate_candidates(summaries)
        for name in group
    }
    keep_cols = [
        name for name in summaries if name != target and canonical.get(name) == name
    ]
    header_names = (headers.get(name, name) for name in keep_cols)
    ascii_names = dict(
        zip(
            keep_cols,
            unique_ascii_names(header_names, [RISK_TARGET] if target else []),
            strict=True,
        )
    )

    def classify(name: str) -> ColumnDecision:
        if name == target:
            return ColumnDecision(name, "target", ascii_name=RISK_TARGET)
        if name in ascii_names:
            return ColumnDecision(name, "kept", ascii_name=ascii_names[name])
        return (
            ColumnDecision(name, "duplicate", canonical[name])
            if name in canonical
            else ColumnDecision(name, "constant")
        )

    return [classify(name) for name in summaries]


@dataclass(frozen=True)
class CleanedExport:
    """An export with typed and clipped columns, plus the cleaning decisions applied to it."""

    cleaned: DataFrame
    target: str | None
    verdicts: list[ColumnDecision]
    kinds: dict[str, str]
    categorical: list[str]
    bounds: dict[str, list]
    fills: dict

    @property
    def model_ready(self) -> DataFrame:
        """The cleaned table with all null feature values imputed."""
        return repair.fill_nulls(self.cleaned, self.fills)

    @property
    def ascii_names(self) -> dict[str, str]:
        """The ASCII name of each retained column."""
        return {
            decision.column_name: decision.ascii_name
            for decision in self.verdicts
            if decision.ascii_name
        }

    def decisions(self) -> dict:
        """Return the cleaning decisions as a dict."""
        return {
            "target": self.target,
            "columns": [decision._asdict() for decision in self.verdicts],
            "kinds": self.kinds,
            "categorical": self.categorical,
            "bounds": self.bounds,
            "fills": self.fills,
        }

    def cells(self) -> DataFrame:
        """Unpivot the model-ready features to one row per cell, with a separate value column for each type."""
        return (
            self._cells_of("numeric", "number_value", "double")
            .unionByName(
                self._cells_of("date", "date_value", "timestamp_ntz"),
                allowMissingColumns=True,
            )
            .unionByName(
                self._cells_of("text", "text_value", "string"), allowMissingColumns=True
            )
            .select(
                ROW_ID,
                "column_name",
                "number_value",
                "date_value",
                "text_value",
                "was_filled",
                "risk_class",
            )
        )

    def _cells_of(self, kind: str, value_column: str, value_type: str) -> DataFrame:
        names = [name for name in self.kinds if self.kinds[name] == kind]
        fill_sql = ", ".join(sql_literal(self.fills[name]) for name in names)
        labelled_df = self.cleaned.withColumn(
            "_class", expr(f"int({quote(self.target) if self.target else 'NULL'})")
        )
        return melt(labelled_df, names, value_type, ROW_ID, "_class").select(
            ROW_ID,
            name_at(names, col("position")).alias("column_name"),
            expr(
                f"coalesce(value, CAST(array({fill_sql}) AS array<{value_type}>)[position]) AS {value_column}"
            ),
            isnull("value").alias("was_filled"),
            col("_class").alias("risk_class"),
        )


def clean_export(
    raw_df: DataFrame,
    headers: Mapping[str, str] | None = None,
    *,
    target: str | None = None,
    target_required: bool = True,
    cap_shares: Sequence[float] = repair.CLIP_QUANTILES,
    only_true_copies: bool = False,
) -> CleanedExport:
    """Clean a raw table that has a ``row_no`` column.

    Text is normalized and placeholders become null. Constant columns are dropped, as are columns with the same
    values as an earlier one; with ``only_true_copies``, the values must also match row by row. Each remaining
    column is cast to the majority type of its values, and numeric columns are clipped to the ``cap_shares``
    quantiles, where ``(0, 1)`` disables clipping. The raw data is scanned twice: once for profiling and once to
    materialize the typed columns, from which all statistics and outputs are then computed.
    """
    spark = raw_df.sparkSession
    names = data_columns(raw_df)
    target = resolve_target(names, target, required=target_required)
    raw_df = _normalize_typed_columns(raw_df)
    summaries = profile.summarize_columns(
        raw_df, names, with_kinds=True, rowwise=only_true_copies
    )
    decisions = classify_columns(summaries, headers or {}, target)
    kinds = {
        name: summaries[name].kind
        for name, verdict, *_ in decisions
        if verdict == "kept"
    }
    numeric_cols, date_cols, text_cols = (
        [name for name in kinds if kinds[name] == kind]
        for kind in ("numeric", "date", "text")
    )

    typed_df = raw_df.drop(
        *(name for name in names if name not in kinds and name != target)
    )
    typed_df = transform_text_columns(
        typed_df, numeric_cols, tidy, null_if_placeholder, parse_grouped_number
    )
    typed_df = transform_text_columns(typed_df, date_cols, tidy, parse_date)
    typed_df = transform_text_columns(
        typed_df, [target] if target else [], tidy, parse_risk_class
    )
    typed_df = materialize(profile.clean_cells(typed_df, text_cols))

    quantiles, modes, categorical_cols = run_concurrently(
        spark,
        lambda: exact_quantiles(typed_df, numeric_cols, [*cap_shares, 0.5]),
        lambda: repair.most_frequent_timestamps(typed_df, date_cols),
        lambda: _categorical_columns(typed_df, text_cols),
    )
    bounds = {name: [low, high] for name, (low, high, _) in quantiles.items()}
    fill_values = (
        {name: median for name, (_, _, median) in quantiles.items()}
        | modes
        | dict.fromkeys(text_cols, MISSING_TOKEN)
    )
    return CleanedExport(
        repair.clip(typed_df, bounds),
        target,
        decisions,
        kinds,
        categorical_cols,
        bounds,
        fill_values,
    )


def _normalize_typed_columns(df: DataFrame) -> DataFrame:
    """Prepare already typed columns for text parsing: replace sentinels with null and cast booleans to 0 or 1."""
    fields = [field for field in df.schema if field.name != ROW_ID]
    bool_casts = {
        field.name: f"int({quote(field.name)})"
        for field in fields
        if field.dataType == BooleanType()
    }
    numeric_cols = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return (
        repair.nullify_sentinels(with_expressions(df, bool_casts), numeric_cols)
        if bool_casts or numeric_cols
        else df
    )


def _categorical_columns(typed_df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the low-cardinality text columns. Values are hashed before counting to avoid shuffling long text."""
    digest = expr("IF(value IS NULL, NULL, xxhash64(value)) AS digest")
    counts_df = melt(typed_df, names, "string").groupBy("position", digest).count()
    flags_df = counts_df.groupBy("position").agg(
        profile.is_categorical(count("digest"), F.sum("count"))
    )
    return [
        names[position]
        for position, is_categorical in sorted(flags_df.collect())
        if is_categorical
    ]
