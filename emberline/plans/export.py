"""Ingestion, profiling and cleaning jobs for the raw underwriting export."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, count, expr, lit

from emberline.execution import run_concurrently
from emberline.functions.columns import constant
from emberline.functions.numbers import parse_risk_class
from emberline.functions.text import tidy
from emberline.operators import profile
from emberline.operators.cleaning import (
    CleanedExport,
    data_columns,
    clean_export,
    classify_columns,
)
from emberline.operators.ordering import share_of_total
from emberline.operators.sampling import with_sample_flags
from emberline.schema import RAW_TARGET, ROW_ID
from emberline.sources.files import read_csv, write_csv
from emberline.sources.storage import resolve_output_dir, write_json_record
from emberline.sources.tables import (
    read_table,
    create_small_dataframe,
    repartition_small_input,
    table_path,
    write_table,
)

N_ROW_BUCKETS = 100
SAMPLE_FRACTIONS = {"in_10_pct": 0.1, "in_5_pct": 0.05}


def get_csv_headers(headers: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Map the named columns to their CSV headers, omitting columns without one."""
    is_requested = array_contains(
        constant(list(names), "array<string>"), col("column_name")
    )
    return dict(headers.filter(is_requested).select("column_name", "header").collect())


def _feature_columns(export: DataFrame) -> list[str]:
    return [name for name in data_columns(export) if name != RAW_TARGET]


def ingest_export(
    spark: SparkSession, csv_path: str, names: Sequence[str], out_dir: str
) -> DataFrame:
    """Load CSV files into the ``risk_export`` table under ``out_dir``, assigning column names by position."""
    return write_table(
        read_csv(spark, csv_path, names), table_path(out_dir, "risk_export")
    )


def risk_export_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deterministic 10% and 5% samples as CSV and return the sample flags for every row."""
    output_path = resolve_output_dir(spark, out_dir, "export-samples")
    flagged = with_sample_flags(
        read_table(spark, data_dir, "risk_export"), SAMPLE_FRACTIONS
    )
    samples = {
        f"{output_path}/{flag}": flagged.filter(flag).drop(*SAMPLE_FRACTIONS)
        for flag in SAMPLE_FRACTIONS
    }
    run_concurrently(
        spark, *(partial(write_csv, df, path) for path, df in samples.items())
    )
    return flagged.select(ROW_ID, *SAMPLE_FRACTIONS)


def write_clean_export(
    export: CleanedExport, headers: Mapping[str, str], out_dir: str
) -> None:
    """Write the cleaned and model-ready tables as CSV, once with the original headers and once with ASCII names.

    Raises ``ValueError`` before writing if a feature has no fill value and the model-ready table is not empty.
    ``decisions.json`` records the cleaning decisions for each column.
    """
    spark = export.cleaned.sparkSession
    model_ready = export.model_ready
    unimputed_features = [
        name for name in export.kinds if export.fills.get(name) is None
    ]
    if unimputed_features and not model_ready.isEmpty():
        raise ValueError(f"model-ready features still have nulls: {unimputed_features}")

    def write_with_headers(
        df: DataFrame, column_mapping: Mapping[str, str], name: str
    ) -> None:
        renamed = df.toDF(
            *(column_mapping.get(column, column) for column in df.columns)
        )
        write_csv(renamed, f"{out_dir}/{name}", whole_seconds=True)

    run_concurrently(
        spark,
        partial(write_with_headers, export.cleaned, headers, "cleaned"),
        partial(write_with_headers, model_ready, headers, "model_ready"),
        partial(
            write_with_headers, export.cleaned, export.ascii_names, "cleaned_ascii"
        ),
        partial(
            write_with_headers, model_ready, export.ascii_names, "model_ready_ascii"
        ),
    )
    write_json_record(spark, f"{out_dir}/decisions.json", export.decisions())


def risk_export_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the export, write the four CSV outputs and return the model-ready value of every retained cell."""
    raw_df = read_table(spark, data_dir, "risk_export")
    headers = get_csv_headers(
        read_table(spark, data_dir, "risk_headers"), raw_df.columns
    )
    export = clean_export(repartition_small_input(raw_df), headers)
    write_clean_export(
        export, headers, resolve_output_dir(spark, out_dir, "export-clean")
    )
    return export.cells()


def clean_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the text in every cell of the export and replace placeholders with null."""
    raw_df = read_table(spark, data_dir, "risk_export")
    return profile.clean_cells(repartition_small_input(raw_df), data_columns(raw_df))


def clean_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per risk class. Rows without a valid training label are counted as class 0."""
    risk_class = coalesce(parse_risk_class(col("text")), lit(0)).alias("risk_class")
    targets = read_table(spark, data_dir, "risk_export").select(
        tidy(col(RAW_TARGET)).alias("text")
    )
    counts = targets.groupBy(risk_class).agg(count("*").alias("n_rows"))
    zero_based = expr("nullif(risk_class, 0) - 1 AS zero_based")
    return counts.select(
        "risk_class", zero_based, "n_rows", share_of_total("n_rows").alias("share")
    )


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify constant and duplicate columns, and assign ASCII names to the remaining ones."""
    raw_df = read_table(spark, data_dir, "risk_export")
    summaries, headers = run_concurrently(
        spark,
        lambda: profile.summarize_columns(
            repartition_small_input(raw_df), data_columns(raw_df)
        ),
        lambda: get_csv_headers(
            read_table(spark, data_dir, "risk_headers"), raw_df.columns
        ),
    )
    schema = (
        "column_name string, verdict string, duplicate_of string, ascii_name string"
    )
    return create_small_dataframe(
        spark, classify_columns(summaries, headers, RAW_TARGET), schema
    )


def clean_rowwise_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether columns with the same multiset of values also match row by row."""
    raw_df = read_table(spark, data_dir, "risk_export")
    summaries = profile.summarize_columns(
        repartition_small_input(raw_df), _feature_columns(raw_df)
    )
    return profile.compare_rowwise(
        raw_df, profile.group_duplicate_candidates(summaries)
    )


def clean_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type (numeric, date, category or free text) and return the supporting statistics."""
    raw_df = read_table(spark, data_dir, "risk_export")
    return profile.infer_types(
        repartition_small_input(raw_df), _feature_columns(raw_df)
    )


def profile_null_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and row bucket, as input for a null heat map."""
    raw_df = read_table(spark, data_dir, "risk_export")
    return profile.null_counts_by_bucket(
        repartition_small_input(raw_df),
        data_columns(raw_df),
        profile.row_bucket(raw_df, N_ROW_BUCKETS),
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns in one pass: non-null counts, approximate distinct counts and approximate medians."""
    raw_df = read_table(spark, data_dir, "risk_export")
    return profile.approx_column_profile(
        repartition_small_input(raw_df), data_columns(raw_df)
    )
