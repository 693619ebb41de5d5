"""Data quality checks and cleaning jobs for the typed archive of risk cases."""

from pyspark.sql import DataFrame, SparkSession

from emberline.execution import run_concurrently
from emberline.operators import repair
from emberline.operators.cleaning import data_columns
from emberline.operators.layout import RISK_LAYOUT, cast_to_timestamps, cast_to_doubles
from emberline.operators.profile import null_counts
from emberline.operators.quantiles import exact_medians, exact_quantiles
from emberline.operators.sampling import with_sample_flags
from emberline.schema import MISSING_TOKEN, RISK_TARGET, ROW_ID
from emberline.sources.files import write_csv
from emberline.sources.storage import resolve_output_dir
from emberline.sources.tables import read_table, repartition_small_input

CHECK_SAMPLE_SHARE = 0.05


def numeric_features(cases: DataFrame) -> DataFrame:
    """Select the row ID and the numeric features, casting the features to doubles with null for missing values."""
    return cast_to_doubles(
        cases.selectExpr(ROW_ID, *RISK_LAYOUT.numbers), RISK_LAYOUT.numbers
    )


def risk_table_null_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each column's nulls before training; also write a 5% sample and the distinct target values."""
    output_path = resolve_output_dir(spark, out_dir, "null-check")
    cases = read_table(spark, data_dir, "risk_cases")

    def write_sample() -> None:
        flagged = with_sample_flags(cases, {"_sampled": CHECK_SAMPLE_SHARE})
        write_csv(flagged.filter("_sampled").drop("_sampled"), f"{output_path}/sample")

    run_concurrently(
        spark,
        write_sample,
        lambda: write_csv(
            cases.groupBy(RISK_TARGET).count(), f"{output_path}/target_values"
        ),
    )
    return null_counts(cases, data_columns(cases))


def clean_cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each numeric feature to its exact 1% and 99% quantiles."""
    numeric_df = numeric_features(read_table(spark, data_dir, "risk_cases"))
    return repair.clip(
        numeric_df,
        exact_quantiles(numeric_df, RISK_LAYOUT.numbers, repair.CLIP_QUANTILES),
    )


def clean_cap_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clipping bounds and fill values for the numeric features, and report how much would be clipped."""
    numeric_df = numeric_features(
        repartition_small_input(read_table(spark, data_dir, "risk_cases"))
    )
    return repair.estimate_clip_bounds(numeric_df, RISK_LAYOUT.numbers)


def clean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values: the median for numbers, the mode for dates and a token for categories."""
    cases = read_table(spark, data_dir, "risk_cases")
    layout = RISK_LAYOUT
    medians, modes = run_concurrently(
        spark,
        lambda: exact_medians(numeric_features(cases), layout.numbers),
        lambda: repair.most_frequent_timestamps(
            cast_to_timestamps(cases.select(layout.dates), layout.dates), layout.dates
        ),
    )
    fill_values = medians | modes | dict.fromkeys(layout.categories, MISSING_TOKEN)
    return repair.fill_nulls(
        layout.typed(repartition_small_input(cases)), fill_values
    ).selectExpr(ROW_ID, *layout.features)
