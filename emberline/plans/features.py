"""Feature engineering for the risk models: fitted on labelled cases and applied to cases and requests."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from emberline.execution import run_concurrently
from emberline.functions.columns import name_at, quote, sql_literal
from emberline.functions.text import collapse_spaces, tidy
from emberline.operators import repair, requests, vocabulary
from emberline.operators.labels import filter_labelled
from emberline.operators.layout import (
    RISK_LAYOUT,
    cast_to_timestamps,
    cast_to_doubles,
    infer_text_types,
    with_calendar_features,
)
from emberline.operators.preparation import CategoricalEncoding, Preparation, Scaling
from emberline.operators.quantiles import exact_medians
from emberline.operators.wide import (
    transform_text_columns,
    melt,
    aggregate_per_column,
    with_expressions,
)
from emberline.plans.archive import numeric_features
from emberline.schema import MISSING_TOKEN, ROW_ID
from emberline.sources.files import write_csv
from emberline.sources.storage import resolve_output_dir, write_json_record
from emberline.sources.tables import (
    materialize,
    read_table,
    read_tables,
    repartition_small_input,
    table_path,
    write_table,
)

CATEGORIES = RISK_LAYOUT.categories
VOCABULARY_CAP = 200
ASSEMBLED_VOCABULARY_CAP = 500


def _training_category_counts(cases: DataFrame) -> DataFrame:
    return vocabulary.category_counts(
        repartition_small_input(filter_labelled(cases)), CATEGORIES
    )


def _risk_request_rows(case_requests: DataFrame) -> DataFrame:
    parsed = requests.parse_risk_requests(
        requests.deduplicate_requests(case_requests, "risk")
    )
    return requests.with_risk_features(parsed, RISK_LAYOUT).drop("fields")


def feature_detect_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which string features contain dates, using the labelled rows."""
    cases = read_table(spark, data_dir, "risk_cases")
    string_columns = [
        name
        for name, dtype in cases.dtypes
        if dtype == "string" and name in RISK_LAYOUT.features
    ]
    return infer_text_types(filter_labelled(cases), string_columns).drop("is_number")


def feature_expand_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each date feature with seven calendar features."""
    date_columns = RISK_LAYOUT.dates
    timestamps = cast_to_timestamps(
        read_table(spark, data_dir, "risk_cases").select(ROW_ID, *date_columns),
        date_columns,
    )
    return with_calendar_features(timestamps, date_columns).drop(*date_columns)


def feature_narrow_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the narrowest type of each numeric feature, write the downcast table, and return the types."""
    out = resolve_output_dir(spark, out_dir, "narrow-types")
    cases = cast_to_doubles(
        read_table(spark, data_dir, "risk_cases"), RISK_LAYOUT.numbers
    )
    types = write_table(
        repair.infer_downcast_types(cases, RISK_LAYOUT.numbers), f"{out}/types"
    )
    casts = {
        row.feature: f"CAST({quote(row.feature)} AS {row.narrow_type})"
        for row in types.collect()
    }
    write_table(with_expressions(cases, casts), table_path(out, "narrow_risk_cases"))
    return types


def feature_vocabulary_full(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return a stable code for every category value seen in training."""
    counts = materialize(
        _training_category_counts(read_table(spark, data_dir, "risk_cases"))
    )
    out = resolve_output_dir(spark, out_dir, "full-vocabulary")
    return write_table(
        vocabulary.full_vocabulary(counts, CATEGORIES), f"{out}/vocabulary"
    )


def feature_vocabulary_capped(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return vocabularies of at most 200 entries, with rare values mapped to the missing token."""
    counts = materialize(
        _training_category_counts(read_table(spark, data_dir, "risk_cases"))
    )
    out = resolve_output_dir(spark, out_dir, "capped-vocabulary")
    return write_table(
        vocabulary.capped_vocabulary(counts, CATEGORIES, VOCABULARY_CAP),
        f"{out}/vocabulary",
    )


def feature_one_hot_hashed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each row's active one-hot or hashed indicator names, and save the ordered list of all indicators."""
    cases = read_table(spark, data_dir, "risk_cases")
    encoder = vocabulary.CategoryCoder.one_hot_or_hashed(
        _training_category_counts(cases), CATEGORIES
    )
    names = [
        name
        for feature_indicators in encoder.indicator_names
        for name in feature_indicators
    ]
    write_json_record(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'indicators')}/indicator_names.json",
        names,
    )
    indicators = encoder.indicators(encoder.codes()).alias("indicators")
    return transform_text_columns(
        repartition_small_input(cases), CATEGORIES, tidy
    ).select(ROW_ID, indicators)


def feature_standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save scaling statistics on the labelled rows, then impute and standardise the numeric features."""
    cases = read_table(spark, data_dir, "risk_cases")
    scaling = Scaling.fit(numeric_features(filter_labelled(cases)), RISK_LAYOUT.numbers)
    write_json_record(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'standardize')}/scaling.json",
        asdict(scaling),
    )
    return with_expressions(numeric_features(cases), scaling.expressions())


def feature_assemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor for neural models, reload it, and encode every row with it."""
    out = resolve_output_dir(spark, out_dir, "assemble")
    typed = materialize(
        RISK_LAYOUT.typed(
            repartition_small_input(read_table(spark, data_dir, "risk_cases"))
        )
    )
    Preparation.fit(
        filter_labelled(typed),
        RISK_LAYOUT,
        CategoricalEncoding(cap=ASSEMBLED_VOCABULARY_CAP),
    ).save(spark, out)
    preprocessor = Preparation.load(spark, out)
    write_csv(preprocessor.describe(spark), f"{out}/layout")
    return preprocessor.encode(typed).select(ROW_ID, "numerics", "codes")


def request_risk_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse JSON risk requests into rows with exactly the training columns, and quarantine malformed requests.

    Missing numeric values are imputed with the training median, and unseen categories map to the missing token.
    """
    out = resolve_output_dir(spark, out_dir, "request-features")
    case_requests, cases = read_tables(spark, data_dir, "case_requests", "risk_cases")

    def prepare_requests() -> DataFrame:
        typed = RISK_LAYOUT.typed(_risk_request_rows(case_requests))
        materialized = materialize(
            typed.withColumn("body", expr("IF(problem IS NULL, NULL, body)"))
        )
        write_table(requests.rejected(materialized), f"{out}/rejected")
        valid = materialized.filter("problem IS NULL")
        return vocabulary.nullify_unseen_categories(
            valid, _training_category_counts(cases), CATEGORIES, "request_id"
        )

    request_features, medians = run_concurrently(
        spark,
        prepare_requests,
        lambda: exact_medians(
            numeric_features(filter_labelled(cases)), RISK_LAYOUT.numbers
        ),
    )
    fill_values = {
        name: median or 0.0 for name, median in medians.items()
    } | dict.fromkeys(CATEGORIES, MISSING_TOKEN)
    return repair.fill_nulls(request_features, fill_values).selectExpr(
        "request_id", *RISK_LAYOUT.features
    )


def request_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request category values unseen in training, with and without invisible characters removed."""
    case_requests, cases = read_tables(spark, data_dir, "case_requests", "risk_cases")
    melted = melt(
        _risk_request_rows(case_requests).filter("problem IS NULL"),
        CATEGORIES,
        "string",
    ).dropna()
    variants = array(tidy(col("value")), collapse_spaces(col("value")))
    request_counts = (
        melted.select("position", posexplode(variants).alias("spelling", "category"))
        .groupBy("position", "category")
        .agg(
            expr("count_if(spelling = 0) AS n_tidy"),
            expr("count_if(spelling = 1) AS n_marks_kept"),
        )
    )
    is_unseen = f"n_rows IS NULL AND category != {sql_literal(MISSING_TOKEN)}"
    drift = aggregate_per_column(
        request_counts.join(
            _training_category_counts(cases), ["position", "category"], "left"
        ),
        CATEGORIES,
        counts={},
        n_given=F.sum("n_tidy"),
        n_unseen=expr(f"sum(n_tidy) FILTER (WHERE {is_unseen})"),
        top_unseen=expr(
            f"min_by(category, struct(-n_tidy, category)) FILTER (WHERE {is_unseen} AND n_tidy > 0)"
        ),
        n_unseen_marks_kept=expr(f"sum(n_marks_kept) FILTER (WHERE {is_unseen})"),
    )
    return (
        drift.fillna(0)
        .select(name_at(CATEGORIES, col("position")).alias("feature"), "*")
        .drop("position")
    )
