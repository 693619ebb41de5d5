"""Churn feature engineering jobs for training data, the full export and individual requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.scores import strongest
from emberline.operators.churn_features import (
    ChurnPreparation,
    field_measures,
    row_expiry,
    training_terms,
    with_measures,
)
from emberline.operators.requests import deduplicate_requests, parse_churn_requests
from emberline.operators.wide import unpack_array
from emberline.schema import CHURN_FEATURES, CHURN_LABEL, ROW_ID
from emberline.sources.storage import resolve_output_dir
from emberline.sources.tables import (
    materialize,
    read_table,
    read_tables,
    repartition_small_input,
)


def _fit_churn_preparation(policies: DataFrame) -> ChurnPreparation:
    return ChurnPreparation.fit(
        materialize(training_terms(policies).select("measures"))
    )


def churn_training_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the eight cleaned features for each current policy term and save the fitted preprocessor."""
    terms = materialize(training_terms(read_table(spark, data_dir, "policies")))
    preprocessor = ChurnPreparation.fit(terms)
    preprocessor.save(spark, resolve_output_dir(spark, out_dir, "churn-features"))
    return preprocessor.training_features(terms).select(
        ROW_ID, "customer_id", *CHURN_FEATURES, CHURN_LABEL
    )


def churn_bulk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw features for every policy row, imputing missing values with the training medians."""
    policies = read_table(spark, data_dir, "policies")
    preprocessor = _fit_churn_preparation(policies)
    imputed = preprocessor.with_features(
        with_measures(repartition_small_input(policies)),
        preprocessor.reference,
        last_resort=None,
    )
    return unpack_array(imputed, col("features"), CHURN_FEATURES).select(
        ROW_ID, *CHURN_FEATURES, "n_filled"
    )


def churn_case_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for each valid churn request, with the top three by magnitude as model-free reasons."""
    policies, case_requests = read_tables(spark, data_dir, "policies", "case_requests")
    valid_df = parse_churn_requests(
        deduplicate_requests(case_requests, "churn")
    ).filter("problem IS NULL")
    imputed = _fit_churn_preparation(policies).with_features(
        valid_df.withColumn("measures", field_measures()), row_expiry()
    )
    reasons = strongest(col("features"), CHURN_FEATURES).alias("top_reasons")
    return unpack_array(imputed, col("features"), CHURN_FEATURES).select(
        "request_id", *CHURN_FEATURES, reasons
    )
