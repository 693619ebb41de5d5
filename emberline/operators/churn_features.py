"""The eight churn features used in training, batch scoring and single-request scoring.

All three start from a row's ``measures`` array: five numeric values followed by three dates as epoch seconds.
They use different reference times for day counts, and only training nulls invalid values and clips outliers.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    transform,
    when,
)

from emberline.functions.columns import sql_literal
from emberline.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds,
    parse_date,
    whole_days,
)
from emberline.functions.documents import as_number, as_text, fields
from emberline.functions.names import require_columns
from emberline.functions.numbers import parse_number
from emberline.operators import repair
from emberline.operators.keys import keep_latest
from emberline.operators.quantiles import (
    OrderStatistics,
    order_statistics,
    quantile_ranks,
)
from emberline.operators.wide import unpack_array, with_expressions
from emberline.schema import (
    AS_OF,
    CHURN_FEATURES,
    CHURN_LABEL,
    POLICY_DATE_FIELDS,
    POLICY_DATES,
    POLICY_KEY,
    POLICY_NUMBER_FIELDS,
    POLICY_NUMBERS,
    ROW_ID,
)
from emberline.sources import storage

# For training, the amounts are clipped to these quantiles and the day counts to these bounds.
AMOUNT_FEATURES = ("total_premium_paid", "avg_claim_amount")
AMOUNT_QUANTILES = (0.005, 0.995)
DAY_BOUNDS = {
    "days_since_first_policy": [-1825, 18250],
    "days_since_last_renewal": [-1825, 1825],
    "days_to_expiration": [-1825, 1825],
}

_EPOCH = datetime(1970, 1, 1)
_FIRST_POLICY, _LAST_RENEWAL, _EXPIRY = 5, 6, 7


def _seconds(iso_timestamp: str) -> float:
    return (datetime.fromisoformat(iso_timestamp) - _EPOCH).total_seconds()


def current_policies(policies: DataFrame) -> DataFrame:
    """Keep the last exported row per policy term. If no key columns are present, drop exact duplicates."""
    keys = [name for name in POLICY_KEY if name in policies.columns]
    return keep_latest(
        policies,
        keys or [name for name in policies.columns if name != ROW_ID],
        [ROW_ID],
    )


def with_measures(policies: DataFrame) -> DataFrame:
    """Add a ``measures`` array parsed from the numeric and date policy columns."""
    require_columns(policies.columns, POLICY_NUMBERS + POLICY_DATES, "the policy table")
    numbers = [parse_number(col(name).cast("string")) for name in POLICY_NUMBERS]
    timestamps = [
        epoch_seconds(parse_date(col(name).cast("string"))).cast("double")
        for name in POLICY_DATES
    ]
    return policies.withColumn("measures", array(*numbers, *timestamps))


def field_measures(date_parser: Callable[[Column], Column] = parse_date) -> Column:
    """Parse the ``measures`` array from the JSON ``fields`` of a request or message."""
    numbers = transform(fields("fields", POLICY_NUMBER_FIELDS), as_number)
    date_strings = transform(fields("fields", POLICY_DATE_FIELDS), as_text)
    timestamps = transform(date_strings, lambda text: epoch_seconds(date_parser(text)))
    return concat(numbers, timestamps.cast("array<double>"))


def training_terms(policies: DataFrame) -> DataFrame:
    """Return current terms with ``measures`` replacing the raw columns. Negative or missing numbers become null."""
    unused_cols = set(policies.columns) - {
        ROW_ID,
        CHURN_LABEL,
        *POLICY_KEY,
        *POLICY_NUMBERS,
        *POLICY_DATES,
    }
    null_exprs = {
        name: "NULL" for name in POLICY_NUMBERS if name not in policies.columns
    }
    terms = with_measures(
        with_expressions(current_policies(policies.drop(*unused_cols)), null_exprs)
    )
    # Avoid higher-order functions here: Spark would interpret all the parsing expressions instead of using codegen.
    measures = [col("measures")[i] for i in range(len(CHURN_FEATURES))]
    n_numeric = len(POLICY_NUMBERS)
    validated = array(
        *(when(number >= 0, number) for number in measures[:n_numeric]),
        *measures[n_numeric:],
    )
    return terms.withColumn("measures", validated).drop(*POLICY_NUMBERS, *POLICY_DATES)


def latest_expiry(policies: DataFrame, as_of: str = AS_OF) -> Column:
    """Return the table-level reference time for day counts: the latest expiry, falling back to ``as_of``."""
    (latest,) = policies.agg(
        F.max(epoch_seconds(parse_date(col(POLICY_DATES[-1]).cast("string"))))
    ).first()
    return lit(_seconds(as_of) if latest is None else latest)


def row_expiry(as_of: str = AS_OF) -> Column:
    """Return the row-level reference time for day counts: the row's expiry, falling back to ``as_of``."""
    return coalesce(col("measures")[_EXPIRY], lit(_seconds(as_of)))


def raw_features(reference: Column) -> Column:
    """Compute the array of eight features from ``measures``, leaving missing values as null."""
    measures = col("measures")
    deltas = (
        reference - measures[_FIRST_POLICY],
        reference - measures[_LAST_RENEWAL],
        measures[_EXPIRY] - reference,
    )
    days = array(*map(whole_days, deltas)).cast("array<double>")
    return concat(F.slice(measures, 1, len(POLICY_NUMBERS)), days)


@dataclass(frozen=True)
class ChurnPreparation:
    """Preprocessing parameters fitted during training and reused for scoring."""

    feature_order: list[str]
    medians: dict[str, float | None]
    clip_bounds: dict[str, list]
    reference_time: str

    @classmethod
    def fit(cls, terms: DataFrame, as_of: str = AS_OF) -> "ChurnPreparation":
        """Fit on the output of :func:`training_terms`.

        Each day count is monotonic in its date, so its median can be derived from the middle-ranked dates. One
        order-statistics search therefore yields the reference time, the clip bounds and all eight medians.
        """
        probabilities = [*AMOUNT_QUANTILES, 0.5, 1.0]
        stats = order_statistics(
            terms.select(posexplode("measures")),
            lambda n: quantile_ranks(n, probabilities),
        )
        stats_by_feature = {
            name: stats.get(i, OrderStatistics())
            for i, name in enumerate(CHURN_FEATURES)
        }
        reference = (
            stats[_EXPIRY].quantile(1.0) if _EXPIRY in stats else _seconds(as_of)
        )

        def days_since(timestamp: float) -> float:
            return float(math.floor((reference - timestamp) / SECONDS_PER_DAY))

        def days_until(timestamp: float) -> float:
            return float(math.floor((timestamp - reference) / SECONDS_PER_DAY))

        converters = [
            *[float] * len(POLICY_NUMBERS),
            days_since,
            days_since,
            days_until,
        ]
        medians = {
            name: stats_by_feature[name].quantile(0.5, convert)
            for name, convert in zip(CHURN_FEATURES, converters, strict=True)
        }
        bounds = {
            name: [stats_by_feature[name].quantile(q) for q in AMOUNT_QUANTILES]
            for name in AMOUNT_FEATURES
        }
        reference_time = (_EPOCH + timedelta(seconds=reference)).isoformat()
        return cls(list(CHURN_FEATURES), medians, bounds | DAY_BOUNDS, reference_time)

    @property
    def reference(self) -> Column:
        """The reference time used for day counts during training, in epoch seconds."""
        return lit(_seconds(self.reference_time))

    def with_features(
        self, df: DataFrame, reference: Column, *, last_resort: float | None = 0.0
    ) -> DataFrame:
        """Replace ``measures`` with the ``features`` array and ``n_filled``, its null count before imputation.

        Nulls are imputed with the training median, or ``last_resort`` if there is none. Values are not clipped.
        """
        fill_values = [
            last_resort if self.medians[name] is None else self.medians[name]
            for name in CHURN_FEATURES
        ]
        imputed_sql = ", ".join(
            f"coalesce(_raw[{i}], {sql_literal(value)})"
            for i, value in enumerate(fill_values)
        )
        n_nulls_sql = " + ".join(
            f"int(_raw[{i}] IS NULL)" for i in range(len(fill_values))
        )
        df = df.withColumn("_raw", raw_features(reference))
        return df.selectExpr(
            "*", f"array({imputed_sql}) AS features", f"{n_nulls_sql} AS n_filled"
        ).drop("_raw", "measures")

    def training_features(
        self, terms: DataFrame, *, last_resort: float | None = None
    ) -> DataFrame:
        """Compute the eight imputed and clipped feature columns from the output of :func:`training_terms`."""
        imputed_df = self.with_features(terms, self.reference, last_resort=last_resort)
        features_df = unpack_array(imputed_df, col("features"), CHURN_FEATURES).drop(
            "features", "n_filled"
        )
        return repair.clip(features_df, self.clip_bounds)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write ``preparation.json`` to ``model_dir``."""
        storage.write_json_record(spark, f"{model_dir}/preparation.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ChurnPreparation":
        """Load the parameters written by :meth:`save`. Raise ``ValueError`` if the feature list does not match."""
        preparation = cls(
            **storage.read_json_record(spark, f"{model_dir}/preparation.json")
        )
        if preparation.feature_order != list(CHURN_FEATURES):
            raise ValueError(
                f"{model_dir} was trained on other features: {preparation.feature_order}"
            )
        return preparation
