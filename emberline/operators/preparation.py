"""Feature preprocessing that is fitted once on training data and then applied to each row independently."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    stddev_pop,
)

from emberline.execution import run_concurrently
from emberline.functions.columns import constant, quote, sql_literal
from emberline.functions.dates import CALENDAR_PARTS
from emberline.operators.layout import FeatureLayout, with_calendar_features
from emberline.operators.quantiles import exact_medians
from emberline.operators.vocabulary import CategoryCoder, category_counts
from emberline.operators.wide import melt
from emberline.sources import storage
from emberline.sources.tables import create_small_dataframe

MIN_STDDEV = 1e-6
MAX_EMBEDDING_DIM = 32


@dataclass(frozen=True)
class Scaling:
    """Median imputation and standardisation for numeric columns."""

    medians: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "Scaling":
        """Compute each column's exact median (0 if all null), then its mean and standard deviation after imputation."""
        medians = {
            name: median or 0.0 for name, median in exact_medians(df, names).items()
        }
        # Centring on the median keeps the sums small and makes a constant column exactly 0.
        median = get(constant(list(medians.values()), "array<double>"), col("position"))
        offset = coalesce(col("value") - median, lit(0.0))
        moments_df = (
            melt(df, names, "double")
            .groupBy("position")
            .agg(avg(offset), stddev_pop(offset))
        )
        means = dict(medians)
        stddevs = dict.fromkeys(names, 1.0)
        for position, *moments in moments_df.collect():
            # Round off the last digits: they depend on summation order and could move values across tree splits.
            mean_offset, stddev = (float(f"{value:.12g}") for value in moments)
            means[names[position]] += mean_offset
            if stddev >= MIN_STDDEV:
                stddevs[names[position]] = stddev
        return cls(medians, means, stddevs)

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression that imputes and standardises each column."""
        return {
            name: f"(coalesce({quote(name)}, {sql_literal(median)}) - {sql_literal(self.means[name])})"
            f" * {sql_literal(1 / self.deviations[name])}"
            for name, median in self.medians.items()
        }


@dataclass(frozen=True)
class CategoricalEncoding:
    """Encoding settings for categorical features.

    With a ``cap``, categories are index-encoded using vocabularies of at most that size. Without one, they
    are one-hot encoded or hashed. Values whose training frequency is below ``min_rows`` (a count) or
    ``min_share`` (a fraction) are excluded from the vocabulary.
    """

    cap: int | None = None
    min_rows: int = 1
    min_share: float = 0.0

    def fit(self, df: DataFrame, names: Sequence[str]) -> CategoryCoder:
        """Fit an encoder on the given categorical columns."""
        min_count = max(self.min_rows, self.min_share and self.min_share * df.count())
        counts_df = category_counts(df, names).filter(col("n_rows") >= min_count)
        if self.cap is None:
            return CategoryCoder.one_hot_or_hashed(counts_df, names)
        return CategoryCoder.capped(counts_df, names, self.cap)


@dataclass(frozen=True)
class Preparation:
    """Encodes typed features as the array columns ``numerics`` and ``codes``.

    All state is learned in :meth:`fit`. A row's output never depends on the rest of its batch, so the
    same object works for batch, single-request and streaming scoring.
    """

    layout: FeatureLayout
    encoding: CategoricalEncoding
    scaling: Scaling
    coder: CategoryCoder

    @classmethod
    def fit(
        cls, typed_df: DataFrame, layout: FeatureLayout, encoding: CategoricalEncoding
    ) -> "Preparation":
        """Fit the scaler and encoder on training data already cast by ``layout.typed``."""
        scaling, coder = run_concurrently(
            typed_df.sparkSession,
            lambda: Scaling.fit(
                with_calendar_features(typed_df, layout.dates),
                layout.numbers + layout.calendar,
            ),
            lambda: encoding.fit(typed_df, layout.categories),
        )
        return cls(layout, encoding, scaling, coder)

    @property
    def numeric_names(self) -> list[str]:
        """The feature names in ``numerics``: numeric features first, then calendar features."""
        return list(self.scaling.medians)

    @property
    def n_inputs(self) -> int:
        """The combined length of ``numerics`` and ``codes``."""
        return len(self.numeric_names) + len(self.layout.categories)

    def encode(self, typed_df: DataFrame) -> DataFrame:
        """Replace the typed feature columns with ``numerics`` and ``codes``."""
        numerics = expr(
            f"array({', '.join(self.scaling.expressions().values())})"
        ).cast("array<double>")
        passthrough_cols = [
            quote(name) for name in typed_df.columns if name not in self.layout.features
        ]
        return with_calendar_features(typed_df, self.layout.dates).select(
            *passthrough_cols,
            numerics.alias("numerics"),
            self.coder.codes().alias("codes"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast and encode raw rows. Missing features use their defaults."""
        return self.encode(self.layout.typed(df))

    def with_vector(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble ``numerics`` and ``codes`` into the MLlib vector column ``features``.

        Codes are one-hot encoded in a sparse vector or, if vocabularies are capped, marked as nominal attributes.
        """
        sizes = self.coder.sizes
        n_numerics = len(self.numeric_names)
        if self.encoding.cap is None and sizes:
            vector = _one_hot_vector(n_numerics, sizes)
            attrs = {"binary": [{"idx": n_numerics + i} for i in range(sum(sizes))]}
        else:
            vector = array_to_vector(
                expr("concat(numerics, CAST(codes AS array<double>))")
            )
            attrs = {
                "nominal": [
                    {"idx": n_numerics + i, "num_vals": max(n, 2)}
                    for i, n in enumerate(sizes)
                ]
            }
        attrs["numeric"] = [{"idx": i} for i in range(n_numerics)]
        ml_attr = {"num_attrs": len(self.vector_sources), "attrs": attrs}
        return encoded_df.select(
            "*", vector.alias("features", metadata={"ml_attr": ml_attr})
        )

    @property
    def vector_sources(self) -> list[str]:
        """The source column of each element of ``features``."""
        layout = self.layout
        widths = (
            self.coder.sizes
            if self.encoding.cap is None
            else [1] * len(layout.categories)
        )
        return [
            *layout.numbers,
            *(name for name in layout.dates for _ in CALENDAR_PARTS),
            *(
                name
                for name, width in zip(layout.categories, widths, strict=True)
                for _ in range(width)
            ),
        ]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each feature's output position, plus vocabulary size and embedding dimension for categoricals."""
        numerics = [
            (name, "numerics", i, None, None)
            for i, name in enumerate(self.numeric_names)
        ]
        codes = [
            (name, "codes", i, size, embedding_width(size))
            for i, (name, size) in enumerate(
                zip(self.layout.categories, self.coder.sizes, strict=True)
            )
        ]
        schema = "feature string, block string, position int, vocabulary_size int, embedding_width int"
        return create_small_dataframe(spark, numerics + codes, schema)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the fitted state to ``preparation.json`` in ``directory``."""
        storage.write_json_record(spark, f"{directory}/preparation.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preparation":
        """Load an instance written by :meth:`save`."""
        saved = storage.read_json_record(spark, f"{directory}/preparation.json")
        return cls(
            FeatureLayout(**saved["layout"]),
            CategoricalEncoding(**saved["encoding"]),
            Scaling(**saved["scaling"]),
            CategoryCoder(**saved["coder"]),
        )


def _one_hot_vector(n_numerics: int, vocabulary_sizes: Sequence[int]) -> Column:
    """Build a sparse vector of ``numerics`` followed by the one-hot encoded ``codes``."""
    *code_offsets, vector_size = np.cumsum([n_numerics, *vocabulary_sizes]).tolist()

    @arrow_udf(VectorUDT())
    def to_sparse_vectors(numerics: pa.Array, codes: pa.Array) -> pa.Array:
        n_rows = len(codes)
        n_active = n_numerics + len(code_offsets)
        indices = np.tile(np.arange(n_active, dtype=np.int32), (n_rows, 1))
        values = np.ones((n_rows, n_active))
        indices[:, n_numerics:] = (
            codes.flatten().to_numpy().reshape(n_rows, len(code_offsets)) + code_offsets
        )
        values[:, :n_numerics] = (
            numerics.flatten().to_numpy().reshape(n_rows, n_numerics)
        )
        row_offsets = np.arange(n_rows + 1, dtype=np.int32) * n_active
        list_arrays = (
            pa.ListArray.from_arrays(row_offsets, matrix.ravel())
            for matrix in (indices, values)
        )
        field_arrays = (
            np.zeros(n_rows, np.int8),
            np.full(n_rows, vector_size, np.int32),
            *list_arrays,
        )
        return pa.StructArray.from_arrays(field_arrays, VectorUDT.sqlType().names)

    return to_sparse_vectors("numerics", "codes")


def embedding_width(vocabulary_size: int) -> int:
    """Return the embedding dimension: half the vocabulary size, rounded up and capped at 32."""
    return min(MAX_EMBEDDING_DIM, (vocabulary_size + 1) // 2)
