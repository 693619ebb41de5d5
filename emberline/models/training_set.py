"""Labelled risk cases that are split, preprocessed and checkpointed once, then shared by all models."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, xxhash64

from emberline.execution import run_concurrently
from emberline.operators.labels import ClassBalance, filter_labelled
from emberline.operators.layout import RISK_LAYOUT, FeatureLayout
from emberline.operators.preparation import CategoricalEncoding, Preparation
from emberline.operators.sampling import with_stratified_split
from emberline.operators.vocabulary import category_counts
from emberline.schema import RISK_TARGET, ROW_ID
from emberline.sources.tables import checkpoint, materialize, repartition_small_input

# Training makes hundreds of passes, so partitions must be large enough to amortize task overhead but still cacheable.
MIN_VALUES_PER_TASK = 400_000
MAX_VALUES_PER_TASK = 8_000_000
# Large datasets use a multiple of this task count, which divides evenly across most core counts.
TARGET_TASKS = 12

# Model input columns: a vector for MLlib, and arrays for boosting and the neural network.
VECTOR_COLUMNS = ("features",)
ARRAY_COLUMNS = ("numerics", "codes")


def shuffle_for_training(df: DataFrame, n_values: int) -> DataFrame:
    """Repartition evenly and sort each partition in a pseudorandom order determined by the row ids.

    ``n_values`` is the row count times the feature count. It alone sets the partition count, so training
    produces the same model regardless of the input's storage layout or the number of cores.
    """
    n_waves = math.ceil(n_values / (TARGET_TASKS * MAX_VALUES_PER_TASK))
    n_partitions = max(1, min(TARGET_TASKS * n_waves, n_values // MIN_VALUES_PER_TASK))
    return df.repartition(n_partitions, ROW_ID).sortWithinPartitions(xxhash64(ROW_ID))


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows with ``label``, ``split``, and features in both ``ARRAY_COLUMNS`` and ``VECTOR_COLUMNS``.

    Preprocessing and class weights are fitted on the train split only. Models fit on train and may use val for
    early stopping; they never read test. ``hashed_values`` holds the train value counts of the hashed features,
    and ``n_values`` is the train row count times the feature count.
    """

    target: str
    preparation: Preparation
    balance: ClassBalance
    prepared: DataFrame
    hashed_values: DataFrame
    n_values: int

    @classmethod
    def build(
        cls,
        cases: DataFrame,
        encoding: CategoricalEncoding,
        inputs: tuple[str, ...] = ARRAY_COLUMNS,
        *,
        layout: FeatureLayout = RISK_LAYOUT,
        target: str = RISK_TARGET,
        test_share: float = 0.15,
    ) -> "TrainingSet":
        """Apply a stratified split to the labelled cases, then preprocess and checkpoint them.

        The feature vector is checkpointed only if listed in ``inputs``. Otherwise it is computed at scoring time.
        """
        split_df = with_stratified_split(
            filter_labelled(cases, target), test_share=test_share
        )
        keep_cols = {ROW_ID, "label", "split", "in_tuning", *layout.features}
        typed_df = materialize(
            layout.typed(
                repartition_small_input(
                    split_df.drop(*(set(split_df.columns) - keep_cols))
                )
            )
        )
        train_df = typed_df.filter("split = 'train'")
        preparation, balance, is_val_empty = run_concurrently(
            cases.sparkSession,
            lambda: Preparation.fit(train_df, layout, encoding),
            lambda: ClassBalance.fit(train_df),
            typed_df.filter("split = 'val'").isEmpty,
        )
        if is_val_empty:
            raise ValueError("too few labelled rows to train and validate a risk model")
        n_values = sum(balance.counts) * preparation.n_inputs
        encoded_df = shuffle_for_training(preparation.encode(typed_df), n_values)
        if set(VECTOR_COLUMNS) <= set(inputs):
            prepared_df = checkpoint(preparation.with_vector(encoded_df))
        else:
            prepared_df = preparation.with_vector(checkpoint(encoded_df))
        return cls(
            target,
            preparation,
            balance,
            prepared_df,
            category_counts(train_df, preparation.coder.hashed),
            n_values,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the prepared DataFrame."""
        return self.prepared.sparkSession

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits, with a class ``weight`` column."""
        return self.prepared.filter(col("split").isin(*splits)).withColumn(
            "weight", self.balance.weight()
        )

    def tuning_subset(self) -> "TrainingSet":
        """Return a smaller set for hyperparameter search: the ``in_tuning`` rows as train, plus all of val."""
        splits = expr(
            "array_compact(array(IF(in_tuning, 'train', NULL), IF(split = 'val', 'val', NULL)))"
        )
        subset_df = self.prepared.withColumn("split", explode(splits))
        n_values = self.prepared.filter("in_tuning").count() * self.preparation.n_inputs
        return replace(
            self,
            prepared=checkpoint(shuffle_for_training(subset_df, n_values)),
            n_values=n_values,
        )
