"""A quality classifier using pooled random-indexing word vectors, a two-layer network, and temperature scaling.

The word vectors are learned from all texts. The network is small and is trained on a bounded sample of the labelled
rows. Scoring pools each text's word vectors and joins the result back to the input rows.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from emberline.llm import batches
from emberline.llm.calibration import fit_logistic, sigmoid
from emberline.llm.corpus import deduplicate_by_id, text_or_empty
from emberline.llm.word_vectors import (
    N_FEATURES,
    WordVectors,
    join_on_text_digest,
    learn_word_vectors,
    pool_texts,
)
from emberline.sources import storage


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training the network.

    ``max_rows`` caps the labelled rows collected to the driver, at under 1 KB each; they are sampled by a hash of
    their id. Within each class, every ``calibration_every``-th row is held out from training to fit the temperature.
    """

    max_rows: int = 20_000
    calibration_every: int = 5
    hidden_units: int = 32
    steps: int = 3000
    batch_rows: int = 128
    learning_rate: float = 3e-3
    weight_decay: float = 1e-4
    seed: int = 42


class Network(NamedTuple):
    """A feed-forward network with one ReLU hidden layer and a single output."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(features @ self.hidden_weights + self.hidden_biases, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self.hidden(features) @ self.output_weights + self.output_bias

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the gradient of the mean log loss with respect to each parameter."""
        hidden = self.hidden(features)
        errors = (sigmoid(self.logits(features)) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        hidden_grads = features.T @ hidden_errors, hidden_errors.sum(axis=0)
        return Network(*hidden_grads, errors @ hidden, errors.sum(keepdims=True))


def train_network(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> Network:
    """Minimise log loss with Adam. If either class is missing, the network predicts the smoothed positive rate."""
    rng = np.random.default_rng(config.seed)
    n_hidden = config.hidden_units
    log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    weights = rng.normal(
        0, np.sqrt(2 / features.shape[1]), (features.shape[1], n_hidden)
    )
    network = Network(weights, np.zeros(n_hidden), np.zeros(n_hidden), log_odds)
    if not 0 < labels.sum() < len(labels):
        return network
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(labels), size=config.batch_rows)
        step_size = (
            config.learning_rate
            * (1 - step / config.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = network.gradients(features[batch_indices], labels[batch_indices])
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad += config.weight_decay * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its word vectors are a Spark table, which grows with the vocabulary."""

    word_vectors: WordVectors
    network: Network
    temperature: float

    @property
    def is_constant(self) -> bool:
        """Whether all texts get the same score because a class was missing from the training labels."""
        return not self.network.output_weights.any()

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

        Only ``text`` is read, without truncation; a null text is scored as an empty string. All rows are kept
        regardless of id, and duplicate rows get the same score. Existing columns with these names are overwritten.
        """
        network = self.network
        temperature = self.temperature

        @batches.batch_udf("double")
        def quality_score(pooled_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pooled in pooled_batches:
                projected = (
                    batches.raw_bytes(pooled)[0]
                    .view(np.float32)
                    .reshape(len(pooled), -1)
                )
                hidden = np.maximum(projected + network.hidden_biases, 0)
                logits = (hidden * network.output_weights).sum(
                    axis=1
                ) + network.output_bias
                yield pa.array(sigmoid(logits / temperature))

        # Pooling is linear, so apply the hidden weights during pooling to shuffle far less data.
        pooled = pool_texts(docs, self.word_vectors, network.hidden_weights)
        scored = join_on_text_digest(
            docs, pooled.select("digest", quality_score(col("pooled")).alias("score"))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.word_vectors.table.write.parquet(f"{path}/word_vectors")
        buffer = io.BytesIO()
        np.savez(
            buffer,
            n_shards=self.word_vectors.n_shards,
            temperature=self.temperature,
            **self.network._asdict(),
        )
        storage.write_bytes(spark, f"{path}/network.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Read a model written by :meth:`save`."""
        arrays = np.load(io.BytesIO(storage.read_bytes(spark, f"{path}/network.npz")))
        network = Network(*(arrays[name] for name in Network._fields))
        vectors = WordVectors(
            spark.read.parquet(f"{path}/word_vectors"), int(arrays["n_shards"])
        )
        return cls(vectors, network, float(arrays["temperature"]))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents. Ids are sampled first and broadcast to avoid shuffling text."""
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    valid_labels = labels.select("doc_id", col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hash_ordered = matched_labels.withColumn(
        "draw", xxhash64(lit(config.seed), "doc_id")
    ).orderBy("draw", "doc_id")
    return docs.join(broadcast(hash_ordered.limit(config.max_rows)), "doc_id")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Learn word vectors from all ``docs``, and train a classifier on those with a ``quality`` of 0 or 1 in ``labels``.

    Null, out-of-range, conflicting and unmatched labels are ignored, and duplicate labels count once. With only
    one class, or no labels or documents at all, every text is scored with the smoothed positive rate.
    """
    vectors = learn_word_vectors(docs)
    labelled = _sample_labelled_docs(docs, labels, config)
    sample = join_on_text_digest(labelled, pool_texts(labelled, vectors)).select(
        "quality", "draw", "pooled"
    )
    sample = sample.toArrow().sort_by([("quality", "ascending"), ("draw", "ascending")])
    features = (
        batches.raw_bytes(sample["pooled"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_FEATURES)
    )
    targets = sample["quality"].to_numpy()

    rank_in_class = np.arange(len(targets)) - targets.searchsorted(targets) + 1
    is_holdout = (rank_in_class % config.calibration_every == 0) & (
        0 < targets.sum() < len(targets)
    )
    network = train_network(features[~is_holdout], targets[~is_holdout], config)
    logits = network.logits(features[is_holdout])
    holdout_targets = targets[is_holdout]
    (inverse_temperature,) = fit_logistic(
        logits[:, None], holdout_targets, 1 - holdout_targets, prior=[1.0]
    )
    # Keep the temperature positive, so scores from a network no better than chance shrink towards 0.5 and never invert.
    return QualityModel(vectors, network, 1 / max(float(inverse_temperature), 0.01))
