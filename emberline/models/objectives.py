"""Training objectives for gradient boosting, and the likelihoods used for the validation log loss.

``scores`` arrays have shape (n_outputs, n_rows).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from emberline.schema import N_CLASSES

_MIN_SCORE_VARIANCE = 0.01


class OrdinalObjective:
    """Least squares on the class number. A class's probability decreases with the distance from its mean score."""

    n_outputs = 1

    def targets(self, labels: np.ndarray) -> np.ndarray:
        """Return the regression targets for the first tree."""
        return labels[None].astype(float)

    def residuals(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the negative gradient of the training loss, used to fit all subsequent trees."""
        return 2 * (labels - scores)

    def moments(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the per-class count, sum and sum of squares of the training scores, for :meth:`likelihoods`."""
        return np.array(
            [
                np.bincount(labels, power, N_CLASSES + 1)
                for power in (None, scores[0], scores[0] ** 2)
            ]
        )

    @staticmethod
    def classes(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the labels seen in training, their mean scores, and the mean within-class variance."""
        labels = np.flatnonzero(moments[0])
        class_means, mean_squares = moments[1:, labels] / moments[0, labels]
        return (
            labels,
            class_means,
            max(_MIN_SCORE_VARIANCE, float(np.mean(mean_squares - class_means**2))),
        )

    def likelihoods(
        self, labels: np.ndarray, scores: np.ndarray, moments: np.ndarray
    ) -> np.ndarray:
        """Return the predicted probability of each row's true label."""
        train_labels, class_means, variance = self.classes(moments)
        distances = (scores - class_means[:, None]) ** 2 / (2 * variance)
        unnormalized_probs = np.exp(distances.min(axis=0) - distances)
        return (unnormalized_probs * (labels == train_labels[:, None])).sum(
            axis=0
        ) / unnormalized_probs.sum(axis=0)


def _scores_to_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert scores (half the log-odds) to probabilities. Using ``tanh`` is equivalent but twice as slow."""
    return 1 / (1 + np.exp(-2 * scores))


@dataclass(frozen=True)
class OneVsRestObjective:
    """One-vs-rest logistic loss for each of ``classes``. As in MLlib, a score is half the log-odds.

    With multiple classes, the probabilities are normalized to sum to 1.
    """

    classes: Sequence[int]

    @property
    def n_outputs(self) -> int:
        """The number of scores per row."""
        return len(self.classes)

    def _is_own(self, labels: np.ndarray) -> np.ndarray:
        return labels == np.array(self.classes, labels.dtype)[:, None]

    def targets(self, labels: np.ndarray) -> np.ndarray:
        """Return the regression targets (-1 or 1) for the first round's trees."""
        return 2.0 * self._is_own(labels) - 1

    def residuals(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the negative gradient of the training loss, used to fit all subsequent trees."""
        return 4 * (self._is_own(labels) - _scores_to_probabilities(scores))

    def moments(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return an empty array, since a row's probabilities depend only on its own scores."""
        return np.zeros(0)

    def likelihoods(
        self, labels: np.ndarray, scores: np.ndarray, moments: np.ndarray
    ) -> np.ndarray:
        """Return the predicted probability of each row's true label."""
        if self.n_outputs == 1:
            return _scores_to_probabilities(scores * self.targets(labels))[0]
        unnormalized_probs = _scores_to_probabilities(scores)
        return (unnormalized_probs * self._is_own(labels)).sum(
            axis=0
        ) / unnormalized_probs.sum(axis=0)


Objective = OrdinalObjective | OneVsRestObjective
