"""Multi-class learning with error-correcting output codes (Dietterich and Bakiri, 1995).

Each class has a *codeword* of +1/-1 bits, and one logistic classifier per bit separates the
positive classes from the negative ones. Codewords are far apart in Hamming distance, so a few
classifier errors do not change the nearest one. Decoding is loss-weighted (Escalera, Pujol and
Radeva, 2010): a bit's weight for a class is proportional to its classifier's accuracy on that class.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from math import ceil, log2
from typing import NamedTuple

import numpy as np

# Up to this many classes, use an exhaustive code with one bit per binary split of the classes.
_MAX_EXHAUSTIVE_CLASSES = 6
_RANDOM_CODE_TRIALS = 32
_STEPS = 400
_EXAMPLES_PER_STEP = 64
_LEARNING_RATE = 1.0
_SHARPNESS_GRID = 2.0 ** np.arange(-1, 4.5, 0.5)


class SparseVector(NamedTuple):
    """The unique indices (``places``) and ``values`` of a vector's non-zero entries."""

    places: np.ndarray
    values: np.ndarray


def generate_codewords(n_classes: int, seed: int = 0) -> np.ndarray:
    """Generate a code matrix with a distinct +1/-1 row per class. A single class needs no bits.

    Small class counts use the exhaustive code, where any two rows differ in over half of the bits.
    Larger counts sample random codes of logarithmic length and pick the largest minimum distance.
    """
    if n_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = [
            (1, *signs) for signs in product((-1, 1), repeat=max(n_classes - 1, 0))
        ][:-1]
        return np.array(splits, np.float32).reshape(len(splits), n_classes).T
    rng = np.random.default_rng(seed)
    balanced_code = np.resize(np.float32([1, -1]), n_classes)[:, None].repeat(
        ceil(10 * log2(n_classes)), 1
    )
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return max(candidates, key=min_distance)


def min_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    agreement = code @ code.T
    np.fill_diagonal(agreement, -code.shape[1])
    return int(code.shape[1] - agreement.max()) // 2


@dataclass(frozen=True)
class OutputCodeClassifier:
    """A ``code`` matrix, per-bit model ``weights`` and per-class decoding weights (``trust``)."""

    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        examples: Sequence[SparseVector],
        labels: np.ndarray,
        is_holdout: np.ndarray,
        dimensions: int,
        seed: int = 0,
    ) -> "OutputCodeClassifier":
        """Train on the examples outside the holdout set. ``labels`` are 0-based class indices.

        The holdout set is used to estimate the decoding weights and calibrate the probabilities.
        """
        code = generate_codewords(labels.max(initial=-1) + 1, seed)
        train_idx = np.flatnonzero(~is_holdout)
        holdout_idx = np.flatnonzero(is_holdout)
        weights = _fit_bit_classifiers(
            [examples[i] for i in train_idx], labels[train_idx], code, dimensions, seed
        )
        model = cls(code, weights, np.ones(code.shape) / max(code.shape[1], 1))
        if not (len(holdout_idx) and code.size):
            return model

        margins = np.array([model.margins(examples[i]) for i in holdout_idx])
        y_true = labels[holdout_idx]
        # Laplace smoothing gives uniform bit weights to a class with no holdout examples.
        n_correct = np.ones(code.shape)
        np.add.at(n_correct, y_true, margins * code[y_true] > 0)
        model = replace(model, trust=n_correct / n_correct.sum(axis=1, keepdims=True))
        losses = np.array([model.losses(row) for row in margins])

        def log_loss(sharpness: float) -> float:
            true_class_probs = _softmin(sharpness * losses)[
                np.arange(len(y_true)), y_true
            ]
            return -np.log(true_class_probs + 1e-12).sum()

        return replace(model, sharpness=float(min(_SHARPNESS_GRID, key=log_loss)))

    def margins(self, example: SparseVector) -> np.ndarray:
        """Return each bit classifier's log odds for +1."""
        return example.values.astype(np.float64) @ self.weights[example.places]

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of the margins against each codeword."""
        return (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the class probabilities. The nearest codeword has the highest probability."""
        return _softmin(self.sharpness * self.losses(margins))


def _fit_bit_classifiers(
    examples: Sequence[SparseVector],
    labels: np.ndarray,
    code: np.ndarray,
    dimensions: int,
    seed: int,
) -> np.ndarray:
    """Fit one logistic regression per bit using AdaGrad on class-balanced mini-batches."""
    weights = np.zeros((dimensions, code.shape[1]), np.float32)
    if not code.size:
        return weights
    squared_grad_sum = np.full_like(weights, 1e-4)
    sample_weights = 1 / np.bincount(labels)[labels]
    shape = (_STEPS, _EXAMPLES_PER_STEP)
    rng = np.random.default_rng(seed)
    batch = np.zeros((_EXAMPLES_PER_STEP, dimensions), np.float32)
    for batch_idx in rng.choice(
        len(examples), shape, p=sample_weights / sample_weights.sum()
    ):
        batch[:] = 0
        for row, index in zip(batch, batch_idx):
            row[examples[index].places] = examples[index].values
        signs = code[labels[batch_idx]]
        neg_gradient = batch.T @ (
            signs * (0.5 - 0.5 * np.tanh(0.5 * signs * (batch @ weights)))
        )
        squared_grad_sum += neg_gradient**2
        weights += _LEARNING_RATE * neg_gradient / np.sqrt(squared_grad_sum)
    return weights


def _softmin(losses: np.ndarray) -> np.ndarray:
    odds = np.exp(losses.min(axis=-1, keepdims=True) - losses)
    return odds / odds.sum(axis=-1, keepdims=True)
