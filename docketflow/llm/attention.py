"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a matrix with one row per instance, and only bags have labels::

    h = tanh(x E + e)                                  encodes each instance
    a = softmax((tanh(h V + v) * sigmoid(h U + u)) w)  weights the instances in a bag
    score = sigmoid((sum of a h) c + b)                classifies the pooled representation
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for the optimizer, Adam with weight decay."""

    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 600
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 0


class _ForwardPass(NamedTuple):
    """Values computed by a forward pass: per-instance fields first, then per-bag fields."""

    instances: np.ndarray
    bag_of: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A network that scores bags and exposes per-instance attention weights."""

    weights: Weights

    @classmethod
    def untrained(
        cls, n_features: int, config: TrainingConfig = TrainingConfig()
    ) -> "GatedAttention":
        """Return a randomly initialized network that scores every bag 0.5."""
        rng = np.random.default_rng(config.seed)
        encoding_size = config.encoding_size
        attention_size = config.attention_size
        shapes = {
            "encoder": (n_features, encoding_size),
            "content": (encoding_size, attention_size),
            "gate": (encoding_size, attention_size),
        }
        weights = {
            "classifier": np.zeros(encoding_size),
            "classifier_bias": np.zeros(()),
        }
        weights["attention"] = rng.normal(0, attention_size**-0.5, attention_size)
        for name, (fan_in, fan_out) in shapes.items():
            weights[name] = rng.normal(0, fan_in**-0.5, (fan_in, fan_out))
            weights[f"{name}_bias"] = np.zeros(fan_out)
        return cls(weights)

    def fitted(
        self,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "GatedAttention":
        """Return a copy trained to minimize cross-entropy; weights are unchanged if ``bags`` is empty."""
        rng = np.random.default_rng(config.seed)
        model = GatedAttention(dict(self.weights))
        first_moment = dict.fromkeys(self.weights, 0.0)
        second_moment = dict.fromkeys(self.weights, 0.0)
        for step in range(1, config.steps + 1) if bags else ():
            batch_indices = rng.integers(len(bags), size=config.bags_per_step)
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, grad in model.gradients(
                [bags[i] for i in batch_indices], labels[batch_indices]
            ).items():
                grad = grad + config.weight_decay * model.weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                denominator = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
                update = (
                    learning_rate * first_moment[name] / (1 - 0.9**step) / denominator
                )
                model.weights[name] = model.weights[name] - update
        return model

    def predict(self, bag: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the probability that a bag has label 1, and each instance's attention weight."""
        activations = self._forward([bag])
        return float(activations.scores[0]), activations.attention

    def gradients(self, bags: Sequence[np.ndarray], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        w, activations = self.weights, self._forward(bags)
        d_logit = (activations.scores - labels) / len(bags)
        d_pooled = np.outer(d_logit, w["classifier"])[activations.bag_of]
        centered = activations.encoded - activations.pooled[activations.bag_of]
        d_attention_logits = activations.attention * (d_pooled * centered).sum(axis=1)
        d_gated = np.outer(d_attention_logits, w["attention"])
        d_content = d_gated * activations.gate * (1 - activations.content**2)
        d_gate = (
            d_gated * activations.content * activations.gate * (1 - activations.gate)
        )
        d_via_attention = d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoder = (activations.attention[:, None] * d_pooled + d_via_attention) * (
            1 - activations.encoded**2
        )

        gradients = {
            "attention": (activations.content * activations.gate).T @ d_attention_logits
        }
        for name, inputs, grad in [
            ("encoder", activations.instances, d_encoder),
            ("content", activations.encoded, d_content),
            ("gate", activations.encoded, d_gate),
            ("classifier", activations.pooled, d_logit),
        ]:
            gradients[name], gradients[f"{name}_bias"] = inputs.T @ grad, grad.sum(
                axis=0
            )
        return gradients

    def _forward(self, bags: Sequence[np.ndarray]) -> _ForwardPass:
        bag_sizes = np.array([len(bag) for bag in bags])
        bag_offsets = bag_sizes.cumsum() - bag_sizes
        bag_indices = np.arange(len(bags)).repeat(bag_sizes)
        instances = np.concatenate(bags, dtype=float)
        encoded = np.tanh(self._layer("encoder", instances))
        content = np.tanh(self._layer("content", encoded))
        gate = _sigmoid(self._layer("gate", encoded))
        attention_logits = (content * gate) @ self.weights["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_offsets)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_offsets)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
        scores = _sigmoid(self._layer("classifier", pooled))
        return _ForwardPass(
            instances, bag_indices, encoded, content, gate, attention, pooled, scores
        )

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
