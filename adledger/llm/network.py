"""A small two-layer neural network for binary classification, calibrated with temperature scaling.

See Guo, Pleiss, Sun and Weinberger, "On Calibration of Modern Neural Networks", ICML 2017.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.001

# Features are roughly unit scale. This floor keeps standardization from over-amplifying low-variance features.
MIN_SCALE = 0.05


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features - self.centre) / self.scale
        return (
            np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
            @ self.weights
            + self.bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def train(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Minimize log loss with Adam. If either class is missing, the model always predicts the smoothed positive rate."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    n_positive = int(labels.sum())
    parameters = [
        rng.normal(0, 1 / np.sqrt(n_features), (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.array(np.log((n_positive + 1) / (len(labels) - n_positive + 1))),
    ]
    if n_positive in (0, len(labels)):
        return Network(np.zeros(n_features), np.ones(n_features), *parameters)

    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), MIN_SCALE)
    inputs = (features - centre) / scale
    hidden_weights, hidden_bias, weights, bias = parameters
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        hidden = np.maximum(inputs[batch] @ hidden_weights + hidden_bias, 0)
        errors = (_sigmoid(hidden @ weights + bias) - labels[batch]) / BATCH_ROWS
        hidden_errors = np.outer(errors, weights) * (hidden > 0)
        gradients = [
            inputs[batch].T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + WEIGHT_DECAY * weights,
            errors.sum(),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, *parameters)


def calibrate(network: Network, features: np.ndarray, labels: np.ndarray) -> Network:
    """Choose the temperature that minimizes log loss on held-out rows. With no rows, it is unchanged (1 by default).

    Labels use Platt's target smoothing, so a small, perfectly classified sample does not push every score to 0 or 1.
    """
    if not len(labels):
        return network
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    temperatures = np.geomspace(0.1, 10, 201)
    logits = network.logits(features) / temperatures[:, None]
    losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
    return replace(network, temperature=float(temperatures[losses.argmin()]))
