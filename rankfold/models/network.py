"""The arithmetic of one small network inside a task: a gradient step, and its frozen form."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

_NORM_EPSILON = 1e-5
_NORM_MOMENTUM = 0.1
_ADAM_DECAYS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8


class Network:
    """Hidden blocks of linear, batch normalization, ReLU and dropout, then a linear output.

    Everything that training changes lives in the flat vector ``state``, so that shards can be averaged
    without knowing its parts. Hidden layers have no bias, since normalization would cancel it.
    """

    def __init__(
        self, n_features: int, widths: Sequence[int], state: np.ndarray | None = None
    ):
        sizes = [n_features, *widths, 1]
        weight_shapes = list(zip(sizes[1:], sizes))
        unit_shapes = [(width, 1) for width in widths]
        # Penalized entries first: weights and normalization scales. Then the shifts and the output bias.
        shapes = [*weight_shapes, *unit_shapes, *unit_shapes, (1, 1)]
        n_trained = sum(map(math.prod, shapes))
        depth = len(widths)
        self._n_penalized = n_trained - sum(widths) - 1
        self.state = (
            np.zeros(3 * n_trained + 2 * sum(widths) + 1, np.float32)
            if state is None
            else state.copy()
        )
        self._trained, self._momentum, self._energy, self._steps, *statistics = (
            _split_into_views(self.state, [(n_trained,)] * 3 + [(1,)] + unit_shapes * 2)
        )
        self.means = statistics[:depth]
        self.variances = statistics[depth:]
        self.gradient = np.zeros_like(self._trained)
        values = _split_into_views(self._trained, shapes)
        slopes = _split_into_views(self.gradient, shapes)
        kinds = (
            slice(depth + 1),
            slice(depth + 1, 2 * depth + 1),
            slice(2 * depth + 1, None),
        )
        self.weights, self.scales, self.shifts = (values[kind] for kind in kinds)
        self.weight_slopes, self.scale_slopes, self.shift_slopes = (
            slopes[kind] for kind in kinds
        )

    @property
    def n_steps(self) -> float:
        """How many Adam steps it has taken."""
        return float(self._steps[0])

    def initialize(self, seed: int) -> Network:
        """Draw weights uniformly within one over the root of their layer's inputs."""
        random = np.random.default_rng(seed)
        for weights in self.weights:
            weights[:] = random.uniform(-1, 1, weights.shape) / math.sqrt(
                weights.shape[1]
            )
        self.shifts[-1][:] = random.uniform(-1, 1) / math.sqrt(
            self.weights[-1].shape[1]
        )
        for ones in (*self.scales, *self.variances):
            ones[:] = 1
        return self

    def backpropagate(
        self,
        first: np.ndarray,
        target: np.ndarray,
        dropout: float,
        random: np.random.Generator,
    ) -> None:
        """Fill ``gradient`` for the mean squared error of a batch, except for the first weights.

        ``first`` holds the first linear layer's output and is overwritten with the gradient there, from
        which the caller, who holds the features, gets that of the first weights.
        """
        n_rows = len(target)
        kept = 1 - dropout
        blocks = []
        centered = first
        active = None
        ones = np.ones(n_rows, first.dtype)
        for layer, scale in enumerate(self.scales):
            if layer:
                centered = self.weights[layer] @ active
            mean = _rowwise_dot(centered, ones) / n_rows
            centered -= mean
            variance = _rowwise_dot(centered, centered) / n_rows
            self.means[layer] += _NORM_MOMENTUM * (mean - self.means[layer])
            self.variances[layer] += _NORM_MOMENTUM * (
                variance * (n_rows / max(n_rows - 1, 1)) - self.variances[layer]
            )
            precision = 1 / np.sqrt(variance + _NORM_EPSILON)
            output = centered * (scale * precision / kept)
            output += self.shifts[layer] / kept
            dice = random.bit_generator.random_raw(output.size // 4 + 1).view(
                np.uint16
            )[: output.size]
            gate = (
                (output > 0) & (dice.reshape(output.shape) >= int(dropout * 2**16))
            ).astype(output.dtype)
            output *= gate
            blocks.append((active, centered, precision, gate))
            active = output

        error = (self.weights[-1] @ active + self.shifts[-1] - target) * (2 / n_rows)
        self.weight_slopes[-1][:] = error @ active.T
        self.shift_slopes[-1][:] = error.sum()
        slope = self.weights[-1].T * error
        for layer, (below, centered, precision, gate) in reversed(
            list(enumerate(blocks))
        ):
            slope *= gate
            level = _rowwise_dot(slope, ones)
            tilt = _rowwise_dot(slope, centered) * precision
            self.shift_slopes[layer][:], self.scale_slopes[layer][:] = (
                level / kept,
                tilt / kept,
            )
            centered *= -tilt * precision / n_rows
            centered += slope
            centered -= level / n_rows
            centered *= self.scales[layer] * precision / kept
            if layer:
                self.weight_slopes[layer][:] = centered @ below.T
                slope = self.weights[layer].T @ centered

    def descend(self, rate: float, l1_penalty: float, weight_decay: float) -> None:
        """One Adam step along ``gradient`` plus the penalties (Kingma and Ba, 2015)."""
        gradient = self.gradient + weight_decay * self._trained
        gradient[: self._n_penalized] += l1_penalty * np.sign(
            self._trained[: self._n_penalized]
        )
        self._steps += 1
        first, second = _ADAM_DECAYS
        self._momentum += (1 - first) * (gradient - self._momentum)
        self._energy += (1 - second) * (gradient * gradient - self._energy)
        steps = self.n_steps
        spread = np.sqrt(self._energy / (1 - second**steps)) + _ADAM_EPSILON
        self._trained -= rate / (1 - first**steps) * self._momentum / spread

    def frozen(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Weights and bias of each layer in evaluation mode, with the stored normalization folded in."""
        layers = []
        for layer, scale in enumerate(self.scales):
            gain = scale / np.sqrt(self.variances[layer] + _NORM_EPSILON)
            layers.append(
                (
                    gain * self.weights[layer],
                    self.shifts[layer] - gain * self.means[layer],
                )
            )
        return [*layers, (self.weights[-1], self.shifts[-1])]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right)[:, None]


def _split_into_views(
    flat: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Consecutive views of a vector."""
    views, start = [], 0
    for shape in shapes:
        views.append(flat[start : start + math.prod(shape)].reshape(shape))
        start += views[-1].size
    return views
