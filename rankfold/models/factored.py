"""Compute products with a task's feature matrix without materializing it.

Within a group of rows with the same macro values, a feature differs from its value in the group's first row
by a constant factor times the difference in one characteristic or indicator. The per-row cost therefore scales
with the number of characteristics and industries, and the macro series are applied once per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from rankfold.operators.features import FeatureLayout

# Below this many rows per group, expanding to the full feature matrix is cheaper.
_MIN_GROUP_ROWS = 32


@dataclass(frozen=True)
class FactoredFeatures:
    """Factored representation of an (n_features, n_rows) matrix that supports ``weights @ features``.

    For a row in group g, feature j is ``firsts[j, g] + factors[factor[j], g] * offsets[row, source[j]]``.
    ``offsets`` and ``groups`` are sorted by group using the permutation ``order``. The last offset column is 1.
    """

    firsts: np.ndarray
    factors: np.ndarray
    factor: np.ndarray
    source: np.ndarray
    offsets: np.ndarray
    groups: np.ndarray
    order: np.ndarray

    # Make NumPy defer ``array @ self`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @classmethod
    def of(cls, layout: FeatureLayout, inputs: np.ndarray) -> FactoredFeatures | None:
        """Return ``layout.expand(inputs)`` in factored form, or ``None`` if too few rows share macro values."""
        n_characteristics = len(layout.characteristics)
        n_macro = len(layout.macro)
        n_rows = inputs.shape[1]
        if not n_macro or not n_rows:
            return None
        macro = inputs[n_characteristics : n_characteristics + n_macro]
        run_starts = np.flatnonzero(
            np.r_[True, (macro[:, 1:] != macro[:, :-1]).any(axis=0)]
        )
        _, first_idx, run_groups = np.unique(
            macro[:, run_starts], axis=1, return_index=True, return_inverse=True
        )
        if n_rows < _MIN_GROUP_ROWS * len(first_idx):
            return None
        first_idx = run_starts[first_idx]
        groups = np.repeat(
            run_groups.ravel().astype(np.min_scalar_type(len(first_idx))),
            np.diff(run_starts, append=n_rows),
        )
        order = groups.argsort(kind="stable")
        characteristic_idx = np.arange(n_characteristics)
        industries = np.array(layout.industries, inputs.dtype)
        factor = (
            [1] * n_characteristics
            + [0] * n_macro
            + [*np.repeat(2 + np.arange(n_macro), n_characteristics)]
            + [1] * len(industries)
        )
        features = cls(
            firsts=layout.expand(inputs[:, first_idx]),
            factors=np.vstack(
                [
                    np.zeros(len(first_idx)),
                    np.ones(len(first_idx)),
                    macro[:, first_idx],
                ],
                dtype=inputs.dtype,
            ),
            factor=np.array(factor),
            source=np.r_[
                characteristic_idx,
                [-1] * n_macro,
                np.tile(characteristic_idx, n_macro),
                n_characteristics + np.arange(len(industries)),
            ],
            offsets=np.ones(
                (n_rows, n_characteristics + len(industries) + 1), inputs.dtype
            ),
            groups=groups[order],
            order=order,
        )
        for _, span in features._spans():
            offsets = features.offsets[span, :-1]
            rows = order[span]
            offsets[:, :n_characteristics] = inputs[:n_characteristics, rows].T
            offsets[:, n_characteristics:] = inputs[-1, rows, None] == industries
            offsets -= offsets[0].copy()
        return features

    def __len__(self) -> int:
        return len(self.source)

    def suits_batches_of(self, n_rows: int) -> bool:
        """Return whether factored multiplication is cheaper than full expansion for batches of ``n_rows`` rows."""
        return n_rows >= _MIN_GROUP_ROWS * self.firsts.shape[1]

    def take(self, rows: np.ndarray) -> FactoredFeatures:
        """Select the features of the given rows, in the given order."""
        positions = self._places[rows]
        order = self.groups[positions].argsort(kind="stable")
        positions = positions[order]
        return replace(
            self,
            offsets=self.offsets.take(positions, axis=0),
            groups=self.groups[positions],
            order=order,
        )

    def less(self, center: np.ndarray) -> FactoredFeatures:
        return replace(self, firsts=self.firsts - center[:, None])

    def __rmatmul__(self, weights: np.ndarray) -> np.ndarray:
        by_factor = np.zeros(
            (len(self.factors), self.offsets.shape[1], len(weights)), self.offsets.dtype
        )
        by_factor[self.factor, self.source] = weights.T
        by_group = np.tensordot(self.factors.T, by_factor, 1)
        by_group[:, -1] = self.firsts.T @ weights.T
        outputs = np.empty((len(self.order), len(weights)), self.offsets.dtype)
        for group, span in self._spans():
            outputs[self.order[span]] = self.offsets[span] @ by_group[group]
        return outputs.T

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ features.T``, where ``weights`` has one column per data row."""
        weights = np.ascontiguousarray(weights.T)
        by_group = np.zeros(
            (self.firsts.shape[1], self.offsets.shape[1], weights.shape[1]),
            self.offsets.dtype,
        )
        for group, span in self._spans():
            by_group[group] = self.offsets[span].T @ weights.take(
                self.order[span], axis=0
            )
        return (
            np.tensordot(self.factors, by_group, 1)[self.factor, self.source]
            + self.firsts @ by_group[:, -1]
        ).T

    def cross_products(self, target: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the Gram matrix: the weighted sum of ``t t'`` over rows, where ``t = [1, *features, target]``."""
        width = self.offsets.shape[1]
        n_groups = self.firsts.shape[1]
        target = target[self.order]
        sqrt_weights = np.sqrt(weights[self.order])
        by_group = np.zeros((n_groups, width + 1, width + 1))
        for group, span in self._spans():
            rows = span.start + np.flatnonzero(sqrt_weights[span])
            terms = np.column_stack([target[rows], self.offsets.take(rows, axis=0)])
            terms *= sqrt_weights[rows, None]
            by_group[group] = terms.T @ terms
        factor = np.r_[0, self.factor, 1]
        source = np.r_[0, self.source + 1, 0]
        baselines = np.vstack([np.ones(n_groups), self.firsts, np.zeros(n_groups)])
        by_factors = np.tensordot(self.factors[:, None] * self.factors, by_group, 1)
        cross_terms = (
            self.factors[factor] * by_group[:, -1, source].T
            + baselines * by_group[:, -1, -1] / 2
        ) @ baselines.T
        return by_factors[factor[:, None], factor, source[:, None], source] + (
            cross_terms + cross_terms.T
        )

    def extremes(
        self, inputs: np.ndarray, layout: FeatureLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's exact minimum and maximum, given the inputs these features were built from."""
        n_characteristics = len(layout.characteristics)
        candidate_rows = []
        for _, span in self._spans():
            rows = self.order[span]
            characteristics = inputs[:n_characteristics, rows]
            candidate_rows += [
                rows[:1],
                rows[characteristics.argmin(axis=1)],
                rows[characteristics.argmax(axis=1)],
            ]
        candidates = layout.expand(
            inputs[
                :,
                np.concatenate(
                    [*candidate_rows, np.unique(inputs[-1], return_index=True)[1]]
                ),
            ]
        )
        return candidates.min(axis=1), candidates.max(axis=1)

    @cached_property
    def _places(self) -> np.ndarray:
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return inverse_order

    def _spans(self) -> Iterator[tuple[int, slice]]:
        bounds = self.groups.searchsorted(
            np.arange(self.firsts.shape[1] + 1, dtype=self.groups.dtype)
        ).tolist()
        return (
            (group, slice(start, stop))
            for group, (start, stop) in enumerate(pairwise(bounds))
            if start < stop
        )
