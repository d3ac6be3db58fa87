"""A linear-chain conditional random field (Lafferty et al., 2001) that tags words as inside or outside a span.

A tag sequence's score is the sum of its tagged words' feature weights, plus a transition weight (coupling)
per adjacent tagged pair. This is fully general for two tags, and the all-outside sequence scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rankfold.llm.batches import chunk_by_size
from rankfold.llm.words import WordBatch, mix_hashes

FEATURE_BITS = 21

# Probabilities saturate beyond these log odds, and clipping prevents overflow in the products.
_MAX_LOG_ODDS = 50.0
_WORDS_PER_BATCH = 1 << 15


class Marginals(NamedTuple):
    """Per-word marginal probabilities: that the word is tagged, and that both it and the previous word are."""

    tagged: np.ndarray
    both: np.ndarray


def forward_backward(scores: np.ndarray, couplings: np.ndarray) -> Marginals:
    """Compute exact marginals. ``couplings[i]`` is the transition weight into word i; 0 separates two chains."""
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.exp(couplings)
    forward_odds = odds * _forward_messages(odds, transitions[1:])
    posterior_odds = (
        forward_odds * _forward_messages(odds[::-1], transitions[:0:-1])[::-1]
    )
    tag_probs = posterior_odds / (1 + posterior_odds)
    prev_odds = np.roll(forward_odds, 1) * transitions
    return Marginals(tag_probs, tag_probs * prev_odds / (1 + prev_odds))


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each word's forward message, the factor by which all preceding words scale its odds."""
    messages = np.ones(len(odds))
    messages[1:] = _scan_mobius_maps(
        transitions * odds[:-1], np.ones(len(transitions)), odds[:-1]
    )
    return messages


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence x -> (a x + b) / (c x + 1) from x = 1 as a prefix scan.

    Mobius maps are closed under composition, so composing pairs halves the chain and avoids a per-word loop.
    """
    if len(a) < 2:
        return (a + b) / (c + 1)
    (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
        x[1::2] for x in (a, b, c)
    )
    scale = 1 / (c2 * b1 + 1)
    values = np.ones(len(a) + 1)
    values[2::2] = _scan_mobius_maps(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    prev_values = values[:-1:2]
    values[1::2] = (a[::2] * prev_values + b[::2]) / (c[::2] * prev_values + 1)
    return values[1:]


def hash_features(words: WordBatch) -> Iterator[np.ndarray]:
    """Yield hashed feature indices for each word, its prefixes and suffix, and the previous and next words."""
    has_prev = words.continues
    prev_hashes = np.roll(words.whole, 1) * has_prev
    next_hashes = np.roll(words.whole * has_prev, -1)
    for salt, hashes in enumerate(
        [words.whole, *words.prefixes, words.suffix, prev_hashes, next_hashes]
    ):
        yield (mix_hashes(hashes, salt) >> (64 - FEATURE_BITS)).astype(np.int32)


@dataclass
class Tagger:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return each word's marginal probability of being tagged."""
        batches = self.marginals_by_run(words, list(hash_features(words)))
        return np.concatenate([[], *(marginals.tagged for _, marginals in batches)])

    def marginals_by_run(
        self, words: WordBatch, features: list[np.ndarray]
    ) -> Iterator[tuple[slice, Marginals]]:
        """Run forward-backward on small batches of complete texts to bound memory usage."""
        has_prev = words.continues
        for text_slice in chunk_by_size(words.counts, _WORDS_PER_BATCH):
            batch = slice(words.first[text_slice.start], words.first[text_slice.stop])
            scores = self.bias + np.sum(
                [self.weights.take(idx[batch]) for idx in features], axis=0, dtype=float
            )
            yield batch, forward_backward(scores, self.coupling * has_prev[batch])


def fit_tagger(
    words: WordBatch, tags: np.ndarray, l2_reg: float = 0.3, n_epochs: int = 16
) -> Tagger:
    """Maximize the L2-regularized likelihood of the boolean ``tags`` using damped diagonal Newton steps."""
    features = list(hash_features(words))
    has_prev = words.continues
    is_active = np.zeros(1 << FEATURE_BITS, bool)
    for idx in features:
        is_active[idx] = True
    for idx in features:
        idx[:] = np.cumsum(is_active, dtype=np.int32)[idx] - 1
    tagged_pairs = tags & np.roll(tags, 1)
    tagger = Tagger(
        np.zeros(is_active.sum()), np.log((tags.sum() + 0.5) / (len(tags) + 1)), 0.0
    )

    def compute_newton_step(derivs: np.ndarray, params: np.ndarray) -> np.ndarray:
        # Damp the step: all of a word's feature weights update at once and would otherwise overshoot.
        return np.clip(
            (derivs.real - l2_reg * params)
            / (0.6 * len(features) * derivs.imag + l2_reg),
            -0.5,
            0.5,
        )

    for _ in range(n_epochs):
        weight_derivs = np.zeros(len(tagger.weights), complex)
        bias_derivs = 0j
        coupling_derivs = 0j
        for batch, expected in tagger.marginals_by_run(words, features):
            word_derivs = _derivatives(tags[batch], expected.tagged)
            for idx in features:
                np.add.at(weight_derivs, idx[batch].astype(np.intp), word_derivs)
            bias_derivs += word_derivs.sum()
            coupling_derivs += _derivatives(tagged_pairs[batch], expected.both)[
                has_prev[batch]
            ].sum()
        tagger.weights += compute_newton_step(weight_derivs, tagger.weights)
        tagger.bias += compute_newton_step(bias_derivs, 0)
        tagger.coupling += compute_newton_step(coupling_derivs, tagger.coupling)
    full_weights = np.zeros(len(is_active), np.float32)
    full_weights[is_active] = tagger.weights
    return Tagger(full_weights, tagger.bias, tagger.coupling)


def _derivatives(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the gradient (real part) and curvature (imaginary part), so one addition accumulates both."""
    return observed - expected + 1j * (expected * (1 - expected))
