"""Derive weak word-level labels from document-level labels to train a span tagger."""

from __future__ import annotations

import numpy as np

from rankfold.llm.words import WordBatch, mix_hashes

# Minimum ratio of a cue's per-word frequency in positive texts to its frequency in negative texts.
MIN_LIFT = 20.0
MIN_TEXTS = 3

_SKETCH_SIZE = 16


def distinct_text_mask(words: WordBatch, labels: np.ndarray) -> np.ndarray:
    """Return a mask that excludes near-duplicates of earlier texts with the same label.

    Without deduplication, every word of a repeated text would look like a cue. A text is a near-duplicate
    if most of its smallest word trigram hashes (a bottom-k sketch) have already been seen.
    """
    trigrams = (
        mix_hashes(words.whole, 0)
        + mix_hashes(np.roll(words.whole, -1), 1)
        + mix_hashes(np.roll(words.whole, -2), 2)
    )
    seen = {False: set(), True: set()}
    is_distinct = np.zeros(len(labels), bool)
    for text_id, (start, end) in enumerate(zip(words.first, words.first[1:])):
        sketch = set(
            np.unique(trigrams[start : max(start, end - 2)])[:_SKETCH_SIZE].tolist()
        )
        is_distinct[text_id] = 2 * len(sketch & seen[labels[text_id]]) <= len(sketch)
        seen[labels[text_id]] |= sketch
    return is_distinct


def tag_cues(words: WordBatch, labels: np.ndarray) -> np.ndarray:
    """Tag each word in a positive text if the word or one of its prefixes is a cue.

    A cue occurs almost exclusively in positive texts and is significant after multiple-testing correction.
    """
    is_positive = labels[words.owners]
    if is_positive.all() or not is_positive.any():
        return np.zeros(len(is_positive), bool)
    # Count each word once per text, so a prefix gains weight from distinct words but not from repetition.
    unique_idx = np.unique(
        mix_hashes(words.whole, 0) + words.owners.astype(np.uint64), return_index=True
    )[1]
    cues = [
        _cue_mask(hashes, unique_idx, words.owners[unique_idx], labels)
        for hashes in (words.whole, *words.prefixes)
    ]
    return np.any(cues, axis=0) & is_positive


def _cue_mask(
    hashes: np.ndarray, unique_idx: np.ndarray, text_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    term_ids = np.unique(hashes, return_inverse=True)[1]
    occurrences = term_ids[unique_idx]
    is_positive = labels[text_ids]
    pos_rate = is_positive.mean()
    n_total = np.bincount(occurrences)
    n_pos = np.bincount(occurrences, is_positive)
    n_neg = n_total - n_pos
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) / (n_total * rate))
        for n, rate in ((n_pos, pos_rate), (n_neg, 1 - pos_rate))
    )
    pos_term_ids = np.unique_counts(
        (occurrences * len(labels) + text_ids)[is_positive]
    ).values // len(labels)
    has_min_support = np.bincount(pos_term_ids, minlength=len(n_total)) >= MIN_TEXTS
    is_significant = log_likelihood_ratio > np.log(
        1 + np.count_nonzero(n_total >= MIN_TEXTS)
    )
    return (
        has_min_support
        & is_significant
        & (n_pos * (1 - pos_rate) >= MIN_LIFT * n_neg * pos_rate)
    )[term_ids]
