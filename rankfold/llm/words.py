"""Split batches of texts into words, with character offsets and hashed word features."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rankfold.llm.batches import sizes_to_offsets, chunk_by_size

PREFIX_LENGTHS = (4, 5, 7)
SUFFIX_LENGTH = 4

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_BASE = 0x9E37_79B9_7F4A_7C15
_CHARS_PER_BATCH = 1 << 18
_UNSEEN = np.iinfo(np.uint32).max


def mix_hashes(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Apply a salted bit-mixing function to 64-bit hashes."""
    salted = (hashes + np.uint64(salt)) * np.uint64(_HASH_BASE)
    return (salted ^ (salted >> 32)) * np.uint64(_HASH_BASE)


@dataclass
class WordBatch:
    """Flattened words of a batch of texts. The words of text i are at indices ``first[i]:first[i + 1]``."""

    first: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    whole: np.ndarray
    prefixes: list[np.ndarray]
    suffix: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def continues(self) -> np.ndarray:
        """Whether each word follows another in the same text."""
        return np.diff(self.owners, prepend=-1) == 0

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.first) - 1).astype(float)


class WordSplitter:
    """Splits text into words (runs of Unicode letters, marks and digits) with case-insensitive hashes."""

    def __init__(self) -> None:
        self._folded = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)
        self._powers = self._inverses = np.empty(0, np.uint64)

    def split(self, texts: Sequence[str]) -> WordBatch:
        """Split texts into words in chunks, since per-character arrays use far more memory than per-word arrays."""
        chunks = chunk_by_size(
            np.fromiter(map(len, texts), np.int64), _CHARS_PER_BATCH
        ) or [slice(0)]
        results = (self._split(texts[chunk]) for chunk in chunks)
        counts, starts, ends, word_hashes, suffix, *prefixes = map(
            np.concatenate, zip(*results)
        )
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        return WordBatch(
            sizes_to_offsets(counts),
            text_ids,
            starts,
            ends,
            word_hashes,
            prefixes,
            suffix,
        )

    def _split(self, texts: Sequence[str]) -> list[np.ndarray]:
        code_points = self._fold(
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        )
        text_offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64) + 1) + 1
        boundaries = np.flatnonzero(np.diff(code_points != 0)) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        counts = np.diff(np.searchsorted(starts, text_offsets))

        # Polynomial rolling hash: a single cumulative sum gives the hash of any substring.
        self._extend_powers(len(code_points))
        cumulative = np.cumulative_sum(
            code_points * self._powers[: len(code_points)], include_initial=True
        )

        def hash_substrings(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            return (cumulative[end] - cumulative[begin]) * self._inverses[begin]

        prefixes = [
            hash_substrings(starts, np.minimum(starts + length, ends))
            for length in PREFIX_LENGTHS
        ]
        suffix = hash_substrings(np.maximum(starts, ends - SUFFIX_LENGTH), ends)
        offsets = (
            (boundary - np.repeat(text_offsets[:-1], counts)).astype(np.int32)
            for boundary in (starts, ends)
        )
        return [counts, *offsets, hash_substrings(starts, ends), suffix, *prefixes]

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase code points and map non-word characters to 0, using a lazily populated lookup table."""
        folded = self._folded[code_points]
        unseen = np.unique(code_points[folded == _UNSEEN])
        for character in map(chr, unseen):
            is_word_char = unicodedata.category(character)[0] in "LMN"
            self._folded[ord(character)] = (
                ord(character.lower()[0]) if is_word_char else 0
            )
        return self._folded[code_points] if len(unseen) else folded

    def _extend_powers(self, length: int) -> None:
        if len(self._powers) < length:
            bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            self._powers, self._inverses = (
                np.full(length + length // 4, base, np.uint64).cumprod()
                for base in bases
            )
