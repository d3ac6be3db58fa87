"""Compute unigram tokenizer token counts without materializing the tokens.

An Aho-Corasick automaton yields vocabulary matches ordered by end position, and a Viterbi
recursion keeps only the best score and the piece count at each position. No lattice or
backtracking is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession

from rankfold.llm.batches import (
    WordCache,
    split_words,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
)

# Unigram tokenizer conventions: the symbol that represents a space in a piece, and the penalty subtracted
# from the lowest piece score to score an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramVocabulary:
    """Vocabulary of scored pieces. The score of a segmentation is the sum of its piece scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it,
    consecutive unknown characters count as a single token.
    """

    def __init__(
        self, spark: SparkSession, scores: Mapping[str, float], byte_fallback: bool
    ):
        if not scores:
            raise ValueError("The vocabulary has no pieces")
        self._scores = spark.sparkContext.broadcast(dict(scores))
        self._byte_fallback = byte_fallback

    @classmethod
    def from_piece_model(
        cls, spark: SparkSession, path: str | Path
    ) -> UnigramVocabulary:
        """Load the regular pieces and scores from a SentencePiece model. Only the driver needs the file."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(spark, scores, byte_fallback=any(map(model.is_byte, ids)))

    def count_tokens(self, text: Column | str) -> Column:
        """Count the tokens in the highest-scoring segmentation of each text, without truncation.

        A leading space is added, with no other normalization. Null and empty texts have 0 tokens. Ties between
        paths to a position are broken in favor of the longer last piece, matching the reference tokenizers.
        Rows are counted independently, so duplicates get the same count and empty input produces empty output.
        """
        return map_texts(
            text,
            lambda: _TokenCounter(self._scores.value, self._byte_fallback).count_texts,
            "long",
        )


class _TokenCounter:
    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        scores = {
            piece.replace(SPACE_MARK, " "): score for piece, score in scores.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._separates = self._separating_pairs(scores)
        self._memo = WordCache(
            lambda words: pa.array(map(self._count, words.to_pylist()), pa.int64())
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        split_points = (
            np.flatnonzero(
                self._separates.take(data[:-1].astype(np.uint16) << 8 | data[1:])
            )
            + 1
        )
        words, word_offsets = split_words(data, offsets, split_points)
        return pa.array(
            np.diff(sizes_to_offsets(self._memo(words).to_numpy())[word_offsets])
        )

    def _separating_pairs(self, pieces: Iterable[str]) -> np.ndarray:
        """Build a lookup table of byte pairs that no token can span, so each side can be counted independently."""
        is_boundary = np.ones((256, 256), bool)
        if not self._byte_fallback:
            is_known = np.array(
                [byte < 128 and chr(byte) in self._alphabet for byte in range(256)]
            )
            is_boundary &= is_known[:, None] | is_known
        # 0xFF never occurs in UTF-8, so it is a safe delimiter. 0x80-0xBF are continuation bytes.
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
        is_boundary[piece_bytes[:-1], piece_bytes[1:]] = is_boundary[:, 0x80:0xC0] = (
            False
        )
        return is_boundary

    def _count(self, word: str) -> int:
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_matches(word)], key=lambda match: match[0]
            )
        # paths[i] holds the score, token count and last-step cost of the best path ending at character i.
        # The sentinel at index -1 is the empty path. Matches with the same end position arrive longest first.
        paths: list[tuple[float, int, int] | None] = [None] * len(word) + [(0.0, 0, 1)]
        for end, (length, score, cost) in matches:
            prev_score, prev_count, prev_cost = paths[end - length]
            best = paths[end]
            if best is None or prev_score + score > best[0]:
                paths[end] = (
                    prev_score + score,
                    prev_count + (cost or prev_cost),
                    cost,
                )
        return paths[len(word) - 1][1]

    def _unknown_matches(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return a match per unknown character. A cost of 0 adds a token only at the start of an unknown run."""
        return [
            (
                position,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for position, character in enumerate(word)
            if character not in self._alphabet
        ]
