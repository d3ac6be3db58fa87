"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

Every function maps one row to one row without a shuffle, so duplicates are preserved and empty input
yields empty output. A null text or id list is treated as empty. Texts are never truncated, and there
are no special tokens: special-token strings are encoded as ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from rankfold.llm.batches import (
    WordCache,
    array_from_bytes,
    split_words,
    flatten_bytes,
    build_list_array,
    map_texts,
    sizes_to_offsets,
    slice_by_bytes,
)

# The possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
_WORDS_PER_SEQUENCE = 64
_SEQUENCES_PER_CALL = 128


def build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(fallback_chars)
        for byte in range(256)
    ]


class ByteBpe:
    """A BPE vocabulary over :func:`build_byte_alphabet` characters. A token's index is its id and merge rank."""

    def __init__(self, spark: SparkSession, tokens: Sequence[str]):
        if not set(build_byte_alphabet()) <= set(tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = spark.sparkContext.broadcast(list(tokens))

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str | Path) -> ByteBpe:
        """Load a vocabulary with one base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        alphabet = build_byte_alphabet()
        return cls(
            spark,
            [
                by_rank[rank].decode("latin-1").translate(alphabet)
                for rank in range(len(by_rank))
            ],
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of token ``ids`` and their character offsets, ``starts`` and exclusive ``ends``.

        If a character is split across tokens, each token's offsets cover the whole character.
        """
        return_type = "ids array<int>, starts array<int>, ends array<int>"
        return map_texts(
            text, lambda: _Encoder(self._tokens.value).with_offsets, return_type
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into a struct of raw ``bytes`` and ``text``.

        Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored.
        Truncated characters and null or unknown ids decode to U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(self._tokens.value)
            for batch in batches:
                yield from map(
                    decoder.with_text,
                    slice_by_bytes(batch, pc.list_value_length(batch)),
                )

        return F.arrow_udf(decode_batches, "bytes binary, text string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode text and decode the resulting ids in one pass.

        Returns a struct of ``ids``, ``packed_ids`` (the same ids as little-endian uint32, the format
        training data loaders expect) and the ``decoded`` bytes.
        """
        return_type = "ids array<int>, packed_ids binary, decoded binary"
        return map_texts(
            text, lambda: _Encoder(self._tokens.value).round_trip, return_type
        )


class _Decoder:
    def __init__(self, tokens: list[str]):
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }
        token_bytes = [
            token.translate(char_to_byte).encode("latin-1") for token in tokens
        ]
        self._unknown = len(tokens)
        self._bytes = pa.array([*token_bytes, "\ufffd".encode()], pa.binary())
        self.sizes = pc.binary_length(self._bytes).to_numpy()

    def to_bytes(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, token_offsets = flatten_bytes(
            self._bytes.take(flat_ids.clip(-1, self._unknown) % len(self._bytes))
        )
        row_offsets = sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return array_from_bytes(data, token_offsets[row_offsets], pa.binary())

    def with_text(self, ids: pa.ListArray) -> pa.StructArray:
        data = self.to_bytes(ids)
        texts = pa.array(
            [row.decode(errors="replace") for row in data.to_pylist()], pa.string()
        )
        return pa.StructArray.from_arrays([data, texts], ["bytes", "text"])


def _leading_space_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, where the pre-tokenizer regex always splits."""
    mask = np.append(
        (data[:-1] == 32)
        & ~np.isin(data[1:], np.frombuffer(_WHITESPACE_LEAD_BYTES, np.uint8)),
        [False, False],
    )
    mask[offsets - 1] = False
    return mask


def _letter_run_ends(data: np.ndarray) -> np.ndarray:
    """Return positions where an ASCII non-letter follows an ASCII letter. The pre-tokenizer always splits there."""
    is_letter = (data | 32) - 97 < 26
    return np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)) + 1


class _Encoder:
    """Splits texts into words whose encoding is context-independent, and encodes each distinct word once."""

    def __init__(self, tokens: list[str]):
        # A Spark task has one core, but by default the library starts a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ranks = {token: rank for rank, token in enumerate(tokens)}
        splits = (
            (token[:i], token[i:]) for token in tokens for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        self._tokenizer = Tokenizer(
            models.BPE(ranks, merges, ignore_merges=True, cache_capacity=0)
        )
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._decoder = _Decoder(tokens)
        self._memo = WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # To reduce per-sequence overhead, concatenate words that the pre-tokenizer will split again.
        data, offsets = flatten_bytes(words)
        is_boundary = ~_leading_space_mask(data, offsets)[offsets]
        is_boundary[::_WORDS_PER_SEQUENCE] = True
        batches = batched(
            array_from_bytes(data, offsets[is_boundary], pa.string()).to_pylist(),
            _SEQUENCES_PER_CALL,
        )
        encodings = chain.from_iterable(map(self._tokenizer.encode_batch_fast, batches))
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return build_list_array(
            np.searchsorted(sizes_to_offsets(self._decoder.sizes[ids]), offsets), ids
        )

    def to_ids(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        split_points = np.append(
            np.flatnonzero(_leading_space_mask(data, offsets)), _letter_run_ends(data)
        )
        words, row_offsets = split_words(data, offsets, split_points)
        ids_by_word = self._memo(words)
        return build_list_array(
            ids_by_word.offsets.to_numpy()[row_offsets], ids_by_word.values
        )

    def with_offsets(self, texts: pa.Array) -> pa.StructArray:
        ids = self.to_ids(texts)
        data, offsets = flatten_bytes(texts)
        row_offsets = ids.offsets.to_numpy()
        token_offsets = sizes_to_offsets(self._decoder.sizes[ids.values.to_numpy()])
        cumulative_chars = sizes_to_offsets(data & 0xC0 != 0x80)
        row_char_starts = np.repeat(
            cumulative_chars[offsets[:-1]], np.diff(row_offsets)
        )
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - row_char_starts
        ends = cumulative_chars[token_offsets[1:]] - row_char_starts
        spans = [
            build_list_array(row_offsets, bounds.astype(np.int32))
            for bounds in (starts, ends)
        ]
        return pa.StructArray.from_arrays([ids, *spans], ["ids", "starts", "ends"])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.to_ids(texts)
        packed = array_from_bytes(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy(), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [ids, packed, self._decoder.to_bytes(ids)], ["ids", "packed_ids", "decoded"]
        )
