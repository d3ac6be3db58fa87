"""Run a vectorized function over a text column in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Kernel = Callable[[pa.Array], pa.Array]

# Kernels need tens of bytes of working memory per byte of text, so slices are much smaller than a full batch.
_MAX_SLICE_BYTES = 1 << 20


def map_texts(
    text: Column | str, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel, created once per task, to the full text of each row.

    Nulls are passed to the kernel as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for texts in slice_by_bytes(batch, pc.binary_length(batch)):
                yield kernel(texts.fill_null("").cast(pa.string()))

    return F.arrow_udf(apply_kernel, return_type)(F.make_valid_utf8(text))


def slice_by_bytes(rows: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    return (
        rows[chunk]
        for chunk in chunk_by_size(sizes.fill_null(0).to_numpy(), _MAX_SLICE_BYTES)
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous chunks, each exceeding ``limit`` by at most the size of its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
    return list(map(slice, boundaries, boundaries[1:]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of a string or binary array and each row's offsets into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array as a zero-copy view of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split flattened texts at ``split_points`` and return (all words, each text's offsets into the words)."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Memoizes an expensive function per distinct word, caching up to ``max_bytes`` of words and results."""

    def __init__(self, compute: Kernel, max_bytes: int = 12 << 20):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._answers = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Build the hash table on the few requested words and probe it with the cached ones, to keep it small.
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        results = pa.concat_arrays([self._answers, self._compute(cache_misses)])
        if self._words.nbytes + cache_misses.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._answers = (
                pa.concat_arrays([self._words, cache_misses]),
                results,
            )
        return results.take(cache_indices[encoded.indices.to_numpy()])
