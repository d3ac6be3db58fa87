"""In-memory shards of the training set and their binary serialization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa

from rankfold.functions.frames import field_names
from rankfold.models.factored import FactoredFeatures
from rankfold.operators.features import FeatureLayout
from rankfold.operators.folds import Fold

# Rows per feature expansion chunk; small enough for the result to fit in the CPU cache.
CHUNK_ROWS = 4096
BLOCK_SCHEMA = "shard int, n_rows int, firsts binary, varies binary, block binary"


class Shard:
    """A bounded subset of the rows, sorted by year. Matrices have one column per data row."""

    def __init__(self, shard_id: int, values: np.ndarray, layout: FeatureLayout):
        self.number = shard_id
        self.values = values
        self.layout = layout
        self.years = values[0]
        self.target = values[1]
        self.inputs = values[2:]

    def rows_before(self, year: int) -> int:
        return int(self.years.searchsorted(year))

    def training(self, fold: Fold) -> slice:
        return slice(0, self.rows_before(fold.last_train_year + 1))

    def validation(self, fold: Fold) -> slice:
        return slice(
            self.rows_before(fold.last_train_year + 1), self.rows_before(fold.test_year)
        )

    def factored(self, rows: slice) -> FactoredFeatures | None:
        """Return the given rows' features in factored form, or ``None`` if :meth:`pieces` is cheaper."""
        return FactoredFeatures.of(self.layout, self.inputs[:, rows])

    def pieces(
        self, rows: slice, size: int = CHUNK_ROWS, dtype: type = np.float64
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the expanded features and target of the given rows, in chunks of up to ``size`` rows."""
        for start in range(rows.start, rows.stop, size):
            chunk = slice(start, min(start + size, rows.stop))
            yield self.layout.expand(
                self.inputs[:, chunk].astype(dtype, copy=False)
            ), self.target[chunk]


def arrays_to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one column per input row."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1).T


def pack_block(shard_id: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize a block of a shard's rows to binary, so later passes avoid row-by-row conversion.

    Values that are constant within the block, such as one month's macro series, are stored only once.
    """
    bits = values.view(f"u{values.itemsize}")
    is_varying = (bits != bits[:, :1]).any(axis=1)
    int_columns = [
        pa.array([value], pa.int32()) for value in (shard_id, values.shape[1])
    ]
    binary_columns = [
        pa.array([array.tobytes()], pa.binary())
        for array in (values[:, 0], is_varying, values[is_varying])
    ]
    return pa.record_batch(
        [*int_columns, *binary_columns], names=field_names(BLOCK_SCHEMA)
    )


def unpack_shards(
    batches: Iterable[pa.RecordBatch], layout: FeatureLayout, dtype: type
) -> Iterator[Shard]:
    """Deserialize a task's blocks into shards, one shard at a time."""
    blocks = (block for batch in batches for block in zip(*batch.columns))
    for shard_id, shard_blocks in groupby(blocks, key=lambda block: block[0].as_py()):
        yield Shard(shard_id, _concat_blocks(list(shard_blocks), dtype), layout)


def _concat_blocks(blocks: Sequence[tuple[pa.Scalar, ...]], dtype: type) -> np.ndarray:
    offsets = [0, *accumulate(n_rows.as_py() for _, n_rows, *_ in blocks)]
    *_, mask_bytes, _ = blocks[0]
    values = np.empty((len(mask_bytes.as_buffer()), offsets[-1]), dtype)
    for (*_, first_row, mask_bytes, block), (start, stop) in zip(
        blocks, pairwise(offsets)
    ):
        is_varying = np.frombuffer(mask_bytes.as_buffer(), bool)
        values[~is_varying, start:stop] = np.frombuffer(first_row.as_buffer(), dtype)[
            ~is_varying, None
        ]
        values[is_varying, start:stop] = np.frombuffer(
            block.as_buffer(), dtype
        ).reshape(-1, stop - start)
    return values
