"""Sharding, caching, aggregation and scoring of panel data for the models."""

from __future__ import annotations

import math
import operator
import pickle
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.models.moments import Moments, merge_moments, iter_shard_moments
from rankfold.models.shard import (
    BLOCK_SCHEMA,
    CHUNK_ROWS,
    Shard,
    arrays_to_matrix,
    pack_block,
    unpack_shards,
)
from rankfold.operators.features import FeatureLayout
from rankfold.operators.folds import Fold
from rankfold.storage.cache import persist_df, unpersist_df

# Random sampling depends on the sharding, so the shard count must depend only on the row count.
_SHARD_ROWS = 65_536
_MIN_SHARD_ROWS = 4096
_SMALL_PANEL_SHARDS = 8
# Above this shard count, several shards may share a cached partition, and so one task and one partial aggregate.
_SINGLE_SHARD_PARTITIONS = 32
_SHARDS_PER_PARTITION = 4
# Above this task count, partitions are coalesced so that each task reads several.
_SINGLE_PARTITION_TASKS = 4096
_MAX_SHARDS_PER_TASK = 32
# Merged shards are read in hundreds of passes, so up to this many share a task, provided no core is left idle.
_PARTS_PER_PARTITION = 8
# Maximum number of partial aggregates merged by a single task or by the driver.
_MERGE_FAN_IN = 16
_PARTIAL_SCHEMA = "part int, sums binary"

PartialAggregates = Iterable[tuple[Hashable, Any]]


class Shards:
    """Numbered shards, cached on the first pass. Use as a context manager to unpersist them on exit.

    With ``cache=False``, every pass recomputes the shards, which suits data that is read only once.
    """

    def __init__(
        self,
        blocks_df: DataFrame,
        layout: FeatureLayout,
        n_shards: int,
        dtype: type = np.float64,
        n_partitions: int | None = None,
        cache: bool = True,
    ):
        self.spark = blocks_df.sparkSession
        self.layout = layout
        self.n_shards = n_shards
        self._blocks = persist_df(blocks_df) if cache else blocks_df
        self._dtype = dtype
        self._cache = cache
        self._n_partitions = n_partitions or n_shards
        self._n_tasks = min(
            self._n_partitions,
            max(_SINGLE_PARTITION_TASKS, n_shards // _MAX_SHARDS_PER_TASK),
        )
        self._is_cached = False
        self._cache_lock = threading.Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        unpersist_df(self._blocks)

    @property
    def cores(self) -> int:
        """The cluster's current default parallelism. It does not affect results."""
        return self.spark.sparkContext.defaultParallelism

    def _partitions_for(self, n_parts: int) -> int:
        """Return the partition count for the fewest full waves of tasks that the partition size limit allows."""
        return min(
            n_parts,
            self.cores * math.ceil(n_parts / (self.cores * _PARTS_PER_PARTITION)),
        )

    def map_shards(
        self, func: Callable[[Iterator[Shard]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each task's shards and return the output as a DataFrame."""
        layout = self.layout
        blocks_df = self._blocks
        dtype = self._dtype
        with self._cache_lock:
            if self._cache and not self._is_cached:
                blocks_df.count()
                self._is_cached = True
        if self._n_tasks < self._n_partitions:
            blocks_df = blocks_df.coalesce(self._n_tasks)
        return blocks_df.mapInArrow(
            lambda batches: func(unpack_shards(batches, layout, dtype)), schema
        )

    def regroup(
        self,
        n_shards: int,
        route: Callable[[Shard], Iterable[tuple[int, slice]]],
        dtype: type,
    ) -> Shards:
        """Shuffle rows into new shards. ``route`` maps each shard to ``(target shard ID, row slice)`` pairs."""
        layout = self.layout

        def split_shards(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
            for shard in shards:
                for target_id, rows in route(shard):
                    if rows.start < rows.stop:
                        block = pack_block(
                            target_id, shard.values[:, rows].astype(dtype)
                        )
                        yield block.append_column("origin", pa.array([shard.number]))

        def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in unpack_shards(batches, layout, dtype):
                yield pack_block(
                    shard.number,
                    shard.values.take(shard.years.argsort(kind="stable"), axis=1),
                )

        n_partitions = self._partitions_for(n_shards)
        shuffled_df = self.map_shards(
            split_shards, f"{BLOCK_SCHEMA}, origin long"
        ).repartitionById(n_partitions, F.col("shard"))
        blocks_df = (
            shuffled_df.sortWithinPartitions("shard", "origin")
            .drop("origin")
            .mapInArrow(merge_blocks, BLOCK_SCHEMA)
        )
        return Shards(blocks_df, layout, n_shards, dtype, n_partitions)

    def total(
        self,
        summarize: Callable[[Shard, Any], PartialAggregates],
        state: Any,
        merge: Callable[[Any, Any], Any] = operator.add,
    ) -> dict[Hashable, Any]:
        """Run ``summarize(shard, state)`` on all shards in one pass and reduce the results by key.

        ``state`` and the partial aggregates must be bounded by the model's size. Partial aggregates are
        merged within each task and then by tree reduction, in a deterministic order.
        """
        with broadcast_state(self.spark, state) as get_state:

            def aggregate_partition(
                shards: Iterator[Shard],
            ) -> Iterator[pa.RecordBatch]:
                task_state = get_state()
                yield _serialize_partial(
                    _reduce_by_key(
                        (
                            pair
                            for shard in shards
                            for pair in summarize(shard, task_state)
                        ),
                        merge,
                    )
                )

            partials_df, n_partials = (
                self.map_shards(aggregate_partition, _PARTIAL_SCHEMA),
                self._n_tasks,
            )
            while n_partials > _MERGE_FAN_IN:
                n_partials = math.ceil(n_partials / _MERGE_FAN_IN)
                partials_df = (
                    partials_df.repartitionById(n_partials, F.col("part"))
                    .sortWithinPartitions("part")
                    .mapInArrow(
                        lambda batches: iter(
                            [
                                _serialize_partial(
                                    _reduce_by_key(
                                        _deserialize_partials(batches), merge
                                    )
                                )
                            ]
                        ),
                        _PARTIAL_SCHEMA,
                    )
                )
            return _reduce_by_key(
                _deserialize_partials(partials_df.toArrow().to_batches()), merge
            )


class TrainingSet(Shards):
    """The training and validation ``rows`` of a panel's folds, sharded for repeated passes.

    Rows are hash-partitioned by stock and month to avoid skew from a large month, stock or industry.
    Each shard is sorted, so it is identical when recomputed after an executor is lost. Missing values
    are filled with 0.

    Only random sampling needs that shuffle. With ``sums_only``, a large panel is sharded within its input
    partitions instead. Rounding of sums then depends on the partitioning of ``rows``, which should be a scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        layout: FeatureLayout,
        last_fold: Fold,
        n_shards: int | None = None,
        sums_only: bool = False,
        cache: bool = True,
    ):
        n_shards = n_shards or max(
            math.ceil((last_fold.n_train + last_fold.n_validation) / _SHARD_ROWS),
            min(_SMALL_PANEL_SHARDS, last_fold.n_train // _MIN_SHARD_ROWS),
        )
        self.rows = rows.filter(f"year < {last_fold.test_year}")
        self._last_fold = last_fold
        self._entries = self.rows.selectExpr(
            "month_end",
            "permno",
            "year",
            f"concat(array(double(year), nvl(ret_excess, 0D)), {layout.inputs()}) AS entries",
        )
        self._sums_only = sums_only
        skip_shuffle = sums_only and n_shards > _SMALL_PANEL_SHARDS
        blocks_df, n_partitions = (
            _shard_within_partitions(self._entries)
            if skip_shuffle
            else _shard_by_hash(self._entries, n_shards)
        )
        super().__init__(
            blocks_df, layout, n_shards, n_partitions=n_partitions, cache=cache
        )
        self._moments: dict[Fold, Moments] = {}
        self._moments_lock = threading.Lock()

    def only(self, characteristics: Sequence[str]) -> TrainingSet:
        """Return a new training set over the same rows that reads only the given characteristics."""
        return TrainingSet(
            self.rows,
            FeatureLayout(characteristics),
            self._last_fold,
            self.n_shards,
            self._sums_only,
        )

    def parts(self, fold: Fold, n_parts: int, n_replicas: int) -> Shards:
        """Group the fold's rows into float32 parts by shard ID modulo ``n_parts``, with ``n_replicas`` copies of each.

        The result matches :meth:`regroup` but is read directly from the panel: the rows are shuffled once,
        and the source shards are neither built nor cached.
        """
        replicated_df = self._entries.filter(f"year < {fold.test_year}").selectExpr(
            "* EXCEPT (entries)",
            "CAST(entries AS array<float>) AS entries",
            f"{_shard_id_sql(self.n_shards)} AS origin",
            f"explode(sequence(0, {n_replicas - 1})) AS copy",
        )
        # Sorting is fastest when the leading key has high cardinality.
        sort_key = F.expr(f"(shard * 10000L + year) * {self.n_shards} + origin")
        n_partitions = self._partitions_for(n_parts * n_replicas)
        blocks_df = (
            replicated_df.selectExpr(
                "* EXCEPT (copy)", f"origin % {n_parts} * {n_replicas} + copy AS shard"
            )
            .repartitionById(n_partitions, F.col("shard"))
            .sortWithinPartitions(sort_key, "month_end", "permno")
            .select("shard", "entries")
            .mapInArrow(_pack_blocks, BLOCK_SCHEMA)
        )
        return Shards(
            blocks_df, self.layout, n_parts * n_replicas, np.float32, n_partitions
        )

    def moments(self, folds: Sequence[Fold]) -> dict[Fold, Moments]:
        """Return the means and covariances of each fold's training rows, using a single pass for all folds."""
        with self._moments_lock:
            pending = sorted(
                set(folds) - self._moments.keys(), key=lambda fold: fold.last_train_year
            )
            if pending:
                increments = self.total(_incremental_moments, pending, merge_moments)
                cumulative = None
                for fold in pending:
                    if fold.test_year in increments:
                        increment = increments[fold.test_year]
                        cumulative = (
                            increment
                            if cumulative is None
                            else merge_moments(cumulative, increment)
                        )
                    self._moments[fold] = Moments(cumulative)
            return {fold: self._moments[fold] for fold in folds}

    def first_rows(self, fold: Fold, n_rows: int) -> Shard:
        """Collect the fold's first ``n_rows`` training rows, ordered by month and stock."""
        head_df = (
            self._entries.filter(f"year <= {fold.last_train_year}")
            .orderBy("month_end", "permno")
            .limit(n_rows)
        )
        return Shard(
            0, np.array([row.entries for row in head_df.collect()]).T, self.layout
        )


@contextmanager
def broadcast_state(spark: SparkSession, state: Any) -> Iterator[Callable[[], Any]]:
    """Broadcast model state for the duration of a pass, yielding a function that tasks call to read it."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(state))
    try:
        yield lambda: pickle.loads(broadcast.value)
    finally:
        broadcast.destroy()


def with_predictions(
    rows: DataFrame,
    layout: FeatureLayout,
    predictors: Sequence[Callable[[np.ndarray], np.ndarray]],
) -> DataFrame:
    """Add a ``y_true`` column and a ``predictions`` array column with one element per predictor."""

    def predict(inputs: pa.Array) -> pa.Array:
        features = layout.expand(arrays_to_matrix(inputs))
        outputs = np.vstack([predictor(features) for predictor in predictors]).astype(
            float
        )
        if not np.isfinite(outputs).all():
            raise ArithmeticError("A model gave a prediction that is not finite")
        return pa.ListArray.from_arrays(
            np.arange(0, outputs.size + 1, len(outputs), np.int32), outputs.T.ravel()
        )

    return rows.withColumns(
        {
            "y_true": F.expr("nvl(ret_excess, 0D)"),
            "predictions": F.arrow_udf(predict, "array<double>")(
                F.expr(layout.inputs())
            ),
        }
    )


def _shard_id_sql(n_shards: int) -> str:
    return f"pmod(hash(permno, month_end), {n_shards})"


def _shard_by_hash(entries_df: DataFrame, n_shards: int) -> tuple[DataFrame, int]:
    """Hash-partition rows into sorted shards, returning the packed blocks and their partition count."""
    n_partitions = max(
        min(n_shards, _SINGLE_SHARD_PARTITIONS),
        math.ceil(n_shards / _SHARDS_PER_PARTITION),
    )
    blocks_df = (
        entries_df.selectExpr("*", f"{_shard_id_sql(n_shards)} AS shard")
        .repartitionById(n_partitions, F.col("shard"))
        .sortWithinPartitions("shard", "month_end", "permno")
        .select("shard", "entries")
        .mapInArrow(_pack_blocks, BLOCK_SCHEMA)
    )
    return blocks_df, n_partitions


def _shard_within_partitions(entries_df: DataFrame) -> tuple[DataFrame, int]:
    """Split each partition into shards of consecutive rows, returning the packed blocks and their partition count."""
    n_partitions = max(entries_df.rdd.getNumPartitions(), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, values in enumerate(_coalesce_batches(batches)):
            shard_id = index * n_partitions + TaskContext.get().partitionId()
            year_order = values[0].argsort(kind="stable")
            for start in range(0, len(year_order), CHUNK_ROWS):
                yield pack_block(
                    shard_id, values[:, year_order[start : start + CHUNK_ROWS]].copy()
                )

    return (
        entries_df.select("entries").mapInArrow(pack_partition, BLOCK_SCHEMA),
        n_partitions,
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Concatenate consecutive batches into matrices of roughly one shard each."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(arrays_to_matrix(batch["entries"]))
        n_rows += len(batch)
        if n_rows >= _SHARD_ROWS:
            yield np.hstack(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id, start, size in zip(
            *np.unique(batch["shard"], return_index=True, return_counts=True)
        ):
            yield pack_block(
                shard_id, arrays_to_matrix(batch["entries"].slice(start, size))
            )


def _incremental_moments(shard: Shard, folds: Sequence[Fold]) -> PartialAggregates:
    """Yield the moments of the training rows that each fold adds to the previous fold."""
    start = 0
    for fold in folds:
        stop = shard.training(fold).stop
        for partial_moments in iter_shard_moments(shard, slice(start, stop)):
            yield fold.test_year, partial_moments
        start = stop


def _reduce_by_key(
    pairs: PartialAggregates, merge: Callable[[Any, Any], Any]
) -> dict[Hashable, Any]:
    totals = {}
    for key, value in pairs:
        totals[key] = merge(totals[key], value) if key in totals else value
    return totals


def _serialize_partial(totals: dict[Hashable, Any]) -> pa.RecordBatch:
    schema = pa.schema({"part": pa.int32(), "sums": pa.binary()})
    return pa.record_batch(
        [[TaskContext.get().partitionId()], [pickle.dumps(totals)]], schema=schema
    )


def _deserialize_partials(batches: Iterable[pa.RecordBatch]) -> PartialAggregates:
    return (
        pair
        for batch in batches
        for payload in batch["sums"]
        for pair in pickle.loads(payload.as_buffer()).items()
    )
