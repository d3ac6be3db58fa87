"""Compute accuracy and portfolio returns from a stream of predictions with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankfold.operators.accuracy import error_sums, cumulative_r2
from rankfold.operators.joins import broadcast_if_small
from rankfold.operators.portfolios import compute_bucket_returns, compute_long_short
from rankfold.storage import StoredTable, materialize
from rankfold.streaming.deliveries import start_table_stream

_GROUP_KEYS = ["model_name", "month_end"]


def maintain_r2(
    predictions_df: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates each model's monthly and cumulative value-weighted R-squared.

    The streaming state is one row of sums per model and month, regardless of the number of stocks. A late
    row changes all subsequent cumulative values, so each micro-batch rewrites the small table from that state.
    """

    def write_batch(sums_df: DataFrame, _: int) -> None:
        table.write(cumulative_r2(sums_df))

    return start_table_stream(
        error_sums(predictions_df, _GROUP_KEYS),
        table,
        write_batch,
        interval,
        output_mode="complete",
    )


def maintain_long_short(
    predictions_df: DataFrame,
    history_table: StoredTable,
    table: StoredTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates each model's monthly long-short return.

    A late row can shift every bucket boundary in its month, so compact streaming state is not enough.
    Each micro-batch is written to ``history_table``, partitioned by year and batch ID so that replays are
    idempotent. The affected model-months are then re-bucketed from their full history, and their results
    are replaced or removed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.selectExpr(
            "*", "year(month_end) AS year", f"{batch_id}L AS batch"
        )
        if not history_table.exists():
            history_table.start_empty(tagged_df.schema, ["year", "batch"])
        history_df = history_table.replace_partitions(tagged_df).read()
        keys_df = materialize(
            history_df.filter(f"batch = {batch_id}")
            .select(*_GROUP_KEYS, "year")
            .distinct()
        )
        counts_by_year = dict(keys_df.groupBy("year").count().collect())
        keys_df = broadcast_if_small(keys_df.drop("year"), sum(counts_by_year.values()))
        affected_df = history_df.filter(F.col("year").isin(list(counts_by_year))).join(
            keys_df, _GROUP_KEYS, "left_semi"
        )
        result_df = compute_long_short(compute_bucket_returns(affected_df))
        if table.exists():
            result_df = result_df.unionByName(
                table.read().join(keys_df, _GROUP_KEYS, "left_anti")
            )
        table.write(result_df)

    return start_table_stream(predictions_df, table, write_batch, interval)
