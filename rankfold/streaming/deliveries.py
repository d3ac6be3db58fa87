"""Stream files from an input directory and write micro-batches to a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankfold.functions.numbers import nan_to_null
from rankfold.storage import StoredTable, scratch_scope


def read_deliveries(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` with an explicit schema, converting NaN to null."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_to_null(reader.parquet(input_dir))


def start_table_stream(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch and checkpoints under the table's path.

    With a trigger ``interval`` such as ``"10 minutes"``, the query runs until stopped. Otherwise it
    processes all available data and terminates. Spark replays the last micro-batch after a failure, so
    ``write_batch`` must be idempotent.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", f"{table.path}/progress")
        .trigger(**trigger)
        .start()
    )
