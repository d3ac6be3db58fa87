"""Tests that streaming output matches batch output across micro-batch splits, restarts and replays."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rankfold import streaming
from rankfold.operators.accuracy import error_sums, cumulative_r2
from rankfold.plans.returns import RETURN_COLUMNS
from rankfold.plans.signals import count_observed, get_required_signals, read_crosswalk
from rankfold.queries import portfolios_sql, prices_sql, signals_sql
from rankfold.sources import RawTables, schemas
from rankfold.storage.files import Folder
from tests.awkward_tables import write_table
from tests.support import assert_same_rows, month_end, run_sql


@pytest.fixture
def raw(spark, awkward_data) -> RawTables:
    return RawTables(spark, awkward_data)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream a source in two micro-batches, crash between the second write and its checkpoint commit, then restart."""

    def run_with_restart(source, table, start_query) -> None:
        input_dir = tmp_path / "arrivals"
        rows = pq.read_table(source.path)
        original_publish = Folder.publish_text
        input_dir.mkdir()

        def process_available_files() -> None:
            start_query(
                streaming.read_deliveries(
                    spark, str(input_dir), source.schema, files_per_batch=1
                )
            ).awaitTermination()

        def publish_then_fail(target, name, text):
            original_publish(target, name, text)
            if target.path == table.path:
                raise OSError("stopped")

        pq.write_table(rows[: len(rows) // 2], input_dir / "first.parquet")
        process_available_files()
        pq.write_table(rows[len(rows) // 2 :], input_dir / "second.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Folder, "publish_text", publish_then_fail)
            process_available_files()
        pq.write_table(rows[:0], input_dir / "empty.parquet")
        process_available_files()

    return run_with_restart


def test_streaming_returns_match_batch(raw, awkward_data, workspace, deliver):
    table = workspace.table("returns")
    deliver(
        raw.prices,
        table,
        lambda stream_df: streaming.maintain_returns(
            stream_df, raw.listings.read(), table
        ),
    )
    assert_same_rows(
        table.read().select(*RETURN_COLUMNS),
        run_sql(prices_sql.RETURNS_EXTRACT, awkward_data),
    )


def test_streaming_signals_match_batch(raw, awkward_data, workspace, deliver):
    table = workspace.table("signals")
    signal_names = get_required_signals(read_crosswalk(raw))
    deliver(
        raw.signals,
        table,
        lambda stream_df: streaming.maintain_signals(stream_df, signal_names, table),
    )
    assert_same_rows(
        count_observed(table.read()), run_sql(signals_sql.MERGE_SIGNALS, awkward_data)
    )


def test_streaming_r2_matches_batch(raw, workspace, deliver):
    table = workspace.table("r2")
    deliver(
        raw.forecasts, table, lambda stream_df: streaming.maintain_r2(stream_df, table)
    )
    assert_same_rows(
        table.read(),
        cumulative_r2(error_sums(raw.forecasts.read(), ["model_name", "month_end"])),
    )


def test_streaming_long_short_matches_batch(raw, awkward_data, workspace, deliver):
    table = workspace.table("spreads")
    history_table = workspace.table("history")
    deliver(
        raw.forecasts,
        table,
        lambda stream_df: streaming.maintain_long_short(
            stream_df, history_table, table
        ),
    )
    assert_same_rows(table.read(), run_sql(portfolios_sql.LONG_SHORT, awkward_data))


def test_late_record_can_delete_its_month_without_affecting_others(
    spark, workspace, tmp_path
):
    table = workspace.table("spreads")
    input_dir = tmp_path / "arrivals"
    january = month_end(2010, 1)
    february = month_end(2010, 2)

    def ingest_and_get_months(name: str, rows: list[tuple]) -> set:
        write_table(input_dir, name, schemas.FORECASTS_SCHEMA, rows)
        stream_df = streaming.read_deliveries(
            spark, str(input_dir), schemas.FORECASTS_SCHEMA
        )
        streaming.maintain_long_short(
            stream_df, workspace.table("history"), table
        ).awaitTermination()
        return {row.month_end for row in table.read().collect()}

    on_time_rows = [
        ("m", permno, month, 1.0, 0.01, float(permno))
        for permno in range(20)
        for month in (january, february)
    ]
    assert ingest_and_get_months("on_time", on_time_rows) == {january, february}
    assert ingest_and_get_months("late", [("m", 99, january, 1.0, None, 99.0)]) == {
        february
    }
