"""Keeping the serving index current from the prediction log as it grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators import index_sync
from thermocline.plans.common import index_documents, sync_state
from thermocline.plans.index_store import create_index, read_index, read_state, upsert_index, write_state
from thermocline.sources import tables
from thermocline.sources.session import use_utc, work_folder
from thermocline.streaming.sinks import run_to_end, start


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    path = tables.table_path(folder, tables.PREDICTION_LOG)
    schema = spark.read.parquet(path).schema
    return tables.table_stream(spark, path, schema)


def start_index_upsert(spark: SparkSession, log_stream: DataFrame, index_path: str, checkpoint: str,
                       trigger: str | None = None):
    """Upsert each micro-batch of the log into the index (highest seq per key wins)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_index(spark, index_path, index_sync.winning_writes(batch))

    return start(log_stream, upsert, checkpoint, trigger=trigger)


def start_time_cursor_sync(spark: SparkSession, log_stream: DataFrame, index_path: str, state_path: str,
                           checkpoint: str, trigger: str | None = None):
    """One time-cursor pass per micro-batch: rows at or before the stored cursor are skipped."""

    def poll(batch: DataFrame, batch_id: int) -> None:
        state = read_state(spark.read.parquet(state_path))
        new_rows = index_sync.after_time_cursor(batch, state["last_value"])
        upsert_index(spark, index_path, index_sync.winning_writes(new_rows))
        advance = index_sync.advance_time_cursor(new_rows, state["last_value"]).first()
        if advance["rows_read"] > 0:
            write_state(spark, state_path, "timestamp", advance["next_cursor"], state["last_seq"])

    return start(log_stream, poll, checkpoint, trigger=trigger)


def stream_index_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole log into a copy of the index; returns the index afterwards."""
    root = work_folder(spark, "stream_index_upsert")
    create_index(index_documents(spark, folder), f"{root}/index")
    run_to_end(start_index_upsert(spark, _log_stream(spark, folder), f"{root}/index", f"{root}/checkpoint"))
    return read_index(spark, f"{root}/index")


def stream_time_cursor_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the time-cursor sync as a stream over the log; returns the index afterwards."""
    root = work_folder(spark, "stream_time_cursor_sync")
    state = read_state(sync_state(spark, folder))
    create_index(index_documents(spark, folder), f"{root}/index")
    write_state(spark, f"{root}/sync_state", "timestamp", state["last_value"], state["last_seq"])
    run_to_end(start_time_cursor_sync(spark, _log_stream(spark, folder), f"{root}/index", f"{root}/sync_state",
                                      f"{root}/checkpoint"))
    return read_index(spark, f"{root}/index")
