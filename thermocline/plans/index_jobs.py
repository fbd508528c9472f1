"""Sync passes from the prediction log into the keyed serving index.

A pass reads the rows past the stored cursor, keeps the last write per
document key, upserts them, and only then stores the advanced cursor. The jobs
below start from a copy of the given index and cursor, kept in a work folder,
so the stored inputs are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import index_sync
from thermocline.plans.common import index_documents, prediction_log, sync_state
from thermocline.plans.index_store import create_index, read_index, read_state, upsert_index, write_state
from thermocline.sources.session import work_folder
from thermocline.sources.tables import path_exists


def time_cursor_pass(spark: SparkSession, log: DataFrame, index_path: str, state_path: str,
                     previous: dt.datetime, last_seq: int | None = None):
    """One pass with the event-time cursor; returns the cursor-advance row."""
    new_rows = index_sync.after_time_cursor(log, previous)
    # The cursor comes first: rows that arrive during the pass are left to the next one.
    advance = index_sync.advance_time_cursor(new_rows, previous).first()
    seen = new_rows.where(F.col("timestamp") <= F.lit(advance["next_cursor"]))
    upsert_index(spark, index_path, index_sync.winning_writes(seen))
    if advance["rows_read"] > 0 or not path_exists(spark, state_path):
        write_state(spark, state_path, "timestamp", advance["next_cursor"], last_seq)
    return advance


def seq_cursor_pass(spark: SparkSession, log: DataFrame, index_path: str, state_path: str,
                    last_seq: int, last_value: dt.datetime | None = None) -> int:
    """One pass with the write-order cursor; returns the new ``last_seq``."""
    new_rows = index_sync.after_seq_cursor(log, last_seq)
    top = new_rows.agg(F.max("seq")).first()[0]
    next_seq = last_seq if top is None else max(int(top), last_seq)
    upsert_index(spark, index_path, index_sync.winning_writes(new_rows.where(F.col("seq") <= next_seq)))
    if top is not None or not path_exists(spark, state_path):
        write_state(spark, state_path, "seq", last_value, next_seq)
    return next_seq


def _workspace(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    root = work_folder(spark, name)
    index_path, state_path = f"{root}/index", f"{root}/sync_state"
    create_index(index_documents(spark, folder), index_path)
    return index_path, state_path


def sync_prediction_index(spark: SparkSession, folder: str) -> DataFrame:
    """One time-cursor pass; returns the index after it."""
    state = read_state(sync_state(spark, folder))
    index_path, state_path = _workspace(spark, folder, "sync_prediction_index")
    time_cursor_pass(spark, prediction_log(spark, folder), index_path, state_path, state["last_value"], state["last_seq"])
    return read_index(spark, index_path)


def sync_index_by_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """One write-order pass; returns the index after it."""
    state = read_state(sync_state(spark, folder))
    index_path, state_path = _workspace(spark, folder, "sync_index_by_sequence")
    last_seq = state["last_seq"] if state["last_seq"] is not None else -1
    seq_cursor_pass(spark, prediction_log(spark, folder), index_path, state_path, last_seq, state["last_value"])
    return read_index(spark, index_path)


def advance_sync_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Run one time-cursor pass and report how the cursor moved."""
    state = read_state(sync_state(spark, folder))
    index_path, state_path = _workspace(spark, folder, "advance_sync_cursor")
    advance = time_cursor_pass(spark, prediction_log(spark, folder), index_path, state_path,
                               state["last_value"], state["last_seq"])
    return spark.createDataFrame([advance], "previous_cursor timestamp, rows_read bigint, keys_read bigint, next_cursor timestamp")


def read_log_after_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction rows a time-cursor pass would read: strictly later than the stored cursor."""
    state = read_state(sync_state(spark, folder))
    return index_sync.after_time_cursor(prediction_log(spark, folder), state["last_value"])


def upsert_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the whole log into the stored documents, latest write per key winning."""
    index_path, _ = _workspace(spark, folder, "upsert_index_documents")
    upsert_index(spark, index_path, index_sync.winning_writes(prediction_log(spark, folder)))
    return read_index(spark, index_path)


def index_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What one time-cursor pass would add to or replace in the index."""
    state = read_state(sync_state(spark, folder))
    new_rows = index_sync.after_time_cursor(prediction_log(spark, folder), state["last_value"])
    return index_sync.snapshot_changes(index_documents(spark, folder), index_sync.winning_writes(new_rows))


def index_format_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Index documents whose id is not the canonical rendering of their timestamp (upserts never replace them)."""
    return index_sync.format_mismatches(index_documents(spark, folder))
