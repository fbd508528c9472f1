"""The minute-keyed serving index and its incremental sync.

The index holds one document per ``document_id`` (the event minute as
``yyyy-MM-ddTHH:mm:ss.SSSZ``). A sync pass reads the prediction rows past a
stored cursor, keeps the last write per key, and upserts them: a document with
the same id is replaced, new ids are added, all others stay as they are. The
classic cursor is the event time, compared strictly (``>``), which misses rows
written later for a minute at or before the cursor; the write-order cursor
(``seq``) does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.timeparse import document_key

INDEX_COLUMNS = ("document_id", "timestamp", "actual_temp_c", "predicted_temp_c", "indexed_at")


def after_time_cursor(log: DataFrame, cursor: dt.datetime | Column) -> DataFrame:
    """Rows with a timestamp strictly later than the cursor (a null timestamp never qualifies)."""
    c = cursor if isinstance(cursor, Column) else F.lit(cursor).cast("timestamp")
    return log.where(F.col("timestamp") > c)


def after_seq_cursor(log: DataFrame, last_seq: int) -> DataFrame:
    """Rows written after ``last_seq``."""
    return log.where(F.col("seq") > F.lit(last_seq))


def advance_time_cursor(new_rows: DataFrame, previous: dt.datetime) -> DataFrame:
    """One row: previous cursor, rows and distinct minutes read, and the next cursor.

    The next cursor is the greatest new timestamp, never earlier than the
    previous one.
    """
    prev = F.lit(previous).cast("timestamp")
    return new_rows.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("timestamp").alias("keys_read"),
        F.max("timestamp").alias("_max"),
    ).select(
        prev.alias("previous_cursor"),
        "rows_read",
        "keys_read",
        F.greatest(F.coalesce(F.col("_max"), prev), prev).alias("next_cursor"),
    )


def winning_writes(rows: DataFrame) -> DataFrame:
    """Per document key, the row with the highest seq (rows with a null timestamp are skipped)."""
    keyed = rows.where(F.col("timestamp").isNotNull()).withColumn("document_id", document_key(F.col("timestamp")))
    last = F.max(F.struct("seq", "timestamp", "actual_temp_c", "predicted_temp_c")).alias("w")
    return keyed.groupBy("document_id").agg(last).select(
        "document_id",
        F.col("w.timestamp").alias("timestamp"),
        F.col("w.actual_temp_c").alias("actual_temp_c"),
        F.col("w.predicted_temp_c").alias("predicted_temp_c"),
        F.col("w.seq").alias("seq"),
    )


def snapshot_changes(index: DataFrame, winners: DataFrame) -> DataFrame:
    """What writing ``winners`` changes: 'added' or 'replaced', with old and new values."""
    old = index.select(
        "document_id",
        F.col("actual_temp_c").alias("old_actual"),
        F.col("predicted_temp_c").alias("old_predicted"),
        F.lit(True).alias("_present"),
    )
    joined = winners.join(old, "document_id", "left")
    return joined.select(
        "document_id",
        F.when(F.col("_present"), "replaced").otherwise("added").alias("change"),
        "seq",
        "old_actual",
        "old_predicted",
        F.col("actual_temp_c").alias("new_actual"),
        F.col("predicted_temp_c").alias("new_predicted"),
    )


def format_mismatches(index: DataFrame) -> DataFrame:
    """Documents whose id is not the canonical rendering of their own timestamp."""
    canonical = document_key(F.col("timestamp"))
    return index.select("document_id", "timestamp", canonical.alias("canonical_id")).where(
        F.col("timestamp").isNull() | (F.col("document_id") != F.col("canonical_id"))
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
_NEW_ROWS = 'SELECT * FROM prediction_log WHERE "timestamp" > (SELECT last_value FROM sync_state)'

READ_LOG_AFTER_CURSOR_SQL = f"""
SELECT seq, batch_id, {_sql.utc('"timestamp"')} AS "timestamp", actual_temp_c, predicted_temp_c
FROM ({_NEW_ROWS})"""

ADVANCE_SYNC_CURSOR_SQL = f"""
SELECT {_sql.utc('c')} AS previous_cursor, rows_read, keys_read, {_sql.utc('greatest(coalesce(m, c), c)')} AS next_cursor
FROM (SELECT (SELECT last_value FROM sync_state) AS c, count(*) AS rows_read,
             count(DISTINCT "timestamp") AS keys_read, max("timestamp") AS m
      FROM ({_NEW_ROWS}))"""

INDEX_FORMAT_MISMATCHES_SQL = f"""
SELECT document_id, {_sql.utc('"timestamp"')} AS "timestamp", {_sql.doc_key(_sql.utc('"timestamp"'))} AS canonical_id
FROM index_documents
WHERE "timestamp" IS NULL OR document_id <> {_sql.doc_key(_sql.utc('"timestamp"'))}"""

INDEX_SNAPSHOT_CHANGES_SQL = f"""
SELECT w.document_id, CASE WHEN d.document_id IS NULL THEN 'added' ELSE 'replaced' END AS change, w.seq,
       d.actual_temp_c AS old_actual, d.predicted_temp_c AS old_predicted,
       w.actual_temp_c AS new_actual, w.predicted_temp_c AS new_predicted
FROM (SELECT {_sql.doc_key(_sql.utc('"timestamp"'))} AS document_id, seq, actual_temp_c, predicted_temp_c
      FROM ({_NEW_ROWS})
      QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY seq DESC) = 1) w
LEFT JOIN index_documents d ON d.document_id = w.document_id"""


def _upserted_sql(new_rows: str) -> str:
    """Index documents after writing ``new_rows`` (indexed_at left out: it is the write time)."""
    winners = f"""SELECT {_sql.doc_key(_sql.utc('"timestamp"'))} AS document_id, {_sql.utc('"timestamp"')} AS "timestamp",
       actual_temp_c, predicted_temp_c
FROM ({new_rows}) WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY seq DESC) = 1"""
    return f"""
SELECT document_id, {_sql.utc('"timestamp"')} AS "timestamp", actual_temp_c, predicted_temp_c
FROM index_documents WHERE document_id NOT IN (SELECT document_id FROM ({winners}))
UNION ALL
{winners}"""


SYNC_PREDICTION_INDEX_SQL = _upserted_sql(_NEW_ROWS)
SYNC_INDEX_BY_SEQUENCE_SQL = _upserted_sql(
    "SELECT * FROM prediction_log WHERE seq > (SELECT last_seq FROM sync_state)"
)
UPSERT_INDEX_DOCUMENTS_SQL = _upserted_sql("SELECT * FROM prediction_log")
