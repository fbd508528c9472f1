"""Index sync passes on a hand-worked two-poll example."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from thermocline.operators.index_sync import winning_writes
from thermocline.plans.index_jobs import seq_cursor_pass, time_cursor_pass
from thermocline.plans.index_store import create_index, minute_index, read_index
from thermocline.sources.session import work_folder

LOG_SCHEMA = "seq bigint, batch_id bigint, timestamp timestamp, actual_temp_c double, predicted_temp_c double"
INDEX_SCHEMA = "document_id string, timestamp timestamp, actual_temp_c double, predicted_temp_c double, indexed_at timestamp"


def t(minute):
    return dt.datetime(2022, 4, 3, 9, minute)


POLL_1 = [(1, 0, t(5), 15.0, 15.1), (2, 0, t(5), 15.5, 15.4), (3, 0, t(6), 16.0, 16.1)]
POLL_2 = [(4, 1, t(6), 16.5, 16.4), (5, 1, t(4), 14.0, 14.2), (6, 1, t(7), 17.0, 16.9)]


def _index_seqs(spark, path):
    rows = read_index(spark, path).collect()
    by_value = {r["actual_temp_c"]: r for r in rows}
    seq_of = {v[3]: v[0] for v in POLL_1 + POLL_2}
    return sorted(seq_of[a] for a in by_value)


def _empty_index(spark):
    path = work_folder(spark, "test_index") + "/index"
    create_index(spark.createDataFrame([], INDEX_SCHEMA), path)
    return path


def test_time_cursor_misses_late_rows(spark):
    index, state = _empty_index(spark), work_folder(spark, "test_state")
    log1 = spark.createDataFrame(POLL_1, LOG_SCHEMA)
    advance = time_cursor_pass(spark, log1, index, state, dt.datetime(1970, 1, 1))
    assert _index_seqs(spark, index) == [2, 3] and advance["next_cursor"] == t(6)
    log2 = spark.createDataFrame(POLL_1 + POLL_2, LOG_SCHEMA)
    advance = time_cursor_pass(spark, log2, index, state, advance["next_cursor"])
    assert _index_seqs(spark, index) == [2, 3, 6] and advance["next_cursor"] == t(7)
    again = time_cursor_pass(spark, log2, index, state, advance["next_cursor"])
    assert _index_seqs(spark, index) == [2, 3, 6] and again["next_cursor"] == t(7) and again["rows_read"] == 0
    assert spark.read.parquet(state).first()["last_value"] == t(7)


def test_seq_cursor_keeps_late_rows(spark):
    index, state = _empty_index(spark), work_folder(spark, "test_state")
    cursor = seq_cursor_pass(spark, spark.createDataFrame(POLL_1, LOG_SCHEMA), index, state, 0)
    assert cursor == 3 and _index_seqs(spark, index) == [2, 3]
    log2 = spark.createDataFrame(POLL_1 + POLL_2, LOG_SCHEMA)
    cursor = seq_cursor_pass(spark, log2, index, state, cursor)
    assert cursor == 6 and _index_seqs(spark, index) == [2, 4, 5, 6]
    assert seq_cursor_pass(spark, log2, index, state, cursor) == 6
    assert _index_seqs(spark, index) == [2, 4, 5, 6]
    assert spark.read.parquet(state).first()["last_seq"] == 6


def test_merge_is_order_independent_and_idempotent(spark):
    log = spark.createDataFrame(POLL_1 + POLL_2, LOG_SCHEMA)
    table = minute_index("unused")

    def merge(stored, rows):
        return table.current(stored.unionByName(winning_writes(rows).withColumn("indexed_at", F.current_timestamp())))

    stored = spark.createDataFrame([], table.schema)
    late_first = merge(merge(stored, log.where("seq > 3")), log.where("seq <= 3"))
    in_order = merge(merge(stored, log.where("seq <= 3")), log.where("seq > 3"))
    twice = merge(in_order, log)
    cols = ["document_id", "seq", "actual_temp_c"]
    assert sorted(late_first.select(cols).collect()) == sorted(in_order.select(cols).collect()) == sorted(twice.select(cols).collect())


def test_upsert_rewrites_only_touched_days(spark):
    import glob

    from thermocline.plans.index_store import upsert_index

    path = work_folder(spark, "test_touched") + "/index"
    docs = [
        ("2022-04-01T09:05:00.000Z", dt.datetime(2022, 4, 1, 9, 5), 1.0, 1.1, dt.datetime(2022, 4, 1, 9, 6)),
        ("2022-04-02T09:05:00.000Z", dt.datetime(2022, 4, 2, 9, 5), 2.0, 2.1, dt.datetime(2022, 4, 2, 9, 6)),
        ("2022-04-02 09:05:00", dt.datetime(2022, 4, 2, 9, 5), 2.5, 2.6, dt.datetime(2022, 4, 2, 9, 6)),
    ]
    create_index(spark.createDataFrame(docs, INDEX_SCHEMA), path)
    local = path.replace("file:", "")

    def files(day):
        return set(glob.glob(f"{local}/data/*/day={day}/*.parquet"))

    untouched, rewritten = files("2022-04-01"), files("2022-04-02")
    writes = spark.createDataFrame([(7, 3, dt.datetime(2022, 4, 2, 9, 5), 9.0, 9.1)], LOG_SCHEMA)
    upsert_index(spark, path, winning_writes(writes))
    after = {r["document_id"]: r for r in read_index(spark, path).collect()}
    assert after["2022-04-02T09:05:00.000Z"]["actual_temp_c"] == 9.0
    assert after["2022-04-02 09:05:00"]["actual_temp_c"] == 2.5
    assert after["2022-04-01T09:05:00.000Z"]["indexed_at"] == dt.datetime(2022, 4, 1, 9, 6)
    assert len(untouched) == 1 and files("2022-04-01") == untouched
    # Written once, next to the files of the earlier snapshot.
    assert len(files("2022-04-02")) == len(rewritten) + 1
