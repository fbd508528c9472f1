"""Streams equal batches; restarts and replays add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import compare_rows
from thermocline.operators import readings
from thermocline.operators.model import load_model
from thermocline.operators.scoring import score_clean_readings
from thermocline.sources.session import work_folder
from thermocline.sources.topic import folder_stream
from thermocline.streaming import monitors
from thermocline.streaming.scoring import PREDICTION_SCHEMA, start_scoring
from thermocline.streaming.sinks import batch_folder_writer, latest_per_key, read_batches, run_to_end, start


def _split_topic(spark, folder):
    """Copy the stored topic into one file per topic partition, for several micro-batches."""
    messages = spark.read.parquet(os.path.join(folder, "topic_messages.parquet"))
    target = work_folder(spark, "test_topic")
    for (p,) in messages.select("partition").distinct().collect():
        messages.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(target)
    return messages, target


def test_scoring_stream_equals_batch_and_restart_adds_nothing(spark, small_folder):
    model = load_model(spark.read.parquet(os.path.join(small_folder, "model_versions.parquet")))
    messages, topic = _split_topic(spark, small_folder)
    root = work_folder(spark, "test_scoring")
    out, checkpoint = f"{root}/predictions", f"{root}/checkpoint"
    query = run_to_end(start_scoring(folder_stream(spark, topic, max_files_per_trigger=1), model, out, checkpoint))
    assert len(query.recentProgress) > 1
    streamed = read_batches(spark, out, PREDICTION_SCHEMA)
    batch = score_clean_readings(messages, model)
    assert not compare_rows(streamed.drop("batch_id").collect(), batch.collect())
    first_count = streamed.count()
    run_to_end(start_scoring(folder_stream(spark, topic, max_files_per_trigger=1), model, out, checkpoint))
    assert read_batches(spark, out, PREDICTION_SCHEMA).count() == first_count


def test_replayed_batch_is_stored_once_and_empty_batches_skipped(spark):
    path = work_folder(spark, "test_sink")
    write = batch_folder_writer(path)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(rows, 0)
    write(rows, 0)
    write(rows.where("k > 5"), 1)
    stored = spark.read.parquet(path)
    assert stored.count() == 2
    assert [r[0] for r in stored.select("batch_id").distinct().collect()] == [0]


def test_running_counts_equal_batch_counts(spark, small_folder):
    messages, topic = _split_topic(spark, small_folder)
    stream = monitors.clean_counts(folder_stream(spark, topic, max_files_per_trigger=2))
    root = work_folder(spark, "test_counts")
    run_to_end(start(stream, batch_folder_writer(f"{root}/changes"), f"{root}/checkpoint", output_mode="update"))
    streamed = latest_per_key(read_batches(spark, f"{root}/changes", stream.schema), ["topic", "partition"])
    batch = monitors.clean_counts(messages)
    assert not compare_rows(streamed.select(*batch.columns).collect(), batch.collect())


def test_minute_averages_over_several_batches(spark, small_folder):
    messages, topic = _split_topic(spark, small_folder)
    stream = monitors.sensor_minute_sums(folder_stream(spark, topic, max_files_per_trigger=2))
    root = work_folder(spark, "test_minutes")
    run_to_end(start(stream, batch_folder_writer(f"{root}/changes"), f"{root}/checkpoint", output_mode="update"))
    current = latest_per_key(read_batches(spark, f"{root}/changes", stream.schema), ["minute", "device_id"])
    clean = readings.clean_readings(messages)
    expected = clean.groupBy("timestamp").agg(
        F.count("*"), F.avg("temp_c"), F.avg("temp_f"), F.count_distinct("device_id")
    )
    assert not compare_rows(monitors.minute_averages(current).collect(), expected.collect())


def test_first_sightings_one_row_per_key(spark, small_folder):
    messages, topic = _split_topic(spark, small_folder)
    stream = monitors.first_sightings(folder_stream(spark, topic, max_files_per_trigger=3))
    root = work_folder(spark, "test_dedupe")
    run_to_end(start(stream, batch_folder_writer(f"{root}/rows"), f"{root}/checkpoint"))
    rows = read_batches(spark, f"{root}/rows", stream.schema)
    keys = monitors.first_sightings(messages).select("device_id", "timestamp_epoch").distinct().count()
    assert rows.count() == keys
    assert rows.select("device_id", "timestamp_epoch").distinct().count() == keys


def test_watermark_drops_rows_beyond_it(spark):
    import datetime as dt
    import time

    from thermocline.sources.topic import TOPIC_SCHEMA

    def message(offset, hour, minute):
        # Made-up reading in the producers' format, day first as the cleaner parses it.
        text = f'{{"timestamp_utc":"1/3/2021 {hour}:{minute:02d}","timestamp_epoch":1,"temp_f":60.0,"temp_c":15.6,"device_id":1.0}}'
        return (None, text.encode(), "t", 0, offset, dt.datetime(2021, 3, 1, hour, minute), 0)

    folder = work_folder(spark, "test_watermark")
    files = [[message(0, 10, 0), message(1, 10, 30)], [message(2, 11, 0)], [message(3, 10, 25), message(4, 9, 0)]]
    for rows in files:
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # the file source takes files in modification order
    stream = monitors.windows_with_watermark(folder_stream(spark, folder, max_files_per_trigger=1))
    root = work_folder(spark, "test_watermark_out")
    run_to_end(start(stream, batch_folder_writer(f"{root}/rows"), f"{root}/checkpoint"))
    starts = sorted(r["window_start"] for r in read_batches(spark, f"{root}/rows", stream.schema).collect())
    # Spark drops a row older than the watermark of two batches before (10:20 for
    # the third batch): 9:00 is dropped, 10:25 is kept. 11:00 is still open.
    assert starts == [dt.datetime(2021, 3, 1, 10, 0), dt.datetime(2021, 3, 1, 10, 25), dt.datetime(2021, 3, 1, 10, 30)]


def test_scoring_and_tap_run_as_separate_queries(spark, small_folder):
    from thermocline.streaming.scoring import TAP_SCHEMA, start_scoring_with_tap

    model = load_model(spark.read.parquet(os.path.join(small_folder, "model_versions.parquet")))
    messages, topic = _split_topic(spark, small_folder)
    root = work_folder(spark, "test_pair")
    scoring, tap = start_scoring_with_tap(folder_stream(spark, topic), folder_stream(spark, topic), model, root,
                                          trigger=None, tap_trigger=None)
    run_to_end(scoring)
    run_to_end(tap)
    assert scoring.id != tap.id
    assert read_batches(spark, f"{root}/tap", TAP_SCHEMA).count() == messages.count()
    assert read_batches(spark, f"{root}/predictions", PREDICTION_SCHEMA).count() == score_clean_readings(messages, model).count()


def test_scoring_log_feeds_the_sequence_sync(spark, small_folder):
    from thermocline.operators.index_sync import INDEX_COLUMNS
    from thermocline.plans.index_jobs import seq_cursor_pass
    from thermocline.plans.index_store import create_index, read_index
    from thermocline.streaming.scoring import LOG_SCHEMA, start_scoring_to_log

    model = load_model(spark.read.parquet(os.path.join(small_folder, "model_versions.parquet")))
    messages, topic = _split_topic(spark, small_folder)
    root = work_folder(spark, "test_log")
    query = run_to_end(start_scoring_to_log(folder_stream(spark, topic, max_files_per_trigger=3), model,
                                            f"{root}/log", f"{root}/checkpoint"))
    assert len(query.recentProgress) > 1
    log = read_batches(spark, f"{root}/log", LOG_SCHEMA)
    assert log.count() == log.select("seq").distinct().count() == score_clean_readings(messages, model).count()
    # Later batches always carry larger seq values.
    bounds = log.groupBy("batch_id").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("batch_id").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(bounds, bounds[1:]))
    index = f"{root}/index"
    create_index(spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(INDEX_COLUMNS, ["string", "timestamp", "double", "double", "timestamp"]))), index)
    seq_cursor_pass(spark, log, index, f"{root}/state", -1)
    assert read_index(spark, index).count() == log.select("timestamp").distinct().count()


def test_index_upsert_over_many_batches_equals_batch_upsert(spark, small_folder):
    from thermocline.plans.index_jobs import upsert_index_documents
    from thermocline.plans.index_store import create_index, read_index
    from thermocline.sources.tables import table_stream
    from thermocline.streaming.index import start_index_upsert

    log = spark.read.parquet(os.path.join(small_folder, "prediction_log.parquet"))
    parts = work_folder(spark, "test_log_parts")
    # Later writes arrive first: the highest seq must still win whatever the batch order.
    for k in reversed(range(4)):
        log.where(F.pmod(F.col("batch_id"), F.lit(4)) == k).coalesce(1).write.mode("append").parquet(parts)
    root = work_folder(spark, "test_stream_upsert")
    create_index(spark.read.parquet(os.path.join(small_folder, "index_documents.parquet")), f"{root}/index")
    query = run_to_end(start_index_upsert(spark, table_stream(spark, parts, log.schema, 1), f"{root}/index",
                                          f"{root}/checkpoint"))
    assert len(query.recentProgress) >= 4
    streamed = read_index(spark, f"{root}/index").drop("indexed_at").collect()
    batch = upsert_index_documents(spark, small_folder).drop("indexed_at").collect()
    assert not compare_rows(streamed, batch, rel=0.0, abs_tol=0.0)


def test_windows_do_not_depend_on_the_order_of_stored_files(spark):
    import datetime as dt
    import time

    from thermocline.sources.topic import TOPIC_SCHEMA

    def message(hour, event_hour):
        # Made-up reading in the producers' format.
        text = f'{{"timestamp_utc":"1/3/2021 {event_hour}:00","timestamp_epoch":1,"temp_f":60.0,"temp_c":15.6,"device_id":1.0}}'
        return (None, text.encode(), "t", 0, hour, dt.datetime(2021, 3, 1, hour), 0)

    folder = work_folder(spark, "test_file_order")
    for hours in ([20, 21, 22, 23], [15, 16, 17, 18], [10, 11, 12, 13]):
        rows = [message(hour, hour) for hour in hours]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
        time.sleep(1.1)  # the newest readings are in the oldest file
    late = spark.createDataFrame([message(19, 1)], TOPIC_SCHEMA)
    late.coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        rows = monitors.stream_windows_with_watermark(spark, folder, files_per_batch=1).collect()
    finally:
        spark.conf.unset(merging)
    # The reading of 1:00 came 18 hours late; the window of 23:00 is still open.
    assert sorted(r["window_start"].hour for r in rows) == [10, 11, 12, 13, 15, 16, 17, 18, 20, 21, 22]
