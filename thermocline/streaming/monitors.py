"""Running monitors over the topic stream.

Stateful results (counts per partition, per minute, per sensor) run as
streaming aggregations in update mode: Spark keeps the running state in its
checkpointed state store and each micro-batch emits only the keys it changed.
Those rows are appended to a changelog (one folder per batch id), and the
current table is the newest row per key. Alert-style outputs (quarantine,
late readings, first sightings) are plain appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.numbers import epoch_to_time
from thermocline.functions.timeparse import DAY_FIRST
from thermocline.operators.readings import (
    MESSAGE_KEY,
    clean_readings,
    late_messages,
    quarantine_messages,
    valid_readings,
    with_status,
)
from thermocline.sources import tables
from thermocline.sources.session import use_utc, work_folder
from thermocline.sources.topic import FILES_PER_BATCH, folder_batch, folder_stream, write_in_broker_order
from thermocline.streaming.sinks import (
    batch_folder_writer,
    latest_per_key,
    prefer_rocksdb_state,
    read_batches,
    run_to_end,
    start,
)


def clean_counts(messages: DataFrame, pattern: str = DAY_FIRST) -> DataFrame:
    """Running received / kept / rejected counts per topic partition."""
    status = with_status(messages, ("topic", "partition"), pattern)
    return status.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("status") == "kept").alias("kept"),
    ).withColumn("rejected", F.col("received") - F.col("kept"))


def sensor_minute_sums(messages: DataFrame, pattern: str = DAY_FIRST) -> DataFrame:
    """Running count and sums of clean readings per event minute and sensor (no lateness cut).

    One small state row per minute and sensor, so that a minute with many
    sensors is spread over the tasks; ``minute_averages`` combines them.
    """
    clean = clean_readings(messages, pattern, keep=())
    return clean.groupBy(F.col("timestamp").alias("minute"), "device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temp_c").alias("sum_temp_c"), F.sum("temp_f").alias("sum_temp_f")
    )


def minute_averages(sums: DataFrame) -> DataFrame:
    """Count, means and number of sensors per minute, from the current row of each minute and sensor."""
    readings = F.sum("readings")
    return sums.groupBy("minute").agg(
        readings.alias("readings"),
        (F.sum("sum_temp_c") / readings).alias("avg_temp_c"),
        (F.sum("sum_temp_f") / readings).alias("avg_temp_f"),
        F.count(F.lit(1)).alias("devices"),
    )


def windows_with_watermark(messages: DataFrame, delay: str = "10 minutes", width: str = "1 minute",
                           pattern: str = DAY_FIRST) -> DataFrame:
    """Closed per-minute event-time windows; rows later than the watermark are dropped."""
    clean = clean_readings(messages, pattern, keep=())
    return (
        clean.withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("avg_temp_c"), F.avg("temp_f").alias("avg_temp_f"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings", "avg_temp_c", "avg_temp_f")
    )


def device_stats(messages: DataFrame) -> DataFrame:
    """Running per-sensor count, Celsius range and mean, last event time."""
    valid = valid_readings(messages, ())
    return valid.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.max("timestamp_epoch").alias("_last"),
    ).select("device_id", "readings", "min_temp_c", "max_temp_c", "avg_temp_c",
             epoch_to_time(F.col("_last")).alias("last_event"))


def first_sightings(messages: DataFrame) -> DataFrame:
    """One valid reading per (sensor, event second); seen keys stay in the state store."""
    valid = valid_readings(messages, MESSAGE_KEY)
    return valid.dropDuplicates(["device_id", "timestamp_epoch"]).select(
        "device_id", "timestamp_epoch", *MESSAGE_KEY, "temp_c"
    )


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return folder_stream(spark, tables.table_path(folder, tables.TOPIC_MESSAGES))


def _run_keyed(spark: SparkSession, name: str, stream: DataFrame, keys: list[str]) -> DataFrame:
    prefer_rocksdb_state(spark)
    root = work_folder(spark, name)
    run_to_end(start(stream, batch_folder_writer(f"{root}/changes", skip_empty=False), f"{root}/checkpoint", output_mode="update"))
    changes = read_batches(spark, f"{root}/changes", stream.schema)
    return latest_per_key(changes, keys).select(*stream.columns)


def _run_append(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    prefer_rocksdb_state(spark)
    root = work_folder(spark, name)
    run_to_end(start(stream, batch_folder_writer(f"{root}/rows", skip_empty=False), f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/rows", stream.schema).select(*stream.columns)


def stream_clean_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic; running received, kept and rejected counts per partition."""
    return _run_keyed(spark, "stream_clean_counts", clean_counts(_topic(spark, folder)), ["topic", "partition"])


def stream_minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic; running count, means and sensors per event minute, late rows included."""
    sums = sensor_minute_sums(_topic(spark, folder))
    return minute_averages(_run_keyed(spark, "stream_minute_averages", sums, ["minute", "device_id"]))


def stream_device_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic; running per-sensor count, Celsius range and mean, last event."""
    return _run_keyed(spark, "stream_device_summary", device_stats(_topic(spark, folder)), ["device_id"])


def stream_windows_with_watermark(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the topic in broker-time order; per-minute windows closed by a 10-minute watermark.

    Stored files may hold any mix of times. They are put in order first, so that
    a later micro-batch loses only rows that reached the broker late.
    """
    use_utc(spark)
    ordered = f"{work_folder(spark, 'topic_in_order')}/messages"
    write_in_broker_order(folder_batch(spark, tables.table_path(folder, tables.TOPIC_MESSAGES)), ordered)
    stream = windows_with_watermark(folder_stream(spark, ordered, files_per_batch))
    return _run_append(spark, "stream_windows_with_watermark", stream)


def stream_dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic; one row per sensor and event second, seen keys kept in state."""
    return _run_append(spark, "stream_dedupe_readings", first_sightings(_topic(spark, folder)))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic; every rejected message with its reason, stored once per micro-batch."""
    return _run_append(spark, "stream_quarantine", quarantine_messages(_topic(spark, folder)))


def stream_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic; alerts for readings more than ten minutes late."""
    return _run_append(spark, "stream_late_readings", late_messages(_topic(spark, folder)))


# Reference SQL (DuckDB) for the final tables of the streams above.
_DECODED = _sql.decoded_messages()
_CLEAN = f"""SELECT *, {_sql.parse_time('timestamp_utc')} AS ts FROM ({_DECODED})
WHERE {_sql.COMPLETE} AND {_sql.parse_time('timestamp_utc')} IS NOT NULL"""

STREAM_CLEAN_COUNTS_SQL = f"""
SELECT topic, "partition", count(*) AS received, count(*) FILTER (WHERE kept) AS kept,
       count(*) - count(*) FILTER (WHERE kept) AS rejected
FROM (SELECT topic, "partition",
             coalesce({_sql.COMPLETE.replace(' AND ', ' AND ')} AND {_sql.parse_time('timestamp_utc')} IS NOT NULL, false) AS kept
      FROM ({_DECODED}))
GROUP BY 1, 2"""

STREAM_MINUTE_AVERAGES_SQL = f"""
SELECT ts AS minute, count(*) AS readings, avg(temp_c) AS avg_temp_c, avg(temp_f) AS avg_temp_f,
       count(DISTINCT device_id) AS devices
FROM ({_CLEAN}) GROUP BY 1"""

STREAM_DEVICE_SUMMARY_SQL = f"""
SELECT device_id, count(*) AS readings, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(temp_c) AS avg_temp_c, {_sql.epoch_time('max(timestamp_epoch)')} AS last_event
FROM ({_DECODED}) WHERE {_sql.VALID} GROUP BY device_id"""
