"""Jobs over the reading topic's stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.codec import encode_reading
from thermocline.functions.timeparse import DAY_FIRST, MONTH_FIRST, format_event_time
from thermocline.operators import devices, readings, topic_health
from thermocline.plans.common import store, topic_messages
from thermocline.sources.session import work_folder
from thermocline.sources.topic import write_messages


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its five decoded fields; nothing dropped."""
    return readings.decode_messages(topic_messages(spark, folder))


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The scorer's clean reading table (day-first time text), written as a table."""
    return store(readings.clean_readings(topic_messages(spark, folder), DAY_FIRST), spark, "clean_readings")


def clean_readings_month_first(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings parsed with the month-first pattern the producers write."""
    return readings.clean_readings(topic_messages(spark, folder), MONTH_FIRST)


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages with their first reason, written to a quarantine table."""
    return store(readings.quarantine_messages(topic_messages(spark, folder)), spark, "quarantine_messages")


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and rejected messages per broker day and reason, so silent drops become visible."""
    return readings.rejection_summary(topic_messages(spark, folder))


def message_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How each reading field arrives: present, null, missing, wrongly typed or non-finite."""
    return readings.message_field_profile(topic_messages(spark, folder))


def unknown_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every key that producers send and decoding ignores, with its types and when it was seen."""
    return readings.unknown_message_fields(topic_messages(spark, folder))


def time_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's time text checked against its epoch, read day first and month first."""
    return readings.time_text_audit(topic_messages(spark, folder))


def unit_mismatch_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose Celsius disagrees with their Fahrenheit beyond rounding."""
    return readings.unit_mismatch_readings(topic_messages(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that reached the broker more than ten minutes after their event time."""
    return readings.late_messages(topic_messages(spark, folder))


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, offset range and holes, broker time range, empty and total bytes."""
    return topic_health.topic_partition_summary(topic_messages(spark, folder))


def ingest_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per topic partition and broker minute: the throughput producers achieved."""
    return topic_health.ingest_rate_per_minute(topic_messages(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges missing from each topic partition: messages lost or expired before reading."""
    return topic_health.offset_gaps(topic_messages(spark, folder))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once, byte for byte, with how often and over what broker time."""
    return topic_health.duplicate_payloads(topic_messages(spark, folder))


def out_of_order_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose event time trails a reading stored before them in the same partition."""
    return topic_health.out_of_order_readings(topic_messages(spark, folder))


def device_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings, Celsius range and mean, mean Fahrenheit, first and last event."""
    return devices.device_summary(topic_messages(spark, folder))


def hourly_device_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series per sensor, written as a table partitioned by event date."""
    series = devices.hourly_device_temperatures(topic_messages(spark, folder))
    # Rebalancing gathers each date into few files and still splits a date that is too large for one task.
    dated = series.withColumn("event_date", F.to_date("hour")).hint("rebalance", "event_date")
    return store(dated, spark, "hourly_device_temperatures", partition_by=("event_date",)).drop("event_date")


def top_devices_by_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty sensors sending the most messages, with their share of all sensor-naming messages."""
    return devices.top_devices_by_messages(topic_messages(spark, folder))


def approx_distinct_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sensors per event day from mergeable sketches, cheap at any scale."""
    return devices.approx_distinct_devices_per_day(topic_messages(spark, folder))


def approx_temperature_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of Celsius per sensor."""
    return devices.approx_temperature_percentiles(topic_messages(spark, folder))


def daily_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: valid readings, distinct sensors, readings the cleaner keeps, late arrivals."""
    return devices.daily_reading_counts(topic_messages(spark, folder))


def latest_reading_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per sensor, written as a keyed table."""
    return store(devices.latest_reading_per_device(topic_messages(spark, folder)), spark, "latest_reading_per_device")


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per sensor and event second, written as a table."""
    return store(devices.dedupe_readings(topic_messages(spark, folder)), spark, "dedupe_readings")


def sensor_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and event day: minutes with a reading and their share of the day."""
    return devices.sensor_daily_coverage(topic_messages(spark, folder))


def sensor_calibration_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: how far its Celsius sits from its converted Fahrenheit (calibration faults)."""
    return devices.sensor_calibration_offsets(topic_messages(spark, folder))


def device_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than an hour in which a sensor sent no reading."""
    return devices.device_reporting_gaps(topic_messages(spark, folder))


def encode_clean_messages(messages: DataFrame) -> DataFrame:
    """Clean readings as one JSON message each, keyed by their source message."""
    clean = readings.clean_readings(messages, DAY_FIRST)
    value = encode_reading(
        format_event_time(F.col("timestamp"), DAY_FIRST),
        F.col("timestamp_epoch"),
        F.col("temp_f"),
        F.col("temp_c"),
        F.col("device_id"),
    )
    return clean.select("topic", "partition", "offset", value.alias("value"))


def encode_reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode clean readings and publish them as keyless messages to a folder topic."""
    encoded = store(encode_clean_messages(topic_messages(spark, folder)), spark, "encoded_messages")
    write_messages(encoded, work_folder(spark, "republished_topic"))
    return encoded
