"""Per-sensor and per-day analytics over valid readings.

Every grouping here is an aggregation with map-side partial aggregation, so a
sensor that sends a third of all messages costs no more than any other: the
"latest" and "earliest" rows are picked with ``max``/``min`` of a struct
instead of a window over the sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.numbers import epoch_to_time, floor_epoch, positive_zero, whole_units
from thermocline.functions.timeparse import DAY_FIRST, parse_event_time
from thermocline.operators.readings import MESSAGE_KEY, decode_messages, valid_readings
from thermocline.operators.sequences import previous_in_group
from thermocline.sources.session import materialize


def event_day():
    """UTC date of the epoch field."""
    return F.to_date(epoch_to_time(F.col("timestamp_epoch")))


def device_summary(messages: DataFrame) -> DataFrame:
    """Per sensor: readings, Celsius range and mean, mean Fahrenheit, first and last event."""
    valid = valid_readings(messages, ())
    return valid.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.avg("temp_f").alias("avg_temp_f"),
        epoch_to_time(F.min("timestamp_epoch")).alias("first_event"),
        epoch_to_time(F.max("timestamp_epoch")).alias("last_event"),
    )


def hourly_device_temperatures(messages: DataFrame) -> DataFrame:
    """Per sensor and event hour: readings, Celsius mean/min/max and mean Fahrenheit."""
    valid = valid_readings(messages, ())
    return valid.groupBy("device_id", floor_epoch(F.col("timestamp_epoch"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_f").alias("avg_temp_f"),
    )


def top_devices_by_messages(messages: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` sensors by message count, with their share of messages naming a sensor."""
    named = decode_messages(messages, ()).where(F.col("device_id").isNotNull())
    per_device = named.groupBy("device_id").agg(F.count(F.lit(1)).alias("messages"))
    total = per_device.select(F.sum("messages")).scalar()
    ranked = per_device.orderBy(F.desc("messages"), F.asc("device_id")).limit(top)
    order = Window.orderBy(F.desc("messages"), F.asc("device_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "device_id",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def approx_distinct_devices_per_day(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per event day: exact readings and an HLL estimate of distinct sensors.

    The sketch (log2 of its bucket count is ``lg_config_k``) keeps exact
    counts while a day has few sensors and about 1% error beyond.
    """
    valid = valid_readings(messages, ())
    device_key = F.xxhash64(positive_zero(F.col("device_id")))
    return valid.groupBy(event_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(device_key, lg_config_k)).alias("approx_devices"),
    )


def approx_temperature_percentiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sensor: readings and approximate 50th, 90th and 99th percentile of Celsius."""
    valid = valid_readings(messages, ())
    q = F.percentile_approx("temp_c", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "device_id", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def daily_reading_counts(messages: DataFrame, late_after_seconds: float = 600.0, pattern: str = DAY_FIRST) -> DataFrame:
    """Per event day: valid readings, distinct sensors, readings the cleaner keeps, late arrivals."""
    valid = valid_readings(messages, ("timestamp",))
    kept = parse_event_time(F.col("timestamp_utc"), pattern).isNotNull()
    late = (F.unix_micros("timestamp") / F.lit(1_000_000.0) - F.col("timestamp_epoch")) > F.lit(late_after_seconds)
    # Counting per (day, sensor) first gives the distinct sensors as a row
    # count, in two plain aggregations.
    per_device = valid.groupBy(event_day().alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(kept).alias("k"), F.count_if(late).alias("l")
    )
    return per_device.groupBy("day").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("k").alias("kept"),
        F.sum("l").alias("late"),
    )


def latest_reading_per_device(messages: DataFrame) -> DataFrame:
    """Each sensor's reading with the greatest event time.

    Ties go to the later broker time, then the higher partition and offset,
    so a late message with an older event time never wins.
    """
    valid = valid_readings(messages, ("timestamp", "partition", "offset"))
    best = F.max(F.struct("timestamp_epoch", "timestamp", "partition", "offset", "temp_f", "temp_c")).alias("r")
    return valid.groupBy("device_id").agg(best).select(
        "device_id",
        epoch_to_time(F.col("r.timestamp_epoch")).alias("event_time"),
        F.col("r.temp_f").alias("temp_f"),
        F.col("r.temp_c").alias("temp_c"),
        F.col("r.timestamp").alias("broker_time"),
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
    )


def dedupe_readings(messages: DataFrame) -> DataFrame:
    """One reading per (sensor, event second): the earliest arrival, with the copy count.

    Earliest means smallest broker time, then lower partition, then lower
    offset. Readings with the same key but other temperatures collapse too.
    """
    valid = valid_readings(messages, ("timestamp", *MESSAGE_KEY))
    first = F.min(F.struct("timestamp", "partition", "offset", "topic", "timestamp_utc", "temp_f", "temp_c")).alias("r")
    return valid.groupBy("device_id", "timestamp_epoch").agg(first, F.count(F.lit(1)).alias("copies")).select(
        "device_id",
        "timestamp_epoch",
        F.col("r.topic").alias("topic"),
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        F.col("r.timestamp_utc").alias("timestamp_utc"),
        F.col("r.temp_f").alias("temp_f"),
        F.col("r.temp_c").alias("temp_c"),
        "copies",
    )


def sensor_calibration_offsets(messages: DataFrame) -> DataFrame:
    """Per sensor: how far its Celsius sits from its own converted Fahrenheit.

    ``offset = temp_c - (temp_f - 32) * 5 / 9`` over valid readings: mean,
    population spread and largest absolute value. A sensor whose mean offset
    is far from 0 reports the two units inconsistently (a calibration fault),
    which also biases a model that learns Celsius from Fahrenheit.
    """
    valid = valid_readings(messages, ())
    offset = F.col("temp_c") - (F.col("temp_f") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)
    return valid.select("device_id", offset.alias("offset")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("offset").alias("mean_offset"),
        F.stddev_pop("offset").alias("stddev_offset"),
        F.max(F.abs("offset")).alias("max_abs_offset"),
    )


def sensor_daily_coverage(messages: DataFrame) -> DataFrame:
    """Per sensor and event day: readings, minutes with at least one reading, and their share of the day.

    Counted per (sensor, minute) first, so a sensor that sends many readings a
    minute costs one row per minute in the second aggregation.
    """
    valid = valid_readings(messages, ())
    minute = whole_units(F.col("timestamp_epoch"), 60)
    per_minute = valid.groupBy("device_id", minute.alias("m")).agg(F.count(F.lit(1)).alias("n"))
    day = F.to_date(epoch_to_time(F.col("m") * F.lit(60)))
    return per_minute.groupBy("device_id", day.alias("day")).agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("minutes_reported"),
    ).withColumn("coverage", F.col("minutes_reported") / F.lit(1440.0))


def device_reporting_gaps(messages: DataFrame, gap_seconds: float = 3600.0,
                          block_seconds: float = 86400.0) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive distinct event times of a sensor."""
    valid = valid_readings(messages, ())
    # The window and its block summary both read these rows: decode once.
    times = materialize(valid.select("device_id", "timestamp_epoch").distinct())
    pairs = previous_in_group(times, ["device_id"], "timestamp_epoch", block_seconds, prev_name="prev")
    silent = F.col("timestamp_epoch") - F.col("prev")
    return pairs.where(silent > F.lit(gap_seconds)).select(
        "device_id",
        epoch_to_time(F.col("prev")).alias("gap_start"),
        epoch_to_time(F.col("timestamp_epoch")).alias("gap_end"),
        silent.alias("silent_seconds"),
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
_VALID = f"SELECT * FROM ({_sql.decoded_messages()}) WHERE {_sql.VALID}"

DEVICE_SUMMARY_SQL = f"""
SELECT device_id, count(*) AS readings, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(temp_c) AS avg_temp_c, avg(temp_f) AS avg_temp_f,
       {_sql.epoch_time('min(timestamp_epoch)')} AS first_event, {_sql.epoch_time('max(timestamp_epoch)')} AS last_event
FROM ({_VALID}) GROUP BY device_id"""

HOURLY_DEVICE_TEMPERATURES_SQL = f"""
SELECT device_id, {_sql.epoch_floor('timestamp_epoch', 3600)} AS hour, count(*) AS readings,
       avg(temp_c) AS avg_temp_c, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_f) AS avg_temp_f
FROM ({_VALID}) GROUP BY 1, 2"""

TOP_DEVICES_BY_MESSAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY messages DESC, device_id ASC) AS INTEGER) AS rank, device_id, messages,
       messages / sum(messages) OVER () AS share
FROM (SELECT device_id, count(*) AS messages FROM ({_sql.decoded_messages()}) WHERE device_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20"""

DAILY_READING_COUNTS_SQL = f"""
SELECT {_sql.event_day()} AS day, count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(*) FILTER (WHERE {_sql.parse_time('timestamp_utc')} IS NOT NULL) AS kept,
       count(*) FILTER (WHERE epoch_us("timestamp") / 1000000.0 - timestamp_epoch > 600) AS late
FROM ({_VALID}) GROUP BY 1"""

LATEST_READING_PER_DEVICE_SQL = f"""
SELECT device_id, {_sql.epoch_time('timestamp_epoch')} AS event_time, temp_f, temp_c,
       {_sql.utc('"timestamp"')} AS broker_time, "partition", "offset"
FROM ({_VALID})
QUALIFY row_number() OVER (PARTITION BY device_id
                           ORDER BY timestamp_epoch DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

DEDUPE_READINGS_SQL = f"""
SELECT device_id, timestamp_epoch, topic, "partition", "offset", timestamp_utc, temp_f, temp_c, copies
FROM (SELECT *, count(*) OVER (PARTITION BY device_id, timestamp_epoch) AS copies FROM ({_VALID}))
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp_epoch ORDER BY "timestamp", "partition", "offset") = 1"""

DEVICE_REPORTING_GAPS_SQL = f"""
SELECT device_id, {_sql.epoch_time('prev')} AS gap_start, {_sql.epoch_time('timestamp_epoch')} AS gap_end,
       timestamp_epoch - prev AS silent_seconds
FROM (SELECT device_id, timestamp_epoch, lag(timestamp_epoch) OVER (PARTITION BY device_id ORDER BY timestamp_epoch) AS prev
      FROM (SELECT DISTINCT device_id, timestamp_epoch FROM ({_VALID})))
WHERE timestamp_epoch - prev > 3600"""

APPROX_DISTINCT_DEVICES_PER_DAY_EXACT_SQL = f"""
SELECT {_sql.event_day()} AS day, count(*) AS readings, count(DISTINCT device_id) AS devices
FROM ({_VALID}) GROUP BY 1"""

SENSOR_CALIBRATION_OFFSETS_SQL = f"""
SELECT device_id, count(*) AS readings, avg(o) AS mean_offset, stddev_pop(o) AS stddev_offset, max(abs(o)) AS max_abs_offset
FROM (SELECT device_id, temp_c - (temp_f - 32.0) * 5.0 / 9.0 AS o FROM ({_VALID})) GROUP BY device_id"""

SENSOR_DAILY_COVERAGE_SQL = f"""
SELECT device_id, CAST({_sql.epoch_time('m * 60')} AS DATE) AS day, sum(n) AS readings, count(*) AS minutes_reported,
       count(*) / 1440.0 AS coverage
FROM (SELECT device_id, floor(timestamp_epoch / 60) AS m, count(*) AS n FROM ({_VALID}) GROUP BY 1, 2)
GROUP BY 1, 2"""
