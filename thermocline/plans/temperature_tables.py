"""Tables that other systems read: temperature aggregations and gap-free hourly series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.operators.readings import valid_readings
from thermocline.plans.common import store, topic_messages
from thermocline.sources import tables
from thermocline.sources.session import use_utc

ALL_SENSORS = "all"
_HOUR = 3600


def temperature_aggregations(predictions: DataFrame) -> DataFrame:
    """Readings, temperatures and model error per hour and per day, for each sensor and for all.

    Rows that a repeated micro-batch wrote again count once, and rows without a
    time not at all. Readings of no known sensor count under ``all`` only. Null and
    NaN values are left out of the figures that need them.

    The readings are summed up once, per hour and sensor; the other rows are
    added up from those sums.
    """
    def known(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    copied = ["batch_id", "timestamp", "device_id", "actual_temp_c", "predicted_temp_c"]
    rows = predictions.where("timestamp is not null").select(*copied).distinct()
    values = rows.select(
        F.date_trunc("hour", "timestamp").alias("hour"),
        "device_id",
        known("actual_temp_c").alias("actual"),
        known("predicted_temp_c").alias("predicted"),
    ).withColumn("error", F.col("actual") - F.col("predicted"))
    hourly = values.groupBy("hour", "device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("actual").alias("n_actual"),
        F.sum("actual").alias("actual"),
        F.min("actual").alias("low"),
        F.max("actual").alias("high"),
        F.count("predicted").alias("n_predicted"),
        F.sum("predicted").alias("predicted"),
        F.count("error").alias("n_error"),
        F.sum(F.col("error") * F.col("error")).alias("squares"),
    )
    periods = [F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("start")) for p in ("hour", "day")]
    sensors = F.array_compact(F.array(F.col("device_id").cast("string"), F.lit(ALL_SENSORS)))
    dealt = hourly.select("*", F.inline(F.array(*periods))).select("*", F.explode(sensors).alias("sensor"))

    def mean(total: str, count: str) -> Column:
        return F.try_divide(F.sum(total), F.sum(count))

    return dealt.groupBy("period", "start", "sensor").agg(
        F.sum("n").alias("readings"),
        mean("actual", "n_actual").alias("avg_temp_c"),
        F.min("low").alias("min_temp_c"),
        F.max("high").alias("max_temp_c"),
        mean("predicted", "n_predicted").alias("avg_predicted_c"),
        F.sqrt(mean("squares", "n_error")).alias("rmse"),
    )


def hourly_series(messages: DataFrame) -> DataFrame:
    """Every sensor's temperature at each whole hour from its first reading to its last.

    Readings of one second are averaged. An hour without a reading on the second is
    interpolated between the nearest readings before and after, however far
    apart; ``gap_seconds`` says how far. Hours outside the broker times of the
    messages are left out, so a wrong clock cannot stretch a series.

    Only the first and the last reading of an hour can be next to a whole hour.
    The window thus sees one row per sensor and hour, however many readings there are.
    """
    micros = F.unix_micros("timestamp") / 1_000_000
    # Two numbers, null without messages.
    first, last = messages.agg(F.ceil(F.min(micros) / _HOUR), F.floor(F.max(micros) / _HOUR)).first()
    points = valid_readings(messages, ()).groupBy("device_id", "timestamp_epoch").agg(F.avg("temp_c").alias("temp_c"))
    point = F.struct(F.col("timestamp_epoch").alias("at"), "temp_c")
    ends = points.groupBy("device_id", F.floor(F.col("timestamp_epoch") / _HOUR).alias("bucket")).agg(
        F.min(point).alias("next"), F.max(point).alias("last")
    )
    before = Window.partitionBy("device_id").orderBy("bucket")
    pairs = ends.select("device_id", "bucket", "next", F.lag("last").over(before).alias("prev"), F.lag("bucket").over(before).alias("since"))
    start = F.greatest(F.coalesce(F.col("since") + 1, F.col("bucket")), F.lit(first))
    end = F.least(F.col("bucket"), F.lit(last))
    hours = pairs.withColumns({"start": start, "end": end}).where("start <= end").select(
        "device_id", "next", "prev",
        F.explode(F.sequence(F.col("start") * _HOUR, F.col("end") * _HOUR, F.lit(_HOUR))).alias("second"),
    )
    exact = F.col("second") == F.col("next.at")
    gap = F.col("next.at") - F.col("prev.at")
    share = (F.col("second") - F.col("prev.at")) / gap
    between = F.col("prev.temp_c") + (F.col("next.temp_c") - F.col("prev.temp_c")) * share
    return hours.where(exact | F.col("prev").isNotNull()).select(
        "device_id",
        F.timestamp_seconds("second").alias("hour"),
        F.when(exact, F.col("next.temp_c")).otherwise(between).alias("temp_c"),
        F.when(exact, F.lit(0.0)).otherwise(gap).alias("gap_seconds"),
    )


def build_temperature_aggregations(spark: SparkSession, folder: str) -> DataFrame:
    """Store the aggregations of all scored readings as a table."""
    use_utc(spark)
    predictions = tables.read_table(spark, folder, tables.SENSOR_PREDICTIONS)
    return store(temperature_aggregations(predictions), spark, "temperature_aggregations")


def gap_free_sensor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Store every sensor's hourly series as a table."""
    return store(hourly_series(topic_messages(spark, folder)), spark, "sensor_series")


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
BUILD_TEMPERATURE_AGGREGATIONS_SQL = f"""
WITH kept AS (
  SELECT DISTINCT batch_id, "timestamp", device_id, actual_temp_c, predicted_temp_c
  FROM sensor_predictions WHERE "timestamp" IS NOT NULL),
known AS (
  SELECT {_sql.utc('"timestamp"')} AS t, device_id,
         CASE WHEN NOT {_sql.stored_nan('actual_temp_c')} THEN actual_temp_c END AS a,
         CASE WHEN NOT {_sql.stored_nan('predicted_temp_c')} THEN predicted_temp_c END AS p
  FROM kept),
dealt AS (
  SELECT *, unnest(CASE WHEN device_id IS NULL THEN ['all'] ELSE [CAST(device_id AS VARCHAR), 'all'] END) AS sensor
  FROM known, (VALUES ('hour'), ('day')) AS g(period))
SELECT period, CAST(date_trunc(period, t) AS TIMESTAMP) AS start, sensor, count(*) AS readings, avg(a) AS avg_temp_c,
       min(a) AS min_temp_c, max(a) AS max_temp_c, avg(p) AS avg_predicted_c, sqrt(avg(pow(a - p, 2))) AS rmse
FROM dealt GROUP BY ALL"""

GAP_FREE_SENSOR_SERIES_SQL = f"""
WITH points AS (
  SELECT device_id, timestamp_epoch AS t, avg(temp_c) AS c
  FROM ({_sql.decoded_messages()}) WHERE {_sql.VALID} GROUP BY ALL),
pairs AS (
  SELECT *, lag(t) OVER sensor AS t0, lag(c) OVER sensor AS c0
  FROM points WINDOW sensor AS (PARTITION BY device_id ORDER BY t)),
hours AS (
  SELECT 3600 * unnest(range(CAST(ceil(min(epoch("timestamp")) / 3600) AS BIGINT),
                             CAST(floor(max(epoch("timestamp")) / 3600) AS BIGINT) + 1)) AS s
  FROM topic_messages)
SELECT device_id, make_timestamp(s * 1000000) AS hour,
       CASE WHEN s = t THEN c ELSE c0 + (c - c0) * (s - t0) / (t - t0) END AS temp_c,
       CASE WHEN s = t THEN 0.0::DOUBLE ELSE t - t0 END AS gap_seconds
FROM pairs JOIN hours ON s <= t AND (s > t0 OR (t0 IS NULL AND s = t))"""
