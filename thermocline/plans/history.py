"""One history of all readings, from the topic and from uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.numbers import positive_zero
from thermocline.operators.csv_files import finite_reading_rows
from thermocline.operators.readings import MESSAGE_KEY, valid_readings
from thermocline.plans.common import csv_lines, store, topic_messages

# What decides between copies of a reading: topic before files, then what arrived or stands first.
_ORDER = ("source", "no_time", "timestamp", "partition", "offset", "topic", "file_name", "line_no")


def reading_history(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per sensor and epoch second that either source has, and how many copies each holds.

    Both temperatures come from one reading: the topic's earliest by broker
    time, or without one the first line of the first file.
    """
    from_topic = valid_readings(messages, (*MESSAGE_KEY, "timestamp")).withColumns(
        {"source": F.lit(0), "no_time": F.col("timestamp").isNull()}
    )
    from_files = finite_reading_rows(lines).withColumn("source", F.lit(1))
    both = from_topic.unionByName(from_files, allowMissingColumns=True)
    first = F.min_by(F.struct("temp_f", "temp_c"), F.struct(*_ORDER))
    return (
        both.withColumns({name: positive_zero(F.col(name)) for name in ("device_id", "timestamp_epoch")})
        .groupBy("device_id", "timestamp_epoch")
        .agg(first.alias("first"), F.count_if(F.col("source") == 0).alias("topic_copies"), F.count_if(F.col("source") == 1).alias("file_copies"))
        .select("device_id", "timestamp_epoch", "first.temp_f", "first.temp_c", "topic_copies", "file_copies")
    )


def build_reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all stored messages and uploaded files as a table."""
    return store(reading_history(topic_messages(spark, folder), csv_lines(spark, folder)), spark, "reading_history")


# Reference SQL (DuckDB) for the job above, over the stored tables.
BUILD_READING_HISTORY_SQL = f"""
WITH readings AS (
  SELECT device_id, timestamp_epoch, temp_f, temp_c, 0 AS source, "timestamp" AS t, "partition" AS p, "offset" AS o,
         topic, NULL AS file_name, NULL AS line_no
  FROM ({_sql.decoded_messages()}) WHERE {_sql.VALID}
  UNION ALL
  SELECT device_id, timestamp_epoch, temp_f, temp_c, 1, NULL, NULL, NULL, NULL, file_name, line_no
  FROM ({_sql.reading_rows()}) WHERE {_sql.VALID})
SELECT device_id, timestamp_epoch, temp_f, temp_c,
       count(*) FILTER (WHERE source = 0) OVER k AS topic_copies, count(*) FILTER (WHERE source = 1) OVER k AS file_copies
FROM readings
WINDOW k AS (PARTITION BY device_id, timestamp_epoch)
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp_epoch ORDER BY source, t, p, o, topic, file_name, line_no) = 1"""
