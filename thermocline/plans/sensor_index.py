"""A serving index with one document per event minute and sensor.

Sensors that report in the same minute keep separate documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline import reference_sql_parts as _sql
from thermocline.sources import tables
from thermocline.sources.keyed_table import KeyedTable
from thermocline.sources.session import use_utc, work_folder

KEYS = ("timestamp", "device_id")
SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("actual_temp_c", T.DoubleType()),
        T.StructField("predicted_temp_c", T.DoubleType()),
        T.StructField("indexed_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)


def sensor_index(path: str) -> KeyedTable:
    """The index at ``path``: one document per minute and sensor, the one with the highest ``seq``."""
    return KeyedTable(path, SCHEMA, KEYS, ("seq",), "to_date(timestamp)")


def create_sensor_index(documents: DataFrame, path: str) -> None:
    """Store documents as a new index at ``path``; they yield to any write."""
    sensor_index(path).create(documents.withColumn("seq", F.lit(None).cast("bigint")))


def upsert_sensor_index(spark: SparkSession, path: str, predictions: DataFrame) -> None:
    """Write predictions into the index; rows without a timestamp or a sensor are skipped."""
    writes = predictions.where("timestamp is not null and device_id is not null")
    sensor_index(path).upsert(spark, writes.withColumn("indexed_at", F.current_timestamp()))


def upsert_index_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stored predictions into a copy of the stored index; returns the index after it."""
    use_utc(spark)
    path = work_folder(spark, "upsert_index_by_sensor")
    create_sensor_index(tables.read_table(spark, folder, tables.SENSOR_INDEX), path)
    upsert_sensor_index(spark, path, tables.read_table(spark, folder, tables.SENSOR_PREDICTIONS))
    return sensor_index(path).read(spark).drop("seq")


# Reference SQL (DuckDB) for the job above, without the time of the write.
UPSERT_INDEX_BY_SENSOR_SQL = f"""
WITH written AS (
  SELECT "timestamp", device_id, actual_temp_c, predicted_temp_c FROM sensor_predictions
  WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "timestamp", device_id ORDER BY seq DESC) = 1)
SELECT {_sql.utc('"timestamp"')} AS "timestamp", device_id, actual_temp_c, predicted_temp_c
FROM (FROM written UNION ALL
      SELECT "timestamp", device_id, actual_temp_c, predicted_temp_c
      FROM sensor_index ANTI JOIN written USING ("timestamp", device_id))"""
