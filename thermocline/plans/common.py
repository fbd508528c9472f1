"""Helpers shared by the jobs: table access and write-then-read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.sources import tables
from thermocline.sources.session import use_utc, work_folder


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic rows of ``folder``."""
    use_utc(spark)
    return tables.read_table(spark, folder, tables.TOPIC_MESSAGES)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The uploaded file lines of ``folder``."""
    use_utc(spark)
    return tables.read_table(spark, folder, tables.CSV_LINES)


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction log of ``folder``."""
    use_utc(spark)
    return tables.read_table(spark, folder, tables.PREDICTION_LOG)


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The serving index documents of ``folder``."""
    use_utc(spark)
    return tables.read_table(spark, folder, tables.INDEX_DOCUMENTS)


def sync_state(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row sync cursor table of ``folder``."""
    use_utc(spark)
    return tables.read_table(spark, folder, tables.SYNC_STATE)


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model table of ``folder``."""
    use_utc(spark)
    return tables.read_table(spark, folder, tables.MODEL_VERSIONS)


def store(df: DataFrame, spark: SparkSession, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a table in a new work folder and return the stored table."""
    path = work_folder(spark, name)
    tables.write_table(df, path, partition_by=partition_by)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)
