"""Stored tables: one parquet dataset per table name inside a folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

TOPIC_MESSAGES = "topic_messages"
CSV_LINES = "csv_lines"
PREDICTION_LOG = "prediction_log"
INDEX_DOCUMENTS = "index_documents"
SYNC_STATE = "sync_state"
MODEL_VERSIONS = "model_versions"
SITE_MESSAGES = "site_messages"
TOPIC_OFFSETS = "topic_offsets"
SENSOR_PREDICTIONS = "sensor_predictions"
SENSOR_INDEX = "sensor_index"


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of ``folder`` is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as parquet at ``path`` (overwrite by default), optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored table as a stream: new parquet files become new rows.

    ``path`` is a folder of part files, or one file (its folder is watched and
    only that file name is taken).
    """
    reader = spark.readStream.schema(schema)
    if not is_folder(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the session's file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
