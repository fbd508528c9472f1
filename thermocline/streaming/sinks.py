"""Replay-safe micro-batch sinks and the streaming session setup."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermocline.sources.tables import path_exists

BATCH = "batch_id"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store for new queries unless a provider is already chosen.

    State of keyed streaming operators then lives off-heap and is checkpointed
    incrementally, which keeps large state (many sensors or keys) cheap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def batch_path(batch: DataFrame, path: str, batch_id: int) -> str:
    """The folder of one micro-batch of one streaming query.

    Batch ids start again at 0 with a new checkpoint, so each query has its own folder.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{path}/query={query}/{BATCH}={batch_id}"


def batch_folder_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                        skip_empty: bool = True) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each micro-batch under ``path``, by query and batch id.

    The folder is overwritten when a batch is replayed after a restart, so
    each batch is stored exactly once. Batches left empty are skipped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        # The check reads no further than the first row; stateful streams write without it.
        if not skip_empty or not out.isEmpty():
            out.write.mode("overwrite").parquet(batch_path(batch, path, batch_id))

    return write


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append",
          trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink with a checkpoint.

    ``trigger`` is a processing-time interval such as ``"5 seconds"``; by
    default the query processes everything available and stops.
    """
    writer = stream.writeStream.foreachBatch(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every stored micro-batch as one table (empty with ``schema`` when none was stored)."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(path).select(*stored.names)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """From a changelog of updated rows, each key's row from the newest batch."""
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
