"""The reading topic as a batch table or a stream.

In production the topic is a Kafka topic read with Spark's Kafka source; its
rows carry ``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp`` and ``timestampType``. Offline, the same rows are kept as
parquet (``timestamp_type`` spelled with an underscore) and a folder of such
files is replayed with the file stream source. Both paths give the same
columns, so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline.sources.tables import table_stream

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

#: A long backlog is worked off in micro-batches of this many files; none is left out.
FILES_PER_BATCH = 1000


def _normalize(df: DataFrame) -> DataFrame:
    if "timestampType" in df.columns:
        df = df.withColumnRenamed("timestampType", "timestamp_type")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields])


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest",
                 fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None, **options: str) -> DataFrame:
    """Subscribe to one Kafka topic from its start, tolerating expired offsets.

    A topic has few partitions (ten for the reading topic), and by default
    Spark reads each in one task; decoding would then use ten cores however
    large the cluster. ``min_partitions`` (default: the session's default
    parallelism) splits each micro-batch's offset ranges into at least that
    many tasks. ``max_offsets_per_trigger`` bounds a micro-batch, so the first
    one after a long stop does not take the whole backlog. Extra options
    (``kafka.security.protocol``, trust stores, ...) pass through. Needs the
    ``spark-sql-kafka`` package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return _normalize(reader.load())


def folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Replay stored topic rows as a stream, a bounded number of files in each micro-batch.

    ``path`` is a folder of parquet files, or one parquet file (its folder is
    watched and only that file name is taken).
    """
    return _normalize(table_stream(spark, path, TOPIC_SCHEMA, max_files_per_trigger))


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The messages that ``write_messages`` stored in a folder, as a stream; only ``value`` is known."""
    lines = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)).text(path)
    unknown = [F.lit(None).alias(name) for name in TOPIC_SCHEMA.names if name != "value"]
    return _normalize(lines.select("value", *unknown))


def write_in_broker_order(messages: DataFrame, path: str) -> None:
    """Store topic rows as files in broker-time order, which ``folder_stream`` then keeps.

    A file stream takes files by modification time. Tasks end in any order, so
    the times are set anew, a millisecond apart. This needs a file system that
    can set them, such as HDFS or a local disk.
    """
    messages.orderBy("timestamp", "topic", "partition", "offset").write.parquet(path)
    context = messages.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    parts = [x for x in files.listStatus(folder) if x.getPath().getName().startswith("part-")]
    parts.sort(key=lambda x: int(x.getPath().getName().split("-")[1]))
    first = max((x.getModificationTime() for x in parts), default=0) - len(parts)
    for number, part in enumerate(parts):
        files.setTimes(part.getPath(), first + number, -1)


def folder_batch(spark: SparkSession, path: str) -> DataFrame:
    """The stored topic rows as a batch table."""
    return _normalize(spark.read.parquet(path))


def write_messages(values: DataFrame, target: str, kafka_topic: str | None = None, **kafka_options: str) -> None:
    """Publish one keyless message per row of ``values`` (column ``value``).

    With ``kafka_topic`` the rows go to Kafka; otherwise they are appended to
    a folder as text, one UTF-8 message per line. A failed write raises.
    """
    if kafka_topic is not None:
        writer = values.select(F.col("value").cast("binary")).write.format("kafka").option("topic", kafka_topic)
        writer = writer.option("kafka.bootstrap.servers", target)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        values.select(F.col("value").cast("string")).write.mode("append").text(target)
