"""The whole pipeline over replay files: train, publish, score the stream, log, index.

Each step reads what the one before has stored. The topic and the prediction
table are given as functions, so the same run works on folders, on a message
broker and on a database.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline import reference_sql_parts as _sql
from thermocline.functions.codec import READING_FIELDS, READING_SCHEMA, encode_reading, with_decoded
from thermocline.functions.timeparse import document_key
from thermocline.operators.csv_files import FILE_KEY, parse_reading_lines
from thermocline.operators.model import load_model, save_model
from thermocline.plans.common import csv_lines
from thermocline.plans.csv_reports import score_rows
from thermocline.plans.training import fit_uploaded_files, fitted_model
from thermocline.sources.jdbc import jdbc_append, jdbc_incremental_scan
from thermocline.sources.keyed_table import KeyedTable
from thermocline.sources.session import work_folder
from thermocline.sources.topic import kafka_stream, text_stream, write_messages
from thermocline.streaming.sinks import batch_folder_writer, read_batches, run_to_end, start

_SOURCE = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
MESSAGE_SCHEMA = T.StructType([*READING_SCHEMA.fields, *_SOURCE])
PREDICTION_SCHEMA = T.StructType(
    [
        *_SOURCE,
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("actual_temp_c", T.DoubleType()),
        T.StructField("predicted_temp_c", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Topic:
    """How to send messages (column ``value``) and how to read them as a stream from the earliest one."""

    send: Callable[[DataFrame], None]
    receive: Callable[[], DataFrame]


@dataclass(frozen=True)
class PredictionTable:
    """How to append one micro-batch of predictions, and how to read all that are stored."""

    append: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]


def folder_topic(spark: SparkSession, path: str) -> Topic:
    """A folder of text files, one message a line."""
    return Topic(partial(write_messages, target=path), partial(text_stream, spark, path))


def kafka_topic(spark: SparkSession, servers: str, name: str, **options: str) -> Topic:
    """A Kafka topic; ``options`` (security settings, for example) hold for both directions."""
    return Topic(
        partial(write_messages, target=servers, kafka_topic=name, **options),
        partial(kafka_stream, spark, servers, name, **options),
    )


def folder_predictions(spark: SparkSession, path: str) -> PredictionTable:
    """A folder of Parquet files. A micro-batch that is repeated replaces its own rows."""
    return PredictionTable(batch_folder_writer(path), partial(read_batches, spark, path, PREDICTION_SCHEMA))


def jdbc_predictions(spark: SparkSession, url: str, table: str, **options: str) -> PredictionTable:
    """A database table. A micro-batch repeated after a failure may append rows twice; the index is the same."""

    def append(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(batch, url, table, **options)

    return PredictionTable(append, partial(jdbc_incremental_scan, spark, url, table, "line_no", 0, **options))


def line_messages(lines: DataFrame) -> DataFrame:
    """One JSON message per data line; it also names its file and line, which other readers of the topic ignore."""
    rows = parse_reading_lines(lines)
    return rows.select(encode_reading(*[F.col(name) for name in READING_FIELDS], *[F.col(name) for name in FILE_KEY]).alias("value"))


def replay_index(path: str) -> KeyedTable:
    """The index at ``path``: per event time the prediction of the last line, then of the last file."""
    schema = T.StructType([T.StructField("document_id", T.StringType()), *PREDICTION_SCHEMA.fields])
    return KeyedTable(path, schema, ("document_id",), ("line_no", "file_name"), "to_date(substring(document_id, 1, 10))")


def replay_to_index(spark: SparkSession, lines: DataFrame, root: str, topic: Topic, predictions: PredictionTable) -> DataFrame:
    """Train on all files, send the replay files through the topic, and index what the stream predicts.

    The model, the stream's progress and the index are stored under ``root``.
    """
    save_model(spark, fitted_model(fit_uploaded_files(lines)), f"{root}/model")
    topic.send(line_messages(lines.where(F.col("file_name").startswith("replay_"))))

    model = load_model(spark.read.parquet(f"{root}/model"))
    readings = with_decoded(topic.receive(), keep=(), schema=MESSAGE_SCHEMA)
    run_to_end(start(score_rows(readings, model), predictions.append, f"{root}/checkpoint"))

    index = replay_index(f"{root}/index")
    index.create(spark.createDataFrame([], index.schema))
    index.upsert(spark, predictions.read().withColumn("document_id", document_key(F.col("timestamp"))))
    return index.read(spark).drop(*FILE_KEY)


def replay_files_to_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline over the stored files, with folders as topic and as prediction table."""
    lines, root = csv_lines(spark, folder), work_folder(spark, "replay_files_to_index")
    topic, predictions = folder_topic(spark, f"{root}/topic"), folder_predictions(spark, f"{root}/predictions")
    return replay_to_index(spark, lines, root, topic, predictions)


# Reference SQL (DuckDB) for the index after the run.
_ROWS = f"SELECT * FROM ({_sql.reading_rows()}) WHERE {_sql.VALID}"

REPLAY_FILES_TO_INDEX_SQL = f"""
SELECT {_sql.doc_key('t')} AS document_id, t AS "timestamp", temp_c AS actual_temp_c,
       f.b + f.w1 * timestamp_epoch + f.w2 * temp_f + f.w3 * device_id AS predicted_temp_c
FROM (SELECT *, {_sql.parse_time('timestamp_utc')} AS t FROM ({_sql.reading_rows()})
      WHERE starts_with(file_name, 'replay_') AND {_sql.COMPLETE}),
     ({_sql.ridge_fit(_ROWS, 'line_no % 10 = 0')}) AS f
WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t ORDER BY line_no DESC, file_name DESC) = 1"""
