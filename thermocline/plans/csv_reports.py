"""Jobs over the uploaded reading files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.timeparse import DAY_FIRST, parse_event_time
from thermocline.operators import csv_files
from thermocline.operators.model import LinearModel
from thermocline.operators.readings import complete_reading
from thermocline.operators.sequences import rank_in_group
from thermocline.plans.common import csv_lines, store
from thermocline.plans.training import current_model
from thermocline.sources.session import work_folder
from thermocline.sources.topic import write_messages

log = logging.getLogger(__name__)

WRITERS = 2


def parse_reading_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the uploaded files bound to the five reading columns, bad cells as nulls."""
    return csv_files.parse_reading_lines(csv_lines(spark, folder))


def infer_reading_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Each uploaded file's header columns with the type a schema-less reader would infer."""
    return csv_files.inferred_column_types(csv_lines(spark, folder))


def quarantine_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Failing data lines with their first reason, written to a quarantine table."""
    return store(csv_files.quarantine_csv_lines(csv_lines(spark, folder)), spark, "quarantine_csv_lines")


def csv_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: lines, usable and rejected lines, sensors, epoch range, repeats, byte-order mark."""
    return csv_files.csv_file_summary(csv_lines(spark, folder))


def score_csv_rows(lines: DataFrame, model: LinearModel, pattern: str = DAY_FIRST) -> DataFrame:
    """Predictions for the kept rows of uploaded files, keyed by file and line."""
    return score_rows(csv_files.parse_reading_lines(lines), model, pattern)


def score_rows(rows: DataFrame, model: LinearModel, pattern: str = DAY_FIRST) -> DataFrame:
    """Predictions for the complete readings among ``rows`` whose time text parses, keyed by file and line."""
    kept = rows.where(complete_reading()).withColumn("timestamp", parse_event_time(F.col("timestamp_utc"), pattern))
    return kept.where(F.col("timestamp").isNotNull()).select(
        "file_name",
        "line_no",
        "timestamp",
        F.col("temp_c").alias("actual_temp_c"),
        model.prediction().alias("predicted_temp_c"),
    )


def score_csv_readings(spark: SparkSession, folder: str, model_version: int | None = None) -> DataFrame:
    """Backfill predictions for uploaded rows, appended to a predictions table."""
    model = current_model(spark, folder, model_version)
    scored = score_csv_rows(csv_lines(spark, folder), model)
    path = work_folder(spark, "predictions")
    scored.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*scored.columns)


def replay_messages(lines: DataFrame, writers: int = WRITERS,
                    block_size: int = 1 << 18) -> DataFrame:
    """Replay-file rows as JSON messages with inferred types, dealt round robin to writers."""
    replay = lines.where(F.col("file_name").startswith("replay_"))
    types = csv_files.inferred_column_types(replay)
    schemas = types.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "inferred_type"))).alias("cols")
    ).select("file_name", F.col("cols.column_name").alias("names"), F.col("cols.inferred_type").alias("types"))
    data = csv_files.data_lines(replay)
    ranked = rank_in_group(data, ["file_name"], "line_no", block_size)
    dealt = ranked.withColumn("writer", F.pmod(F.col("rank"), F.lit(writers)).cast("int"))
    return csv_files.encode_typed_lines(dealt, schemas, carry=("writer",))


def publish(messages: DataFrame, send: Callable[[DataFrame], None], writers: int = WRITERS) -> dict[int | None, int]:
    """Send every message; returns how many each writer sent, and under None how many in total.

    The messages are counted while they are written, not by reading them again.
    """
    sent = Observation("published")
    by_writer = [F.count_if(F.col("writer") == writer).alias(str(writer)) for writer in range(writers)]
    send(messages.observe(sent, F.count(F.lit(1)).alias("total"), *by_writer).select("value"))
    counts = sent.get
    return {None: counts["total"]} | {writer: counts[str(writer)] for writer in range(writers)}


def publish_replay_files(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the topic from replay files: write every message, then report counts.

    Messages are staged as a table first, which is returned; a failed write
    raises and fails the job.
    """
    outbox = store(replay_messages(csv_lines(spark, folder)), spark, "replay_outbox")
    for writer, count in publish(outbox, partial(write_messages, target=work_folder(spark, "replay_topic"))).items():
        log.info("published %s messages (%s)", count, "total" if writer is None else f"writer {writer}")
    return outbox


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
SCORE_CSV_READINGS_SQL = f"""
SELECT file_name, line_no, {_sql.parse_time('timestamp_utc')} AS "timestamp", temp_c AS actual_temp_c,
       {_sql.model_prediction()} AS predicted_temp_c
FROM ({_sql.reading_rows()}), {_sql.NEWEST_MODEL} AS m
WHERE {_sql.COMPLETE} AND {_sql.parse_time('timestamp_utc')} IS NOT NULL"""
