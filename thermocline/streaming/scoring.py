"""The scoring stream and the raw payload tap.

The model is read once, before the stream starts, and compiled into the plan
as literals, so scoring is a stateless projection: no shuffle, no UDF, and a
micro-batch costs one pass over its messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermocline import reference_sql_parts as _sql
from thermocline.functions.codec import READING_FIELDS
from thermocline.functions.numbers import floor_epoch, is_finite
from thermocline.functions.timeparse import DAY_FIRST
from thermocline.operators import scoring as _scoring_sql
from thermocline.operators.model import LinearModel, load_all_models, load_model
from thermocline.operators.readings import MESSAGE_KEY, decode_messages
from thermocline.operators.scoring import score_clean_readings, score_with_models_in_use
from thermocline.plans.common import model_versions
from thermocline.sources import tables
from thermocline.sources.session import use_utc, work_folder
from thermocline.sources.tables import path_exists
from thermocline.sources.topic import folder_stream
from thermocline.streaming.sinks import batch_folder_writer, batch_path, read_batches, run_to_end, start

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("actual_temp_c", T.DoubleType()),
        T.StructField("predicted_temp_c", T.DoubleType()),
    ]
)
VERSIONED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("device_id", T.DoubleType()),
        T.StructField("actual_temp_c", T.DoubleType()),
        T.StructField("predicted_temp_c", T.DoubleType()),
        T.StructField("model_version", T.LongType()),
    ]
)
TAP_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("timestamp_epoch", T.DoubleType()),
        T.StructField("temp_f", T.DoubleType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("device_id", T.DoubleType()),
    ]
)


def score_stream(messages: DataFrame, model: LinearModel, pattern: str = DAY_FIRST) -> DataFrame:
    """Streaming predictions: decode, clean, score (stateless)."""
    return score_clean_readings(messages, model, pattern)


def epoch_time_predictions(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Predictions timed by the epoch field (cut to the minute); the time text is ignored."""
    decoded = decode_messages(messages, ())
    ok = is_finite(F.col("timestamp_epoch"))
    for c in ("temp_f", "temp_c", "device_id"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return decoded.where(ok).select(
        floor_epoch(F.col("timestamp_epoch"), 60).alias("timestamp"),
        F.col("temp_c").alias("actual_temp_c"),
        model.prediction().alias("predicted_temp_c"),
    )


def raw_tap(messages: DataFrame) -> DataFrame:
    """Each raw message next to its fields parsed without slash replacement."""
    decoded = decode_messages(messages, (*MESSAGE_KEY, "value"), unescape=False)
    return decoded.select(*MESSAGE_KEY, F.col("value").cast("string").alias("payload"), *READING_FIELDS)


def start_scoring(messages: DataFrame, model: LinearModel, predictions_path: str, checkpoint: str,
                  trigger: str | None = None, epoch_time: bool = False) -> StreamingQuery:
    """Append each micro-batch's predictions under ``predictions_path``; empty batches are skipped."""
    scored = epoch_time_predictions(messages, model) if epoch_time else score_stream(messages, model)
    return start(scored, batch_folder_writer(predictions_path), checkpoint, trigger=trigger, name=None)


LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("actual_temp_c", T.DoubleType()),
        T.StructField("predicted_temp_c", T.DoubleType()),
    ]
)


def _next_seq(spark: SparkSession, path: str, target: str) -> int:
    """One past the highest ``seq`` in the log, leaving out the batch that is being written again."""
    if not path_exists(spark, path):
        return 0
    others = spark.read.schema(LOG_SCHEMA).parquet(path).where(~F.input_file_name().contains(target.split(path)[-1] + "/"))
    top = others.agg(F.max("seq")).first()[0]
    return 0 if top is None else top + 1


def log_writer(path: str):
    """A ``foreachBatch`` function appending predictions to a log with ``seq`` and ``batch_id``.

    ``seq`` is unique and grows with write order, also when a new query appends
    to the log: it goes on from the highest one stored by other batches, with the
    row's position in its batch added. The position comes from per-partition row
    counts of the persisted batch (a dense index without a global sort or a
    single-task window). A replayed batch overwrites its own folder with the
    same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            counts = {
                r["pid"]: r["n"]
                for r in rows.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
            }
            if not counts:
                return
            starts, running = [], 0
            for pid in range(max(counts) + 1):
                starts.append(running)
                running += counts.get(pid, 0)
            pid = F.spark_partition_id()
            in_partition = F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << 33)
            start_of_partition = F.element_at(F.array(*[F.lit(x) for x in starts]), pid + 1)
            target = batch_path(batch, path, batch_id)
            seq = F.lit(_next_seq(batch.sparkSession, path, target)) + start_of_partition + in_partition
            rows.select(seq.alias("seq"), *PREDICTION_SCHEMA.names).write.mode("overwrite").parquet(target)
        finally:
            rows.unpersist()

    return write


def start_scoring_to_log(messages: DataFrame, model: LinearModel, log_path: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """The scoring stream appending to a prediction log that the sync jobs read."""
    return start(score_stream(messages, model), log_writer(log_path), checkpoint, trigger=trigger)


def start_scoring_with_model_updates(messages: DataFrame, models: Callable[[], DataFrame], predictions_path: str,
                                     checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """The scoring stream that takes newly saved models into use while it runs.

    ``models`` reads the model table; it is called for every micro-batch. Each
    message gets the newest model trained before it arrived, so how messages
    are dealt to micro-batches changes nothing.
    """

    def score(batch: DataFrame) -> DataFrame:
        return score_with_models_in_use(batch, load_all_models(models()))

    return start(messages, batch_folder_writer(predictions_path, score), checkpoint, trigger=trigger)


def start_scoring_with_tap(messages: DataFrame, tap_source: DataFrame, model: LinearModel, root: str,
                           trigger: str | None = "5 seconds", tap_trigger: str | None = "10 seconds"):
    """Start the scoring stream and, beside it, the raw payload tap as its own query.

    ``messages`` and ``tap_source`` are two subscriptions to the same topic;
    the tap keeps its own checkpoint and sink, so a failing tap does not stop
    scoring. Wait on the returned scoring query only.
    """
    scoring = start_scoring(messages, model, f"{root}/predictions", f"{root}/checkpoint", trigger=trigger)
    tap = start(raw_tap(tap_source), batch_folder_writer(f"{root}/tap"), f"{root}/tap_checkpoint", trigger=tap_trigger)
    return scoring, tap


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return folder_stream(spark, tables.table_path(folder, tables.TOPIC_MESSAGES))


def _run_scoring(spark: SparkSession, folder: str, epoch_time: bool) -> DataFrame:
    model = load_model(model_versions(spark, folder))
    root = work_folder(spark, "score_stream")
    run_to_end(start_scoring(_topic_stream(spark, folder), model, f"{root}/predictions", f"{root}/checkpoint",
                             epoch_time=epoch_time))
    return read_batches(spark, f"{root}/predictions", PREDICTION_SCHEMA).select(*PREDICTION_SCHEMA.names)


def score_reading_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic from its start, score with the newest model, append predictions."""
    return _run_scoring(spark, folder, epoch_time=False)


def score_with_epoch_time(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring stream with event time taken from the epoch field."""
    return _run_scoring(spark, folder, epoch_time=True)


def score_stream_to_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic, score it, and append a prediction log with ``seq`` and ``batch_id``."""
    model = load_model(model_versions(spark, folder))
    root = work_folder(spark, "score_stream_to_log")
    run_to_end(start_scoring_to_log(_topic_stream(spark, folder), model, f"{root}/log", f"{root}/checkpoint"))
    log = read_batches(spark, f"{root}/log", LOG_SCHEMA)
    return log.select("seq", "batch_id", "timestamp", "actual_temp_c", "predicted_temp_c")


def score_stream_with_model_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and score each message with the model that was in use when it arrived."""
    root = work_folder(spark, "score_stream_with_model_updates")
    run_to_end(start_scoring_with_model_updates(_topic_stream(spark, folder), lambda: model_versions(spark, folder),
                                                f"{root}/predictions", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/predictions", VERSIONED_SCHEMA).select(*VERSIONED_SCHEMA.names)


def raw_payload_tap(spark: SparkSession, folder: str) -> DataFrame:
    """A second, independent stream on the topic showing raw payloads and their parsed fields."""
    root = work_folder(spark, "raw_payload_tap")
    query = start(raw_tap(_topic_stream(spark, folder)), batch_folder_writer(f"{root}/tap"), f"{root}/checkpoint")
    run_to_end(query)
    return read_batches(spark, f"{root}/tap", TAP_SCHEMA).select(*TAP_SCHEMA.names)


# Reference SQL (DuckDB) for the raw tap's final table.
# The scored rows of the log; seq and batch_id depend on micro-batching.
SCORE_STREAM_TO_LOG_SQL = f"""
SELECT "timestamp", actual_temp_c, predicted_temp_c FROM ({_scoring_sql.SCORE_READING_STREAM_SQL})"""

RAW_PAYLOAD_TAP_SQL = f"""
SELECT topic, "partition", "offset", decode(value) AS payload, timestamp_utc, timestamp_epoch, temp_f, temp_c, device_id
FROM ({_sql.decoded_messages(unescape=False)})"""
