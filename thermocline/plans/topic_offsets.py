"""Jobs that read several topics on from where the last run stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import topic_offsets
from thermocline.operators.model import LinearModel
from thermocline.operators.scoring import score_messages_batch
from thermocline.plans.training import current_model
from thermocline.sources import tables
from thermocline.sources.session import materialize, use_utc, work_folder


def _site_topics(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return tables.read_table(spark, folder, tables.SITE_MESSAGES), tables.read_table(spark, folder, tables.TOPIC_OFFSETS)


def topic_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """How far scoring is behind in each partition, and how many offsets expired before they were read."""
    return topic_offsets.topic_backlog(*_site_topics(spark, folder))


def score_new_messages(messages: DataFrame, offsets: DataFrame, model: LinearModel, predictions_path: str,
                       offsets_path: str) -> None:
    """Add predictions for the unread messages, then store the offsets to go on from.

    The new offsets are fixed first, so messages that arrive during the run are
    left to the next one. ``offsets_path`` gets a new table and must not be
    where ``offsets`` is read from. Each run has a folder of its own, named for
    the offsets that it starts from: if a run fails before its offsets are
    stored, the next one starts from the same and replaces what it left.
    """
    unread = topic_offsets.unread_messages(messages, offsets)
    ahead = materialize(topic_offsets.advance_offsets(unread, offsets))
    scored = score_messages_batch(topic_offsets.messages_before(unread, ahead), model).drop("model_version")
    # The total grows with every message that is read, so no two finished runs share it.
    start = offsets.select("topic", "partition", "next_offset").distinct().agg(F.sum("next_offset")).first()[0] or 0
    tables.write_table(scored, f"{predictions_path}/start={start}")
    tables.write_table(ahead, offsets_path, mode="errorifexists")


def score_topics_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over the site topics; returns the predictions it appended."""
    messages, offsets = _site_topics(spark, folder)
    root = work_folder(spark, "score_topics_from_offsets")
    score_new_messages(messages, offsets, current_model(spark, folder), f"{root}/predictions", f"{root}/offsets")
    return spark.read.parquet(f"{root}/predictions").drop("start")
