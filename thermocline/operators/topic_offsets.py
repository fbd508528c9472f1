"""Reading several topics on from stored offsets: what is new, what waits, where to go on.

An offsets table holds ``topic``, ``partition`` and ``next_offset``, the first
offset not read yet. A partition without a row is read from its oldest message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql

_PARTITION = ["topic", "partition"]


def unread_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """The messages at or past the stored offset of their partition, with the columns of ``messages``."""
    read = offsets.select(*_PARTITION, "next_offset").where("next_offset is not null")
    joined = messages.join(read, _PARTITION, "left")
    return joined.where(F.col("offset") >= F.coalesce("next_offset", "offset")).select(*messages.columns)


def messages_before(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """The messages before the given offset of their partition, with the columns of ``messages``."""
    joined = messages.join(offsets.select(*_PARTITION, "next_offset"), _PARTITION)
    return joined.where(F.col("offset") < F.col("next_offset")).select(*messages.columns)


def advance_offsets(new_messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """The offsets table after reading ``new_messages``; partitions without any keep their offset."""
    read = new_messages.groupBy(*_PARTITION).agg((F.max("offset") + 1).alias("next_offset"))
    both = offsets.select(*_PARTITION, "next_offset").unionByName(read)
    return both.groupBy(*_PARTITION).agg(F.max("next_offset").alias("next_offset"))


def topic_backlog(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per partition: unread messages, the oldest one's broker time, and offsets that expired unread."""
    known = offsets.select(*_PARTITION, "next_offset")
    unread = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    stored = (
        messages.select(*_PARTITION, "offset", "timestamp")
        .join(known, _PARTITION, "left")
        .groupBy(*_PARTITION)
        .agg(
            F.count_if(unread).alias("unread"),
            F.min(F.when(unread, F.col("timestamp"))).alias("oldest_unread"),
            F.min("offset").alias("first_offset"),
        )
    )
    return stored.join(known, _PARTITION, "full").select(
        *_PARTITION,
        "next_offset",
        F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"),
        "oldest_unread",
        # Null, and so 0, for a partition without a stored offset or without messages.
        F.greatest(F.col("first_offset") - F.col("next_offset"), F.lit(0)).cast("bigint").alias("expired"),
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
TOPIC_BACKLOG_SQL = f"""
SELECT topic, "partition", any_value(n) AS next_offset,
       count(*) FILTER (WHERE o >= coalesce(n, o)) AS unread,
       {_sql.utc('min(t) FILTER (WHERE o >= coalesce(n, o))')} AS oldest_unread,
       coalesce(greatest(min(o) - any_value(n), 0), 0) AS expired
FROM (SELECT coalesce(m.topic, p.topic) AS topic, coalesce(m."partition", p."partition") AS "partition",
             m."offset" AS o, m."timestamp" AS t, p.next_offset AS n
      FROM site_messages m FULL JOIN topic_offsets p ON m.topic = p.topic AND m."partition" = p."partition")
GROUP BY ALL"""

SCORE_TOPICS_FROM_OFFSETS_SQL = f"""
WITH topic_messages AS (
  SELECT s.* FROM site_messages s LEFT JOIN topic_offsets p ON s.topic = p.topic AND s."partition" = p."partition"
  WHERE p.next_offset IS NULL OR s."offset" >= p.next_offset)
SELECT topic, "partition", "offset", {_sql.parse_time('timestamp_utc')} AS "timestamp", device_id,
       temp_c AS actual_temp_c, {_sql.model_prediction()} AS predicted_temp_c
FROM ({_sql.decoded_messages()}), {_sql.NEWEST_MODEL} AS m
WHERE {_sql.COMPLETE} AND {_sql.parse_time('timestamp_utc')} IS NOT NULL"""
