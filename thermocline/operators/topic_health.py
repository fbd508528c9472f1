"""Health of the topic itself: partitions, offsets, throughput, copies, ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.numbers import is_finite
from thermocline.operators.readings import decode_messages
from thermocline.operators.sequences import max_before, previous_in_group
from thermocline.sources.session import materialize

def _empty():
    """Null or zero-byte payload."""
    return F.col("value").isNull() | (F.octet_length("value") == 0)


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range and holes, broker time range, empty and total bytes."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count_if(_empty()).alias("empty_values"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        )
        .withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
        .select(
            "topic", "partition", "messages", "min_offset", "max_offset", "missing_offsets",
            "first_time", "last_time", "empty_values", "payload_bytes",
        )
    )


def ingest_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic, partition and broker minute."""
    return messages.groupBy("topic", "partition", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )


def offset_gaps(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Offset ranges missing between consecutive stored offsets of each partition."""
    offsets = messages.select("topic", "partition", "offset")
    pairs = previous_in_group(offsets, ["topic", "partition"], "offset", block_size, prev_name="prev")
    return pairs.where(F.col("offset") > F.col("prev") + 1).select(
        "topic",
        "partition",
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Byte-identical payloads held by two or more messages."""
    present = messages.where(~_empty())
    return (
        present.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.size(F.collect_set("partition")).cast("bigint").alias("partitions"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("value").cast("string").alias("payload"), "copies", "first_time", "last_time", "partitions")
    )


def out_of_order_readings(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Messages whose event time trails one stored earlier (smaller offset) in the same partition."""
    decoded = decode_messages(messages, ("topic", "partition", "offset")).where(is_finite(F.col("timestamp_epoch")))
    # The window and its block summary both read these rows: decode once.
    rows = materialize(decoded.select("topic", "partition", "offset", "timestamp_epoch"))
    with_prior = max_before(rows, ["topic", "partition"], "offset", "timestamp_epoch", block_size)
    return with_prior.where(F.col("prior_max") > F.col("timestamp_epoch")).select(
        "topic", "partition", "offset", "timestamp_epoch", "prior_max",
        (F.col("prior_max") - F.col("timestamp_epoch")).alias("trail_seconds"),
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
TOPIC_PARTITION_SUMMARY_SQL = f"""
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       {_sql.utc('min("timestamp")')} AS first_time, {_sql.utc('max("timestamp")')} AS last_time,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_values,
       coalesce(sum(octet_length(value)), 0) AS payload_bytes
FROM topic_messages GROUP BY 1, 2"""

INGEST_RATE_PER_MINUTE_SQL = f"""
SELECT topic, "partition", date_trunc('minute', {_sql.utc('"timestamp"')}) AS minute, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0) AS bytes
FROM topic_messages GROUP BY 1, 2, 3"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM topic_messages)
WHERE "offset" > prev + 1"""

DUPLICATE_PAYLOADS_SQL = f"""
SELECT decode(value) AS payload, count(*) AS copies, {_sql.utc('min("timestamp")')} AS first_time,
       {_sql.utc('max("timestamp")')} AS last_time, count(DISTINCT "partition") AS partitions
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2"""

OUT_OF_ORDER_READINGS_SQL = f"""
SELECT topic, "partition", "offset", timestamp_epoch, prior_max, prior_max - timestamp_epoch AS trail_seconds
FROM (SELECT *, max(timestamp_epoch) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM ({_sql.decoded_messages()}) WHERE {_sql.finite('timestamp_epoch')})
WHERE prior_max > timestamp_epoch"""
