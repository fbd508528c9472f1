"""Decoding, cleaning and rejecting topic messages.

``decode_messages`` is the lossless view (one row per message), ``clean_readings``
the scorer's input, and ``quarantine_messages`` the complement of the clean
table with the first reason each message failed. All three share one
``from_json`` per message and never shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline import reference_sql_parts as _sql
from thermocline.functions.codec import (
    NUMERIC_FIELDS,
    READING_FIELDS,
    message_text,
    object_map,
    one_object,
    with_decoded,
)
from thermocline.functions.numbers import epoch_to_time, floor_epoch, is_finite, is_nan
from thermocline.functions.timeparse import DAY_FIRST, MONTH_FIRST, parse_event_time

MESSAGE_KEY = ("topic", "partition", "offset")
_VARIANT_MAP = T.MapType(T.StringType(), T.VariantType())


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_KEY, unescape: bool = True) -> DataFrame:
    """One row per message: ``keep`` columns plus the five decoded fields.

    Nothing is dropped; a null, empty, truncated or non-object payload gives
    five nulls. ``timestamp_utc`` is the decoded text, untrimmed.
    """
    return with_decoded(messages, keep=keep, unescape=unescape)


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Lift a struct column's fields to top-level columns, dropping everything else."""
    return df.select(F.inline(F.array(F.col(col))))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows where any of ``subset`` (default: all columns) is null or NaN; infinities stay."""
    return df.na.drop(how="any", subset=subset)


def all_numbers_finite() -> Column:
    """Epoch, Fahrenheit, Celsius and device id all non-null and finite."""
    return _all([is_finite(F.col(c)) for c in NUMERIC_FIELDS])


def valid_readings(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """Decoded messages whose four numeric fields are non-null and finite.

    The time text is not checked; repeated payloads stay.
    """
    return decode_messages(messages, keep).where(all_numbers_finite())


def complete_reading() -> Column:
    """All five fields non-null and none NaN (infinities pass)."""
    present = [F.col(c).isNotNull() for c in READING_FIELDS]
    not_nan = [~F.isnan(F.col(c)) for c in NUMERIC_FIELDS]
    return _all(present + not_nan)


def clean_readings(messages: DataFrame, pattern: str = DAY_FIRST,
                   keep: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """The scorer's input: complete readings whose time text parses.

    ``timestamp`` is the parsed event time; the numeric fields are as
    decoded. ``pattern`` defaults to the scorer's day-first pattern.
    """
    decoded = decode_messages(messages, keep)
    parsed = decoded.where(complete_reading()).withColumn("timestamp", parse_event_time(F.col("timestamp_utc"), pattern))
    return parsed.where(F.col("timestamp").isNotNull()).select(
        *keep, "timestamp", *NUMERIC_FIELDS
    )


def rejection_reason(value: Column, pattern: str = DAY_FIRST, unescape: bool = True) -> Column:
    """The first reason the cleaner rejects a message, or null when it is kept.

    Reasons, in order: ``empty`` (null or zero bytes), ``not_object`` (not one
    JSON object), ``missing_field``, ``nan``, ``bad_time``. Expects the decoded
    fields next to ``value``. The object check parses again, but only for
    payloads whose five fields all came back null.
    """
    fields = [F.col(c) for c in READING_FIELDS]
    all_null = _all([c.isNull() for c in fields])
    any_null = _any([c.isNull() for c in fields])
    any_nan = _any([is_nan(F.col(c)) for c in NUMERIC_FIELDS])
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
        .when(all_null & object_map(message_text(value, unescape)).isNull(), F.lit("not_object"))
        .when(any_null, F.lit("missing_field"))
        .when(any_nan, F.lit("nan"))
        .when(parse_event_time(F.col("timestamp_utc"), pattern).isNull(), F.lit("bad_time"))
    )


def with_status(messages: DataFrame, keep: tuple[str, ...], pattern: str = DAY_FIRST) -> DataFrame:
    """``keep`` columns, ``value`` and ``status``: 'kept' or the rejection reason."""
    cols = tuple(dict.fromkeys((*keep, "value")))
    decoded = decode_messages(messages, cols)
    return decoded.select(
        *cols, F.coalesce(rejection_reason(F.col("value"), pattern), F.lit("kept")).alias("status")
    )


def quarantine_messages(messages: DataFrame, pattern: str = DAY_FIRST) -> DataFrame:
    """Every message the cleaner rejects, with its first reason and payload text.

    Together with ``clean_readings`` it covers each message exactly once.
    """
    status = with_status(messages, MESSAGE_KEY, pattern)
    return status.where(F.col("status") != "kept").select(
        *MESSAGE_KEY, F.col("status").alias("reason"), F.col("value").cast("string").alias("payload")
    )


def rejection_summary(messages: DataFrame, pattern: str = DAY_FIRST) -> DataFrame:
    """Messages per broker day (UTC) and status; a day's counts add up to its messages."""
    status = with_status(messages, ("timestamp",), pattern)
    return (
        status.groupBy(F.to_date("timestamp").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def message_field_profile(messages: DataFrame) -> DataFrame:
    """How each reading field arrives, over payloads that are one JSON object.

    Per field: ``absent`` (key missing, exact spelling), ``null_value``,
    ``wrong_type`` (text for a number, or a non-text time), ``non_finite``
    (NaN or an infinity), ``usable``; the five add up to ``messages``. Two
    parses per payload: a string map for presence and JSON nulls, and a
    struct of doubles with the time as a variant, which knows its JSON type.
    Payloads are first counted by how all five fields arrive together.
    """
    text = F.col("text")
    typed_fields = "timestamp_utc variant, " + ", ".join(f"{name} double" for name in NUMERIC_FIELDS)
    parsed = messages.select(message_text(F.col("value")).alias("text")).select(
        object_map(text).alias("obj"),
        F.from_json(text, typed_fields).alias("typed"),
    )

    cats = ("absent", "null_value", "wrong_type", "non_finite", "usable")
    arrival = []
    for name in READING_FIELDS:
        typed = F.col("typed")[name]
        if name == "timestamp_utc":
            wrong = F.coalesce(F.schema_of_variant(typed) != "STRING", F.lit(True))
            non_finite = F.lit(False)
        else:
            wrong = typed.isNull()
            non_finite = ~is_finite(typed)
        arrival.append(
            F.when(~F.map_contains_key("obj", F.lit(name)), "absent")
            .when(F.col("obj")[name].isNull(), "null_value")
            .when(wrong, "wrong_type")
            .when(non_finite, "non_finite")
            .otherwise("usable")
            .alias(name)
        )
    # Other payloads are left uncounted, not filtered out: a filter would parse everything again.
    together = (
        parsed.select(F.col("obj").isNotNull().cast("int").alias("is_object"), *arrival)
        .groupBy(*READING_FIELDS)
        .agg(F.sum("is_object").alias("messages"))
    )

    def total(counted: Column, name: str) -> Column:
        return F.coalesce(F.sum(counted), F.lit(0)).alias(name)

    wide = together.agg(
        total(F.col("messages"), "messages"),
        *[total(F.when(F.col(name) == cat, F.col("messages")), f"{name}|{cat}") for name in READING_FIELDS for cat in cats],
    )
    rows = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("messages"),
            *[F.col(f"`{name}|{cat}`").alias(cat) for cat in cats],
        )
        for name in READING_FIELDS
    ]
    return wide.select(F.inline(F.array(*rows)))


#: How a variant's type is written, up to its first bracket, and the column that counts it. The rest are numbers.
_KINDS = {"STRING": "strings", "BOOLEAN": "booleans", "OBJECT": "objects", "ARRAY": "arrays", "VOID": "nulls"}


def unknown_message_fields(messages: DataFrame) -> DataFrame:
    """Every key that decoding ignores, with the types of its values and when it was seen.

    Only top-level keys of payloads that are one JSON object count, each once a
    message: of a repeated key the last value does.
    """
    texts = messages.select("timestamp", message_text(F.col("value")).alias("text"))
    entries = texts.select("timestamp", F.map_entries(one_object(F.col("text"), _VARIANT_MAP)).alias("entries"))
    keys = F.transform("entries", lambda entry: entry["key"])
    unknown = F.filter(
        "entries",
        lambda entry, at: ~entry["key"].isin(*READING_FIELDS) & ~F.array_contains(F.slice(keys, at + 2, F.size(keys)), entry["key"]),
    )
    kind = F.regexp_extract(F.schema_of_variant("entry.value"), "^[A-Z]+", 0)
    named = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair]), kind), F.lit("numbers"))
    seen = entries.select("timestamp", F.explode(unknown).alias("entry")).select(
        F.col("entry.key").alias("field"), "timestamp", named.alias("kind")
    )
    counts = [F.count_if(F.col("kind") == name).alias(name) for name in ("strings", "numbers", "booleans", "objects", "arrays", "nulls")]
    return seen.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"), *counts, F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def time_text_audit(messages: DataFrame) -> DataFrame:
    """Time text against epoch under both day-first and month-first reading.

    ``verdict`` is 'both', 'day_first', 'month_first' or 'neither', by which
    parse equals the epoch cut to the minute.
    """
    decoded = decode_messages(messages).where(
        F.col("timestamp_utc").isNotNull() & is_finite(F.col("timestamp_epoch"))
    )
    day_first = parse_event_time(F.col("timestamp_utc"), DAY_FIRST)
    month_first = parse_event_time(F.col("timestamp_utc"), MONTH_FIRST)
    out = decoded.select(
        *MESSAGE_KEY,
        "timestamp_utc",
        floor_epoch(F.col("timestamp_epoch"), 60).alias("epoch_minute"),
        day_first.alias("day_first"),
        month_first.alias("month_first"),
    )
    d_ok = F.coalesce(F.col("day_first") == F.col("epoch_minute"), F.lit(False))
    m_ok = F.coalesce(F.col("month_first") == F.col("epoch_minute"), F.lit(False))
    verdict = (
        F.when(d_ok & m_ok, "both").when(d_ok, "day_first").when(m_ok, "month_first").otherwise("neither")
    )
    return out.withColumn("verdict", verdict)


def unit_mismatch_readings(messages: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Valid readings whose Celsius differs from converted Fahrenheit by more than ``tolerance``."""
    valid = valid_readings(messages, MESSAGE_KEY)
    expected = (F.col("temp_f") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)
    return (
        valid.select(*MESSAGE_KEY, "device_id", "temp_f", "temp_c", expected.alias("expected_c"))
        .withColumn("difference", F.col("temp_c") - F.col("expected_c"))
        .where(F.abs(F.col("difference")) > F.lit(tolerance))
    )


def late_messages(messages: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Messages whose broker time is more than ``threshold_seconds`` after their event time.

    Needs only a finite epoch; the device id is carried as decoded (may be null).
    """
    decoded = decode_messages(messages, (*MESSAGE_KEY, "timestamp")).where(is_finite(F.col("timestamp_epoch")))
    broker_seconds = F.unix_micros(F.col("timestamp")) / F.lit(1_000_000.0)
    lateness = broker_seconds - F.col("timestamp_epoch")
    return decoded.select(
        *MESSAGE_KEY,
        "device_id",
        epoch_to_time(F.col("timestamp_epoch")).alias("event_time"),
        F.col("timestamp").alias("broker_time"),
        lateness.alias("lateness_seconds"),
    ).where(F.col("lateness_seconds") > F.lit(threshold_seconds))


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

_DECODED = _sql.decoded_messages()
_REASON = f"""CASE
  WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
  WHEN NOT is_object THEN 'not_object'
  WHEN timestamp_utc IS NULL OR timestamp_epoch IS NULL OR temp_f IS NULL OR temp_c IS NULL OR device_id IS NULL
    THEN 'missing_field'
  WHEN isnan(timestamp_epoch) OR isnan(temp_f) OR isnan(temp_c) OR isnan(device_id) THEN 'nan'
  WHEN {_sql.parse_time('timestamp_utc')} IS NULL THEN 'bad_time'
END"""

DECODE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", timestamp_utc, timestamp_epoch, temp_f, temp_c, device_id
FROM ({_DECODED})"""


def _clean_sql(day_first: bool) -> str:
    return f"""
SELECT topic, "partition", "offset", ts AS "timestamp", timestamp_epoch, temp_f, temp_c, device_id
FROM (SELECT *, {_sql.parse_time('timestamp_utc', day_first)} AS ts FROM ({_DECODED}) WHERE {_sql.COMPLETE})
WHERE ts IS NOT NULL"""


CLEAN_READINGS_SQL = _clean_sql(True)
CLEAN_READINGS_MONTH_FIRST_SQL = _clean_sql(False)

QUARANTINE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", reason, decode(value) AS payload
FROM (SELECT *, {_REASON} AS reason FROM ({_DECODED}))
WHERE reason IS NOT NULL"""

REJECTION_SUMMARY_SQL = f"""
SELECT CAST({_sql.utc('"timestamp"')} AS DATE) AS day, coalesce({_REASON}, 'kept') AS status, count(*) AS messages
FROM ({_DECODED})
GROUP BY 1, 2"""


def _profile_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    wrong = (
        f"json_type(json_extract(t, {path})) <> 'VARCHAR'" if name == "timestamp_utc"
        else f"{_sql.json_number(name)} IS NULL"
    )
    non_finite = "false" if name == "timestamp_utc" else f"(isnan({name}) OR isinf({name}))"
    category = f"""CASE
      WHEN NOT json_exists(t, {path}) THEN 'absent'
      WHEN json_type(json_extract(t, {path})) = 'NULL' THEN 'null_value'
      WHEN {wrong} THEN 'wrong_type'
      WHEN {non_finite} THEN 'non_finite'
      ELSE 'usable' END"""
    return f"""
SELECT '{name}' AS field, count(*) AS messages,
       count(*) FILTER (WHERE c = 'absent') AS absent,
       count(*) FILTER (WHERE c = 'null_value') AS null_value,
       count(*) FILTER (WHERE c = 'wrong_type') AS wrong_type,
       count(*) FILTER (WHERE c = 'non_finite') AS non_finite,
       count(*) FILTER (WHERE c = 'usable') AS usable
FROM (SELECT {category} AS c FROM ({_DECODED}) WHERE is_object)"""


MESSAGE_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(_profile_field(n) for n in READING_FIELDS)

UNKNOWN_MESSAGE_FIELDS_SQL = f"""
WITH keys AS (
  SELECT unnest(list_distinct(json_keys(t))) AS field, t, "timestamp" AS seen FROM ({_DECODED}) WHERE is_object),
kinds AS (
  SELECT field, seen, json_type(json_extract(t, '$."' || field || '"')) AS kind FROM keys
  WHERE field NOT IN ('timestamp_utc', 'timestamp_epoch', 'temp_f', 'temp_c', 'device_id'))
SELECT field, count(*) AS messages,
       count(*) FILTER (WHERE kind = 'VARCHAR') AS strings,
       count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (WHERE kind = 'BOOLEAN') AS booleans,
       count(*) FILTER (WHERE kind = 'OBJECT') AS objects,
       count(*) FILTER (WHERE kind = 'ARRAY') AS arrays,
       count(*) FILTER (WHERE kind = 'NULL') AS nulls,
       {_sql.utc('min(seen)')} AS first_seen, {_sql.utc('max(seen)')} AS last_seen
FROM kinds GROUP BY field"""

TIME_TEXT_AUDIT_SQL = f"""
SELECT topic, "partition", "offset", timestamp_utc, epoch_minute, day_first, month_first,
       CASE WHEN day_first = epoch_minute AND month_first = epoch_minute THEN 'both'
            WHEN day_first = epoch_minute THEN 'day_first'
            WHEN month_first = epoch_minute THEN 'month_first'
            ELSE 'neither' END AS verdict
FROM (
  SELECT *, {_sql.epoch_floor('timestamp_epoch', 60)} AS epoch_minute,
         {_sql.parse_time('timestamp_utc', True)} AS day_first,
         {_sql.parse_time('timestamp_utc', False)} AS month_first
  FROM ({_DECODED})
  WHERE timestamp_utc IS NOT NULL AND {_sql.finite('timestamp_epoch')}
)"""

UNIT_MISMATCH_READINGS_SQL = f"""
SELECT topic, "partition", "offset", device_id, temp_f, temp_c, expected_c, temp_c - expected_c AS difference
FROM (SELECT *, (temp_f - 32.0) * 5.0 / 9.0 AS expected_c FROM ({_DECODED}) WHERE {_sql.VALID})
WHERE abs(temp_c - expected_c) > 0.1"""

LATE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", device_id, {_sql.epoch_time('timestamp_epoch')} AS event_time,
       {_sql.utc('"timestamp"')} AS broker_time, lateness_seconds
FROM (SELECT *, epoch_us("timestamp") / 1000000.0 - timestamp_epoch AS lateness_seconds
      FROM ({_DECODED}) WHERE {_sql.finite('timestamp_epoch')})
WHERE lateness_seconds > 600"""
