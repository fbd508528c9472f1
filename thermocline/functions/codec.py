"""Decoding and encoding of reading messages.

A reading message is one UTF-8 JSON object with five fields. Producers differ:
one escapes slashes as ``\\/`` and writes explicit nulls, the other writes
plain slashes and leaves null fields out; numbers may be integers, E-notation
or the bare ``NaN`` / ``Infinity`` tokens. The decode rule below is the one the
scorer applies:

* the payload bytes are read as UTF-8 and every backslash-slash pair becomes a
  slash (one left-to-right pass);
* the text is parsed as one JSON object; field names match exactly (case and
  spaces count) and other keys are ignored;
* a missing or null field, or a number written as a quoted string, is null;
  ``NaN`` and ``Infinity`` (bare or quoted) are those doubles;
* anything that is not exactly one JSON object, with nothing after it, gives
  five nulls.

Everything is a JVM-side expression (``from_json``), so decoding stays inside
whole-stage code generation and works the same on a batch table and on a
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five reading fields, in payload and CSV column order.
READING_FIELDS = ("timestamp_utc", "timestamp_epoch", "temp_f", "temp_c", "device_id")
NUMERIC_FIELDS = READING_FIELDS[1:]

READING_SCHEMA = T.StructType(
    [T.StructField("timestamp_utc", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in NUMERIC_FIELDS]
)

_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())


def payload_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text (null stays null)."""
    return value.cast("string")


def unescape_slashes(text: Column) -> Column:
    """Replace each backslash-slash pair by a slash, in one left-to-right pass."""
    return F.replace(text, F.lit("\\/"), F.lit("/"))


def one_object(text: Column, schema: T.DataType) -> Column:
    """``text`` parsed by ``schema``, or null unless it is one JSON object with nothing after it.

    Spark's parser stops at the end of an object and ignores what follows. If
    the text ends at its first closing brace, nothing can follow. Any other text
    must also be readable both as an array's element and as an object's member:
    whatever follows an object can continue one of the two at most.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), "array<string>")
    in_object = F.from_json(F.concat(F.lit('{"payload":'), text, F.lit(',"end":0}')), "payload string, end int")
    alone = (F.size(in_array) == 2) & F.get(in_array, F.lit(1)).isNull() & (in_object["end"] == 0)
    return F.when((F.locate("}", text) == F.char_length(text)) | alone, F.from_json(text, schema))


def message_text(value: Column, unescape: bool = True) -> Column:
    """The text the decoder parses: UTF-8 payload, optionally slash-unescaped."""
    text = payload_text(value)
    return unescape_slashes(text) if unescape else text


def with_decoded(messages: DataFrame, value_col: str = "value", unescape: bool = True,
                 keep: tuple[str, ...] | None = None, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """Append the decoded fields of ``schema`` (the five of a reading) to ``messages``.

    The JSON is parsed once: the struct is flattened with ``inline`` so the
    optimizer cannot copy ``from_json`` into every later predicate.
    ``keep`` limits the carried columns (default: all of ``messages``).
    """
    carried = list(messages.columns if keep is None else keep)
    texts = messages.select(*carried, message_text(F.col(value_col), unescape).alias("_text"))
    return texts.select(*carried, F.inline(F.array(one_object(F.col("_text"), schema))))


def encode_reading(timestamp_text: Column, epoch: Column, temp_f: Column, temp_c: Column,
                   device_id: Column, *more: Column) -> Column:
    """One JSON object with the five reading keys and those of ``more``, nulls written explicitly.

    Spark's JSON writer quotes non-finite doubles; the numeric fields get the
    bare ``Infinity`` / ``-Infinity`` / ``NaN`` tokens instead, which the
    decoder reads back. A backslash before a slash is written as a code, as the
    decoder takes the pair itself for an escaped slash.
    """
    text = F.to_json(
        F.struct(
            timestamp_text.alias("timestamp_utc"),
            epoch.alias("timestamp_epoch"),
            temp_f.alias("temp_f"),
            temp_c.alias("temp_c"),
            device_id.alias("device_id"),
            *more,
        ),
        {"ignoreNullFields": "false"},
    )
    text = F.replace(text, F.lit("\\\\/"), F.lit("\\u005c/"))
    return F.regexp_replace(text, '"(timestamp_epoch|temp_f|temp_c|device_id)":"(-?Infinity|NaN)"', '"$1":$2')


def object_map(text: Column) -> Column:
    """The payload as a string map; null unless the text is one JSON object."""
    return one_object(text, _ANY_OBJECT)
