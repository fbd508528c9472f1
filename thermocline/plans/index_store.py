"""Storage of the minute-keyed serving index and of the sync cursor.

The index is a keyed table: an upsert writes the dates that it touches and then
switches to the new snapshot at once. Each stored document keeps the ``seq`` of
the write that produced it (null for documents loaded from elsewhere). A write
replaces a document only when its ``seq`` is higher, so applying the same or
older writes again, in any order or after a replayed micro-batch, changes nothing.

The cursor is a one-row table (``tracking_column``, ``last_value``,
``last_seq``, ``updated_at``), written only after the index write succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline.operators.index_sync import INDEX_COLUMNS
from thermocline.sources.keyed_table import KeyedTable

STATE_SCHEMA = T.StructType(
    [
        T.StructField("tracking_column", T.StringType()),
        T.StructField("last_value", T.TimestampType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
STORED_SCHEMA = T.StructType(
    [
        T.StructField("document_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("actual_temp_c", T.DoubleType()),
        T.StructField("predicted_temp_c", T.DoubleType()),
        T.StructField("indexed_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
# The date that the id starts with: a stored timestamp may be null or differ, and the id is what a write replaces.
_ID_DAY = "try_cast(substring(document_id, 1, 10) as date)"


def minute_index(path: str) -> KeyedTable:
    """The index at ``path``: one document per id, the one written last."""
    return KeyedTable(path, STORED_SCHEMA, ("document_id",), ("seq",), _ID_DAY)


def create_index(index: DataFrame, path: str) -> None:
    """Store documents as a new index table at ``path``."""
    minute_index(path).create(index.withColumn("seq", F.lit(None).cast("bigint")))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index documents stored at ``path``."""
    return minute_index(path).read(spark).select(*INDEX_COLUMNS)


def upsert_index(spark: SparkSession, path: str, winners: DataFrame) -> None:
    """Write ``winners`` (one row per document key) into the index at ``path``."""
    minute_index(path).upsert(spark, winners.withColumn("indexed_at", F.current_timestamp()))


def write_state(spark: SparkSession, path: str, tracking_column: str, last_value: dt.datetime | None,
                last_seq: int | None) -> None:
    """Replace the cursor table at ``path`` with one row."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = [(tracking_column, last_value, last_seq, now)]
    spark.createDataFrame(row, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def read_state(state: DataFrame):
    """The one cursor row of a state table."""
    rows = state.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"a cursor table holds exactly one row, found {len(rows)}")
    return rows[0]
