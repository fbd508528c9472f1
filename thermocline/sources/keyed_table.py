"""Tables with one row per key that are upserted in snapshots.

``<path>/data`` holds one folder per write, partitioned by day. ``<path>/snapshots``
holds one row per snapshot: the folder in which each day is to be found. An
upsert writes the days that it touches once, to a new folder, and then appends
its snapshot. That row is a single file, which Spark moves into place when it is
complete. A job that stops at any point therefore leaves the earlier table or
the new one, and a reader of the earlier one is never disturbed.

One writer at a time may upsert a table. Nothing is deleted: folders that only
older snapshots name may be removed by whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline.sources.tables import path_exists

_DAY = "day"
_SNAPSHOT = "snapshot bigint, folders map<string, string>"


@dataclass(frozen=True)
class KeyedTable:
    """Where a table lies, its columns, and which row of a key is the current one.

    ``order`` names the columns whose greatest values mark a key's current row; a
    null is the lowest value. ``day`` is an SQL expression over the keys: all
    rows of a date are rewritten together.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]
    day: str

    def create(self, rows: DataFrame) -> None:
        """Store ``rows``, one per key, as the whole table."""
        spark = rows.sparkSession
        number = self._newest(spark)[0] + 1 if path_exists(spark, f"{self.path}/snapshots") else 0
        self._commit(number, self._write(rows))

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of the newest snapshot."""
        return self._read(spark, self._newest(spark)[1])

    def current(self, rows: DataFrame) -> DataFrame:
        """Each key's current row."""
        values = [name for name in self.schema.names if name not in self.keys]
        newest = F.max_by(F.struct(*values), F.struct(*self.order)).alias("_newest")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_newest.*").select(*self.schema.names)

    def upsert(self, spark: SparkSession, rows: DataFrame) -> None:
        """Add ``rows``; where a key has several rows, stored ones included, its current one stays.

        Upserting the same rows again, or older ones later, changes nothing.
        """
        # Read twice: for the days and for the merge.
        written = self.current(rows).persist()
        try:
            # One entry per calendar day.
            days = [row[0] for row in written.select(self._day_name()).distinct().collect()]
            if not days:
                return
            number, folders = self._newest(spark)
            touched = self._read(spark, {day: folders[day] for day in days if day in folders})
            self._commit(number + 1, folders | self._write(self.current(touched.unionByName(written)), days))
        finally:
            written.unpersist()

    def _day_name(self):
        return F.coalesce(F.expr(self.day).cast("string"), F.lit("undated")).alias(_DAY)

    def _newest(self, spark: SparkSession) -> tuple[int, dict[str, str]]:
        snapshots = spark.read.schema(_SNAPSHOT).parquet(f"{self.path}/snapshots")
        return tuple(snapshots.orderBy(F.desc("snapshot")).first())

    def _read(self, spark: SparkSession, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/data/{folder}/{_DAY}={day}" for day, folder in folders.items()]
        return spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, days: list[str] | None = None) -> dict[str, str]:
        """Store rows in a new folder; returns the folder of each day."""
        folder = uuid.uuid4().hex
        path = f"{self.path}/data/{folder}"
        # Rebalancing gives a small day one file and lets a large one have several.
        dated = rows.select(*self.schema.names, self._day_name()).hint("rebalance", _DAY)
        dated.write.partitionBy(_DAY).parquet(path)
        if days is None:
            stored = rows.sparkSession.read.schema(f"{_DAY} string").parquet(path)
            days = [row[0] for row in stored.distinct().collect()]
        return dict.fromkeys(days, folder)

    def _commit(self, number: int, folders: dict[str, str]) -> None:
        spark = SparkSession.active()
        snapshot = spark.createDataFrame([(number, folders)], _SNAPSHOT).coalesce(1)
        snapshot.write.mode("append").parquet(f"{self.path}/snapshots")
