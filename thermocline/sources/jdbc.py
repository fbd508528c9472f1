"""Database hand-offs: appending predictions and reading rows past a cursor.

Both need the database's JDBC driver on the classpath and pass connection
options (user, password, driver, batch size) straight through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_append(df: DataFrame, url: str, table: str, **options: str) -> None:
    """Append rows to a table; an error fails the write (and the micro-batch calling it)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_incremental_scan(spark: SparkSession, url: str, table: str, cursor_col: str,
                          after: dt.datetime | int, **options: str) -> DataFrame:
    """All columns of the rows whose ``cursor_col`` is strictly past ``after``.

    The comparison is pushed down to the database (``PushedFilters`` in the plan).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().where(F.col(cursor_col) > F.lit(after))
