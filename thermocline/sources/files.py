"""Reading files as they are uploaded: headed CSV files on any Spark file system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline.functions.codec import READING_SCHEMA
from thermocline.functions.numbers import number_from_text


def csv_scan_typed(spark: SparkSession, path: str, schema=READING_SCHEMA) -> DataFrame:
    """Read headed CSV files with a declared schema, binding columns by position.

    Padded and E-notation numbers parse; bad or missing cells become null.
    Doubles follow the rule of the file jobs: words such as ``NaN`` and type
    suffixes are no numbers. The source file is kept in ``file_name``.
    """
    texts = T.StructType([T.StructField(field.name, T.StringType()) for field in schema.fields])
    df = spark.read.csv(path, header=True, schema=texts, mode="PERMISSIVE",
                        ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)

    def typed(field: T.StructField) -> Column:
        cell = F.col(field.name)
        value = number_from_text(cell) if field.dataType == T.DoubleType() else cell.try_cast(field.dataType)
        return value.alias(field.name)

    return df.select(*map(typed, schema.fields), F.col("_metadata.file_name").alias("file_name"))


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files taking names from the header and inferring types.

    Inference reads the data once more; prefer ``csv_scan_typed`` for large
    inputs whose schema is known.
    """
    return spark.read.csv(path, header=True, inferSchema=True,
                          ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)


def csv_as_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files as ``(file_name, line_no, line)`` rows, the layout the file jobs read.

    A large file is read as several splits in parallel. Within a split, rows
    keep their order (``monotonically_increasing_id`` rises within a task);
    splits are ordered by their start offset in the file. A line's number is
    the count of lines in earlier splits of its file plus its position in its
    own split. Only one summary row per split crosses tasks.
    """
    text = spark.read.format("text").load(path)
    located = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = located.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    joined = located.join(offsets, ["file_name", "_split"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first")) + 1
    return joined.select("file_name", line_no.alias("line_no"), "line")
