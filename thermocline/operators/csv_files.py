"""Uploaded reading files, stored one text line per row.

Each file of ``csv_lines`` (``file_name``, ``line_no``, ``line``) is a headed
CSV. Lines are split on the executors with Spark's higher-order functions, so
a file of any size is read in parallel and every line keeps its file name and
line number for tracing. Common rules:

* a trailing carriage return is not data; line 1 is the header;
* cells are comma-separated with double-quote quoting, quotes removed;
* reading columns bind by position: time text, epoch, Fahrenheit, Celsius,
  device id; missing cells are null, extra cells ignored;
* a numeric cell must be a decimal or E-notation number once spaces are
  stripped, otherwise it is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.codec import NUMERIC_FIELDS, READING_FIELDS
from thermocline.functions.csvtext import (
    BYTE_ORDER_MARK,
    READING_HEADER,
    cell,
    csv_cells,
    strip_byte_order_mark,
    strip_carriage_return,
)
from thermocline.functions.numbers import DECIMAL_PATTERN, is_finite, is_integer_text, number_from_text

FILE_KEY = ("file_name", "line_no")


def _text() -> Column:
    return strip_carriage_return(F.col("line"))


def data_lines(csv_lines: DataFrame) -> DataFrame:
    """Lines other than each file's header, carriage return removed, blank lines dropped."""
    return csv_lines.where(F.col("line_no") != 1).select(*FILE_KEY, _text().alias("text")).where(F.col("text") != "")


def parse_reading_lines(csv_lines: DataFrame) -> DataFrame:
    """One row per non-blank data line with the five reading columns bound by position.

    ``timestamp_utc`` is the cell as written (spaces kept, empty is null).
    Repeated lines and repeated headers give rows too.
    """
    lines = data_lines(csv_lines).withColumn("cells", csv_cells(F.col("text")))
    time_cell = cell(F.col("cells"), 0)
    out = [*FILE_KEY, F.when(time_cell != "", time_cell).alias("timestamp_utc")]
    for i, name in enumerate(NUMERIC_FIELDS, start=1):
        out.append(number_from_text(cell(F.col("cells"), i)).alias(name))
    return lines.select(*out)


def finite_reading_rows(csv_lines: DataFrame) -> DataFrame:
    """Parsed rows whose epoch, Fahrenheit, Celsius and device id are all finite."""
    rows = parse_reading_lines(csv_lines)
    ok = is_finite(F.col(NUMERIC_FIELDS[0]))
    for c in NUMERIC_FIELDS[1:]:
        ok = ok & is_finite(F.col(c))
    return rows.where(ok)


def with_line_checks(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``cells``, the four numbers of cells 2 to 5 (``n1``..``n4``) and ``reason``.

    ``reason`` is the first reason a data line cannot give a complete numeric
    reading, or null: 'blank', 'header', 'cell_count' (other than five
    cells), 'bad_number' (cells 2 to 5 empty or not a number) or
    'not_finite' (too large for a double). The time cell is not checked.
    Cells and numbers are computed once per line.
    """
    text = F.col(text_col)
    with_cells = lines.withColumn("cells", csv_cells(text))
    numbers = {f"n{i}": number_from_text(cell(F.col("cells"), i)) for i in range(1, 5)}
    checked = with_cells.withColumns(numbers)
    n = [F.col(f"n{i}") for i in range(1, 5)]
    bad = n[0].isNull() | n[1].isNull() | n[2].isNull() | n[3].isNull()
    infinite = ~(is_finite(n[0]) & is_finite(n[1]) & is_finite(n[2]) & is_finite(n[3]))
    reason = (
        F.when(text == "", "blank")
        .when(text == READING_HEADER, "header")
        .when(F.size("cells") != len(READING_FIELDS), "cell_count")
        .when(bad, "bad_number")
        .when(infinite, "not_finite")
    )
    return checked.withColumn("reason", reason)


def quarantine_csv_lines(csv_lines: DataFrame) -> DataFrame:
    """Data lines that cannot give a complete numeric reading, with the first reason."""
    lines = csv_lines.where(F.col("line_no") != 1).select(*FILE_KEY, _text().alias("line"))
    return with_line_checks(lines, "line").where(F.col("reason").isNotNull()).select(*FILE_KEY, "reason", "line")


def csv_file_summary(csv_lines: DataFrame) -> DataFrame:
    """Per file: data lines, usable and rejected lines, sensors, epoch range, repeats, byte-order mark.

    Lines are first grouped by (file, text, is header): a line's checks depend
    on its text alone, so one grouping carries every count, and repeated
    lines (however many) collapse before the per-file aggregation.
    """
    lines = csv_lines.select("file_name", (F.col("line_no") == 1).alias("is_header"), _text().alias("text"))
    checked = with_line_checks(lines)
    by_text = checked.groupBy("file_name", "text", "is_header").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("reason").alias("reason"),
        F.first("n1").alias("epoch"),
        F.first("n4").alias("device"),
    )
    data = ~F.col("is_header")
    usable = data & F.col("reason").isNull()
    per_file = by_text.groupBy("file_name").agg(
        F.sum(F.when(data, F.col("n"))).alias("data_lines"),
        F.sum(F.when(data & F.col("reason").isNotNull(), F.col("n"))).alias("rejected"),
        F.count_distinct(F.when(usable, F.col("device"))).alias("devices"),
        F.min(F.when(usable, F.col("epoch"))).alias("min_epoch"),
        F.max(F.when(usable, F.col("epoch"))).alias("max_epoch"),
        (F.sum(F.when(usable, F.col("n"))) - F.count_if(usable)).alias("repeated_lines"),
        F.max(F.col("is_header") & F.col("text").startswith(BYTE_ORDER_MARK)).alias("has_bom"),
    )
    return per_file.select(
        "file_name",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("rejected", F.lit(0))).cast("bigint").alias("usable"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "devices",
        "min_epoch",
        "max_epoch",
        F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
    )


def header_columns(csv_lines: DataFrame) -> DataFrame:
    """Per file and header column: 1-based ``position`` and ``column_name``.

    The header has its byte-order mark and carriage return removed and is
    split on commas; names are trimmed of spaces and keep their case.
    """
    header = csv_lines.where(F.col("line_no") == 1).select(
        "file_name", strip_byte_order_mark(_text()).alias("header")
    )
    return header.select("file_name", F.posexplode(F.split("header", ",", -1)).alias("pos", "name")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), F.trim("name").alias("column_name")
    )


def inferred_column_types(csv_lines: DataFrame) -> DataFrame:
    """Per file and header column: ``column_name`` and ``inferred_type``.

    Over the column's non-empty trimmed cells: ``bigint`` if all are 64-bit
    integers, else ``double`` if all are decimal or E-notation numbers, else
    ``string`` (also when there is no non-empty cell).
    """
    cells = data_lines(csv_lines).select(
        "file_name", F.posexplode(csv_cells(F.col("text"))).alias("pos", "cell")
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("position"), F.trim("cell").alias("cell"))
    stats = cells.where(F.col("cell") != "").groupBy("file_name", "position").agg(
        F.bool_and(is_integer_text(F.col("cell"))).alias("all_int"),
        F.bool_and(F.col("cell").rlike(DECIMAL_PATTERN)).alias("all_num"),
    )
    joined = header_columns(csv_lines).join(stats, ["file_name", "position"], "left")
    kind = (
        F.when(F.col("all_int"), "bigint").when(F.col("all_num"), "double").otherwise("string")
    )
    return joined.select("file_name", "position", "column_name", kind.alias("inferred_type"))


def _json_scalar(c: Column) -> Column:
    """JSON text of one scalar (string escaped, number as a number, null as null)."""
    wrapped = F.to_json(F.array(c))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def encode_typed_lines(lines: DataFrame, schemas: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One JSON object per line with its file's header names and inferred types.

    ``lines`` has ``file_name``, ``line_no`` and ``text``; ``schemas`` has one
    row per file with ``names`` and ``types`` (arrays in header order). Cells
    past the header's count are dropped, missing and empty cells are null.
    ``carry`` names extra columns of ``lines`` to keep. The join with the
    per-file schemas is left to the adaptive planner: broadcast while the
    schema table is small, a skew-split shuffle join beyond.
    """
    joined = lines.join(schemas, "file_name")
    cells = csv_cells(F.col("text"))

    def member(name: Column, kind: Column, i: Column) -> Column:
        raw = F.trim(F.get(F.col("_cells"), i))
        v = F.when(raw != "", raw)
        value = (
            F.when(kind == "bigint", _json_scalar(v.try_cast("bigint")))
            .when(kind == "double", _json_scalar(v.try_cast("double")))
            .otherwise(_json_scalar(v))
        )
        return F.concat(_json_scalar(name), F.lit(":"), value)

    members = F.transform(
        F.arrays_zip(F.col("names").alias("n"), F.col("types").alias("t")),
        lambda z, i: member(z["n"], z["t"], i),
    )
    return joined.withColumn("_cells", cells).select(
        "file_name", "line_no", *carry, F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("value")
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
PARSE_READING_CSV_SQL = f"""
SELECT file_name, line_no, timestamp_utc, timestamp_epoch, temp_f, temp_c, device_id FROM ({_sql.reading_rows()})"""

_LINE_REASON = f"""CASE
  WHEN text = '' THEN 'blank'
  WHEN text = '{READING_HEADER}' THEN 'header'
  WHEN len(c) <> 5 THEN 'cell_count'
  WHEN {_sql.number('c[2]')} IS NULL OR {_sql.number('c[3]')} IS NULL OR {_sql.number('c[4]')} IS NULL
       OR {_sql.number('c[5]')} IS NULL THEN 'bad_number'
  WHEN isinf({_sql.number('c[2]')}) OR isinf({_sql.number('c[3]')}) OR isinf({_sql.number('c[4]')})
       OR isinf({_sql.number('c[5]')}) THEN 'not_finite'
END"""

_LINES = f"""SELECT file_name, line_no, text, {_sql.cells('text')} AS c
FROM (SELECT file_name, line_no, {_sql.strip_cr('line')} AS text FROM csv_lines)"""

QUARANTINE_CSV_LINES_SQL = f"""
SELECT file_name, line_no, reason, text AS line
FROM (SELECT *, {_LINE_REASON} AS reason FROM ({_LINES}) WHERE line_no <> 1)
WHERE reason IS NOT NULL"""

CSV_FILE_SUMMARY_SQL = f"""
WITH l AS (SELECT *, CASE WHEN line_no <> 1 THEN {_LINE_REASON} END AS reason FROM ({_LINES})),
u AS (SELECT file_name, text, {_sql.number('c[2]')} AS epoch, {_sql.number('c[5]')} AS device
      FROM l WHERE line_no <> 1 AND reason IS NULL),
f AS (SELECT file_name, count(*) FILTER (WHERE line_no <> 1) AS data_lines,
             count(*) FILTER (WHERE line_no <> 1 AND reason IS NOT NULL) AS rejected,
             coalesce(bool_or(line_no = 1 AND starts_with(text, chr(65279))), false) AS has_bom
      FROM l GROUP BY file_name),
s AS (SELECT file_name, count(DISTINCT device) AS devices, min(epoch) AS min_epoch, max(epoch) AS max_epoch,
             count(*) - count(DISTINCT text) AS repeated_lines FROM u GROUP BY file_name)
SELECT f.file_name, data_lines, data_lines - rejected AS usable, rejected, coalesce(devices, 0) AS devices,
       min_epoch, max_epoch, coalesce(repeated_lines, 0) AS repeated_lines, has_bom
FROM f LEFT JOIN s USING (file_name)"""

INFER_READING_CSV_SQL = f"""
WITH h AS (
  SELECT file_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, trim(unnest(names)) AS column_name
  FROM (SELECT file_name, string_split(regexp_replace({_sql.strip_cr('line')}, '^' || chr(65279), ''), ',') AS names
        FROM csv_lines WHERE line_no = 1)
),
cellv AS (
  SELECT file_name, CAST(generate_subscripts(c, 1) AS INTEGER) AS position, trim(unnest(c)) AS v
  FROM ({_LINES}) WHERE line_no <> 1 AND text <> ''
),
st AS (
  SELECT file_name, position,
         bool_and(regexp_matches(v, '^[+-]?[0-9]+$') AND try_cast(v AS BIGINT) IS NOT NULL) AS all_int,
         bool_and(regexp_matches(v, {_sql.NUMBER_PATTERN})) AS all_num
  FROM cellv WHERE v <> '' GROUP BY 1, 2
)
SELECT h.file_name, h.position, h.column_name,
       CASE WHEN all_int THEN 'bigint' WHEN all_num THEN 'double' ELSE 'string' END AS inferred_type
FROM h LEFT JOIN st USING (file_name, position)"""
