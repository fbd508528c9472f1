"""Reading files stored as lines: cells, numbers, rejections, inferred types.

File contents below are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from thermocline.functions.csvtext import csv_cells
from thermocline.functions.numbers import number_from_text
from thermocline.operators import csv_files

HEADER = "timestamp_utc,timestamp_epoch,temp_f,temp_c,device_id"


def _lines(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_cells_respect_quotes(spark):
    df = spark.createDataFrame([('"3/4/2022 9:05",1,"a,b",,x',), ("",), ('a,b,',)], "line string")
    got = [r[0] for r in df.select(csv_cells(F.col("line"))).collect()]
    assert got == [["3/4/2022 9:05", "1", "a,b", "", "x"], [""], ["a", "b", ""]]


def test_cells_keep_control_characters(spark):
    df = spark.createDataFrame([('a\u0001b,"c,\u0001c",\u0001e',)], "line string")
    assert df.select(csv_cells(F.col("line"))).first()[0] == ["a\u0001b", "c,\u0001c", "\u0001e"]


def test_number_rule(spark):
    texts = ["  1648976700", " 1.25000E+15", "59  ", "warm", "n/a", "#VALUE!", "", "1e400", "0x10", "1d", "\t5", "-.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_from_text(F.col("t"))).collect()]
    assert got[:3] == [1648976700.0, 1.25e15, 59.0]
    assert got[3:7] == [None] * 4
    assert got[7] == float("inf")
    assert got[8:11] == [None, None, None]
    assert got[11] == -0.5


def test_parse_three_rows(spark):
    lines = _lines(spark, "upload_a.csv", [
        HEADER + "\r",
        "3/4/2022 9:05,      1648976700,   59  ,   15  , 1.25000E+15\r",
        "3/4/2022 9:06,      1648976760,   warm,   15.5, 1.25000E+15\r",
        "3/4/2022 9:07,      1648976820,   60.8\r",
        "\r",
    ])
    rows = csv_files.parse_reading_lines(lines).orderBy("line_no").collect()
    assert len(rows) == 3
    assert rows[0]["temp_f"] == 59.0 and rows[0]["device_id"] == 1.25e15
    assert rows[1]["temp_f"] is None and rows[1]["temp_c"] == 15.5
    assert rows[2]["temp_c"] is None and rows[2]["device_id"] is None
    assert csv_files.finite_reading_rows(lines).count() == 1


def test_quarantine_reasons(spark):
    lines = _lines(spark, "upload_b.csv", [
        HEADER,
        "",
        HEADER,
        "3/4/2022 9:05,1648976700,59,15,1.25E+15,extra",
        "3/4/2022 9:05,1648976700,warm,15,1.25E+15",
        "3/4/2022 9:05,1648976700,59,15,1e400",
        "junk time,1648976700,59,15,1.25E+15",
    ])
    got = {r["line_no"]: r["reason"] for r in csv_files.quarantine_csv_lines(lines).collect()}
    assert got == {2: "blank", 3: "header", 4: "cell_count", 5: "bad_number", 6: "not_finite"}


def test_file_summary(spark):
    lines = _lines(spark, "upload_c.csv", [
        "\ufeff" + HEADER,
        "3/4/2022 9:05,100,59,15,1",
        "3/4/2022 9:05,100,59,15,1",
        "3/4/2022 9:06,160,59,15,2",
        "bad,,,,",
    ])
    row = csv_files.csv_file_summary(lines).first()
    assert (row["data_lines"], row["usable"], row["rejected"], row["devices"]) == (4, 3, 1, 2)
    assert (row["min_epoch"], row["max_epoch"], row["repeated_lines"], row["has_bom"]) == (100.0, 160.0, 1, True)


def test_inferred_types(spark):
    lines = _lines(spark, "replay_d.csv", [
        "\ufeff" + HEADER + "\r",
        "3/4/2022 9:05,1648976700,59,15,1.25E+15\r",
        "3/4/2022 9:06,1648976760,59.5,,1.25E+15\r",
        "\r",
    ])
    got = {r["column_name"]: r["inferred_type"] for r in csv_files.inferred_column_types(lines).collect()}
    assert got == {"timestamp_utc": "string", "timestamp_epoch": "bigint", "temp_f": "double",
                   "temp_c": "bigint", "device_id": "double"}
