"""Strict time-text parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermocline.functions.timeparse import DAY_FIRST, MONTH_FIRST, document_key, parse_event_time, pattern_shape

DAY_FIRST_CASES = [
    ("3/4/2022 9:05", dt.datetime(2022, 4, 3, 9, 5)),
    ("03/04/2022 09:05", dt.datetime(2022, 4, 3, 9, 5)),
    ("  3/4/2022 9:05  ", dt.datetime(2022, 4, 3, 9, 5)),
    ("\t3/4/2022 9:05", None),
    ("3/14/2022 9:05", None),
    ("31/2/2022 9:05", None),
    ("3/4/2022 9:05:30", None),
    ("3/4/22 9:05", None),
    ("3/4/2022 24:00", None),
    ("3/4/2022 9:5", None),
    ("003/4/2022 9:05", None),
    ("3/4/20222 9:05", None),
    ("2022-04-03T09:05:00Z", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DAY_FIRST_CASES)
def test_day_first(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_time(F.col("t"), DAY_FIRST)).first()[0] == expected


def test_month_first(spark):
    df = spark.createDataFrame([("2/7/2021 0:03",), ("2/13/2021 0:03",)], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"), MONTH_FIRST)).collect()]
    assert got == [dt.datetime(2021, 2, 7, 0, 3), dt.datetime(2021, 2, 13, 0, 3)]


def test_pattern_shape():
    assert pattern_shape("d/M/yyyy H:mm") == r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\ [0-9]{1,2}:[0-9]{2}$"


def test_document_key(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 2, 7, 0, 3),)], "ts timestamp")
    assert df.select(document_key(F.col("ts"))).first()[0] == "2021-02-07T00:03:00.000Z"


def test_day_first_matches_plain_python(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    shape = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$")

    def python_parse(text):
        m = shape.match(text.strip(" "))
        if not m:
            return None
        d, mo, y, h, mi = map(int, m.groups())
        try:
            return dt.datetime(y, mo, d, h, mi)
        except ValueError:
            return None

    part = st.integers(0, 40).map(str) | st.integers(0, 9).map(lambda v: f"0{v}") | st.just("")
    year = st.integers(1000, 2999).map(str) | st.sampled_from(["21", "20211", ""])
    texts = st.builds(
        lambda d, m, y, h, mi, pad: f"{pad}{d}/{m}/{y} {h}:{mi}{pad}",
        part, part, year, part, part | st.integers(0, 99).map(lambda v: f"{v:02d}"), st.sampled_from(["", " ", "\t"]),
    )

    # Year 0000 is a valid proleptic year for Spark but not for Python's datetime.
    noise = st.text(alphabet="0123456789/: ", max_size=18).filter(lambda t: "/0000" not in t)

    @settings(max_examples=10, deadline=None)
    @given(st.lists(texts | noise, min_size=1, max_size=40))
    def check(batch):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
        got = {r["i"]: r["p"] for r in df.select("i", parse_event_time(F.col("t"), DAY_FIRST).alias("p")).collect()}
        assert [got[i] for i in range(len(batch))] == [python_parse(t) for t in batch]

    check()
