"""Round trips: clean readings re-encoded decode to themselves; replay messages keep their cells.

Message and file contents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st

from thermocline.operators import readings
from thermocline.plans.csv_reports import publish, replay_messages
from thermocline.plans.topic_reports import encode_clean_messages
from thermocline.sources.session import work_folder
from thermocline.sources.topic import TOPIC_SCHEMA, write_messages

reading = st.tuples(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(lambda d: d.replace(second=0, microsecond=0)),
    st.floats(allow_nan=False, width=64),
    st.floats(allow_nan=False, width=64),
    st.floats(allow_nan=False, width=64),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(reading, min_size=1, max_size=8))
def test_encode_then_clean_is_identity(spark, values):
    payloads = []
    for ts, epoch, f, c, d in values:
        text = f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts.minute:02d}"
        payloads.append(json.dumps({"timestamp_utc": text, "timestamp_epoch": epoch, "temp_f": f, "temp_c": c, "device_id": d}))
    rows = [(None, p.encode(), "t", 0, i, dt.datetime(2021, 1, 1), 0) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, TOPIC_SCHEMA)
    clean = readings.clean_readings(messages).orderBy("offset").collect()
    encoded = encode_clean_messages(messages)
    again = spark.createDataFrame(
        [(None, r["value"].encode(), r["topic"], r["partition"], r["offset"], dt.datetime(2021, 1, 1), 0) for r in encoded.collect()],
        TOPIC_SCHEMA,
    )
    assert readings.clean_readings(again).orderBy("offset").collect() == clean


def test_replay_messages(spark):
    header = "timestamp_utc,timestamp_epoch,temp_f,temp_c,device_id"
    lines = ["\ufeff" + header + "\r", "5/9/2022 14:21,1652106071,81.5,27.5,4.40213E+15\r", "\r",
             "5/9/2022 14:37,1652107052,80.9,,4.40213E+15\r", "5/9/2022 15:02,1652108520,79.2,26.2,4.40213E+15,extra\r"]
    df = spark.createDataFrame(
        [("replay_x.csv", i + 1, line) for i, line in enumerate(lines)] + [("upload_y.csv", 1, header), ("upload_y.csv", 2, "a,1,2,3,4")],
        "file_name string, line_no bigint, line string",
    )
    out = replay_messages(df, block_size=2).orderBy("line_no").collect()
    assert [r["line_no"] for r in out] == [2, 4, 5]
    assert [r["writer"] for r in out] == [0, 1, 0]
    first = json.loads(out[0]["value"])
    assert list(first) == header.split(",")
    assert first["timestamp_epoch"] == 1652106071 and isinstance(first["timestamp_epoch"], int)
    assert first["device_id"] == 4.40213e15 and first["timestamp_utc"] == "5/9/2022 14:21"
    assert json.loads(out[1]["value"])["temp_c"] is None
    target = work_folder(spark, "published")
    assert publish(replay_messages(df), partial(write_messages, target=target)) == {0: 2, 1: 1, None: 3}
    assert sorted(r["value"] for r in spark.read.text(target).collect()) == sorted(r["value"] for r in out)


def test_infinite_values_are_bare_tokens(spark):
    payload = '{"timestamp_utc":"3/4/2022 9:05","timestamp_epoch":1648976700,"temp_f":Infinity,"temp_c":-Infinity,"device_id":1}'
    messages = spark.createDataFrame([(None, payload.encode(), "t", 0, 0, dt.datetime(2022, 4, 3), 0)], TOPIC_SCHEMA)
    value = encode_clean_messages(messages).first()["value"]
    assert '"temp_f":Infinity' in value and '"temp_c":-Infinity' in value
