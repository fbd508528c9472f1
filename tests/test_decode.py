"""Decode, clean and reject rules on hand-made messages.

Every payload below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

from thermocline.operators import readings
from thermocline.sources.topic import TOPIC_SCHEMA

VALID = '{"timestamp_utc":"3\\/4\\/2022 9:05","timestamp_epoch":1648976700,"temp_f":59.0,"temp_c":15.0,"device_id":1.25e15}'
BROKER = dt.datetime(2022, 4, 3, 9, 6)


def _messages(spark, payloads):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "readings", 0, i, BROKER, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


CASES = [
    (VALID, "kept"),
    (VALID.replace("\\/", "/"), "kept"),
    (VALID[:-1] + ',"battery_pct":71,"site":"K\u00fchlraum"}', "kept"),
    (VALID.replace('"temp_f":59.0', '"temp_f":"Infinity"'), "kept"),
    (VALID.replace('"temp_c":15.0,', ""), "missing_field"),
    (VALID.replace('"temp_c":15.0', '"temp_c":null'), "missing_field"),
    (VALID.replace('"temp_f":59.0', '"temp_f":"59.0"'), "missing_field"),
    (VALID.replace('"temp_f":59.0', '"temp_f":"NaN"'), "nan"),
    (VALID.replace('"temp_c":15.0', '"temp_c":NaN'), "nan"),
    (VALID.replace('"temp_f"', '"TEMP_F"'), "missing_field"),
    (VALID.replace('"temp_c"', '" temp_c"'), "missing_field"),
    (VALID[:-1], "not_object"),
    ("[" + VALID + "]", "not_object"),
    ("", "empty"),
    (None, "empty"),
    ("{}", "missing_field"),
    ("   ", "not_object"),
    (VALID.replace("3\\/4\\/2022 9:05", "3/14/2022 9:05"), "bad_time"),
    (VALID.replace("3\\/4\\/2022 9:05", "\\t3/4/2022 9:05"), "bad_time"),
]


def test_status_of_each_case(spark):
    df = readings.with_status(_messages(spark, [c for c, _ in CASES]), ("offset",))
    got = {r["offset"]: r["status"] for r in df.collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, (CASES[i][0], got[i])


def test_decoded_values(spark):
    rows = {r["offset"]: r for r in readings.decode_messages(_messages(spark, [c for c, _ in CASES])).collect()}
    first = rows[0]
    assert first["timestamp_utc"] == "3/4/2022 9:05"
    assert first["timestamp_epoch"] == 1648976700.0 and first["device_id"] == 1.25e15
    assert math.isinf(rows[3]["temp_f"])
    assert rows[6]["temp_f"] is None and rows[6]["temp_c"] == 15.0
    assert math.isnan(rows[7]["temp_f"])
    assert all(rows[11][f] is None for f in ("timestamp_utc", "temp_f", "device_id"))
    assert rows[18]["timestamp_utc"] == "\t3/4/2022 9:05"


def test_clean_time_is_day_first(spark):
    clean = readings.clean_readings(_messages(spark, [VALID])).collect()
    assert clean[0]["timestamp"] == dt.datetime(2022, 4, 3, 9, 5)
    month_first = readings.clean_readings(_messages(spark, [VALID]), "M/d/yyyy H:mm").collect()
    assert month_first[0]["timestamp"] == dt.datetime(2022, 3, 4, 9, 5)


def test_clean_and_quarantine_cover_every_message_once(spark):
    messages = _messages(spark, [c for c, _ in CASES])
    kept = readings.clean_readings(messages).select("offset")
    rejected = readings.quarantine_messages(messages).select("offset")
    both = kept.unionByName(rejected)
    assert both.count() == len(CASES)
    assert both.distinct().count() == len(CASES)


def test_backslash_before_slash(spark):
    # An escaped backslash followed by a slash: one pass turns "\\/" into "\/",
    # which JSON reads as a slash.
    payload = VALID.replace("3\\/4\\/2022", "3\\\\/4/2022")
    row = readings.decode_messages(_messages(spark, [payload])).first()
    assert row["timestamp_utc"] == "3/4/2022 9:05"
    raw = readings.decode_messages(_messages(spark, [payload]), unescape=False).first()
    assert raw["timestamp_utc"] == "3\\/4/2022 9:05"


def test_decoding_parses_json_in_one_place(spark):
    # One parse gives the fields; two more read only payloads with a closing brace inside.
    plan = readings.clean_readings(_messages(spark, [VALID]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 4 and sum("from_json" in line for line in plan.splitlines()) == 1


def test_only_one_whole_object_counts(spark):
    # Payloads with something after the object, made up for the test.
    rests = [" junk", " {}", ",{}", "}", "]", "] junk", ",", ",null", ",{}]", ",null]", '},null]', ',"end":0}', "}}", ',null],"end":0}']
    messages = _messages(spark, [VALID, VALID + " \n", *[VALID + rest for rest in rests], f"[{VALID}]", "null", ""])
    assert [r["offset"] for r in readings.clean_readings(messages).orderBy("offset").collect()] == [0, 1]
    reasons = {r["offset"]: r["reason"] for r in readings.quarantine_messages(messages).collect()}
    assert set(reasons) == set(range(2, len(rests) + 5))
    assert all(reasons[n] == "not_object" for n in range(2, len(rests) + 4))


def test_field_profile_tells_time_types_apart(spark):
    payloads = [
        '{"timestamp_utc":"3/4/2022 9:05"}',
        '{"timestamp_utc":5}',
        '{"timestamp_utc":NaN}',
        '{"timestamp_utc":null}',
        '{"x":{"timestamp_utc":"nested"},"timestamp_utc":7}',
        '{"x":{"timestamp_utc":"nested"}}',
    ]
    profile = {r["field"]: r for r in readings.message_field_profile(_messages(spark, payloads)).collect()}
    time = profile["timestamp_utc"]
    assert (time["usable"], time["wrong_type"], time["null_value"], time["absent"]) == (1, 3, 1, 1)


def test_field_profile_adds_up(spark):
    profile = readings.message_field_profile(_messages(spark, [c for c, _ in CASES])).collect()
    for row in profile:
        assert row["absent"] + row["null_value"] + row["wrong_type"] + row["non_finite"] + row["usable"] == row["messages"]
    temp_f = next(r for r in profile if r["field"] == "temp_f")
    assert temp_f["wrong_type"] == 1 and temp_f["absent"] == 2  # TEMP_F and {}


def test_late_messages_threshold(spark):
    late = readings.late_messages(_messages(spark, [VALID]), threshold_seconds=30.0).collect()
    assert len(late) == 1 and late[0]["lateness_seconds"] == 60.0
    assert readings.late_messages(_messages(spark, [VALID]), threshold_seconds=60.0).count() == 0


def test_flatten_and_drop_incomplete(spark):
    df = spark.createDataFrame([(1.0, float("nan")), (2.0, float("inf")), (None, 1.0)], "a double, b double")
    assert [tuple(r) for r in readings.drop_incomplete(df).collect()] == [(2.0, float("inf"))]
    assert readings.drop_incomplete(df, ["a"]).count() == 2
    nested = spark.createDataFrame([((1, "x"), 5)], "s struct<p:int,q:string>, other int")
    flat = readings.flatten_struct(nested, "s")
    assert flat.columns == ["p", "q"] and tuple(flat.first()) == (1, "x")


def _python_decode(payload: str):
    """The decode rule in plain Python, for payloads whose time field is text or absent."""
    import json

    special = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}
    try:
        obj = json.loads(payload.replace("\\/", "/"), parse_constant=lambda c: special[c])
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5
    out = [obj.get("timestamp_utc") if isinstance(obj.get("timestamp_utc"), str) else None]
    for name in ("timestamp_epoch", "temp_f", "temp_c", "device_id"):
        v = obj.get(name)
        if isinstance(v, bool) or v is None:
            out.append(None)
        elif isinstance(v, (int, float)):
            out.append(float(v))
        elif isinstance(v, str) and v in special:
            out.append(special[v])
        else:
            out.append(None)
    return tuple(out)


def test_decode_matches_plain_python(spark):
    import json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    number = st.one_of(
        st.floats(width=64), st.integers(-(10**12), 10**12), st.sampled_from(["NaN", "Infinity", "-Infinity"]),
        st.text(alphabet="0123456789.", min_size=1, max_size=5), st.none(), st.booleans(),
    )
    field = st.fixed_dictionaries(
        {},
        optional={
            "timestamp_utc": st.one_of(st.none(), st.text(alphabet="0123456789/: ", max_size=16)),
            "timestamp_epoch": number, "temp_f": number, "temp_c": number, "device_id": number,
            "TEMP_F": number, "battery_pct": st.integers(0, 100),
        },
    )
    payloads = field.map(lambda d: json.dumps(d))
    mangled = st.one_of(payloads, payloads.map(lambda p: p[:-1]), payloads.map(lambda p: "[" + p + "]"))

    @settings(max_examples=10, deadline=None)
    @given(st.lists(mangled, min_size=1, max_size=30))
    def check(batch):
        # Made-up payloads in the producers' style.
        got = {r["offset"]: tuple(r[c] for c in ("timestamp_utc", "timestamp_epoch", "temp_f", "temp_c", "device_id"))
               for r in readings.decode_messages(_messages(spark, batch)).collect()}
        for i, payload in enumerate(batch):
            want = _python_decode(payload)
            for a, b in zip(got[i], want):
                if isinstance(b, float) and b != b:
                    assert isinstance(a, float) and a != a, (payload, got[i], want)
                else:
                    assert a == b, (payload, got[i], want)

    check()
