"""Reading topics on from stored offsets, and the index that keeps sensors apart."""

from __future__ import annotations

import datetime as dt

from thermocline.operators.model import LinearModel
from thermocline.plans.sensor_index import create_sensor_index, sensor_index, upsert_sensor_index
from thermocline.plans.topic_offsets import score_new_messages

# Made-up readings for the test.
PAYLOAD = b'{"timestamp_utc":"3/2/2021 4:05","timestamp_epoch":1612325100,"temp_f":50.0,"temp_c":10.0,"device_id":7}'


def test_second_run_scores_only_what_arrived_since(spark, tmp_path):
    def messages(*keys):
        at = dt.datetime(2021, 3, 1)
        rows = [(PAYLOAD if offset != 9 else b"", topic, 0, offset, at) for topic, offset in keys]
        return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")

    model = LinearModel(("temp_f",), (0.5,), (50.0,), 10.0)
    offsets = spark.createDataFrame([("a", 0, 5), ("c", 0, 3)], "topic string, partition int, next_offset long")
    first = messages(("a", 4), ("a", 5), ("a", 9), ("b", 0))
    score_new_messages(first, offsets, model, f"{tmp_path}/out", f"{tmp_path}/1")
    out = spark.read.parquet(f"{tmp_path}/out")
    assert {(r["topic"], r["offset"], r["predicted_temp_c"]) for r in out.collect()} == {("a", 5, 10.0), ("b", 0, 10.0)}

    stored = spark.read.parquet(f"{tmp_path}/1")
    assert {tuple(r) for r in stored.collect()} == {("a", 0, 10), ("b", 0, 1), ("c", 0, 3)}
    # The second attempt stands for a run after one whose offsets were lost.
    for attempt in (2, 3):
        score_new_messages(first.union(messages(("b", 1))), stored, model, f"{tmp_path}/out", f"{tmp_path}/{attempt}")
        assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    score_new_messages(first, spark.read.parquet(f"{tmp_path}/3"), model, f"{tmp_path}/out", f"{tmp_path}/4")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_sensors_of_one_minute_stay_apart(spark, tmp_path):
    minute, next_day = dt.datetime(2021, 2, 1, 0, 5), dt.datetime(2021, 2, 2)
    path = f"{tmp_path}/index"
    stored = [(minute, 1, 1.0, 1.0, minute), (next_day, 1, 2.0, 2.0, minute)]
    columns = "timestamp timestamp, device_id long, actual_temp_c double, predicted_temp_c double"
    create_sensor_index(spark.createDataFrame(stored, columns + ", indexed_at timestamp"), path)
    writes = [(minute, 1, None, 5.0, 8), (minute, 1, 4.0, 4.0, 7), (minute, 2, 6.0, 6.0, 1), (None, 2, 0.0, 0.0, 9)]
    for _ in range(2):
        upsert_sensor_index(spark, path, spark.createDataFrame(writes, columns + ", seq long"))
        rows = sensor_index(path).read(spark).select("timestamp", "device_id", "actual_temp_c", "predicted_temp_c").collect()
        assert {tuple(r) for r in rows} == {(minute, 1, None, 5.0), (minute, 2, 6.0, 6.0), (next_day, 1, 2.0, 2.0)}
        assert len(rows) == 3
