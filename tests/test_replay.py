"""The whole pipeline on a topic and a prediction table given by the caller, and models saved while a stream runs.

Files, messages and models below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from thermocline.operators.model import LinearModel, model_frame
from thermocline.plans.replay import PredictionTable, folder_predictions, folder_topic, replay_to_index
from thermocline.sources.session import work_folder
from thermocline.sources.topic import TOPIC_SCHEMA, folder_stream
from thermocline.streaming.scoring import VERSIONED_SCHEMA, start_scoring_with_model_updates
from thermocline.streaming.sinks import read_batches, run_to_end

HEADER = "timestamp_utc,timestamp_epoch,temp_f,temp_c,device_id"


def test_the_last_line_of_a_time_is_indexed(spark):
    files = {
        "upload_a.csv": [HEADER, *[f"1/2/2021 0:0{i},{1612137600 + 60 * i},{50 + i},{10 + i / 2},7" for i in range(9)]],
        "replay_a.csv": [HEADER, "1/2/2021 0:05,1612137900,50,1.0,7", "1/2/2021 0:05,1612137900,50,2.0,8", "x,1,2,3,4", ""],
        # The second line's time has a backslash, so it is no time, before and after the topic.
        "replay_b.csv": [HEADER, " 1/2/2021 0:05 ,1612137900,50,3.0,7", "1/2/2021 0:05,1612137900,50,4.0,9", "1\\/2/2021 0:07,1,50,5.0,7",
                         "2/2/2021 0:05,1612224300,50,,7", "2/2/2021 0:05,1612224300,1e999,6.0,7"],
    }
    rows = [(name, number, line) for name, lines in files.items() for number, line in enumerate(lines, start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    root, appended = work_folder(spark, "replay"), []
    stored = folder_predictions(spark, f"{root}/predictions")

    def append_twice(batch, batch_id):
        """A database that received a micro-batch again after a failure."""
        appended.append(batch_id)
        batch.write.mode("append").parquet(f"{root}/twice/first")
        batch.write.mode("append").parquet(f"{root}/twice/again")
        stored.append(batch, batch_id)

    table = PredictionTable(append_twice, lambda: spark.read.parquet(f"{root}/twice/first", f"{root}/twice/again"))
    index = replay_to_index(spark, lines, root, folder_topic(spark, f"{root}/topic"), table)
    assert appended and stored.read().count() * 2 == table.read().count() == 10
    assert {(r["document_id"], r["timestamp"], r["actual_temp_c"]) for r in index.collect()} == {
        ("2021-02-01T00:05:00.000Z", dt.datetime(2021, 2, 1, 0, 5), 4.0),
        ("2021-02-02T00:05:00.000Z", dt.datetime(2021, 2, 2, 0, 5), 6.0),
    }


def test_a_running_stream_takes_new_models(spark):
    root, payload = work_folder(spark, "models"), (
        b'{"timestamp_utc":"3/2/2021 4:05","timestamp_epoch":1612325100,"temp_f":50.0,"temp_c":10.0,"device_id":7}'
    )

    def arrive(*days):
        rows = [(None, payload, "t", 0, day, dt.datetime(2021, 3, day), 0) for day in days]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/topic")

    def save(version, day, prediction):
        model = LinearModel(("temp_f",), (1.0,), (50.0,), prediction, model_version=version, trained_at=dt.datetime(2021, 3, day))
        model_frame(spark, [model]).write.mode("append").parquet(f"{root}/models")

    def models():
        return spark.read.parquet(f"{root}/models")

    def predictions():
        rows = read_batches(spark, f"{root}/predictions", VERSIONED_SCHEMA).collect()
        return sorted((r["offset"], r["model_version"], r["predicted_temp_c"]) for r in rows)

    save(1, 5, 1.0)
    arrive(4, 5, 8)
    messages = folder_stream(spark, f"{root}/topic")
    query = start_scoring_with_model_updates(messages, models, f"{root}/predictions", f"{root}/checkpoint", trigger="1 second")
    try:
        query.processAllAvailable()
        assert predictions() == [(4, None, None), (5, 1, 1.0), (8, 1, 1.0)]
        save(3, 9, 3.0)
        save(2, 9, 2.0)
        arrive(7, 9, 12)
        query.processAllAvailable()
    finally:
        query.stop()
    assert predictions()[-1] == (12, 3, 3.0) and predictions()[1:5] == [(5, 1, 1.0), (7, 1, 1.0), (8, 1, 1.0), (9, 3, 3.0)]
    run_to_end(start_scoring_with_model_updates(messages, models, f"{root}/predictions", f"{root}/checkpoint"))
    assert len(predictions()) == 6
