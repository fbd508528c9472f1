"""Inputs that used to lose or damage rows: part files, new checkpoints, odd timestamps, stuck sensors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermocline.functions.numbers import floor_epoch, number_from_text
from thermocline.operators.model import load_model
from thermocline.operators.ridge import fit_ridge
from thermocline.plans import common
from thermocline.plans.index_store import create_index, read_index, upsert_index
from thermocline.sources.session import work_folder
from thermocline.sources.topic import folder_stream
from thermocline.streaming.scoring import (
    LOG_SCHEMA,
    PREDICTION_SCHEMA,
    start_scoring,
    start_scoring_to_log,
)
from thermocline.streaming.sinks import read_batches, run_to_end


def test_a_folder_of_part_files_streams_like_one_file(spark, small_folder):
    path = f"{work_folder(spark, 'parts')}/topic_messages.parquet"
    stored = common.topic_messages(spark, small_folder)
    stored.repartition(3).write.parquet(path)
    query = folder_stream(spark, path).writeStream.format("memory").queryName("parts").trigger(availableNow=True).start()
    run_to_end(query)
    assert spark.table("parts").count() == stored.count()


def test_a_new_checkpoint_keeps_what_is_stored(spark, small_folder):
    root = work_folder(spark, "two_checkpoints")
    model = load_model(common.model_versions(spark, small_folder))
    counts = []
    for number in (0, 1):
        messages = folder_stream(spark, f"{small_folder}/topic_messages.parquet")
        run_to_end(start_scoring(messages, model, f"{root}/predictions", f"{root}/a{number}"))
        run_to_end(start_scoring_to_log(messages, model, f"{root}/log", f"{root}/b{number}"))
        counts.append(read_batches(spark, f"{root}/predictions", PREDICTION_SCHEMA).count())
    assert counts[1] == 2 * counts[0] > 0
    log = read_batches(spark, f"{root}/log", LOG_SCHEMA)
    assert log.count() == log.select("seq").distinct().count() == counts[1]


@pytest.mark.parametrize("stored_time", [None, dt.datetime(2021, 3, 1)])
def test_a_write_replaces_a_document_with_an_odd_timestamp(spark, stored_time):
    path, key = work_folder(spark, "odd_index"), "2021-02-07T00:03:00.000Z"
    columns = "document_id string, timestamp timestamp, actual_temp_c double, predicted_temp_c double"
    create_index(spark.createDataFrame([(key, stored_time, 1.0, 1.0, None)], f"{columns}, indexed_at timestamp"), path)
    upsert_index(
        spark, path, spark.createDataFrame([(key, dt.datetime(2021, 2, 7, 0, 3), 2.0, 2.0, 5)], f"{columns}, seq long")
    )
    assert [row["actual_temp_c"] for row in read_index(spark, path).collect()] == [2.0]


def test_a_constant_feature_has_no_weight(spark):
    rows = spark.range(4000, numPartitions=7).select(
        (F.col("id") % 200).alias("sensor"),
        (F.lit(70.1) + (F.col("id") % 200) / 7).alias("stuck"),
        F.rand(3).alias("moving"),
        F.rand(4).alias("temp_c"),
    )
    fits = fit_ridge(rows, ["stuck", "moving"], "temp_c", group_by=("sensor",)).collect()
    assert len(fits) == 200 and all(fit["weights"][0] == 0.0 for fit in fits)


def test_absurd_epochs_have_no_time(spark):
    rows = spark.createDataFrame([(1e20,), (-1e20,), (120.5,)], "seconds double")
    assert [r[0] for r in rows.select(floor_epoch(F.col("seconds"), 60)).collect()] == [
        None, None, dt.datetime(1970, 1, 1, 0, 2),
    ]


def test_a_number_may_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("59.5",), ("59.5\r",), ("59.5\n",)], "cell string")
    assert [r[0] for r in rows.select(number_from_text(F.col("cell"))).collect()] == [59.5, None, None]
