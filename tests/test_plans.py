"""Plan shapes that matter at scale."""

from __future__ import annotations

import datetime as dt
import os

from tests.compare import compare_rows
from thermocline.operators import devices, index_sync
from thermocline.operators.model import load_model
from thermocline.operators.scoring import score_clean_readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_shuffle_free(spark, small_folder):
    messages = spark.read.parquet(os.path.join(small_folder, "topic_messages.parquet"))
    model = load_model(spark.read.parquet(os.path.join(small_folder, "model_versions.parquet")))
    plan = _plan(score_clean_readings(messages, model))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cursor_filter_reaches_the_scan(spark, small_folder):
    log = spark.read.parquet(os.path.join(small_folder, "prediction_log.parquet"))
    plan = _plan(index_sync.after_time_cursor(log, dt.datetime(2021, 2, 28, 23, 59)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThan(timestamp" in scan


def test_scan_reads_only_needed_columns(spark, small_folder):
    messages = spark.read.parquet(os.path.join(small_folder, "topic_messages.parquet"))
    plan = _plan(devices.device_summary(messages))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<value:binary>" in scan


def test_results_do_not_depend_on_partitioning(spark, small_folder):
    messages = spark.read.parquet(os.path.join(small_folder, "topic_messages.parquet"))
    one = devices.latest_reading_per_device(messages.coalesce(1)).collect()
    many = devices.latest_reading_per_device(messages.repartition(13)).collect()
    assert not compare_rows(one, many, rel=1e-12, abs_tol=0.0)
    one = devices.device_reporting_gaps(messages.coalesce(1)).collect()
    many = devices.device_reporting_gaps(messages.repartition(7)).collect()
    assert not compare_rows(one, many, rel=0.0, abs_tol=0.0)
