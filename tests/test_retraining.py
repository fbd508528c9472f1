"""Running, stored and per-sensor fits against separate plain fits on the same readings."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from thermocline.operators.readings import valid_readings
from thermocline.plans import retraining
from thermocline.sources.tables import path_exists

FIELDS = ("timestamp_epoch", "temp_f", "device_id")
FOLDERS = ["sf0.001", "odd"]


def _readings(spark, folder: str, table: str, *keep: str):
    messages = spark.read.parquet(os.path.join(data_root(), folder, f"{table}.parquet"))
    return valid_readings(messages, keep).select(*keep, *FIELDS, "temp_c").collect()


def _fit(rows) -> tuple[np.ndarray, float]:
    """Weights and intercept of the ridge model, by one solve on standardised inputs."""
    x, y = np.array([[r[f] for f in FIELDS] for r in rows]), np.array([r["temp_c"] for r in rows])
    constant = (x == x[0]).all(axis=0)
    mean, spread = x.mean(axis=0), np.where(constant, 1, x.std(axis=0))
    if (y == y[0]).all():
        return np.zeros(3), y[0]
    z = np.where(constant, 0, (x - mean) / spread)
    beta = np.linalg.solve(z.T @ z / len(y) + np.eye(3) * 0.1 / y.std(), z.T @ (y - y.mean()) / len(y))
    weights = np.where(constant, 0, beta / spread)
    return weights, y.mean() - weights @ mean


def _rmse(rows, weights, intercept) -> float:
    return math.sqrt(np.mean([(r["temp_c"] - intercept - sum(w * r[f] for w, f in zip(weights, FIELDS))) ** 2 for r in rows]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_backtest_equals_a_fit_per_day(spark, folder):
    days = defaultdict(list)
    for row in _readings(spark, folder, "topic_messages", "timestamp"):
        if row["timestamp"]:
            days[row["timestamp"].date()].append(row)
    models = spark.read.parquet(os.path.join(data_root(), folder, "model_versions.parquet")).collect()
    got = {row["day"]: row for row in retraining.backtest_retraining(spark, os.path.join(data_root(), folder)).collect()}
    assert sorted(got) == sorted(days)[1:]
    for day, row in got.items():
        earlier = [r for other, rows in days.items() if other < day for r in rows]
        assert (row["rows"], row["train_rows"]) == (len(days[day]), len(earlier))
        assert row["retrained_rmse"] == pytest.approx(_rmse(days[day], *_fit(earlier)), rel=1e-6)
        start = dt.datetime.combine(day, dt.time())
        in_use = max((m for m in models if m["trained_at"] <= start), key=lambda m: (m["trained_at"], m["model_version"]), default=None)
        if in_use is None:
            assert row["model_version"] is None and row["saved_rmse"] is None
            continue
        errors = [
            r["temp_c"] - in_use["intercept"] - sum(w * (r[f] - c) for w, f, c in zip(in_use["weights"], in_use["features"], in_use["centers"]))
            for r in days[day]
        ]
        assert row["model_version"] == in_use["model_version"]
        assert row["saved_rmse"] == pytest.approx(math.sqrt(np.mean(np.square(errors))), rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_second_run_equals_one_fit_on_everything(spark, folder):
    path = os.path.join(data_root(), folder)
    stored = spark.read.parquet(f"{path}/topic_offsets.parquet").collect()
    offsets = {(r["topic"], r["partition"]): r["next_offset"] for r in stored}
    rows = _readings(spark, folder, "site_messages", "topic", "partition", "offset")
    old = [r for r in rows if r["offset"] < offsets.get((r["topic"], r["partition"]), -1)]
    runs = retraining.train_on_new_messages(spark, path).orderBy("run").collect()
    assert [r["run"] for r in runs] == [1, 2]
    for run, seen, before in ((runs[0], old, []), (runs[1], rows, old)):
        train, test = ([r for r in seen if (r["offset"] % 10 == 0) == held] for held in (False, True))
        already = sum(r["offset"] % 10 != 0 for r in before)
        assert (run["new_rows"], run["train_rows"], run["test_rows"]) == (len(train) - already, len(train), len(test))
        weights, intercept = _fit(train)
        assert run["weights"] == pytest.approx(list(weights), rel=1e-6) and run["intercept"] == pytest.approx(intercept, rel=1e-6)
        assert run["rmse"] == pytest.approx(_rmse(test, weights, intercept), rel=1e-6)


def test_training_without_new_readings_stores_nothing(spark, tmp_path, small_folder):
    messages = spark.read.parquet(os.path.join(small_folder, "topic_messages.parquet"))
    first = retraining.train_further(spark, messages, None, f"{tmp_path}/a", f"{tmp_path}/model").first()
    again = retraining.train_further(spark, messages.limit(0), f"{tmp_path}/a", f"{tmp_path}/b", f"{tmp_path}/other").first()
    assert again["new_rows"] == 0 and again["weights"] == pytest.approx(first["weights"]) and again["rmse"] == pytest.approx(first["rmse"])
    assert not path_exists(spark, f"{tmp_path}/b") and not path_exists(spark, f"{tmp_path}/other")
    nothing = retraining.train_further(spark, messages.limit(0), None, f"{tmp_path}/c", f"{tmp_path}/other").first()
    assert tuple(nothing) == (0, 0, 0, None, None, None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_equals_least_squares(spark, folder):
    sensors = defaultdict(list)
    for row in _readings(spark, folder, "topic_messages"):
        if 0 <= row["timestamp_epoch"] < 253_402_300_800:
            sensors[row["device_id"]].append((int(row["timestamp_epoch"] // 3600) % 24, row["temp_c"]))
    sensors = {k: v for k, v in sensors.items() if len(v) >= 20 and len({h for h, _ in v}) >= 3}
    messages = spark.read.parquet(os.path.join(data_root(), folder, "topic_messages.parquet"))
    start = messages.agg(F.max("timestamp")).first()[0].replace(minute=0, second=0, microsecond=0)
    got = retraining.forecast_next_day(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == 24 * len(sensors) == len({(r["device_id"], r["hour"]) for r in got})

    def waves(hours):
        turn = np.asarray(hours) * 2 * np.pi / 24
        return np.stack([np.ones(len(turn)), np.cos(turn), np.sin(turn)], axis=1)

    solved = {k: np.linalg.lstsq(waves([h for h, _ in v]), np.array([t for _, t in v]))[0] for k, v in sensors.items()}
    for row in got:
        assert start < row["hour"] <= start + dt.timedelta(hours=24) and row["readings"] == len(sensors[row["device_id"]])
        assert row["forecast_temp_c"] == pytest.approx((waves([row["hour"].hour]) @ solved[row["device_id"]])[0], rel=1e-6, abs=1e-6)
