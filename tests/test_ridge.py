"""The ridge fit against hand-solved cases and a brute-force solve."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.operators.ridge import fit_ridge


def brute_force(x: np.ndarray, y: np.ndarray, lam: float):
    """Minimize (1/2n)|y - b - Xw|^2 + (lam / (2 sy)) sum (s_j w_j)^2 directly."""
    mx, my = x.mean(axis=0), y.mean()
    xc, yc = x - mx, y - my
    n = len(y)
    s = xc.std(axis=0)
    sy = yc.std()
    keep = s > 0
    w = np.zeros(x.shape[1])
    if sy > 0 and keep.any():
        a = xc[:, keep].T @ xc[:, keep] / n + (lam / sy) * np.diag(s[keep] ** 2)
        w[keep] = np.linalg.solve(a, xc[:, keep].T @ yc / n)
    return w, my - w @ mx


def test_two_point_case(spark):
    df = spark.createDataFrame([(32.0, 0.0), (50.0, 10.0)], "temp_f double, temp_c double")
    row = fit_ridge(df, ["temp_f"], "temp_c", 0.1).first()
    assert row["weights"][0] == pytest.approx((5 / 9) / 1.02, rel=1e-9)
    b, w = row["intercept"], row["weights"][0]
    assert b + w * 32 == pytest.approx(0.098039, abs=1e-6)
    assert b + w * 50 == pytest.approx(9.901961, abs=1e-6)


def test_constant_feature_gets_zero_weight(spark):
    df = spark.createDataFrame([(32.0, 7.0, 0.0), (50.0, 7.0, 10.0), (41.0, 7.0, 5.2)], "temp_f double, k double, temp_c double")
    row = fit_ridge(df, ["temp_f", "k"], "temp_c", 0.1).first()
    assert row["weights"][1] == 0.0
    alone = fit_ridge(df, ["temp_f"], "temp_c", 0.1).first()
    assert row["weights"][0] == pytest.approx(alone["weights"][0], rel=1e-12)


def test_constant_label(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], "x double, temp_c double")
    row = fit_ridge(df, ["x"], "temp_c", 0.1).first()
    assert row["weights"] == [0.0] and row["intercept"] == 3.0


def test_raw_epochs_keep_precision(spark):
    rows = []
    for i in range(600):
        epoch = 1.7e9 + (37 * i % 400)
        temp_f = 50 + (13 * i % 90) / 10
        device = 1e15 * (1 + i % 3)
        temp_c = (temp_f - 32) * 5 / 9 + (epoch - 1.7e9) / 400
        rows.append((epoch, temp_f, device, temp_c))
    df = spark.createDataFrame(rows, "timestamp_epoch double, temp_f double, device_id double, temp_c double")
    row = fit_ridge(df, ["timestamp_epoch", "temp_f", "device_id"], "temp_c", 0.1).first()
    arr = np.array(rows)
    w, b = brute_force(arr[:, :3], arr[:, 3], 0.1)
    np.testing.assert_allclose(row["weights"], w, rtol=1e-9)
    assert row["intercept"] == pytest.approx(b, rel=1e-9)


@pytest.mark.parametrize("lam", [0.0, 0.1, 10.0])
def test_grouped_fit_matches_brute_force(spark, lam):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(4):
        n = 30 + 40 * g
        x1 = 1.6e9 + rng.uniform(0, 86400, n)
        x2 = rng.uniform(50, 80, n)
        y = (x2 - 32) * 5 / 9 + rng.normal(0, 0.3, n) + g
        rows += [(g, float(a), float(c), float(d)) for a, c, d in zip(x1, x2, y)]
    df = spark.createDataFrame(rows, "g int, timestamp_epoch double, temp_f double, temp_c double")
    fits = {r["g"]: r for r in fit_ridge(df, ["timestamp_epoch", "temp_f"], "temp_c", lam, group_by=("g",)).collect()}
    arr = np.array(rows)
    for g in range(4):
        part = arr[arr[:, 0] == g]
        w, b = brute_force(part[:, 1:3], part[:, 3], lam)
        np.testing.assert_allclose(fits[g]["weights"], w, rtol=1e-7, atol=1e-15)
        assert fits[g]["intercept"] == pytest.approx(b, rel=1e-9)
        resid = part[:, 3] - (b + part[:, 1:3] @ w)
        assert fits[g]["train_rmse"] == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=1e-6)


def test_held_out_rmse_from_moments(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(50, 80, 200)
    y = (x - 32) * 5 / 9 + rng.normal(0, 0.2, 200)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "k int, temp_f double, temp_c double")
    row = fit_ridge(df, ["temp_f"], "temp_c", 0.1, holdout=F.col("k") % 10 == 0).first()
    train = np.arange(200) % 10 != 0
    w, b = brute_force(x[train, None], y[train], 0.1)
    resid = y[~train] - (b + x[~train] * w[0])
    assert row["rmse"] == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=1e-9)
    assert (row["train_rows"], row["test_rows"]) == (180, 20)


def test_sweep_in_one_pass(spark):
    df = spark.createDataFrame([(32.0, 0.0), (50.0, 10.0), (41.0, 5.5)], "temp_f double, temp_c double")
    rows = fit_ridge(df, ["temp_f"], "temp_c", [0.0, 0.1, 1.0]).orderBy("reg_param").collect()
    assert [r["reg_param"] for r in rows] == [0.0, 0.1, 1.0]
    assert rows[0]["weights"][0] > rows[1]["weights"][0] > rows[2]["weights"][0]


def test_saved_model_reloads_and_predicts_the_same(spark):
    from thermocline.operators.model import load_model, model_from_fit, save_model
    from thermocline.sources.session import work_folder

    df = spark.createDataFrame([(32.0, 1.0, 0.0), (50.0, 2.0, 10.0), (41.0, 4.0, 5.2)], "temp_f double, temp_c0 double, temp_c double")
    fit = fit_ridge(df, ["temp_f", "temp_c0"], "temp_c", 0.1).first()
    model = model_from_fit(fit, ["temp_f", "temp_c0"], version=1)
    path = work_folder(spark, "test_model")
    save_model(spark, model, path)
    save_model(spark, model, path)
    again = load_model(spark.read.parquet(path))
    assert spark.read.parquet(path).count() == 1
    before = [r[0] for r in df.select(model.prediction()).collect()]
    after = [r[0] for r in df.select(again.prediction()).collect()]
    assert before == after
    raw = [fit["intercept"] + fit["weights"][0] * a + fit["weights"][1] * b for a, b, _ in df.collect()]
    assert after == pytest.approx(raw, rel=1e-12)
