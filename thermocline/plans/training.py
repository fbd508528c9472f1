"""Training jobs: fit the temperature model, measure it, save it, use it.

Rows come from the uploaded reading files (or the message history); rows with
``line_no`` (or ``offset``) divisible by 10 are held out. The split is a pure
function of the row's key, so it repeats exactly whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.operators import csv_files, readings
from thermocline.operators.model import (
    DEFAULT_FEATURES,
    LinearModel,
    load_model,
    model_frame,
    model_from_fit,
    raw_intercept,
    save_model,
)
from thermocline.operators.ridge import fit_ridge
from thermocline.operators.scoring import score_clean_readings
from thermocline.plans.common import csv_lines, model_versions, topic_messages
from thermocline.sources.session import work_folder

REG_PARAM = 0.1
# L2 strengths compared by the sweep.
REG_PARAM_GRID = [0.0, 0.01, 0.1, 1.0, 10.0]


def held_out(key: str) -> Column:
    """Rows whose key is divisible by 10: the held-out set, the same on every run."""
    return F.pmod(F.col(key), F.lit(10)) == 0


def fit_on_rows(rows: DataFrame, key: str, reg_param=REG_PARAM, features=DEFAULT_FEATURES,
                label: str = "temp_c") -> DataFrame:
    """One pass: fit on rows whose ``key`` is not divisible by 10, measure on the rest."""
    return fit_ridge(rows, list(features), label, reg_param, holdout=held_out(key))


def fit_uploaded_files(lines: DataFrame, reg_param=REG_PARAM) -> DataFrame:
    """Fit the temperature model on the finite rows of the uploaded files (one pass)."""
    return fit_on_rows(csv_files.finite_reading_rows(lines), "line_no", reg_param)


def _first_fit(fit: DataFrame):
    """Collect the one-row fit: a few coefficients and counts."""
    row = fit.first()
    if row is None or row["train_rows"] == 0:
        raise ValueError("no training rows")
    return row


def _model(row, version: int | None = None, features=DEFAULT_FEATURES) -> LinearModel:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return model_from_fit(row, features, version=version, trained_at=now)


def fitted_model(fit: DataFrame, version: int | None = None, features=DEFAULT_FEATURES) -> LinearModel:
    """Collect the one-row fit as a model."""
    return _model(_first_fit(fit), version, features)


_RESULT_SCHEMA = "weights array<double>, intercept double, train_rows bigint, test_rows bigint, rmse double"


def _result(spark: SparkSession, row) -> DataFrame:
    values = (list(row["weights"]), row["intercept"], row["train_rows"], row["test_rows"], row["rmse"])
    return spark.createDataFrame([values], _RESULT_SCHEMA)


def train_temperature_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the uploaded files, report held-out RMSE, and save the model (replacing any earlier one)."""
    row = _first_fit(fit_uploaded_files(csv_lines(spark, folder)))
    save_model(spark, _model(row), f"{work_folder(spark, 'models')}/temperature_model")
    return _result(spark, row)


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The held-out rows behind the training RMSE, with prediction and residual."""
    lines = csv_lines(spark, folder)
    model = fitted_model(fit_uploaded_files(lines))
    rows = csv_files.finite_reading_rows(lines).where(held_out("line_no"))
    prediction = F.lit(raw_intercept(model))
    for name, w in zip(model.features, model.weights):
        prediction = prediction + F.lit(w) * F.col(name)
    return rows.select("file_name", "line_no", "temp_c", prediction.alias("prediction")).withColumn(
        "residual", F.col("temp_c") - F.col("prediction")
    )


def reg_param_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE for each L2 strength of the grid, all fitted from one pass."""
    fit = fit_uploaded_files(csv_lines(spark, folder), REG_PARAM_GRID)
    return fit.select("reg_param", "weights", "intercept", "rmse")


def fit_ridge_on_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on the whole message history (offset divisible by 10 held out); save as a new version."""
    valid = readings.valid_readings(topic_messages(spark, folder), ("offset",))
    row = _first_fit(fit_on_rows(valid, "offset"))
    models = model_versions(spark, folder)
    latest = models.agg(F.max("model_version")).first()[0]
    new = model_frame(spark, [_model(row, version=(latest or 0) + 1)])
    # The saved table holds every earlier version and the new one.
    new.unionByName(models.select(*new.columns)).coalesce(1).write.parquet(
        f"{work_folder(spark, 'models')}/model_versions"
    )
    return _result(spark, row)


def train_then_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the uploaded files, then score every clean message with that model."""
    model = fitted_model(fit_uploaded_files(csv_lines(spark, folder)))
    scored = score_clean_readings(topic_messages(spark, folder), model)
    return scored


def per_device_models(spark: SparkSession, folder: str, min_rows: int = 20) -> DataFrame:
    """One model per sensor (epoch and Fahrenheit) for sensors with at least ``min_rows`` readings."""
    valid = readings.valid_readings(topic_messages(spark, folder), ())
    fit = fit_ridge(valid, ["timestamp_epoch", "temp_f"], "temp_c", REG_PARAM, group_by=("device_id",))
    return fit.where(F.col("train_rows") >= min_rows).select(
        "device_id", F.col("train_rows").alias("rows"), "weights", "intercept", F.col("train_rmse").alias("rmse")
    )


def current_model(spark: SparkSession, folder: str, version: int | None = None) -> LinearModel:
    """The saved model to score with: the highest version unless one is named."""
    return load_model(model_versions(spark, folder), version)


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
_CSV_ROWS = f"SELECT * FROM ({_sql.reading_rows()}) WHERE {_sql.VALID}"
_MESSAGE_ROWS = f"SELECT * FROM ({_sql.decoded_messages()}) WHERE {_sql.VALID}"

TRAIN_TEMPERATURE_MODEL_SQL = f"""
SELECT [w1, w2, w3] AS weights, b AS intercept, train_rows, test_rows, rmse
FROM ({_sql.ridge_fit(_CSV_ROWS, 'line_no % 10 = 0')})"""

FIT_RIDGE_ON_MESSAGES_SQL = f"""
SELECT [w1, w2, w3] AS weights, b AS intercept, train_rows, test_rows, rmse
FROM ({_sql.ridge_fit(_MESSAGE_ROWS, '"offset" % 10 = 0')})"""

REG_PARAM_SWEEP_SQL = f"""
SELECT lam AS reg_param, [w1, w2, w3] AS weights, b AS intercept, rmse
FROM ({_sql.ridge_fit(_CSV_ROWS, 'line_no % 10 = 0', '(VALUES (0.0::DOUBLE), (0.01::DOUBLE), (0.1::DOUBLE), (1.0::DOUBLE), (10.0::DOUBLE)) AS g(lam)')})"""

HOLDOUT_PREDICTIONS_SQL = f"""
SELECT file_name, line_no, temp_c, prediction, temp_c - prediction AS residual
FROM (SELECT r.file_name, r.line_no, r.temp_c,
             f.b + f.w1 * r.timestamp_epoch + f.w2 * r.temp_f + f.w3 * r.device_id AS prediction
      FROM ({_CSV_ROWS}) AS r, ({_sql.ridge_fit(_CSV_ROWS, 'line_no % 10 = 0')}) AS f
      WHERE r.line_no % 10 = 0)"""

TRAIN_THEN_SCORE_SQL = f"""
SELECT {_sql.parse_time('timestamp_utc')} AS "timestamp", temp_c AS actual_temp_c,
       f.b + f.w1 * timestamp_epoch + f.w2 * temp_f + f.w3 * device_id AS predicted_temp_c
FROM ({_sql.decoded_messages()}), ({_sql.ridge_fit(_CSV_ROWS, 'line_no % 10 = 0')}) AS f
WHERE {_sql.COMPLETE} AND {_sql.parse_time('timestamp_utc')} IS NOT NULL"""

PER_DEVICE_MODELS_SQL = f"""
WITH d AS ({_MESSAGE_ROWS}),
mo AS (
  SELECT device_id, count(*) AS n, avg(timestamp_epoch) AS m1, avg(temp_f) AS m2, avg(temp_c) AS my,
         stddev_pop(timestamp_epoch) AS s1, stddev_pop(temp_f) AS s2, stddev_pop(temp_c) AS sy,
         covar_pop(timestamp_epoch, temp_f) AS v12, covar_pop(timestamp_epoch, temp_c) AS v1y,
         covar_pop(temp_f, temp_c) AS v2y
  FROM d GROUP BY device_id HAVING count(*) >= 20
),
k AS (SELECT *, CASE WHEN sy > 0 THEN 1 + 0.1 / sy END AS kk,
             CASE WHEN s1 > 0 AND sy > 0 THEN v1y / (s1 * sy) ELSE 0 END AS c1,
             CASE WHEN s2 > 0 AND sy > 0 THEN v2y / (s2 * sy) ELSE 0 END AS c2,
             CASE WHEN s1 > 0 AND s2 > 0 THEN v12 / (s1 * s2) ELSE 0 END AS p
      FROM mo),
w AS (
  SELECT *,
    CASE WHEN sy > 0 AND s1 > 0 THEN (c1 * kk - p * c2) / (kk * kk - p * p) * sy / s1 ELSE 0 END AS w1,
    CASE WHEN sy > 0 AND s2 > 0 THEN (kk * c2 - p * c1) / (kk * kk - p * p) * sy / s2 ELSE 0 END AS w2
  FROM k
),
f AS (SELECT *, my - w1 * m1 - w2 * m2 AS b FROM w)
SELECT f.device_id, f.n AS rows, [f.w1, f.w2] AS weights, f.b AS intercept,
       sqrt(avg(pow(d.temp_c - (f.b + f.w1 * d.timestamp_epoch + f.w2 * d.temp_f), 2))) AS rmse
FROM f JOIN d USING (device_id)
GROUP BY f.device_id, f.n, f.w1, f.w2, f.b"""
