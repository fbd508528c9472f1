"""Scoring readings with saved models and measuring model error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.numbers import epoch_to_time, floor_epoch, whole_units
from thermocline.functions.timeparse import DAY_FIRST
from thermocline.operators.devices import event_day
from thermocline.operators.model import LinearModel
from thermocline.operators.readings import MESSAGE_KEY, clean_readings, valid_readings


def rmse(df: DataFrame, label: str = "temp_c", prediction: str = "prediction") -> DataFrame:
    """One row: the root mean squared error of ``prediction`` against ``label``."""
    err = F.col(label) - F.col(prediction)
    return df.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def project_predictions(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The prediction table's columns: event time, measured and predicted Celsius."""
    return scored.select(
        *keep,
        F.col("timestamp"),
        F.col("temp_c").alias("actual_temp_c"),
        F.col("prediction").alias("predicted_temp_c"),
    )


def score_clean_readings(messages: DataFrame, model: LinearModel, pattern: str = DAY_FIRST,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode, clean and score messages: one prediction per kept message."""
    clean = clean_readings(messages, pattern, keep=tuple(dict.fromkeys((*keep, "topic", "partition", "offset"))))
    return project_predictions(clean.withColumn("prediction", model.prediction()), keep)


def score_messages_batch(messages: DataFrame, model: LinearModel, pattern: str = DAY_FIRST) -> DataFrame:
    """Score every clean message, traceable to its message and sensor."""
    clean = clean_readings(messages, pattern)
    return clean.select(
        *MESSAGE_KEY,
        "timestamp",
        "device_id",
        F.col("temp_c").alias("actual_temp_c"),
        model.prediction().alias("predicted_temp_c"),
        F.lit(model.model_version).cast("bigint").alias("model_version"),
    )


def score_with_models_in_use(messages: DataFrame, models: list[LinearModel], pattern: str = DAY_FIRST) -> DataFrame:
    """Score every clean message with the newest model trained at or before its broker time.

    Of models trained at the same time, the highest version counts. A message that
    arrived before every model keeps its row, without version and prediction.
    """
    clean = clean_readings(messages.withColumnRenamed("timestamp", "arrived"), pattern, (*MESSAGE_KEY, "arrived"))
    trained = sorted((m for m in models if m.trained_at), key=lambda m: (m.trained_at, m.model_version), reverse=True)
    version, prediction = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    if trained:
        since = [F.col("arrived") >= F.lit(m.trained_at).cast("timestamp") for m in trained]
        version = F.when(since[0], F.lit(trained[0].model_version))
        prediction = F.when(since[0], trained[0].prediction())
        for model, applies in zip(trained[1:], since[1:], strict=True):
            version = version.when(applies, F.lit(model.model_version))
            prediction = prediction.when(applies, model.prediction())
    return clean.select(
        *MESSAGE_KEY,
        "timestamp",
        "device_id",
        F.col("temp_c").alias("actual_temp_c"),
        prediction.alias("predicted_temp_c"),
        version.cast("bigint").alias("model_version"),
    )


def with_residual(valid: DataFrame, model: LinearModel) -> DataFrame:
    """Add the model's ``prediction`` and ``residual`` (temp_c minus prediction)."""
    return valid.withColumn("prediction", model.prediction()).withColumn(
        "residual", F.col("temp_c") - F.col("prediction")
    )


def _error_aggs(residual="residual"):
    r = F.col(residual)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(r).alias("mean_residual"),
        F.max(F.abs(r)).alias("max_abs_residual"),
    ]


def evaluate_model_versions(messages: DataFrame, models: list[LinearModel]) -> DataFrame:
    """Error size and bias of every model on the same valid readings, in one pass."""
    valid = valid_readings(messages, ())
    aggs = []
    for i, m in enumerate(models):
        r = F.col("temp_c") - m.prediction()
        aggs += [
            F.count(F.lit(1)).alias(f"n{i}"),
            F.sqrt(F.avg(r * r)).alias(f"rmse{i}"),
            F.avg(r).alias(f"bias{i}"),
            F.max(F.abs(r)).alias(f"max{i}"),
        ]
    wide = valid.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m.model_version).cast("bigint").alias("model_version"),
            F.col(f"n{i}").alias("rows"),
            F.col(f"rmse{i}").alias("rmse"),
            F.col(f"bias{i}").alias("mean_residual"),
            F.col(f"max{i}").alias("max_abs_residual"),
        )
        for i, m in enumerate(models)
    ]
    return wide.select(F.inline(F.array(*rows)))


def residual_outliers(messages: DataFrame, model: LinearModel, threshold: float = 1.0) -> DataFrame:
    """Valid readings whose Celsius is more than ``threshold`` from the prediction."""
    scored = with_residual(valid_readings(messages, MESSAGE_KEY), model)
    return scored.where(F.abs("residual") > F.lit(threshold)).select(
        *MESSAGE_KEY, "device_id", "timestamp_epoch", "temp_c", "prediction", "residual"
    )


def device_error_summary(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Per sensor: rows, RMSE, mean residual and largest absolute residual of the model."""
    scored = with_residual(valid_readings(messages, ()), model)
    return scored.groupBy("device_id").agg(*_error_aggs())


def top_devices_by_error(messages: DataFrame, model: LinearModel, top: int = 10, min_rows: int = 100) -> DataFrame:
    """The ``top`` sensors by RMSE among those with at least ``min_rows`` readings."""
    per_device = device_error_summary(messages, model).where(F.col("rows") >= min_rows)
    ranked = per_device.orderBy(F.desc("rmse"), F.asc("device_id")).limit(top)
    order = Window.orderBy(F.desc("rmse"), F.asc("device_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "device_id", "rows", "rmse")


def hourly_model_error(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Per event hour: rows, RMSE, mean residual and distinct sensors."""
    scored = with_residual(valid_readings(messages, ()), model)
    r = F.col("residual")
    # Per (hour, sensor) partial sums first: the sensor count is then a row count.
    per_device = scored.groupBy(floor_epoch(F.col("timestamp_epoch"), 3600).alias("hour"), "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r * r).alias("ss"), F.sum(r).alias("s")
    )
    return per_device.groupBy("hour").agg(
        F.sum("n").alias("rows"),
        F.sqrt(F.sum("ss") / F.sum("n")).alias("rmse"),
        (F.sum("s") / F.sum("n")).alias("mean_residual"),
        F.count(F.lit(1)).alias("devices"),
    )


def model_error_by_temperature_band(messages: DataFrame, model: LinearModel, band: float = 1.0) -> DataFrame:
    """The current model's error per band of measured Celsius (``band`` degrees wide).

    A linear model of Celsius on Fahrenheit should err evenly across the
    range; a band with a large RMSE or bias shows where it does not.
    """
    scored = with_residual(valid_readings(messages, ()), model)
    low = F.floor(F.col("temp_c") / F.lit(band)) * F.lit(band)
    r = F.col("residual")
    return scored.groupBy(low.alias("band_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(r).alias("mean_residual"),
    ).withColumn("band_end", F.col("band_start") + F.lit(band)).select(
        "band_start", "band_end", "rows", "rmse", "mean_residual"
    )


def model_drift_alerts(messages: DataFrame, model: LinearModel, ratio: float = 2.0, min_rows: int = 5,
                       trailing_hours: int = 24) -> DataFrame:
    """Sensor-hours whose model RMSE exceeds ``ratio`` times the sensor's trailing RMSE.

    Per sensor and event hour with at least ``min_rows`` valid readings: the
    hour's RMSE against the RMSE over the same sensor's previous
    ``trailing_hours`` hours (pooled squared residuals; hours without readings
    count for nothing). Hours with no trailing readings give no row. The
    window runs over per-(sensor, hour) aggregates, so a group is bounded by
    the hours of history, not by the readings.
    """
    scored = with_residual(valid_readings(messages, ()), model)
    r = F.col("residual")
    hours = scored.groupBy("device_id", whole_units(F.col("timestamp_epoch"), 3600).alias("h")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(r * r).alias("sse")
    )
    trailing = Window.partitionBy("device_id").orderBy("h").rangeBetween(-trailing_hours, -1)
    with_trailing = hours.select(
        "device_id", "h", "rows", "sse",
        F.sum("rows").over(trailing).alias("t_rows"),
        F.sum("sse").over(trailing).alias("t_sse"),
    )
    out = with_trailing.where((F.col("rows") >= min_rows) & F.col("t_rows").isNotNull()).select(
        "device_id",
        epoch_to_time(F.col("h") * F.lit(3600)).alias("hour"),
        "rows",
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        F.col("t_rows").alias("trailing_rows"),
        F.sqrt(F.col("t_sse") / F.col("t_rows")).alias("trailing_rmse"),
    )
    return out.withColumn("ratio", F.col("rmse") / F.col("trailing_rmse")).where(F.col("ratio") > F.lit(ratio))


def daily_feature_drift(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Per event day and model input: mean, population spread and shift from the model's center."""
    valid = valid_readings(messages, ())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for j, f in enumerate(model.features):
        aggs += [F.avg(f).alias(f"mean{j}"), F.stddev_pop(f).alias(f"sd{j}")]
    wide = valid.groupBy(event_day().alias("day")).agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"mean{j}").alias("mean"),
            F.col(f"sd{j}").alias("stddev"),
            (F.col(f"mean{j}") - F.lit(float(model.centers[j]))).alias("shift"),
        )
        for j, f in enumerate(model.features)
    ]
    return wide.select("day", "rows", F.inline(F.array(*rows))).select(
        "day", "feature", "rows", "mean", "stddev", "shift"
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
_VALID = f"SELECT * FROM ({_sql.decoded_messages()}) WHERE {_sql.VALID}"
_CLEAN = f"""SELECT *, {_sql.parse_time('timestamp_utc')} AS ts FROM ({_sql.decoded_messages()})
WHERE {_sql.COMPLETE} AND {_sql.parse_time('timestamp_utc')} IS NOT NULL"""

SCORE_MESSAGES_BATCH_SQL = f"""
SELECT topic, "partition", "offset", ts AS "timestamp", device_id, temp_c AS actual_temp_c,
       {_sql.model_prediction()} AS predicted_temp_c, m.model_version
FROM ({_CLEAN}), {_sql.NEWEST_MODEL} AS m"""

SCORE_READING_STREAM_SQL = f"""
SELECT ts AS "timestamp", temp_c AS actual_temp_c, {_sql.model_prediction()} AS predicted_temp_c
FROM ({_CLEAN}), {_sql.NEWEST_MODEL} AS m"""

SCORE_WITH_EPOCH_TIME_SQL = f"""
SELECT {_sql.epoch_floor('timestamp_epoch', 60)} AS "timestamp", temp_c AS actual_temp_c,
       {_sql.model_prediction()} AS predicted_temp_c
FROM (SELECT * FROM ({_sql.decoded_messages()})
      WHERE {_sql.finite('timestamp_epoch')} AND temp_f IS NOT NULL AND NOT isnan(temp_f)
        AND temp_c IS NOT NULL AND NOT isnan(temp_c) AND device_id IS NOT NULL AND NOT isnan(device_id)),
     {_sql.NEWEST_MODEL} AS m"""

EVALUATE_MODEL_VERSIONS_SQL = f"""
SELECT model_version, count(*) AS rows, sqrt(avg(res * res)) AS rmse, avg(res) AS mean_residual,
       max(abs(res)) AS max_abs_residual
FROM (SELECT m.model_version, temp_c - {_sql.model_prediction()} AS res FROM ({_VALID}), model_versions AS m)
GROUP BY model_version"""

_RESIDUALS = f"""SELECT *, {_sql.model_prediction()} AS prediction, temp_c - {_sql.model_prediction()} AS residual
FROM ({_VALID}), {_sql.NEWEST_MODEL} AS m"""

RESIDUAL_OUTLIERS_SQL = f"""
SELECT topic, "partition", "offset", device_id, timestamp_epoch, temp_c, prediction, residual
FROM ({_RESIDUALS}) WHERE abs(residual) > 1.0"""

DEVICE_ERROR_SUMMARY_SQL = f"""
SELECT device_id, count(*) AS rows, sqrt(avg(residual * residual)) AS rmse, avg(residual) AS mean_residual,
       max(abs(residual)) AS max_abs_residual
FROM ({_RESIDUALS}) GROUP BY device_id"""

TOP_DEVICES_BY_ERROR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rmse DESC, device_id ASC) AS INTEGER) AS rank, device_id, rows, rmse
FROM (SELECT device_id, count(*) AS rows, sqrt(avg(residual * residual)) AS rmse FROM ({_RESIDUALS})
      GROUP BY device_id HAVING count(*) >= 100)
QUALIFY rank <= 10"""

HOURLY_MODEL_ERROR_SQL = f"""
SELECT {_sql.epoch_floor('timestamp_epoch', 3600)} AS hour, count(*) AS rows, sqrt(avg(residual * residual)) AS rmse,
       avg(residual) AS mean_residual, count(DISTINCT device_id) AS devices
FROM ({_RESIDUALS}) GROUP BY 1"""

DAILY_FEATURE_DRIFT_SQL = f"""
SELECT day, feature, count(*) AS rows, avg(x) AS mean, stddev_pop(x) AS stddev, avg(x) - center AS shift
FROM (
  SELECT {_sql.event_day()} AS day, f.feature, f.center,
         CASE f.feature WHEN 'timestamp_epoch' THEN timestamp_epoch WHEN 'temp_f' THEN temp_f
                        WHEN 'temp_c' THEN temp_c WHEN 'device_id' THEN device_id END AS x
  FROM ({_VALID}),
       (SELECT unnest(features) AS feature, unnest(centers) AS center FROM {_sql.NEWEST_MODEL}) AS f
)
GROUP BY day, feature, center"""

MODEL_ERROR_BY_TEMPERATURE_BAND_SQL = f"""
SELECT floor(temp_c / 1.0) * 1.0 AS band_start, floor(temp_c / 1.0) * 1.0 + 1.0 AS band_end, count(*) AS rows,
       sqrt(avg(residual * residual)) AS rmse, avg(residual) AS mean_residual
FROM ({_RESIDUALS}) GROUP BY 1, 2"""

MODEL_DRIFT_ALERTS_SQL = f"""
WITH h AS (
  SELECT device_id, CAST(floor(timestamp_epoch / 3600) AS BIGINT) AS h, count(*) AS rows, sum(residual * residual) AS sse
  FROM ({_RESIDUALS}) GROUP BY 1, 2
),
t AS (
  SELECT *, sum(rows) OVER w AS t_rows, sum(sse) OVER w AS t_sse
  FROM h WINDOW w AS (PARTITION BY device_id ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT device_id, make_timestamp(h * 3600 * 1000000) AS hour, rows, sqrt(sse / rows) AS rmse,
       t_rows AS trailing_rows, sqrt(t_sse / t_rows) AS trailing_rmse, sqrt(sse / rows) / sqrt(t_sse / t_rows) AS ratio
FROM t WHERE rows >= 5 AND t_rows IS NOT NULL AND sqrt(sse / rows) / sqrt(t_sse / t_rows) > 2.0"""

# Each model applies until the next one was trained.
SCORE_STREAM_WITH_MODEL_UPDATES_SQL = f"""
SELECT topic, "partition", "offset", {_sql.parse_time('timestamp_utc')} AS "timestamp", device_id, temp_c AS actual_temp_c,
       CASE WHEN m.model_version IS NOT NULL THEN {_sql.model_prediction()} END AS predicted_temp_c, m.model_version
FROM ({_sql.decoded_messages()}) AS d
LEFT JOIN (SELECT *, lead(trained_at) OVER (ORDER BY trained_at, model_version) AS until
           FROM model_versions WHERE trained_at IS NOT NULL) AS m
  ON d."timestamp" >= m.trained_at AND (m.until IS NULL OR d."timestamp" < m.until)
WHERE {_sql.COMPLETE} AND {_sql.parse_time('timestamp_utc')} IS NOT NULL"""
