"""Jobs over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators import predictions
from thermocline.plans.common import prediction_log, store


def minute_prediction_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per event minute of the log: predictions, mean measured and predicted Celsius, RMSE."""
    return predictions.minute_prediction_stats(prediction_log(spark, folder))


def daily_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Daily error of the stored predictions, with the count of NaN or missing predictions."""
    return predictions.daily_prediction_error(prediction_log(spark, folder))


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of absolute prediction error per event day."""
    return predictions.approx_error_quantiles(prediction_log(spark, folder))


def replayed_prediction_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches whose predictions were appended more than once after a replay."""
    return predictions.replayed_prediction_batches(prediction_log(spark, folder))


def dedupe_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log without replay copies, written as a table."""
    return store(predictions.dedupe_prediction_log(prediction_log(spark, folder)), spark, "prediction_log_deduped")


def index_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Minute keys written by several predictions: the readings a minute-keyed index loses."""
    return predictions.index_key_collisions(prediction_log(spark, folder))


def cursor_missed_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows a strictly-later time cursor can never sync because it already moved past them."""
    return predictions.cursor_missed_predictions(prediction_log(spark, folder))


def last_prediction_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The last prediction written per event minute: what a minute-keyed index ends up holding."""
    return predictions.last_prediction_per_minute(prediction_log(spark, folder))
