"""Jobs that apply saved models to the message history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators import scoring
from thermocline.operators.model import load_all_models
from thermocline.plans.common import model_versions, topic_messages
from thermocline.plans.training import current_model


def score_messages_batch(spark: SparkSession, folder: str, model_version: int | None = None) -> DataFrame:
    """Score every clean message with one saved model (the highest version by default)."""
    model = current_model(spark, folder, model_version)
    return scoring.score_messages_batch(topic_messages(spark, folder), model)


def evaluate_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Error size and bias of every saved model version on the same valid readings."""
    models = load_all_models(model_versions(spark, folder))
    return scoring.evaluate_model_versions(topic_messages(spark, folder), models)


def residual_outliers(spark: SparkSession, folder: str, threshold: float = 1.0) -> DataFrame:
    """Readings more than ``threshold`` degrees from the current model: likely sensor faults."""
    return scoring.residual_outliers(topic_messages(spark, folder), current_model(spark, folder), threshold)


def device_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor error of the current model, to find sensors it serves badly."""
    return scoring.device_error_summary(topic_messages(spark, folder), current_model(spark, folder))


def top_devices_by_error(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sensors with the largest model RMSE among those with at least 100 readings."""
    return scoring.top_devices_by_error(topic_messages(spark, folder), current_model(spark, folder))


def hourly_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """The current model's error per event hour, to watch it drift."""
    return scoring.hourly_model_error(topic_messages(spark, folder), current_model(spark, folder))


def model_error_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    """The current model's error per 1-degree band of measured Celsius."""
    return scoring.model_error_by_temperature_band(topic_messages(spark, folder), current_model(spark, folder))


def model_drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-hours whose model error is more than twice the sensor's trailing 24-hour error."""
    return scoring.model_drift_alerts(topic_messages(spark, folder), current_model(spark, folder))


def daily_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean and spread of each model input against the centers stored with the model."""
    return scoring.daily_feature_drift(topic_messages(spark, folder), current_model(spark, folder))
