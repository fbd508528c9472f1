"""Saved temperature models and scoring.

A model is one row of a model table: ``model_version``, ``trained_at``,
``label``, ``features`` (input column names, in order), ``weights`` and
``centers`` (one per feature), ``intercept`` and ``reg_param``. It predicts

    intercept + sum_j weights[j] * (x_j - centers[j])

Centring keeps the arithmetic exact for raw epochs and device ids. A model is
a handful of numbers, so it is read once on the driver and scoring is a
Column expression of literals: no join, no UDF, no shuffle, and it works the
same on a batch table and inside a stream.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.LongType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("centers", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("reg_param", T.DoubleType()),
    ]
)

# Inputs of the temperature model, in order: epoch, Fahrenheit, device id.
DEFAULT_FEATURES = ("timestamp_epoch", "temp_f", "device_id")


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    weights: tuple[float, ...]
    centers: tuple[float, ...]
    intercept: float
    label: str = "temp_c"
    reg_param: float = 0.1
    model_version: int | None = None
    trained_at: dt.datetime | None = None

    def prediction(self, columns: dict[str, Column] | None = None) -> Column:
        """The model's prediction as a Column; ``columns`` maps feature names to inputs."""
        expr = F.lit(float(self.intercept))
        for name, w, c in zip(self.features, self.weights, self.centers):
            x = (columns or {}).get(name, F.col(name))
            expr = expr + F.lit(float(w)) * (x - F.lit(float(c)))
        return expr

    def to_row(self) -> tuple:
        return (
            self.model_version,
            self.trained_at,
            self.label,
            list(self.features),
            [float(w) for w in self.weights],
            [float(c) for c in self.centers],
            float(self.intercept),
            float(self.reg_param),
        )


def _from_row(row) -> LinearModel:
    return LinearModel(
        features=tuple(row["features"]),
        weights=tuple(float(w) for w in row["weights"]),
        centers=tuple(float(c) for c in row["centers"]),
        intercept=float(row["intercept"]),
        label=row["label"],
        reg_param=float(row["reg_param"]) if row["reg_param"] is not None else 0.0,
        model_version=row["model_version"],
        trained_at=row["trained_at"],
    )


def load_model(models: DataFrame, version: int | None = None) -> LinearModel:
    """Read one model (the highest version by default); fail at once if there is none."""
    chosen = models if version is None else models.where(F.col("model_version") == F.lit(version))
    rows = chosen.orderBy(F.desc("model_version")).limit(1).collect()
    if not rows:
        raise ValueError(f"no saved model{'' if version is None else f' with version {version}'}")
    return _from_row(rows[0])


def load_all_models(models: DataFrame) -> list[LinearModel]:
    """Every saved model, lowest version first (a model table holds few rows)."""
    return [_from_row(r) for r in models.orderBy("model_version").collect()]


def model_frame(spark: SparkSession, models: list[LinearModel]) -> DataFrame:
    """Saved-model rows for ``models``, in the model table's schema."""
    return spark.createDataFrame([m.to_row() for m in models], MODEL_SCHEMA)


def model_from_fit(fit_row, features, label: str = "temp_c", version: int | None = None,
                   trained_at: dt.datetime | None = None) -> LinearModel:
    """Turn a ``fit_ridge`` result row into a saved-model description."""
    return LinearModel(
        features=tuple(features),
        weights=tuple(float(w) for w in fit_row["weights"]),
        centers=tuple(float(c) for c in fit_row["centers"]),
        intercept=float(fit_row["label_mean"]),
        label=label,
        reg_param=float(fit_row["reg_param"]),
        model_version=version,
        trained_at=trained_at,
    )


def save_model(spark: SparkSession, model: LinearModel, path: str, mode: str = "overwrite") -> None:
    """Store the model as a one-row table; ``overwrite`` replaces an earlier one at ``path``."""
    model_frame(spark, [model]).coalesce(1).write.mode(mode).parquet(path)


def raw_intercept(model: LinearModel) -> float:
    """The intercept b of b + w.x in raw feature units."""
    return float(model.intercept - sum(w * c for w, c in zip(model.weights, model.centers)))
