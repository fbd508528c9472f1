"""The temperature model as a Spark ML pipeline.

For callers that want a ``PipelineModel``: a centring stage (a
``SQLTransformer`` holding the training means, so raw epochs and device ids
keep their precision), a ``VectorAssembler`` (invalid values kept as NaN) and a
``LinearRegression`` with the same L2 strength. Its predictions agree with
``ridge.fit_ridge`` and with the saved-model Column expression. The pipeline
is fitted on finite rows only: MLlib's normal-equation solver fails on a null
or non-finite label or feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.numbers import is_finite


def assemble_features(df: DataFrame, cols: list[str], handle_invalid: str = "keep", out: str = "features") -> DataFrame:
    """Pack the named columns into one vector column (null becomes NaN with ``keep``)."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid=handle_invalid).transform(df)


def fit_pipeline(rows: DataFrame, features: list[str], label: str = "temp_c", reg_param: float = 0.1) -> PipelineModel:
    """Fit centring, assembler and ridge regression as one reusable model."""
    finite = rows
    for c in [*features, label]:
        finite = finite.where(is_finite(F.col(c)))
    means = finite.agg(*[F.avg(c).alias(c) for c in features]).first()
    centred = ", ".join(f"{c} - {float(means[c])!r} AS _c_{c}" for c in features)
    stages = [
        SQLTransformer(statement=f"SELECT *, {centred} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_c_{c}" for c in features], outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol=label, regParam=reg_param, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(finite)


def save_pipeline(model: PipelineModel, path: str) -> None:
    """Store the fitted pipeline, replacing any earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    """Load a fitted pipeline; fails at once when the path holds none."""
    return PipelineModel.load(path)
