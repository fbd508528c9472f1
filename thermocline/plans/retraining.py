"""Jobs that fit models from stored or running moments instead of reading the history again."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.operators import ridge
from thermocline.operators.model import DEFAULT_FEATURES, LinearModel, load_all_models, model_from_fit, save_model
from thermocline.operators.readings import valid_readings
from thermocline.operators.topic_offsets import messages_before, unread_messages
from thermocline.plans.common import model_versions, store, topic_messages
from thermocline.plans.training import REG_PARAM, held_out
from thermocline.sources import tables
from thermocline.sources.session import materialize, use_utc, work_folder
from thermocline.sources.tables import path_exists

FEATURES, LABEL = list(DEFAULT_FEATURES), "temp_c"
SIZE = len(FEATURES)
_TRAIN, _TEST = "t_", "h_"


def _summary(cond: Column | None, prefix: str) -> list[Column]:
    return ridge.moment_columns(FEATURES, LABEL, cond, prefix) + ridge.range_columns(FEATURES, LABEL, cond, prefix)


def model_in_use(models: list[LinearModel], at: Column) -> Column:
    """Version, intercept, weights and centers of the model last trained at or before ``at``; null before all."""
    known = sorted((m for m in models if m.trained_at), key=lambda m: (m.trained_at, m.model_version), reverse=True)
    chosen = F.lit(None)
    for model in reversed(known):
        given = dict(zip(model.features, zip(model.weights, model.centers, strict=True), strict=True))
        values = [given.pop(name, (0.0, 0.0)) for name in FEATURES]
        if given:
            raise ValueError(f"model {model.model_version} has unknown inputs: {sorted(given)}")
        row = F.struct(
            F.lit(model.model_version).cast("bigint").alias("version"),
            F.lit(model.intercept).alias("intercept"),
            F.array(*[F.lit(w) for w, _ in values]).alias("weights"),
            F.array(*[F.lit(c) for _, c in values]).alias("centers"),
        )
        chosen = F.when(at >= F.lit(model.trained_at).cast("timestamp"), row).otherwise(chosen)
    return chosen


def _as_raw_model(rows: DataFrame, model: str) -> DataFrame:
    """The columns that ``mean_square_error`` reads, for a saved model."""
    weights = {f"w{j}": F.col(f"{model}.weights")[j] for j in range(SIZE)}
    shifts = [F.col(f"{model}.weights")[j] * F.col(f"{model}.centers")[j] for j in range(SIZE)]
    return rows.withColumns(weights | {"b": F.col(f"{model}.intercept") - reduce(lambda a, b: a + b, shifts)})


def backtest(messages: DataFrame, models: list[LinearModel], reg_param: float = REG_PARAM) -> DataFrame:
    """Per broker day but the first: the error of a model fitted on all earlier days, and of the saved one in use.

    The readings are summed up once per day. Each day's model comes from the
    running total of the days before, and both errors from the day's own sums.
    """
    daily = materialize(
        valid_readings(messages, ("timestamp",))
        .where("timestamp is not null")
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(*_summary(None, _TEST))
    )
    # One row per calendar day, so the window stays small however many readings there are.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = ridge.merged_moments(daily, SIZE, _TEST, _TRAIN, before).where(f"{_TRAIN}n > 0")
    fitted = ridge.solve(days, SIZE, F.lit(reg_param)).withColumn("retrained_rmse", F.sqrt(ridge.mean_square_error(SIZE, _TEST)))
    saved = _as_raw_model(fitted.withColumn("saved", model_in_use(models, F.col("day").cast("timestamp"))), "saved")
    return saved.select(
        "day",
        F.col(f"{_TEST}n").alias("rows"),
        F.col(f"{_TRAIN}n").alias("train_rows"),
        "retrained_rmse",
        F.col("saved.version").alias("model_version"),
        F.when(F.col("saved").isNotNull(), F.sqrt(ridge.mean_square_error(SIZE, _TEST))).alias("saved_rmse"),
    )


def backtest_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Whether retraining every night would pay, day by day."""
    return backtest(topic_messages(spark, folder), load_all_models(model_versions(spark, folder)))


RUN_SCHEMA = (
    "new_rows bigint, train_rows bigint, test_rows bigint, weights array<double>, intercept double, rmse double"
)


def train_further(spark: SparkSession, new_messages: DataFrame, state: str | None, new_state: str, model_path: str) -> DataFrame:
    """Fit on the new messages and all earlier ones, of which only the sums stored at ``state`` are read.

    The new sums are stored at ``new_state`` and the model at ``model_path``.
    Without new readings neither is written. Offsets divisible by 10 are held
    out. Returns one row: sizes, weights, intercept and held-out error, null
    where there are no readings to compute them from.
    """
    held = held_out("offset")
    fresh = materialize(valid_readings(new_messages, ("offset",)).agg(*_summary(~held, _TRAIN), *_summary(held, _TEST)))
    sums = fresh if state is None else fresh.unionByName(spark.read.parquet(state))
    train, test = (ridge.merged_moments(sums, SIZE, p, p).withColumn("all", F.lit(1)) for p in (_TRAIN, _TEST))
    total = materialize(train.join(test, "all"))
    new = fresh.select(f"{_TRAIN}n", f"{_TEST}n").first()
    if any(new):
        total.select(*fresh.columns).write.parquet(new_state)
    fitted = ridge.solve(total, SIZE, F.lit(REG_PARAM))
    known = F.col(f"{_TRAIN}n") > 0
    row = fitted.select(
        F.lit(new[0]).cast("bigint").alias("new_rows"),
        F.col(f"{_TRAIN}n").cast("bigint").alias("train_rows"),
        F.col(f"{_TEST}n").cast("bigint").alias("test_rows"),
        F.when(known, F.array(*[F.col(f"w{j}") for j in range(SIZE)])).alias("weights"),
        F.when(known, F.col("b")).alias("intercept"),
        F.when(known & (F.col(f"{_TEST}n") > 0), F.sqrt(ridge.mean_square_error(SIZE, _TEST))).alias("rmse"),
        F.array(*[F.col(f"{_TRAIN}m{j}") for j in range(SIZE)]).alias("centers"),
        F.col(f"{_TRAIN}my").alias("label_mean"),
        F.lit(REG_PARAM).alias("reg_param"),
    ).first()
    if new[0]:
        trained_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        save_model(spark, model_from_fit(row, FEATURES, trained_at=trained_at), model_path)
    return spark.createDataFrame([tuple(row)[:6]], RUN_SCHEMA)


def train_on_new_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Two training runs: one up to the stored offsets, and one that goes on from what the first has stored."""
    use_utc(spark)
    messages = tables.read_table(spark, folder, tables.SITE_MESSAGES)
    offsets = tables.read_table(spark, folder, tables.TOPIC_OFFSETS)
    root = work_folder(spark, "train_on_new_messages")
    first = train_further(spark, messages_before(messages, offsets), None, f"{root}/state-1", f"{root}/model-1")
    stored = f"{root}/state-1" if path_exists(spark, f"{root}/state-1") else None
    second = train_further(spark, unread_messages(messages, offsets), stored, f"{root}/state-2", f"{root}/model-2")
    runs = first.withColumn("run", F.lit(1)).unionByName(second.withColumn("run", F.lit(2)))
    return runs.select("run", *first.columns)


#: A sensor's daily cycle is fitted from this many readings, at this many different hours, at least.
CYCLE_ROWS, CYCLE_HOURS = 20, 3
_YEAR_10000 = 253_402_300_800


def daily_cycles(readings: DataFrame) -> DataFrame:
    """Per sensor: mean temperature and the cosine and sine parts of its daily cycle, by least squares."""
    hour = F.pmod(F.floor(F.col("timestamp_epoch") / 3600), F.lit(24)).cast("int")
    turn = F.col("hour") * F.lit(2 * 3.141592653589793 / 24)
    waves = readings.withColumn("hour", hour).withColumns({"cosine": F.cos(turn), "sine": F.sin(turn)})
    hours = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour")))).alias("hours")
    sums = waves.groupBy("device_id").agg(*ridge.moment_columns(["cosine", "sine"], LABEL, None, _TRAIN), hours)
    enough = sums.where((F.col(f"{_TRAIN}n") >= CYCLE_ROWS) & (F.col("hours") >= CYCLE_HOURS))
    return ridge.solve(enough, 2, F.lit(0.0)).select(
        "device_id", F.col(f"{_TRAIN}n").alias("readings"), F.col("b").alias("mean"), F.col("w0").alias("cosine"), F.col("w1").alias("sine")
    )


def forecast_next_day(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Every sensor's temperature at the whole hours after the newest message, from its own daily cycle."""
    messages = topic_messages(spark, folder)
    latest = F.date_trunc("hour", F.max("timestamp"))
    # The last hour as seconds: one number, null without messages.
    start = messages.agg(F.unix_seconds(latest)).first()[0]
    valid = valid_readings(messages, ()).where((F.col("timestamp_epoch") >= 0) & (F.col("timestamp_epoch") < _YEAR_10000))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("ahead")
    at = F.lit(start).cast("bigint") + F.col("ahead") * 3600
    turn = F.pmod(at / 3600, F.lit(24)) * F.lit(2 * 3.141592653589793 / 24)
    forecast = daily_cycles(valid).select("*", ahead).select(
        "device_id",
        F.timestamp_seconds(at).alias("hour"),
        (F.col("mean") + F.col("cosine") * F.cos(turn) + F.col("sine") * F.sin(turn)).alias("forecast_temp_c"),
        "readings",
    )
    return store(forecast.where("hour is not null"), spark, "forecast_next_day")
