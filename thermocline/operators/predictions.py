"""Analytics over the append-only prediction log.

The log has ``seq`` (write order, unique), ``batch_id`` (the scoring
micro-batch), ``timestamp`` (event minute), ``actual_temp_c`` and
``predicted_temp_c``. Replayed micro-batches leave exact copies with a new
``seq``; late readings make ``timestamp`` disagree with ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline import reference_sql_parts as _sql
from thermocline.functions.numbers import is_nan
from thermocline.functions.timeparse import document_key
from thermocline.operators.sequences import max_before

ROW_VALUES = ("timestamp", "actual_temp_c", "predicted_temp_c")


def _scored() -> Column:
    """Non-null timestamp and non-null, non-NaN measured and predicted values."""
    ok = F.col("timestamp").isNotNull()
    for c in ("actual_temp_c", "predicted_temp_c"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return ok


def minute_prediction_stats(log: DataFrame) -> DataFrame:
    """Per event minute: predictions, mean measured and predicted Celsius, RMSE."""
    err = F.col("actual_temp_c") - F.col("predicted_temp_c")
    return log.where(_scored()).groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("actual_temp_c").alias("avg_actual"),
        F.avg("predicted_temp_c").alias("avg_predicted"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def daily_prediction_error(log: DataFrame) -> DataFrame:
    """Per event day: scored rows, RMSE, mean residual, and predictions that are NaN or null."""
    ok = _scored()
    r = F.when(ok, F.col("actual_temp_c") - F.col("predicted_temp_c"))
    missing = F.col("predicted_temp_c").isNull() | is_nan(F.col("predicted_temp_c"))
    return log.where(F.col("timestamp").isNotNull()).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count_if(ok).alias("rows"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(r).alias("mean_residual"),
        F.count_if(missing).alias("nan_predictions"),
    )


def approx_error_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event day: scored rows and approximate median and 95th percentile of absolute error."""
    err = F.abs(F.col("actual_temp_c") - F.col("predicted_temp_c"))
    q = F.percentile_approx(err, [0.5, 0.95], accuracy)
    return (
        log.where(_scored())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("day", "rows", F.col("q")[0].alias("p50_error"), F.col("q")[1].alias("p95_error"))
    )


def _copy_groups(log: DataFrame) -> DataFrame:
    """Rows grouped by batch and values (null equals null, NaN equals NaN)."""
    return log.groupBy("batch_id", *ROW_VALUES).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("seq", *ROW_VALUES)).alias("first"),
        F.max("seq").alias("max_seq"),
    )


def replayed_prediction_batches(log: DataFrame) -> DataFrame:
    """Micro-batches holding at least one pair of copies, with their size and seq range."""
    groups = _copy_groups(log)
    return (
        groups.groupBy("batch_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("first.seq").alias("first_seq"),
            F.max("max_seq").alias("last_seq"),
        )
        .where(F.col("rows") > F.col("distinct_rows"))
        .select("batch_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_rows"),
                "first_seq", "last_seq")
    )


def dedupe_prediction_log(log: DataFrame) -> DataFrame:
    """The log without replay copies: the first write (smallest seq) of each copy group."""
    return _copy_groups(log).select(
        F.col("first.seq").alias("seq"),
        "batch_id",
        *[F.col(f"first.{c}").alias(c) for c in ROW_VALUES],
    )


def index_key_collisions(log: DataFrame) -> DataFrame:
    """Minute keys written by two or more predictions: how many rows the index loses."""
    keyed = log.where(F.col("timestamp").isNotNull()).withColumn("document_id", document_key(F.col("timestamp")))
    per_batch = keyed.groupBy("document_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("actual_temp_c").alias("lo"), F.max("actual_temp_c").alias("hi")
    )
    return (
        per_batch.groupBy("document_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("batches"),
            F.min("lo").alias("min_actual"),
            F.max("hi").alias("max_actual"),
        )
        .where(F.col("rows") >= 2)
        .select("document_id", "rows", "batches", (F.col("rows") - 1).alias("lost_rows"), "min_actual", "max_actual")
    )


def cursor_missed_predictions(log: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Rows a strictly-later time cursor can never sync when a pass runs after every write.

    ``cursor_before`` is the greatest timestamp among rows with a smaller seq.
    """
    rows = log.select("seq", "timestamp")
    with_cursor = max_before(rows, [], "seq", "timestamp", block_size, out_name="cursor_before")
    behind = F.unix_seconds("cursor_before") - F.unix_seconds("timestamp")
    return with_cursor.where(
        F.col("timestamp").isNotNull() & (F.col("timestamp") <= F.col("cursor_before"))
    ).select("seq", "timestamp", "cursor_before", behind.alias("behind_seconds"))


def last_prediction_per_minute(log: DataFrame) -> DataFrame:
    """Per event minute, the prediction written last (highest seq): what a minute-keyed index holds."""
    last = F.max(F.struct("seq", "batch_id", "actual_temp_c", "predicted_temp_c")).alias("w")
    return log.where(F.col("timestamp").isNotNull()).groupBy("timestamp").agg(last).select(
        document_key(F.col("timestamp")).alias("document_id"),
        "timestamp",
        F.col("w.seq").alias("seq"),
        F.col("w.batch_id").alias("batch_id"),
        F.col("w.actual_temp_c").alias("actual_temp_c"),
        F.col("w.predicted_temp_c").alias("predicted_temp_c"),
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.
_TS = _sql.utc('"timestamp"')
_SCORED = (
    f'"timestamp" IS NOT NULL AND actual_temp_c IS NOT NULL AND NOT {_sql.stored_nan("actual_temp_c")} '
    f'AND predicted_temp_c IS NOT NULL AND NOT {_sql.stored_nan("predicted_temp_c")}'
)

MINUTE_PREDICTION_STATS_SQL = f"""
SELECT {_TS} AS "timestamp", count(*) AS rows, avg(actual_temp_c) AS avg_actual, avg(predicted_temp_c) AS avg_predicted,
       sqrt(avg((actual_temp_c - predicted_temp_c) * (actual_temp_c - predicted_temp_c))) AS rmse
FROM prediction_log WHERE {_SCORED} GROUP BY 1"""

DAILY_PREDICTION_ERROR_SQL = f"""
SELECT CAST({_TS} AS DATE) AS day,
       count(*) FILTER (WHERE {_SCORED}) AS rows,
       sqrt(avg((actual_temp_c - predicted_temp_c) * (actual_temp_c - predicted_temp_c)) FILTER (WHERE {_SCORED})) AS rmse,
       avg(actual_temp_c - predicted_temp_c) FILTER (WHERE {_SCORED}) AS mean_residual,
       count(*) FILTER (WHERE predicted_temp_c IS NULL OR {_sql.stored_nan("predicted_temp_c")}) AS nan_predictions
FROM prediction_log WHERE "timestamp" IS NOT NULL GROUP BY 1"""

REPLAYED_PREDICTION_BATCHES_SQL = """
SELECT batch_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_rows,
       min(lo) AS first_seq, max(hi) AS last_seq
FROM (SELECT batch_id, count(*) AS n, min(seq) AS lo, max(seq) AS hi
      FROM prediction_log GROUP BY batch_id, "timestamp", actual_temp_c, predicted_temp_c)
GROUP BY batch_id HAVING sum(n) > count(*)"""

DEDUPE_PREDICTION_LOG_SQL = f"""
SELECT seq, batch_id, {_TS} AS "timestamp", actual_temp_c, predicted_temp_c
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY batch_id, "timestamp", actual_temp_c, predicted_temp_c ORDER BY seq) = 1"""

INDEX_KEY_COLLISIONS_SQL = f"""
SELECT {_sql.doc_key(_TS)} AS document_id, count(*) AS rows, count(DISTINCT batch_id) AS batches,
       count(*) - 1 AS lost_rows, min(actual_temp_c) AS min_actual, max(actual_temp_c) AS max_actual
FROM prediction_log WHERE "timestamp" IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

CURSOR_MISSED_PREDICTIONS_SQL = f"""
SELECT seq, {_TS} AS "timestamp", {_sql.utc('cursor_before')} AS cursor_before,
       CAST(epoch(cursor_before) - epoch("timestamp") AS BIGINT) AS behind_seconds
FROM (SELECT seq, "timestamp", max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS cursor_before FROM prediction_log)
WHERE "timestamp" IS NOT NULL AND "timestamp" <= cursor_before"""

LAST_PREDICTION_PER_MINUTE_SQL = f"""
SELECT {_sql.doc_key(_TS)} AS document_id, {_TS} AS "timestamp", seq, batch_id, actual_temp_c, predicted_temp_c
FROM prediction_log WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY seq DESC) = 1"""
