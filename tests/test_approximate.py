"""Approximate jobs stay within their stated error against exact computations."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

from tests.compare import duckdb_tables
from thermocline.operators.readings import valid_readings
from thermocline.operators import devices
from thermocline.plans import prediction_reports, topic_reports

EXACT_DEVICES = devices.APPROX_DISTINCT_DEVICES_PER_DAY_EXACT_SQL


def _rank_ok(sorted_values, value, q, n):
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_devices_per_day(spark, medium_folder):
    got = {r["day"]: r for r in topic_reports.approx_distinct_devices_per_day(spark, medium_folder).collect()}
    exact = duckdb_tables(medium_folder).execute(EXACT_DEVICES).fetchall()
    assert len(got) == len(exact)
    for day, readings, count in exact:
        row = got[day]
        assert row["readings"] == readings
        if count <= 10:
            assert row["approx_devices"] == count
        else:
            assert abs(row["approx_devices"] - count) <= 0.05 * count


def test_temperature_percentiles(spark, medium_folder):
    rows = topic_reports.approx_temperature_percentiles(spark, medium_folder).collect()
    valid = spark.read.parquet(os.path.join(medium_folder, "topic_messages.parquet"))
    per_device = defaultdict(list)
    for r in valid_readings(valid, ()).select("device_id", "temp_c").collect():
        per_device[r[0]].append(r[1])
    assert len(rows) == len(per_device)
    for row in rows:
        values = sorted(per_device[row["device_id"]])
        n = len(values)
        assert row["readings"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, row[name], q, n), (row["device_id"], name)


def test_error_quantiles(spark, medium_folder):
    rows = prediction_reports.approx_error_quantiles(spark, medium_folder).collect()
    per_day = defaultdict(list)
    sql = """SELECT CAST(timezone('UTC', "timestamp") AS DATE), abs(actual_temp_c - predicted_temp_c)
             FROM prediction_log WHERE "timestamp" IS NOT NULL AND actual_temp_c IS NOT NULL
             AND predicted_temp_c IS NOT NULL AND lower(CAST(actual_temp_c AS VARCHAR)) <> 'nan'
             AND lower(CAST(predicted_temp_c AS VARCHAR)) <> 'nan'"""
    for day, err in duckdb_tables(medium_folder).execute(sql).fetchall():
        per_day[day].append(err)
    assert len(rows) == len(per_day)
    for row in rows:
        values = sorted(per_day[row["day"]])
        assert row["rows"] == len(values)
        assert _rank_ok(values, row["p50_error"], 0.5, len(values))
        assert _rank_ok(values, row["p95_error"], 0.95, len(values))
