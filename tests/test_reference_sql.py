"""Every job with a reference statement returns the statement's rows.

Runs on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import compare_with_reference
from tests.conftest import data_root
from thermocline import reference_sql
from thermocline.plans import (
    csv_reports,
    history,
    index_jobs,
    model_reports,
    prediction_reports,
    replay,
    sensor_index,
    temperature_tables,
    topic_offsets,
    topic_reports,
    training,
)
from thermocline.streaming import index as stream_index
from thermocline.streaming import monitors, scoring

JOBS = {
    "decode_messages": topic_reports.decode_messages,
    "clean_readings": topic_reports.clean_readings,
    "clean_readings_month_first": topic_reports.clean_readings_month_first,
    "quarantine_messages": topic_reports.quarantine_messages,
    "stream_quarantine": monitors.stream_quarantine,
    "rejection_summary": topic_reports.rejection_summary,
    "message_field_profile": topic_reports.message_field_profile,
    "time_text_audit": topic_reports.time_text_audit,
    "unit_mismatch_readings": topic_reports.unit_mismatch_readings,
    "late_messages": topic_reports.late_messages,
    "stream_late_readings": monitors.stream_late_readings,
    "device_summary": topic_reports.device_summary,
    "hourly_device_temperatures": topic_reports.hourly_device_temperatures,
    "top_devices_by_messages": topic_reports.top_devices_by_messages,
    "daily_reading_counts": topic_reports.daily_reading_counts,
    "latest_reading_per_device": topic_reports.latest_reading_per_device,
    "dedupe_readings": topic_reports.dedupe_readings,
    "device_reporting_gaps": topic_reports.device_reporting_gaps,
    "topic_partition_summary": topic_reports.topic_partition_summary,
    "ingest_rate_per_minute": topic_reports.ingest_rate_per_minute,
    "offset_gaps": topic_reports.offset_gaps,
    "duplicate_payloads": topic_reports.duplicate_payloads,
    "out_of_order_readings": topic_reports.out_of_order_readings,
    "minute_prediction_stats": prediction_reports.minute_prediction_stats,
    "daily_prediction_error": prediction_reports.daily_prediction_error,
    "replayed_prediction_batches": prediction_reports.replayed_prediction_batches,
    "dedupe_prediction_log": prediction_reports.dedupe_prediction_log,
    "index_key_collisions": prediction_reports.index_key_collisions,
    "cursor_missed_predictions": prediction_reports.cursor_missed_predictions,
    "last_prediction_per_minute": prediction_reports.last_prediction_per_minute,
    "read_log_after_cursor": index_jobs.read_log_after_cursor,
    "advance_sync_cursor": index_jobs.advance_sync_cursor,
    "index_format_mismatches": index_jobs.index_format_mismatches,
    "index_snapshot_changes": index_jobs.index_snapshot_changes,
    "score_messages_batch": model_reports.score_messages_batch,
    "score_reading_stream": scoring.score_reading_stream,
    "score_stream_with_model_updates": scoring.score_stream_with_model_updates,
    "replay_files_to_index": replay.replay_files_to_index,
    "build_temperature_aggregations": temperature_tables.build_temperature_aggregations,
    "gap_free_sensor_series": temperature_tables.gap_free_sensor_series,
    "score_with_epoch_time": scoring.score_with_epoch_time,
    "evaluate_model_versions": model_reports.evaluate_model_versions,
    "residual_outliers": model_reports.residual_outliers,
    "device_error_summary": model_reports.device_error_summary,
    "top_devices_by_error": model_reports.top_devices_by_error,
    "hourly_model_error": model_reports.hourly_model_error,
    "daily_feature_drift": model_reports.daily_feature_drift,
    "parse_reading_csv": csv_reports.parse_reading_csv,
    "quarantine_csv_lines": csv_reports.quarantine_csv_lines,
    "csv_file_summary": csv_reports.csv_file_summary,
    "infer_reading_csv": csv_reports.infer_reading_csv,
    "score_csv_readings": csv_reports.score_csv_readings,
    "train_temperature_model": training.train_temperature_model,
    "fit_ridge_on_messages": training.fit_ridge_on_messages,
    "reg_param_sweep": training.reg_param_sweep,
    "holdout_predictions": training.holdout_predictions,
    "train_then_score": training.train_then_score,
    "per_device_models": training.per_device_models,
    "stream_clean_counts": monitors.stream_clean_counts,
    "stream_minute_averages": monitors.stream_minute_averages,
    "stream_device_summary": monitors.stream_device_summary,
    "raw_payload_tap": scoring.raw_payload_tap,
    "sensor_calibration_offsets": topic_reports.sensor_calibration_offsets,
    "model_error_by_temperature_band": model_reports.model_error_by_temperature_band,
    "model_drift_alerts": model_reports.model_drift_alerts,
    "sensor_daily_coverage": topic_reports.sensor_daily_coverage,
    "build_reading_history": history.build_reading_history,
    "unknown_message_fields": topic_reports.unknown_message_fields,
    "topic_backlog": topic_offsets.topic_backlog,
    "score_topics_from_offsets": topic_offsets.score_topics_from_offsets,
}

WRITE_TIME_JOBS = {
    "sync_prediction_index": index_jobs.sync_prediction_index,
    "sync_index_by_sequence": index_jobs.sync_index_by_sequence,
    "upsert_index_documents": index_jobs.upsert_index_documents,
    "stream_index_upsert": stream_index.stream_index_upsert,
    "upsert_index_by_sensor": sensor_index.upsert_index_by_sensor,
}

FOLDERS = ["sf0.001", "odd"]


def test_every_statement_has_a_job():
    assert set(reference_sql.all_queries()) == set(JOBS)
    assert set(reference_sql.without_write_time()) == set(WRITE_TIME_JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = JOBS[name](spark, path)
    problems = compare_with_reference(df, reference_sql.all_queries()[name], path, rel=1e-7, abs_tol=1e-9)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(WRITE_TIME_JOBS))
def test_index_job_matches_reference(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = WRITE_TIME_JOBS[name](spark, path).drop("indexed_at")
    problems = compare_with_reference(df, reference_sql.without_write_time()[name], path)
    assert not problems, "\n".join(problems)


def test_untouched_documents_keep_their_write_time(spark):
    path = os.path.join(data_root(), "sf0.001")
    before = spark.read.parquet(os.path.join(path, "index_documents.parquet"))
    after = index_jobs.sync_prediction_index(spark, path)
    state = spark.read.parquet(os.path.join(path, "sync_state.parquet")).first()
    log = spark.read.parquet(os.path.join(path, "prediction_log.parquet"))
    written_minutes = log.where(F.col("timestamp") > F.lit(state["last_value"])).select("timestamp").distinct()
    untouched = before.join(written_minutes, "timestamp", "left_anti")
    joined = untouched.alias("b").join(after.alias("a"), "document_id")
    assert joined.where(F.col("a.indexed_at") != F.col("b.indexed_at")).count() == 0
    assert joined.count() == untouched.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_scoring_log_rows_match_reference(spark, folder):
    from thermocline.streaming.scoring import SCORE_STREAM_TO_LOG_SQL

    path = os.path.join(data_root(), folder)
    df = scoring.score_stream_to_log(spark, path).drop("seq", "batch_id")
    problems = compare_with_reference(df, SCORE_STREAM_TO_LOG_SQL, path, rel=1e-7, abs_tol=1e-9)
    assert not problems, "\n".join(problems)
