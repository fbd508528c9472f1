"""Reference SQL statements (DuckDB) for the jobs, keyed by job name.

Each statement restates what a job returns, over the stored tables registered
as views under their own names. Tests run both and compare the rows.
``all_queries`` holds statements that fix every output column;
``without_write_time`` holds index jobs whose ``indexed_at`` is the time of
the write, compared on the other columns.
"""

from __future__ import annotations

from thermocline.operators import csv_files, devices, index_sync, predictions, readings, scoring, topic_health, topic_offsets
from thermocline.plans import csv_reports, history, replay, sensor_index, temperature_tables, training
from thermocline.streaming import monitors
from thermocline.streaming import scoring as stream_scoring


def all_queries() -> dict[str, str]:
    """Statements that fix every output column of their job."""
    return {
        "decode_messages": readings.DECODE_MESSAGES_SQL,
        "clean_readings": readings.CLEAN_READINGS_SQL,
        "clean_readings_month_first": readings.CLEAN_READINGS_MONTH_FIRST_SQL,
        "quarantine_messages": readings.QUARANTINE_MESSAGES_SQL,
        "stream_quarantine": readings.QUARANTINE_MESSAGES_SQL,
        "rejection_summary": readings.REJECTION_SUMMARY_SQL,
        "message_field_profile": readings.MESSAGE_FIELD_PROFILE_SQL,
        "time_text_audit": readings.TIME_TEXT_AUDIT_SQL,
        "unit_mismatch_readings": readings.UNIT_MISMATCH_READINGS_SQL,
        "late_messages": readings.LATE_MESSAGES_SQL,
        "stream_late_readings": readings.LATE_MESSAGES_SQL,
        "device_summary": devices.DEVICE_SUMMARY_SQL,
        "hourly_device_temperatures": devices.HOURLY_DEVICE_TEMPERATURES_SQL,
        "top_devices_by_messages": devices.TOP_DEVICES_BY_MESSAGES_SQL,
        "daily_reading_counts": devices.DAILY_READING_COUNTS_SQL,
        "latest_reading_per_device": devices.LATEST_READING_PER_DEVICE_SQL,
        "dedupe_readings": devices.DEDUPE_READINGS_SQL,
        "device_reporting_gaps": devices.DEVICE_REPORTING_GAPS_SQL,
        "topic_partition_summary": topic_health.TOPIC_PARTITION_SUMMARY_SQL,
        "ingest_rate_per_minute": topic_health.INGEST_RATE_PER_MINUTE_SQL,
        "offset_gaps": topic_health.OFFSET_GAPS_SQL,
        "duplicate_payloads": topic_health.DUPLICATE_PAYLOADS_SQL,
        "out_of_order_readings": topic_health.OUT_OF_ORDER_READINGS_SQL,
        "minute_prediction_stats": predictions.MINUTE_PREDICTION_STATS_SQL,
        "daily_prediction_error": predictions.DAILY_PREDICTION_ERROR_SQL,
        "replayed_prediction_batches": predictions.REPLAYED_PREDICTION_BATCHES_SQL,
        "dedupe_prediction_log": predictions.DEDUPE_PREDICTION_LOG_SQL,
        "index_key_collisions": predictions.INDEX_KEY_COLLISIONS_SQL,
        "cursor_missed_predictions": predictions.CURSOR_MISSED_PREDICTIONS_SQL,
        "last_prediction_per_minute": predictions.LAST_PREDICTION_PER_MINUTE_SQL,
        "read_log_after_cursor": index_sync.READ_LOG_AFTER_CURSOR_SQL,
        "advance_sync_cursor": index_sync.ADVANCE_SYNC_CURSOR_SQL,
        "index_format_mismatches": index_sync.INDEX_FORMAT_MISMATCHES_SQL,
        "index_snapshot_changes": index_sync.INDEX_SNAPSHOT_CHANGES_SQL,
        "score_messages_batch": scoring.SCORE_MESSAGES_BATCH_SQL,
        "score_reading_stream": scoring.SCORE_READING_STREAM_SQL,
        "score_stream_with_model_updates": scoring.SCORE_STREAM_WITH_MODEL_UPDATES_SQL,
        "score_with_epoch_time": scoring.SCORE_WITH_EPOCH_TIME_SQL,
        "evaluate_model_versions": scoring.EVALUATE_MODEL_VERSIONS_SQL,
        "residual_outliers": scoring.RESIDUAL_OUTLIERS_SQL,
        "device_error_summary": scoring.DEVICE_ERROR_SUMMARY_SQL,
        "top_devices_by_error": scoring.TOP_DEVICES_BY_ERROR_SQL,
        "hourly_model_error": scoring.HOURLY_MODEL_ERROR_SQL,
        "daily_feature_drift": scoring.DAILY_FEATURE_DRIFT_SQL,
        "parse_reading_csv": csv_files.PARSE_READING_CSV_SQL,
        "quarantine_csv_lines": csv_files.QUARANTINE_CSV_LINES_SQL,
        "csv_file_summary": csv_files.CSV_FILE_SUMMARY_SQL,
        "infer_reading_csv": csv_files.INFER_READING_CSV_SQL,
        "score_csv_readings": csv_reports.SCORE_CSV_READINGS_SQL,
        "train_temperature_model": training.TRAIN_TEMPERATURE_MODEL_SQL,
        "fit_ridge_on_messages": training.FIT_RIDGE_ON_MESSAGES_SQL,
        "reg_param_sweep": training.REG_PARAM_SWEEP_SQL,
        "holdout_predictions": training.HOLDOUT_PREDICTIONS_SQL,
        "train_then_score": training.TRAIN_THEN_SCORE_SQL,
        "per_device_models": training.PER_DEVICE_MODELS_SQL,
        "stream_clean_counts": monitors.STREAM_CLEAN_COUNTS_SQL,
        "stream_minute_averages": monitors.STREAM_MINUTE_AVERAGES_SQL,
        "stream_device_summary": monitors.STREAM_DEVICE_SUMMARY_SQL,
        "raw_payload_tap": stream_scoring.RAW_PAYLOAD_TAP_SQL,
        "sensor_calibration_offsets": devices.SENSOR_CALIBRATION_OFFSETS_SQL,
        "model_error_by_temperature_band": scoring.MODEL_ERROR_BY_TEMPERATURE_BAND_SQL,
        "model_drift_alerts": scoring.MODEL_DRIFT_ALERTS_SQL,
        "sensor_daily_coverage": devices.SENSOR_DAILY_COVERAGE_SQL,
        "build_reading_history": history.BUILD_READING_HISTORY_SQL,
        "unknown_message_fields": readings.UNKNOWN_MESSAGE_FIELDS_SQL,
        "topic_backlog": topic_offsets.TOPIC_BACKLOG_SQL,
        "replay_files_to_index": replay.REPLAY_FILES_TO_INDEX_SQL,
        "build_temperature_aggregations": temperature_tables.BUILD_TEMPERATURE_AGGREGATIONS_SQL,
        "gap_free_sensor_series": temperature_tables.GAP_FREE_SENSOR_SERIES_SQL,
        "score_topics_from_offsets": topic_offsets.SCORE_TOPICS_FROM_OFFSETS_SQL,
    }


def without_write_time() -> dict[str, str]:
    """Statements for index jobs, compared without ``indexed_at``."""
    return {
        "sync_prediction_index": index_sync.SYNC_PREDICTION_INDEX_SQL,
        "sync_index_by_sequence": index_sync.SYNC_INDEX_BY_SEQUENCE_SQL,
        "upsert_index_documents": index_sync.UPSERT_INDEX_DOCUMENTS_SQL,
        "stream_index_upsert": index_sync.UPSERT_INDEX_DOCUMENTS_SQL,
        "upsert_index_by_sensor": sensor_index.UPSERT_INDEX_BY_SENSOR_SQL,
    }
