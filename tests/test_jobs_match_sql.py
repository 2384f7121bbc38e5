"""Compare each SQL-expressible job with its reference query on typical, edge-case and empty tables."""

import re

import pytest

from cabcast.plans import (
    cleaning,
    cleaning_sql,
    encoding,
    encoding_sql,
    estimates,
    estimates_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    inputs_sql,
    monitoring,
    monitoring_sql,
    operations,
    operations_sql,
    profile,
    profile_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from cabcast.streaming import requests, requests_sql, trips, trips_sql
from tests.comparing import assert_same_rows, get_initial_plan, run_sql

SQL_BY_JOB = {
    cleaning.clean_trips: inputs_sql.CLEAN_TRIPS,
    cleaning.preprocess_with_audit: cleaning_sql.CLEANING_AUDIT,
    cleaning.rejected_trips: cleaning_sql.REJECTED_TRIPS,
    cleaning.raw_column_profile: cleaning_sql.RAW_COLUMN_PROFILE,
    cleaning.rule_failure_overlap: cleaning_sql.RULE_FAILURE_OVERLAP,
    cleaning.vendor_daily_quality: cleaning_sql.VENDOR_DAILY_QUALITY,
    cleaning.ratecode_artifact_review: cleaning_sql.RATECODE_PROFILE,
    cleaning.repeats_and_refunds: cleaning_sql.DUPLICATES_AND_REFUNDS,
    cleaning.request_rule_audit: cleaning_sql.REQUEST_RULE_AUDIT,
    ingest.load_trip_files: ingest_sql.RAW_TRIP_TABLE,
    ingest.monthly_backfill: ingest_sql.MONTHLY_CLEAN_COUNTS,
    ingest.parse_trip_uploads: ingest_sql.PARSED_UPLOADS,
    ingest.merge_trip_uploads: ingest_sql.CORRECTED_TRIPS,
    ingest.upload_effects: ingest_sql.UPLOAD_EFFECTS,
    profile.dataset_profile: profile_sql.DATASET_PROFILE,
    profile.target_distribution: profile_sql.TARGET_DISTRIBUTION,
    profile.hourly_long_trip_rate: profile_sql.HOURLY_LONG_TRIP_RATE,
    profile.duration_histogram: profile_sql.DURATION_HISTOGRAM,
    profile.distance_duration_grid: profile_sql.DISTANCE_DURATION_GRID,
    profile.split_summary: profile_sql.SPLIT_SUMMARY,
    encoding.numeric_feature_stats: encoding_sql.NUMERIC_FEATURE_STATS,
    encoding.category_levels: encoding_sql.CATEGORY_LEVELS,
    encoding.training_matrix: encoding_sql.TRAINING_MATRIX,
    encoding.encode_requests: encoding_sql.ENCODED_REQUESTS,
    training.top_coefficients: training_sql.TOP_COEFFICIENTS,
    training.review_run_reports: training_sql.AUDIT_MILESTONES,
    training.report_extract: training_sql.FORMATTED_AUDIT,
    scoring.request_features: scoring_sql.REQUEST_FEATURES,
    scoring.score_requests: scoring_sql.REQUEST_PREDICTIONS,
    scoring.explain_predictions: scoring_sql.LARGEST_CONTRIBUTIONS,
    scoring.upsert_predictions: scoring_sql.CURRENT_PREDICTIONS,
    scoring.amendment_effects: scoring_sql.AMENDMENT_EFFECTS,
    scoring.score_later_trips: scoring_sql.LATER_TRIP_SCORES,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON,
    evaluation.route_baseline_comparison: evaluation_sql.ROUTE_BASELINE_COMPARISON,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVE,
    evaluation.recall_thresholds: evaluation_sql.RECALL_THRESHOLDS,
    evaluation.cost_thresholds: evaluation_sql.CHEAPEST_THRESHOLDS,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    monitoring.monthly_validation: monitoring_sql.MONTHLY_VALIDATION,
    monitoring.challenger_review: monitoring_sql.CHALLENGER_REVIEW,
    monitoring.zone_error_analysis: monitoring_sql.ZONE_ERRORS,
    monitoring.borough_period_errors: monitoring_sql.BOROUGH_PERIOD_ERRORS,
    monitoring.rain_model_errors: monitoring_sql.RAIN_ERRORS,
    monitoring.speed_band_errors: monitoring_sql.SPEED_BAND_ERRORS,
    monitoring.request_outcome_quality: monitoring_sql.REQUEST_OUTCOME_QUALITY,
    monitoring.unseen_category_report: monitoring_sql.UNSEEN_CATEGORIES,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.request_drift: monitoring_sql.REQUEST_DRIFT,
    operations.zone_hour_risk: operations_sql.ZONE_HOUR_RISK,
    operations.airport_trip_profile: operations_sql.AIRPORT_TRIP_PROFILE,
    operations.route_duration_profile: operations_sql.ROUTE_DURATION_PROFILE,
    operations.vehicles_in_service: operations_sql.VEHICLES_IN_SERVICE,
    operations.zone_flow_balance: operations_sql.ZONE_FLOW_BALANCE,
    operations.congestion_index: operations_sql.CONGESTION_INDEX,
    operations.daily_long_trip_trend: operations_sql.DAILY_LONG_TRIP_TREND,
    operations.trip_weather: operations_sql.TRIP_WEATHER,
    operations.event_long_trip_rate: operations_sql.EVENT_LONG_TRIP_RATE,
    estimates.approx_long_trip_routes: estimates_sql.LONG_TRIP_ROUTES,
    trips.stream_clean_trips: inputs_sql.CLEAN_LATER_TRIPS,
    trips.stream_cleaning_audit: trips_sql.MONTHLY_CLEANING_AUDIT,
    trips.stream_long_trip_rate: trips_sql.SLIDING_LONG_TRIP_RATE,
    trips.stream_model_monitor: trips_sql.DAILY_MODEL_HEALTH,
    requests.stream_score_requests: requests_sql.PREDICTION_LOG,
    requests.stream_dispatch_board: requests_sql.DISPATCH_BOARD,
    requests.stream_request_outcomes: requests_sql.REQUEST_VERDICTS,
}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir)
    assert_same_rows(result, run_sql(data_dir, SQL_BY_JOB[job]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        get_initial_plan(result),
    )
