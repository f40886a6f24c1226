"""Each query against SQL of the same result, run by DuckDB over the raw tables."""

import os

import pytest

from gridcast.plans import feeds, forecast, grid, history, reports, screening
from oracle import assert_same, duck
from conftest import data_root

CASES = {
    "demand_feed_merge": (feeds.demand_feed_merge, feeds.CURRENT_DEMAND_SQL),
    "weather_feed_merge": (feeds.weather_feed_merge, feeds.CURRENT_TEMPERATURE_SQL),
    "unknown_region_readings": (feeds.unknown_region_readings, feeds.UNKNOWN_REGION_READINGS_SQL),
    "stale_model_report": (reports.stale_model_report, reports.STALE_MODEL_REPORT_SQL),
    "feed_key_violations": (feeds.feed_key_violations, feeds.FEED_KEY_VIOLATIONS_SQL),
    "demand_window_slice": (grid.demand_window_slice, grid.DEMAND_WINDOW_SLICE_SQL),
    "region_time_grid": (grid.region_time_grid, grid.REGION_TIME_GRID_SQL),
    "forecast_horizon_slots": (grid.forecast_horizon_slots, grid.FORECAST_HORIZON_SLOTS_SQL),
    "load_temperature_alignment": (grid.load_temperature_alignment, grid.LOAD_TEMPERATURE_ALIGNMENT_SQL),
    "demand_grid_densify": (grid.demand_grid_densify, grid.DEMAND_GRID_DENSIFY_SQL),
    "window_series_means": (grid.window_series_means, grid.WINDOW_SERIES_MEANS_SQL),
    "seasonal_gap_fill": (grid.seasonal_gap_fill, grid.SEASONAL_GAP_FILL_SQL),
    "load_lag_features": (grid.load_lag_features, grid.LOAD_LAG_FEATURES_SQL),
    "window_time_index": (grid.window_time_index, grid.WINDOW_TIME_INDEX_SQL),
    "calendar_features": (grid.calendar_features_job, grid.CALENDAR_FEATURES_SQL),
    "trend_fourier_terms": (grid.trend_fourier_terms, grid.TREND_FOURIER_TERMS_SQL),
    "weather_hour_conflicts": (grid.weather_hour_conflicts, grid.WEATHER_HOUR_CONFLICTS_SQL),
    "latest_reading_time": (grid.latest_reading_time, grid.LATEST_READING_TIME_SQL),
    "forecastable_regions": (grid.forecastable_regions, grid.FORECASTABLE_REGIONS_SQL),
    "slot_floor": (grid.slot_floor, grid.SLOT_FLOOR_SQL),
    "lagging_regions": (grid.lagging_regions, grid.LAGGING_REGIONS_SQL),
    "temperature_horizon_check": (grid.temperature_horizon_check, grid.TEMPERATURE_HORIZON_CHECK_SQL),
    "forecast_window_bounds": (grid.forecast_window_bounds, grid.FORECAST_WINDOW_BOUNDS_SQL),
    "feature_table_build": (forecast.feature_table_build, grid.FEATURE_ROWS_SQL),
    "feature_series_replace": (forecast.feature_series_replace, forecast.EXPECTED_FEATURE_BUILDS_SQL),
    "expected_feature_builds": (forecast.expected_feature_builds, forecast.EXPECTED_FEATURE_BUILDS_SQL),
    "current_model_versions": (reports.current_model_versions, reports.CURRENT_MODEL_VERSIONS_SQL),
    "training_set_split": (forecast.training_set_split, forecast.TRAINING_SET_SPLIT_SQL),
    "imputed_label_share": (forecast.imputed_label_share, forecast.IMPUTED_LABEL_SHARE_SQL),
    "model_version_lookup": (forecast.model_version_lookup, forecast.MODEL_VERSION_LOOKUP_SQL),
    "feed_quality_report": (reports.feed_quality_report, reports.FEED_QUALITY_REPORT_SQL),
    "weather_feed_quality_report": (reports.weather_feed_quality_report, reports.WEATHER_FEED_QUALITY_REPORT_SQL),
    "late_correction_audit": (reports.late_correction_audit, reports.LATE_CORRECTION_AUDIT_SQL),
    "forecast_accuracy": (reports.forecast_accuracy, reports.FORECAST_ACCURACY_SQL),
    "forecast_error_by_hour": (reports.forecast_error_by_hour, reports.FORECAST_ERROR_BY_HOUR_SQL),
    "forecast_skill_vs_mean": (reports.forecast_skill_vs_mean, reports.FORECAST_SKILL_VS_MEAN_SQL),
    "published_forecast_coverage": (reports.published_forecast_coverage, reports.PUBLISHED_FORECAST_COVERAGE_SQL),
    "region_dimension": (reports.region_dimension, reports.REGION_DIMENSION_SQL),
    "model_version_summary": (reports.model_version_summary, reports.MODEL_VERSION_SUMMARY_SQL),
    "registry_log_consistency": (reports.registry_log_consistency, reports.REGISTRY_LOG_CONSISTENCY_SQL),
    "run_failure_summary": (reports.run_failure_summary, reports.RUN_FAILURE_SUMMARY_SQL),
    "latest_run_status": (reports.latest_run_status, reports.LATEST_RUN_STATUS_SQL),
    "consecutive_failure_streaks": (reports.consecutive_failure_streaks, reports.CONSECUTIVE_FAILURE_STREAKS_SQL),
    "load_outage_periods": (screening.load_outage_periods, screening.LOAD_OUTAGE_PERIODS_SQL),
    "load_spike_screening": (screening.load_spike_screening, screening.LOAD_SPIKE_SCREENING_SQL),
    "load_seed_parse": (history.load_seed_parse, history.LOAD_SEED_PARSE_SQL),
    "weather_seed_parse": (history.weather_seed_parse, history.WEATHER_SEED_PARSE_SQL),
    "seed_key_violations": (history.seed_key_violations, history.SEED_KEY_VIOLATIONS_SQL),
    "seed_rebase_offsets": (history.seed_rebase_offsets, history.SEED_REBASE_OFFSETS_SQL),
    "seasonal_profile_lookup": (history.seasonal_profile_lookup, history.SEASONAL_PROFILE_LOOKUP_SQL),
    "demand_history_backfill": (history.demand_history_backfill, history.DEMAND_HISTORY_BACKFILL_SQL),
    "weather_history_backfill": (history.weather_history_backfill, history.WEATHER_HISTORY_BACKFILL_SQL),
}

# The odd tables: nulls, repeated rows and repeated keys.
FOLDERS = ["odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir, sql)
    assert_same(got, want, tol=1e-6)
