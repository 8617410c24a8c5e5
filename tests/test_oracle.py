"""Each job equals its reference SQL, run by DuckDB over the same landed tables."""

import pytest

from epiflow.operators import curated, forecast, municipalities, notifications, profiling, register, serving, training, weather
from epiflow.plans import changes, jobs, panel
from epiflow.sources import landing
from tests.oracle import assert_matches_sql

HISTORY = panel.UNIFIED_HISTORY_SQL
MATRIX = training.training_matrix_sql(HISTORY)

CASES = [
    (jobs.weekly_weather_job, weather.WEEKLY_WEATHER_SQL),
    (jobs.weekly_case_counts_job, notifications.WEEKLY_CASE_COUNTS_SQL),
    (jobs.surveillance_panel_job, panel.SURVEILLANCE_PANEL_SQL),
    (jobs.clean_weather_readings_job, weather.WEATHER_READINGS_SQL),
    (jobs.clean_notifications_job, notifications.CLEAN_NOTIFICATIONS_SQL),
    (jobs.weather_quarantine_job, weather.WEATHER_QUARANTINE_SQL),
    (jobs.notification_quarantine_job, notifications.NOTIFICATION_QUARANTINE_SQL),
    (jobs.curated_zip_job, curated.CURATED_ZIP_SQL),
    (jobs.curated_panel_job, curated.CURATED_PANEL_SQL),
    (jobs.complete_cases_job, curated.COMPLETE_CASES_SQL),
    (jobs.case_timeline_job, profiling.CASE_TIMELINE_SQL),
    (jobs.table_shape_job, profiling.TABLE_SHAPE_SQL),
    (jobs.missing_by_column_job, profiling.MISSING_BY_COLUMN_SQL),
    (jobs.missing_total_job, profiling.MISSING_TOTAL_SQL),
    (jobs.describe_numeric_job, profiling.DESCRIBE_NUMERIC_SQL),
    (jobs.row_completeness_job, profiling.ROW_COMPLETENESS_SQL),
    (jobs.min_row_completeness_job, profiling.MIN_ROW_COMPLETENESS_SQL),
    (jobs.completeness_distribution_job, profiling.COMPLETENESS_DISTRIBUTION_SQL),
    (jobs.drop_sparse_rows_job, profiling.DROP_SPARSE_ROWS_SQL),
    (jobs.infer_curated_schema_job, profiling.INFER_CURATED_SCHEMA_SQL),
    (jobs.preview_rows_job, profiling.PREVIEW_ROWS_SQL),
    (jobs.impute_mean_job, profiling.IMPUTE_MEAN_SQL),
    (jobs.unified_history_job, HISTORY),
    (jobs.history_ordered_job, serving.history_ordered_sql(HISTORY)),
    (jobs.history_for_year_job, serving.history_for_year_sql(HISTORY, jobs.HISTORY_YEAR)),
    (jobs.city_week_series_job, serving.city_week_series_sql(HISTORY, jobs.HISTORY_YEAR)),
    (jobs.year_range_job, serving.year_range_sql(HISTORY)),
    (jobs.distinct_years_job, serving.distinct_years_sql(HISTORY)),
    (jobs.cities_in_year_job, serving.cities_in_year_sql(HISTORY, jobs.HISTORY_YEAR)),
    (jobs.training_matrix_job, MATRIX),
    (jobs.strict_training_read_job, MATRIX),
    (jobs.feature_vectors_job, training.feature_vectors_sql(MATRIX)),
    (jobs.forecast_days_job, forecast.FORECAST_DAYS_SQL),
    (jobs.forecast_quarantine_job, forecast.FORECAST_QUARANTINE_SQL),
    (jobs.forecast_rollup_job, forecast.FORECAST_ROLLUP_SQL),
    (jobs.stream_forecast_features_job, forecast.STREAM_FORECAST_FEATURES_SQL),
    (jobs.prediction_store_setup_job, "SELECT * FROM stored_predictions"),
    (jobs.predictions_for_day_job, serving.predictions_for_day_sql(jobs.PREDICTION_DAY)),
    (jobs.live_prediction_feed_job, serving.live_prediction_feed_sql(jobs.PREDICTION_DAY)),
    (jobs.land_raw_zone_job, landing.LAND_RAW_ZONE_SQL),
    (jobs.notification_duplicates_job, notifications.NOTIFICATION_DUPLICATES_SQL),
    (jobs.late_notifications_job, notifications.LATE_NOTIFICATIONS_SQL),
    (jobs.station_weekly_coverage_job, weather.STATION_WEEKLY_COVERAGE_SQL),
    (jobs.incremental_history_job, HISTORY),
    (jobs.case_register_job, register.CASE_REGISTER_SQL),
    (jobs.endemic_channel_job, municipalities.ENDEMIC_CHANNEL_SQL),
    (jobs.national_panel_job, municipalities.NATIONAL_PANEL_SQL),
    (jobs.weekly_panel_changes_job, changes.WEEKLY_PANEL_CHANGES_SQL),
    (jobs.forecast_error_by_lead_job, forecast.FORECAST_ERROR_BY_LEAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job,sql",
    [CASES[0], CASES[1], CASES[2], CASES[8], CASES[22]],
    ids=["weekly_weather", "weekly_case_counts", "surveillance_panel", "curated_panel", "unified_history"],
)
def test_larger_scale_matches_reference_sql(spark, sf01, job, sql):
    assert assert_matches_sql(job(spark, sf01), sf01, sql) > 0
