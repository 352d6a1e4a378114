"""Each job over the sf0.01 tables against its DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from stationframe.plans import analysis, archive, climate, feed, quality, readings, refresh, sql, temperature

from .helpers import duckdb_frame, mismatch

CASES = [
    (temperature.filter_quality, sql.FILTER_QUALITY),
    (temperature.filter_elements, sql.FILTER_ELEMENTS),
    (temperature.project_columns, sql.PROJECT_COLUMNS),
    (temperature.scale_tenths, sql.SCALE_TENTHS),
    (temperature.scan_parquet, sql.SCAN_PARQUET),
    (temperature.parse_date, sql.PARSE_DATE),
    (temperature.month_of_date, sql.MONTH_OF_DATE),
    (temperature.day_of_year, sql.DAY_OF_YEAR),
    (temperature.raw_station_day_pivot, sql.RAW_STATION_DAY_PIVOT),
    (temperature.drop_incomplete, sql.DROP_INCOMPLETE),
    (temperature.pivot_elements, sql.PIVOT_ELEMENTS),
    (temperature.daily_temperatures, sql.DAILY_TEMPERATURES),
    (temperature.tmin_above_tmax, sql.TMIN_ABOVE_TMAX),
    (temperature.monthly_means, sql.MONTHLY_MEANS),
    (temperature.pearson_matrix, sql.PEARSON_MATRIX),
    (temperature.spearman_matrix, sql.SPEARMAN_MATRIX),
    (temperature.dependency_strength, sql.DEPENDENCY_STRENGTH),
    (temperature.dependency_report, sql.DEPENDENCY_REPORT),
    (temperature.histogram, sql.HISTOGRAM),
    (temperature.approx_tmax_quantiles, sql.APPROX_TMAX_QUANTILES),
    (temperature.stage_row_counts, sql.STAGE_ROW_COUNTS),
    (temperature.row_counts, sql.ROW_COUNTS),
    (temperature.assemble_features, sql.ASSEMBLE_FEATURES),
    (analysis.temperature_dependency_analysis, sql.TEMPERATURE_DEPENDENCIES),
    (analysis.daily_table_write, sql.DAILY_TEMPERATURES),
    (quality.rejected_observations, sql.REJECTED_OBSERVATIONS),
    (quality.duplicate_element_readings, sql.DUPLICATE_ELEMENT_READINGS),
    (quality.station_coverage, sql.STATION_COVERAGE),
    (quality.precipitation_monthly_totals, sql.PRECIPITATION_MONTHLY_TOTALS),
    (quality.resent_lines, sql.RESENT_LINES),
    (quality.readings_rejected, sql.READINGS_REJECTED),
    (quality.malformed_lines, sql.MALFORMED_LINES),
    (readings.pair_means, sql.PAIR_MEANS),
    (readings.drop_missing_subset, sql.DROP_MISSING_SUBSET),
    (readings.filter_valid_range, sql.FILTER_VALID_RANGE),
    (readings.clean_readings, sql.CLEAN_READINGS),
    (readings.readings_row_counts, sql.READINGS_ROW_COUNTS),
    (readings.readings_monthly_means, sql.READINGS_MONTHLY_MEANS),
    (readings.binary_label, sql.BINARY_LABEL),
    (readings.rain_label_counts, sql.RAIN_LABEL_COUNTS),
    (readings.describe_columns, sql.DESCRIBE_COLUMNS),
    (readings.train_test_split, sql.TRAIN_TEST_SPLIT),
    (readings.linear_fit, sql.LINEAR_FIT),
    (readings.linear_predict, sql.LINEAR_PREDICT),
    (readings.regression_rmse, sql.REGRESSION_RMSE),
    (readings.prediction_statistics, sql.PREDICTION_STATISTICS),
    (analysis.rainfall_model, sql.RAINFALL_MODEL),
    (analysis.rainfall_regression_analysis, sql.RAINFALL_REGRESSION_ANALYSIS),
    (feed.parse_obs_lines, sql.PARSE_OBS_LINES),
    (archive.archive_update, sql.ARCHIVE_UPDATE),
    (refresh.daily_table_refresh, sql.DAILY_TABLE_REFRESH),
    (climate.suspect_temperatures, sql.SUSPECT_TEMPERATURES),
    (climate.climate_dashboard, sql.CLIMATE_DASHBOARD),
]


@pytest.mark.parametrize("job, statement", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql(spark, sf001, job, statement):
    got = job(spark, sf001).toPandas()
    want = duckdb_frame(sf001, statement)
    assert mismatch(got, want) is None


def test_odd_tables_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    for job, statement in [
        (temperature.daily_temperatures, sql.DAILY_TEMPERATURES),
        (temperature.stage_row_counts, sql.STAGE_ROW_COUNTS),
        (quality.rejected_observations, sql.REJECTED_OBSERVATIONS),
        (readings.clean_readings, sql.CLEAN_READINGS),
        (feed.parse_obs_lines, sql.PARSE_OBS_LINES),
        (quality.malformed_lines, sql.MALFORMED_LINES),
        (archive.archive_update, sql.ARCHIVE_UPDATE),
        (temperature.spearman_matrix, sql.SPEARMAN_MATRIX),
        (refresh.daily_table_refresh, sql.DAILY_TABLE_REFRESH),
        (climate.suspect_temperatures, sql.SUSPECT_TEMPERATURES),
        (climate.climate_dashboard, sql.CLIMATE_DASHBOARD),
    ]:
        got = job(spark, odd).toPandas()
        assert mismatch(got, duckdb_frame(odd, statement)) is None, job.__name__
