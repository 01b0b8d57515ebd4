"""Each query that SQL can state, compared with its SQL statement run in
DuckDB over the same stored tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result, rows_of
from wxtwin.plans import climate, exports, history, lines, monthly, requests, twins

CASES = {
    "station_line_counts": (lines.station_line_counts, lines.STATION_LINE_COUNTS_SQL),
    "distinct_station_count": (lines.distinct_station_count, lines.DISTINCT_STATION_COUNT_SQL),
    "malformed_line_quarantine": (lines.malformed_line_quarantine,
                                  lines.MALFORMED_LINE_QUARANTINE_SQL),
    "decoded_observations": (lines.decoded_observations, lines.DECODED_OBSERVATIONS_SQL),
    "line_validation_summary": (lines.line_validation_summary, lines.LINE_VALIDATION_SUMMARY_SQL),
    "measure_quality_profile": (lines.measure_quality_profile, lines.MEASURE_QUALITY_PROFILE_SQL),
    "duplicate_line_report": (lines.duplicate_line_report, lines.DUPLICATE_LINE_REPORT_SQL),
    "landing_latency": (lines.landing_latency, lines.LANDING_LATENCY_SQL),
    "wban_conflicts": (lines.wban_conflicts, lines.WBAN_CONFLICTS_SQL),
    "monthly_station_summary": (monthly.monthly_station_summary,
                                monthly.MONTHLY_STATION_SUMMARY_SQL),
    "monthly_measure_means": (monthly.monthly_measure_means, monthly.MONTHLY_MEASURE_MEANS_SQL),
    "station_month_outcomes": (monthly.station_month_outcomes, monthly.STATION_MONTH_OUTCOMES_SQL),
    "station_month_coverage": (monthly.station_month_coverage, monthly.STATION_MONTH_COVERAGE_SQL),
    "report_type_mix": (lines.report_type_mix, lines.REPORT_TYPE_MIX_SQL),
    "latest_line_versions": (history.latest_line_versions, lines.LATEST_LINE_VERSIONS_SQL),
    "climate_normals": (climate.climate_normals, climate.CLIMATE_NORMALS_SQL),
    "monthly_temperature_anomalies": (climate.monthly_temperature_anomalies,
                                      climate.MONTHLY_TEMPERATURE_ANOMALIES_SQL),
    "extreme_station_months": (climate.extreme_station_months,
                               climate.EXTREME_STATION_MONTHS_SQL),
    "station_temperature_records": (climate.station_temperature_records,
                                    climate.STATION_TEMPERATURE_RECORDS_SQL),
    "daily_station_means": (climate.daily_station_means, climate.DAILY_STATION_MEANS_SQL),
    "diurnal_temperature_range": (climate.diurnal_temperature_range,
                                  climate.DIURNAL_TEMPERATURE_RANGE_SQL),
    "reporting_gaps": (climate.reporting_gaps, climate.REPORTING_GAPS_SQL),
    "yearly_rollup": (climate.yearly_rollup, climate.YEARLY_ROLLUP_SQL),
    "grid_cell_climate": (climate.grid_cell_climate, climate.GRID_CELL_CLIMATE_SQL),
    "station_temperature_trend": (climate.station_temperature_trend,
                                  climate.STATION_TEMPERATURE_TREND_SQL),
    "wind_rose": (climate.wind_rose, climate.WIND_ROSE_SQL),
    "monthly_dewpoint_pressure": (climate.monthly_dewpoint_pressure,
                                  climate.MONTHLY_DEWPOINT_PRESSURE_SQL),
    "station_relocations": (climate.station_relocations, climate.STATION_RELOCATIONS_SQL),
    "outlier_readings": (climate.outlier_readings, climate.OUTLIER_READINGS_SQL),
    "station_hourly_temperature_profile": (climate.station_hourly_temperature_profile,
                                           climate.STATION_HOURLY_TEMPERATURE_PROFILE_SQL),
    "weather_twins": (twins.weather_twins, twins.WEATHER_TWINS_SQL),
    "station_pair_distances": (twins.station_pair_distances, twins.STATION_PAIR_DISTANCES_SQL),
    "raw_to_weather_twins": (twins.raw_to_weather_twins, twins.RAW_TO_WEATHER_TWINS_SQL),
    "k_nearest_twins": (twins.k_nearest_twins, twins.K_NEAREST_TWINS_SQL),
    "mutual_twins": (twins.mutual_twins, twins.MUTUAL_TWINS_SQL),
    "all_month_twins": (twins.all_month_twins, twins.ALL_MONTH_TWINS_SQL),
    "twin_geo_separation": (twins.twin_geo_separation, twins.TWIN_GEO_SEPARATION_SQL),
    "twin_subset_sweep": (twins.twin_subset_sweep, twins.TWIN_SUBSET_SWEEP_SQL),
    "merged_run_results": (exports.merged_run_results, exports.MERGED_RUN_RESULTS_SQL),
    "monthly_precipitation": (climate.monthly_precipitation, climate.MONTHLY_PRECIPITATION_SQL),
    "neighbour_temperature_check": (climate.neighbour_temperature_check,
                                    climate.NEIGHBOUR_TEMPERATURE_CHECK_SQL),
    "twin_stability": (twins.twin_stability, twins.TWIN_STABILITY_SQL),
    "station_catalog_upsert": (history.station_catalog_upsert, history.STATION_CATALOG_SQL),
    "single_station_twin": (twins.single_station_twin, twins.SINGLE_STATION_TWIN_SQL),
    "standardized_weather_twins": (twins.standardized_weather_twins,
                                   twins.STANDARDIZED_WEATHER_TWINS_SQL),
    "month_station_points": (exports.month_station_points, exports.MONTH_STATION_POINTS_SQL),
    "display_unit_profiles": (exports.display_unit_profiles, exports.DISPLAY_UNIT_PROFILES_SQL),
    "snapshot_duplicate_profiles": (exports.snapshot_duplicate_profiles,
                                    exports.SNAPSHOT_DUPLICATE_PROFILES_SQL),
    "summary_json_export": (exports.summary_json_export, exports.SUMMARY_JSON_EXPORT_SQL),
    "compact_json_export": (exports.compact_json_export, exports.COMPACT_JSON_EXPORT_SQL),
    "summary_text_load": (exports.summary_text_load, exports.SUMMARY_TEXT_LOAD_SQL),
    "snapshot_summary_drift": (exports.snapshot_summary_drift,
                               exports.SNAPSHOT_SUMMARY_DRIFT_SQL),
    "full_record_decode": (lines.full_record_decode, lines.FULL_RECORD_DECODE_SQL),
    "snapshot_month_load": (exports.snapshot_month_load, exports.SNAPSHOT_MONTH_LOAD_SQL),
    "station_popup_report": (exports.station_popup_report, exports.STATION_POPUP_REPORT_SQL),
    "legacy_results_export": (exports.legacy_results_export, exports.LEGACY_RESULTS_EXPORT_SQL),
    "year_round_twins": (twins.year_round_twins, twins.YEAR_ROUND_TWINS_SQL),
    "similar_weather_pairs": (twins.similar_weather_pairs, twins.SIMILAR_WEATHER_PAIRS_SQL),
    "map_zoom_tiles": (exports.map_zoom_tiles, exports.MAP_ZOOM_TILES_SQL),
    "additional_data_decode": (climate.additional_data_decode, climate.ADDITIONAL_DATA_DECODE_SQL),
    "twin_request_popularity": (requests.twin_request_popularity,
                                requests.TWIN_REQUEST_POPULARITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, name, scale):
    query, sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    got = query(spark, tables_dir)
    columns = got.columns
    expected = duckdb_result(tables_dir, sql)
    spark_rows = [tuple(r[c] for c in columns) for r in got.collect()]
    spark_rows = [tuple(x if not hasattr(x, "tolist") else x.tolist() for x in r)
                  for r in spark_rows]
    assert_same_rows(spark_rows, rows_of(expected, columns), rel=1e-7)
