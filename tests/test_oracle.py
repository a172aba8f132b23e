"""Reports checked against independent reference SQL run on DuckDB.

Both sides read the same published tables: the small scale and the odd copy with
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from gridlens import jobs
from gridlens.plans import (
    exploration,
    how_long,
    incident_file,
    quality,
    reliability,
    severity,
    weather,
    when,
    where,
    why,
)

from .conftest import data_dir
from .oracle import assert_same, run_sql

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "top_municipalities": (jobs.top_municipalities, where.TOP_MUNICIPALITIES_SQL, True),
    "top_grid_areas": (jobs.top_grid_areas, where.TOP_GRID_AREAS_SQL, True),
    "municipality_impact": (jobs.municipality_impact, where.MUNICIPALITY_IMPACT_SQL, True),
    "municipality_area_matrix": (jobs.municipality_area_matrix, where.MUNICIPALITY_AREA_MATRIX_SQL, False),
    "municipality_volume": (jobs.municipality_volume, where.MUNICIPALITY_VOLUME_SQL, False),
    "area_incident_rate": (jobs.area_incident_rate, where.AREA_INCIDENT_RATE_SQL, True),
    "top_call_municipalities": (jobs.top_call_municipalities, where.TOP_CALL_MUNICIPALITIES_SQL, True),
    "sentinel_counts": (jobs.sentinel_counts, where.SENTINEL_COUNTS_SQL, True),
    "outages_by_month": (jobs.outages_by_month, when.OUTAGES_BY_MONTH_SQL, True),
    "outages_by_hour": (jobs.outages_by_hour, when.OUTAGES_BY_HOUR_SQL, True),
    "outages_by_year_month": (jobs.outages_by_year_month, when.OUTAGES_BY_YEAR_MONTH_SQL, True),
    "monthly_impact": (jobs.monthly_impact, when.MONTHLY_IMPACT_SQL, True),
    "causes_in_month": (jobs.causes_in_month, when.CAUSES_IN_MONTH_SQL, False),
    "impact_by_cause": (jobs.impact_by_cause, when.IMPACT_BY_CAUSE_SQL, False),
    "largest_outages": (jobs.largest_outages, when.LARGEST_OUTAGES_SQL, True),
    "monthly_call_series": (jobs.monthly_call_series, when.MONTHLY_CALL_SERIES_SQL, True),
    "cause_group_share": (jobs.cause_group_share, why.CAUSE_GROUP_SHARE_SQL, False),
    "cause_detail_share": (jobs.cause_detail_share, why.CAUSE_DETAIL_SHARE_SQL, True),
    "cause_group_duration": (jobs.cause_group_duration, why.CAUSE_GROUP_DURATION_SQL, False),
    "cause_frequency_duration": (jobs.cause_frequency_duration, why.CAUSE_FREQUENCY_DURATION_SQL, True),
    "cause_stage_breakdown": (jobs.cause_stage_breakdown, why.CAUSE_STAGE_BREAKDOWN_SQL, False),
    "cause_duration_tail": (jobs.cause_duration_tail, why.CAUSE_DURATION_TAIL_SQL, False),
    "incident_durations": (jobs.incident_durations, how_long.INCIDENT_DURATIONS_SQL, True),
    "stage_summary": (jobs.stage_summary, how_long.STAGE_SUMMARY_SQL, True),
    "municipality_median": (jobs.municipality_median, how_long.MUNICIPALITY_MEDIAN_SQL, False),
    "area_median": (jobs.area_median, how_long.AREA_MEDIAN_SQL, False),
    "stage_shares": (jobs.stage_shares, how_long.STAGE_SHARES_SQL, True),
    "yearly_stage_trend": (jobs.yearly_stage_trend, how_long.YEARLY_STAGE_TREND_SQL, True),
    "slowest_municipalities": (jobs.slowest_municipalities, how_long.SLOWEST_MUNICIPALITIES_SQL, True),
    "slowest_areas": (jobs.slowest_areas, how_long.SLOWEST_AREAS_SQL, True),
    "duration_by_group": (jobs.duration_by_group, how_long.DURATION_BY_GROUP_SQL, False),
    "link_audit": (jobs.link_audit, quality.LINK_AUDIT_SQL, True),
    "outage_date_completeness": (jobs.outage_date_completeness, quality.OUTAGE_DATE_COMPLETENESS_SQL, True),
    "timing_completeness": (jobs.timing_completeness, quality.TIMING_COMPLETENESS_SQL, True),
    "build_outage_fact": (jobs.build_outage_fact, quality.BUILD_OUTAGE_FACT_SQL, False),
    "build_grid_area_dimension": (jobs.build_grid_area_dimension, quality.BUILD_GRID_AREA_DIMENSION_SQL, False),
    "build_municipality_dimension": (jobs.build_municipality_dimension,
                                     quality.BUILD_MUNICIPALITY_DIMENSION_SQL, False),
    "rebuild_outage_model": (jobs.rebuild_outage_model, quality.REBUILD_OUTAGE_MODEL_SQL, False),
    "top_origins": (jobs.top_origins, exploration.TOP_ORIGINS_SQL, True),
    "top_specific_causes": (jobs.top_specific_causes, exploration.TOP_SPECIFIC_CAUSES_SQL, True),
    "top_channels": (jobs.top_channels, exploration.TOP_CHANNELS_SQL, True),
    "duration_histogram": (jobs.duration_histogram, exploration.DURATION_HISTOGRAM_SQL, True),
    "stage_medians": (jobs.stage_medians, exploration.STAGE_MEDIANS_SQL, False),
    "stage_quartiles": (jobs.stage_quartiles, exploration.STAGE_QUARTILES_SQL, True),
    "slowest_call_causes": (jobs.slowest_call_causes, exploration.SLOWEST_CALL_CAUSES_SQL, True),
    "cause_month_counts": (jobs.cause_month_counts, exploration.CAUSE_MONTH_COUNTS_SQL, False),
    "locate_outages": (jobs.locate_outages, severity.LOCATE_OUTAGES_SQL, False),
    "classify_severity": (jobs.classify_severity, severity.CLASSIFY_SEVERITY_SQL, False),
    "severity_summary": (jobs.severity_summary, severity.SEVERITY_SUMMARY_SQL, True),
    "severe_by_municipality": (jobs.severe_by_municipality, severity.SEVERE_BY_MUNICIPALITY_SQL, True),
    "top_critical": (jobs.top_critical, severity.TOP_CRITICAL_SQL, True),
    "flag_travel_outliers": (jobs.flag_travel_outliers, severity.FLAG_TRAVEL_OUTLIERS_SQL, False),
    "outliers_by_municipality": (jobs.outliers_by_municipality, severity.OUTLIERS_BY_MUNICIPALITY_SQL, True),
    "rank_assets": (jobs.rank_assets, severity.RANK_ASSETS_SQL, False),
    "table_counts": (jobs.table_counts, weather.TABLE_COUNTS_SQL, False),
    "seasonal_index": (jobs.seasonal_index, exploration.SEASONAL_INDEX_SQL, True),
    "seasonal_peak": (jobs.seasonal_peak, exploration.SEASONAL_PEAK_SQL, True),
    "cause_path_ranking": (jobs.cause_path_ranking, exploration.CAUSE_PATH_RANKING_SQL, True),
    "describe_durations": (jobs.describe_durations, how_long.DESCRIBE_DURATIONS_SQL, False),
    "cause_value_counts": (jobs.cause_value_counts, why.CAUSE_VALUE_COUNTS_SQL, False),
    "causes_in_march": (jobs.causes_in_march, when.CAUSES_IN_MARCH_SQL, False),
    "monthly_call_labels": (jobs.monthly_call_labels, when.MONTHLY_CALL_LABELS_SQL, True),
    "missing_profile": (jobs.missing_profile, quality.MISSING_PROFILE_SQL, False),
    "load_audit": (jobs.load_audit, quality.LOAD_AUDIT_SQL, True),
    "weather_share": (jobs.weather_share, weather.WEATHER_SHARE_SQL, True),
    "build_daily_weather": (jobs.build_daily_weather, weather.BUILD_DAILY_WEATHER_SQL, False),
    "build_station_dimension": (jobs.build_station_dimension, weather.BUILD_STATION_DIMENSION_SQL, False),
    "build_nearest_stations": (jobs.build_nearest_stations, weather.BUILD_NEAREST_STATIONS_SQL, False),
    "monthly_climate": (jobs.monthly_climate, weather.MONTHLY_CLIMATE_SQL, True),
    "monthly_gusts": (jobs.monthly_gusts, weather.MONTHLY_GUSTS_SQL, True),
    "weather_coverage": (jobs.weather_coverage, weather.WEATHER_COVERAGE_SQL, False),
    "station_distance_summary": (jobs.station_distance_summary, weather.STATION_DISTANCE_SUMMARY_SQL, True),
    "weather_caused_incidents": (jobs.weather_caused_incidents, weather.WEATHER_CAUSED_INCIDENTS_SQL, False),
    "attach_weather": (jobs.attach_weather, weather.ATTACH_WEATHER_SQL, False),
    "weather_hotspots": (jobs.weather_hotspots, weather.WEATHER_HOTSPOTS_SQL, True),
    "weather_vs_baseline": (jobs.weather_vs_baseline, weather.WEATHER_VS_BASELINE_SQL, True),
    "weather_seasonality": (jobs.weather_seasonality, weather.WEATHER_SEASONALITY_SQL, True),
    "supply_continuity": (jobs.supply_continuity, reliability.SUPPLY_CONTINUITY_SQL, False),
    "feeder_recurrence": (jobs.feeder_recurrence, reliability.FEEDER_RECURRENCE_SQL, False),
    "monthly_response_indicators": (jobs.monthly_response_indicators, reliability.MONTHLY_RESPONSE_INDICATORS_SQL, False),
    "open_incident_peaks": (jobs.open_incident_peaks, reliability.OPEN_INCIDENT_PEAKS_SQL, False),
    "stage_trend_by_area_year": (jobs.stage_trend_by_area_year, reliability.STAGE_TREND_BY_AREA_YEAR_SQL, False),
    "persistently_slow_places": (jobs.persistently_slow_places, reliability.PERSISTENTLY_SLOW_PLACES_SQL, False),
    "incident_file": (jobs.incident_file, incident_file.READ_INCIDENT_FILE_SQL, False),
    "municipality_day_weather": (jobs.municipality_day_weather, weather.MUNICIPALITY_DAY_WEATHER_SQL, False),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql, ordered = CASES[name]
    src = data_dir(folder)
    assert_same(job(spark, src), run_sql(src, sql), ordered)
