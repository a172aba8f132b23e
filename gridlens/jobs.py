"""Runnable jobs: each takes a session and the folder of published inputs.

Every job reads the published files it needs, builds what it depends on lazily
(staging, the incident model, the weather model) and returns its result as a
DataFrame. Nothing is collected; the caller decides whether to show, write or
count it. The loads and rebuilds also write their tables, under a fresh folder
inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.plans import (
    changed_years,
    exploration,
    how_long,
    outage_model,
    pipeline,
    quality,
    refresh,
    reliability,
    severity,
    weather,
    weather_model,
    when,
    where,
    why,
)
from gridlens.plans import incident_file as exchange
from gridlens.session import new_output_dir
from gridlens.sources import utility
from gridlens.sources.tables import SourceFolder


def outage_model_of(spark: SparkSession, root: str) -> outage_model.OutageModel:
    return outage_model.model_from_source(spark, SourceFolder(root))


def weather_model_of(spark: SparkSession, root: str) -> weather_model.WeatherModel:
    return weather_model.weather_model_from_source(spark, SourceFolder(root))


def parsed_weather_of(spark: SparkSession, root: str) -> weather_model.WeatherModel:
    """The weather model for reports that read several of its tables; archives are parsed once."""
    source = SourceFolder(root)
    return weather_model.parsed_weather_model(source.weather_lines_df(spark), source.coords(spark))


def written_models(spark: SparkSession, root: str) -> tuple[outage_model.OutageModel, weather_model.WeatherModel]:
    """Both models with every table written once, for jobs that go through all of them."""
    source, wh = SourceFolder(root), pipeline.Warehouse(new_output_dir(spark, "models"))
    parsed = parsed_weather_of(spark, root)
    for name, table in (("calls", source.staged_calls(spark)), ("outages", source.staged_outages(spark)),
                        ("hourly", parsed.hourly), ("stations", parsed.stations)):
        pipeline.write_table(table, wh.staging(name))
    return (pipeline.rebuild_outage_model(spark, wh, source.municipality_lookup(spark)),
            pipeline.rebuild_weather_model(spark, wh, source.coords(spark)))


# ------------------------------------------------------------------ loads and rebuilds


def load_calls(spark: SparkSession, root: str) -> DataFrame:
    """Load every yearly calls file, one year at a time, and return the staged calls."""
    wh = pipeline.Warehouse(new_output_dir(spark, "staging"))
    pipeline.write_table(pipeline.load_all_calls(spark, SourceFolder(root), wh), wh.report("load_audit"))
    return pipeline.staged_calls(spark, wh)


def load_outages(spark: SparkSession, root: str) -> DataFrame:
    """Load every yearly outages file, one year at a time, and return the staged outages."""
    wh = pipeline.Warehouse(new_output_dir(spark, "staging"))
    pipeline.write_table(pipeline.load_all_outages(spark, SourceFolder(root), wh), wh.report("load_audit"))
    return pipeline.staged_outages(spark, wh)


def load_weather(spark: SparkSession, root: str) -> DataFrame:
    """Parse every yearly weather archive and return the staged hourly rows."""
    wh = pipeline.Warehouse(new_output_dir(spark, "staging"))
    pipeline.write_table(pipeline.load_all_weather(spark, SourceFolder(root), wh), wh.report("rain_coverage"))
    return pipeline.staged_hourly(spark, wh)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load all files, rebuild both models, check and publish them, and return the run's report."""
    return refresh.full_refresh(spark, SourceFolder(root), new_output_dir(spark, "refresh"))


def refresh_changed_years(spark: SparkSession, root: str) -> DataFrame:
    """Build the outage model year by year and return the incidents and outages of each file year.

    Further runs on the same warehouse, by ``changed_years.refresh_changed_years``, rebuild only the
    years whose published files changed.
    """
    wh = pipeline.Warehouse(new_output_dir(spark, "changed-years"))
    changed_years.refresh_changed_years(spark, SourceFolder(root), wh)
    return changed_years.year_counts(spark, wh)


def incident_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged calls as the flat CSV file that analysts share, and read it back typed."""
    path = new_output_dir(spark, "incident-file")
    exchange.write_incident_file(SourceFolder(root).staged_calls(spark), path)
    return exchange.read_incident_file(spark, path)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and cut per yearly calls and outages file, with matched agents."""
    s = SourceFolder(root)
    calls = utility.conform_calls(utility.read_utility_file(spark, s.calls_old, utility.CALLS_OLD_SCHEMA)
                                  ).unionByName(utility.conform_calls(
                                      utility.read_utility_file(spark, s.calls_new, utility.CALLS_NEW_SCHEMA)))
    outs = utility.conform_outages(utility.read_utility_file(spark, s.outages_old, utility.OUTAGES_OLD_SCHEMA)
                                   ).unionByName(utility.conform_outages(
                                       utility.read_utility_file(spark, s.outages_new,
                                                                 utility.OUTAGES_NEW_SCHEMA)))
    return (utility.load_audit(calls, "calls").unionByName(utility.load_audit(outs, "outages"))
            .orderBy("source", "file_year"))


def _staged_warehouse(spark: SparkSession, source: SourceFolder, label: str) -> pipeline.Warehouse:
    wh = pipeline.Warehouse(new_output_dir(spark, label))
    staged_c = source.staged_calls(spark)
    staged_o = source.staged_outages(spark)
    staged_c.write.partitionBy("file_year").mode("overwrite").parquet(wh.staging("calls"))
    staged_o.write.partitionBy("file_year").mode("overwrite").parquet(wh.staging("outages"))
    return wh


def rebuild_outage_model(spark: SparkSession, root: str) -> DataFrame:
    """Stage all files, rebuild the outage model tables and return the incident table."""
    source = SourceFolder(root)
    wh = _staged_warehouse(spark, source, "outage-model")
    model = pipeline.rebuild_outage_model(spark, wh, source.municipality_lookup(spark))
    pipeline.write_table(quality.link_audit(model), wh.report("link_audit"))
    pipeline.write_table(pipeline.outage_table_counts(model), wh.report("table_counts"))
    return model.incident


def rebuild_weather_model(spark: SparkSession, root: str) -> DataFrame:
    """Stage all weather archives, rebuild the weather tables and return their row counts."""
    source = SourceFolder(root)
    wh = pipeline.Warehouse(new_output_dir(spark, "weather-model"))
    pipeline.load_all_weather(spark, source, wh)
    w = pipeline.rebuild_weather_model(spark, wh, source.coords(spark))
    return pipeline.row_counts({"station": w.station, "daily_weather": w.daily_weather,
                                "nearest_station": w.nearest_station})


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.table_counts(*written_models(spark, root))


# ------------------------------------------------------------------ model tables


def _written(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write a model table to a fresh warehouse folder and return it as read back."""
    return pipeline.write_table(table, pipeline.Warehouse(new_output_dir(spark, name)).model(name))


def build_municipality_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "municipality", outage_model_of(spark, root).municipality)


def build_cause_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "cause", outage_model_of(spark, root).cause)


def build_grid_area_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "grid_area", outage_model_of(spark, root).grid_area)


def build_incident_fact(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "incident", outage_model_of(spark, root).incident)


def build_outage_fact(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "outage", outage_model_of(spark, root).outage)


def build_station_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "station", weather_model_of(spark, root).station)


def build_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "daily_weather", weather_model_of(spark, root).daily_weather)


def build_nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "nearest_station", parsed_weather_of(spark, root).nearest_station)


# ------------------------------------------------------------------ quality


def link_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.link_audit(outage_model_of(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(*written_models(spark, root))


def sentinel_counts(spark: SparkSession, root: str) -> DataFrame:
    return where.sentinel_counts(outage_model_of(spark, root))


def outage_date_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.outage_date_completeness(outage_model_of(spark, root))


def timing_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.timing_completeness(outage_model_of(spark, root))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_profile(outage_model_of(spark, root))


def staged_call_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in every column of the staged calls, largest first."""
    return quality.null_counts(outage_model_of(spark, root).staged_calls)


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_coverage(parsed_weather_of(spark, root))


def station_distance_summary(spark: SparkSession, root: str) -> DataFrame:
    return weather.station_distance_summary(parsed_weather_of(spark, root))


# ------------------------------------------------------------------ where


def top_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return where.top_municipalities(outage_model_of(spark, root))


def top_grid_areas(spark: SparkSession, root: str) -> DataFrame:
    return where.top_grid_areas(outage_model_of(spark, root))


def municipality_impact(spark: SparkSession, root: str) -> DataFrame:
    return where.municipality_impact(outage_model_of(spark, root))


def municipality_area_matrix(spark: SparkSession, root: str) -> DataFrame:
    return where.municipality_area_matrix(outage_model_of(spark, root))


def municipality_volume(spark: SparkSession, root: str) -> DataFrame:
    return where.municipality_volume(outage_model_of(spark, root))


def area_incident_rate(spark: SparkSession, root: str) -> DataFrame:
    return where.area_incident_rate(outage_model_of(spark, root))


def top_call_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return where.top_call_municipalities(outage_model_of(spark, root))


def regional_rollups(spark: SparkSession, root: str) -> DataFrame:
    w = parsed_weather_of(spark, root)
    return where.regional_rollups(outage_model_of(spark, root), w.nearest_station, w.station)


def monthly_worse_ranking(spark: SparkSession, root: str) -> DataFrame:
    return how_long.monthly_worse_ranking(outage_model_of(spark, root))


# ------------------------------------------------------------------ when


def outages_by_month(spark: SparkSession, root: str) -> DataFrame:
    return when.outages_by_month(outage_model_of(spark, root))


def outages_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return when.outages_by_hour(outage_model_of(spark, root))


def outages_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    return when.outages_by_year_month(outage_model_of(spark, root))


def monthly_impact(spark: SparkSession, root: str) -> DataFrame:
    return when.monthly_impact(outage_model_of(spark, root))


def causes_in_month(spark: SparkSession, root: str) -> DataFrame:
    return when.causes_in_month(outage_model_of(spark, root), month=10)


def causes_in_march(spark: SparkSession, root: str) -> DataFrame:
    return when.causes_in_month(outage_model_of(spark, root), month=3)


def impact_by_cause(spark: SparkSession, root: str) -> DataFrame:
    return when.impact_by_cause(outage_model_of(spark, root))


def largest_outages(spark: SparkSession, root: str) -> DataFrame:
    return when.largest_outages(outage_model_of(spark, root))


def monthly_call_series(spark: SparkSession, root: str) -> DataFrame:
    return when.monthly_call_series(outage_model_of(spark, root))


def monthly_call_labels(spark: SparkSession, root: str) -> DataFrame:
    return when.monthly_call_labels(outage_model_of(spark, root))


def monthly_climate(spark: SparkSession, root: str) -> DataFrame:
    return weather.monthly_climate(weather_model_of(spark, root))


def monthly_gusts(spark: SparkSession, root: str) -> DataFrame:
    return weather.monthly_gusts(weather_model_of(spark, root))


def cause_month_counts(spark: SparkSession, root: str) -> DataFrame:
    return exploration.cause_month_counts(outage_model_of(spark, root))


def seasonal_index(spark: SparkSession, root: str) -> DataFrame:
    return exploration.seasonal_index(exploration.cause_month_counts(outage_model_of(spark, root)))


def seasonal_peak(spark: SparkSession, root: str) -> DataFrame:
    counts = exploration.cause_month_counts(outage_model_of(spark, root))
    return exploration.seasonal_peak(exploration.seasonal_index(counts), counts)


# ------------------------------------------------------------------ why


def cause_group_share(spark: SparkSession, root: str) -> DataFrame:
    return why.cause_group_share(outage_model_of(spark, root))


def cause_detail_share(spark: SparkSession, root: str) -> DataFrame:
    return why.cause_detail_share(outage_model_of(spark, root))


def cause_group_duration(spark: SparkSession, root: str) -> DataFrame:
    return why.cause_group_duration(outage_model_of(spark, root))


def cause_frequency_duration(spark: SparkSession, root: str) -> DataFrame:
    return why.cause_frequency_duration(outage_model_of(spark, root))


def cause_stage_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return why.cause_stage_breakdown(outage_model_of(spark, root))


def cause_duration_tail(spark: SparkSession, root: str) -> DataFrame:
    return why.cause_duration_tail(outage_model_of(spark, root))


def cause_path_ranking(spark: SparkSession, root: str) -> DataFrame:
    return exploration.cause_path_ranking(exploration.cause_month_counts(outage_model_of(spark, root)))


def top_origins(spark: SparkSession, root: str) -> DataFrame:
    return exploration.top_origins(outage_model_of(spark, root))


def top_specific_causes(spark: SparkSession, root: str) -> DataFrame:
    return exploration.top_specific_causes(outage_model_of(spark, root))


def top_channels(spark: SparkSession, root: str) -> DataFrame:
    return exploration.top_channels(outage_model_of(spark, root))


def cause_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return why.cause_value_counts(outage_model_of(spark, root))


# ------------------------------------------------------------------ how long


def incident_durations(spark: SparkSession, root: str) -> DataFrame:
    return how_long.incident_durations(outage_model_of(spark, root))


def stage_summary(spark: SparkSession, root: str) -> DataFrame:
    return how_long.stage_summary(outage_model_of(spark, root))


def municipality_median(spark: SparkSession, root: str) -> DataFrame:
    return how_long.municipality_median(outage_model_of(spark, root))


def area_median(spark: SparkSession, root: str) -> DataFrame:
    return how_long.area_median(outage_model_of(spark, root))


def stage_shares(spark: SparkSession, root: str) -> DataFrame:
    return how_long.stage_shares(outage_model_of(spark, root))


def yearly_stage_trend(spark: SparkSession, root: str) -> DataFrame:
    return how_long.yearly_stage_trend(outage_model_of(spark, root))


def slowest_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return how_long.slowest_municipalities(outage_model_of(spark, root))


def slowest_areas(spark: SparkSession, root: str) -> DataFrame:
    return how_long.slowest_areas(outage_model_of(spark, root))


def stage_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return exploration.stage_quartiles(outage_model_of(spark, root))


def stage_minutes_long(spark: SparkSession, root: str) -> DataFrame:
    return exploration.stage_minutes_long(outage_model_of(spark, root))


def stage_medians(spark: SparkSession, root: str) -> DataFrame:
    return exploration.stage_medians(outage_model_of(spark, root))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return exploration.duration_histogram(outage_model_of(spark, root))


def slowest_call_causes(spark: SparkSession, root: str) -> DataFrame:
    return exploration.slowest_call_causes(outage_model_of(spark, root))


def describe_durations(spark: SparkSession, root: str) -> DataFrame:
    return how_long.describe_durations(outage_model_of(spark, root))


def duration_by_group(spark: SparkSession, root: str) -> DataFrame:
    return how_long.duration_by_group(outage_model_of(spark, root))


def approx_area_service_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return how_long.approx_area_service_quantiles(outage_model_of(spark, root))


# ------------------------------------------------------------------ severity


def locate_outages(spark: SparkSession, root: str) -> DataFrame:
    return severity.locate_outages(outage_model_of(spark, root))


def flag_travel_outliers(spark: SparkSession, root: str) -> DataFrame:
    return severity.flag_travel_outliers(outage_model_of(spark, root))


def outliers_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    m = outage_model_of(spark, root)
    return severity.outliers_by_municipality(severity.flag_travel_outliers(m), m)


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return severity.classify_severity(severity.locate_outages(outage_model_of(spark, root)))


def classify_severity(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root)


def severity_summary(spark: SparkSession, root: str) -> DataFrame:
    return severity.severity_summary(_classified(spark, root))


def severe_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    return severity.severe_by_municipality(_classified(spark, root))


def top_critical(spark: SparkSession, root: str) -> DataFrame:
    return severity.top_critical(_classified(spark, root))


def rank_assets(spark: SparkSession, root: str) -> DataFrame:
    return severity.rank_assets(_classified(spark, root))


def asset_mentions(spark: SparkSession, root: str) -> DataFrame:
    return severity.asset_mentions(_classified(spark, root))


# ------------------------------------------------------------------ weather relation


def weather_caused_incidents(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_caused_incidents(outage_model_of(spark, root))


def _attached(spark: SparkSession, root: str):
    m = outage_model_of(spark, root)
    w = parsed_weather_of(spark, root)
    return m, w, weather.attach_weather(weather.weather_caused_incidents(m), w)


def attach_weather(spark: SparkSession, root: str) -> DataFrame:
    return _attached(spark, root)[2]


def weather_hotspots(spark: SparkSession, root: str) -> DataFrame:
    m, _, attached = _attached(spark, root)
    return weather.weather_hotspots(attached, m)


def weather_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    _, w, attached = _attached(spark, root)
    return weather.weather_vs_baseline(attached, w)


def weather_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_seasonality(weather.weather_caused_incidents(outage_model_of(spark, root)))


def weather_share(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_share(outage_model_of(spark, root))


def municipality_day_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.municipality_day_weather(outage_model_of(spark, root), parsed_weather_of(spark, root))


# ------------------------------------------------------------------ reliability


def supply_continuity(spark: SparkSession, root: str) -> DataFrame:
    return reliability.supply_continuity(outage_model_of(spark, root))


def feeder_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return reliability.feeder_recurrence(outage_model_of(spark, root))


def monthly_response_indicators(spark: SparkSession, root: str) -> DataFrame:
    return reliability.monthly_response_indicators(outage_model_of(spark, root))


def open_incident_peaks(spark: SparkSession, root: str) -> DataFrame:
    return reliability.open_incident_peaks(outage_model_of(spark, root))


def stage_trend_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    return reliability.stage_trend_by_area_year(outage_model_of(spark, root))


def persistently_slow_places(spark: SparkSession, root: str) -> DataFrame:
    return reliability.persistently_slow_places(outage_model_of(spark, root))
