"""Is weather involved: weather-caused incidents, the station weather on their day,
and climate summaries of the daily weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import DECIMAL, contains_any_ci, in_years, is_complete, pct, round_half_up
from gridlens.operators import first_by, median, top_k
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL, OutageModel
from gridlens.plans.weather_model import WEATHER_MODEL_SQL, WeatherModel


def _r1(c) -> F.Column:
    return round_half_up(c, 1)


def weather_caused_incidents(model: OutageModel,
                             patterns=config.WEATHER_CAUSE_PATTERNS) -> DataFrame:
    """Complete incidents in known municipalities whose cause detail names a weather
    phenomenon (plain, case-insensitive substrings), with the year and local date."""
    inc = model.incident_causes().filter(
        is_complete("started_at") & (F.col("municipality_id") != config.SENTINEL_ID)
        & F.coalesce(contains_any_ci("detail", patterns), F.lit(False)))
    return inc.select("incident_key", "municipality_id", "detail", "started_at",
                      F.year("started_at").alias("year"), F.to_date("started_at").alias("event_date"))


def attach_weather(incidents: DataFrame, weather: WeatherModel, max_km: float = config.MAX_STATION_KM,
                   require_measured: bool = False) -> DataFrame:
    """Each incident with the day's weather of its best-ranked station within ``max_km``
    that has a daily row for that date; incidents with none are dropped.

    A station may have a row without having measured anything. With ``require_measured`` only
    stations that measured rain or gusts that day count.

    The station is chosen once per (municipality, year, date), not per incident, so
    a busy municipality does not repeat the search.
    """
    days = incidents.select("municipality_id", "year", "event_date").distinct()
    near = weather.nearest_station.filter(F.col("distance_km") <= max_km)
    daily = weather.daily_weather.select("station_id", F.col("local_date").alias("event_date"), "rain_mm",
                                         "gust_max")
    if require_measured:
        daily = daily.filter(F.col("rain_mm").isNotNull() | F.col("gust_max").isNotNull())
    options = days.join(near, ["municipality_id", "year"]).join(daily, ["station_id", "event_date"])
    best = first_by(options, ["municipality_id", "year", "event_date"], ["rank"],
                    take=["station_id", "rank", "distance_km", "rain_mm", "gust_max"])
    return incidents.join(best, ["municipality_id", "year", "event_date"]).select(
        "incident_key", "municipality_id", "event_date", "station_id", "rank", "distance_km", "rain_mm",
        "gust_max")


def weather_hotspots(attached: DataFrame, model: OutageModel, n: int = 30) -> DataFrame:
    """Municipality-months with the most weather-caused incidents, with mean rain and gust."""
    names = model.municipality.select("municipality_id", F.col("name").alias("municipality"))
    per = attached.join(names, "municipality_id", "left").groupBy(
        "municipality", F.trunc("event_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("incidents"), _r1(F.avg("rain_mm")).alias("mean_rain"),
        _r1(F.avg("gust_max")).alias("mean_gust"))
    return top_k(per, [F.col("incidents").desc(), F.col("municipality").asc_nulls_last(),
                       F.col("month_start").asc()], n)


def weather_vs_baseline(attached: DataFrame, weather: WeatherModel,
                        before=config.COMPLETE_BEFORE) -> DataFrame:
    """Mean rain and gust on weather-caused incidents against all station-days before
    the cut; ``n_rows`` counts incidents in one row and station-days in the other."""
    inc = attached.agg(F.lit("incidents").alias("group"), _r1(F.avg("rain_mm")).alias("mean_rain"),
                       _r1(F.avg("gust_max")).alias("mean_gust"), F.count(F.lit(1)).alias("n_rows"))
    days = weather.daily_weather.filter(F.col("local_date") < F.lit(before.date())).agg(
        F.lit("all_days").alias("group"), _r1(F.avg("rain_mm")).alias("mean_rain"),
        _r1(F.avg("gust_max")).alias("mean_gust"), F.count(F.lit(1)).alias("n_rows"))
    return inc.unionByName(days)


def weather_seasonality(incidents: DataFrame) -> DataFrame:
    """Weather-caused incidents per month of year."""
    return (incidents.groupBy(F.month("started_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("incidents")).orderBy("month"))


def weather_share(model: OutageModel, min_n: int = 1000, n: int = 20,
                  patterns=config.WEATHER_CAUSE_PATTERNS) -> DataFrame:
    """Share of weather-caused incidents among the complete incidents of each known
    municipality with at least ``min_n`` of them and at least one weather-caused."""
    inc = model.incident_causes().filter(
        is_complete("started_at") & (F.col("municipality_id") != config.SENTINEL_ID))
    names = model.municipality.select("municipality_id", F.col("name").alias("municipality"))
    per = inc.groupBy("municipality_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(contains_any_ci("detail", patterns)).alias("weather_incidents"))
    per = per.filter((F.col("incidents") >= min_n) & (F.col("weather_incidents") > 0)).join(
        names, "municipality_id", "left")
    out = per.select("municipality_id", "municipality", "incidents", "weather_incidents",
                     pct("weather_incidents", "incidents", 1).alias("pct"))
    return top_k(out, [F.col("pct").desc(), F.col("municipality_id").asc()], n)


def municipality_day_weather(model: OutageModel, weather: WeatherModel, max_km: float = config.MAX_STATION_KM,
                             first_year: int = config.FIRST_YEAR, last_year: int = config.LAST_YEAR) -> DataFrame:
    """Every known municipality on every day of the whole years: its incidents, the weather-caused
    ones, and the rain and gust measured nearby.

    Rain and gust each come from the best-ranked station within ``max_km`` that measured them that
    day, so they may come from two stations. Unmeasured weather is NULL, never 0.
    """
    first, last = dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)
    days = model.municipality.filter(F.col("municipality_id") != config.SENTINEL_ID).select(
        "municipality_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date"))
    incidents = model.incident_causes().filter(F.year("started_at").between(first_year, last_year)).groupBy(
        "municipality_id", F.to_date("started_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(contains_any_ci("detail", config.WEATHER_CAUSE_PATTERNS)).alias("weather_incidents"))
    near = weather.nearest_station.filter(F.col("distance_km") <= max_km)
    daily = weather.daily_weather.select("station_id", F.col("local_date").alias("event_date"),
                                         F.year("local_date").alias("year"), "rain_mm", "gust_max")

    def best(measure: str) -> F.Column:
        return F.min(F.when(F.col(measure).isNotNull(), F.struct("rank", measure, "station_id")))

    measured = near.join(daily, ["station_id", "year"]).groupBy("municipality_id", "event_date").agg(
        best("rain_mm").alias("rain"), best("gust_max").alias("gust"))
    keys = ["municipality_id", "event_date"]
    return days.join(incidents, keys, "left").join(measured, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("incidents", "weather_incidents")],
        F.col("rain.rain_mm").cast(DECIMAL).alias("rain_mm"), F.col("rain.station_id").alias("rain_station"),
        F.col("gust.gust_max").cast(DECIMAL).alias("gust_max"))


def _daily_in_years(weather: WeatherModel, first: int, last: int) -> DataFrame:
    return weather.daily_weather.filter(in_years(F.year("local_date"), first, last))


def monthly_climate(weather: WeatherModel, first_year: int = config.FIRST_YEAR,
                    last_year: int = config.LAST_YEAR) -> DataFrame:
    """Per month of year: mean daily temperature extremes and rain, rain days, station-days."""
    d = _daily_in_years(weather, first_year, last_year)
    return d.groupBy(F.month("local_date").alias("month")).agg(
        _r1(F.avg("temp_max")).alias("temp_max"), _r1(F.avg("temp_min")).alias("temp_min"),
        _r1(F.avg("rain_mm")).alias("rain_mm"), F.count("rain_mm").alias("rain_days"),
        F.count(F.lit(1)).alias("station_days")).orderBy("month")


def monthly_gusts(weather: WeatherModel, first_year: int = config.FIRST_YEAR,
                  last_year: int = config.LAST_YEAR) -> DataFrame:
    """Per month of year: mean and maximum daily gust."""
    d = _daily_in_years(weather, first_year, last_year)
    return d.groupBy(F.month("local_date").alias("month")).agg(
        _r1(F.avg("gust_max")).alias("gust_mean"), _r1(F.max("gust_max")).alias("gust_max")).orderBy("month")


def weather_coverage(weather: WeatherModel) -> DataFrame:
    """Per station file: hours and percent without rain; plus an 'ALL' row over station-days."""
    per = weather.hourly.groupBy("file_year", "station_id").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("rain_mm").isNull()).alias("_none"))
    days = weather.daily_weather.agg(
        F.lit(None).cast("int").alias("file_year"), F.lit("ALL").alias("station_id"),
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("rain_mm").isNull()).alias("_none"))
    both = per.unionByName(days)
    return both.select("file_year", "station_id", "hours", pct("_none", "hours", 1).alias("pct_no_rain")
                       ).orderBy(F.col("file_year").asc_nulls_last(), "station_id")


def station_distance_summary(weather: WeatherModel, max_km: float = config.MAX_STATION_KM) -> DataFrame:
    """Per year, over each municipality's nearest station: median and max distance, and
    how many municipalities are farther than ``max_km``."""
    first = weather.nearest_station.filter(F.col("rank") == 1)
    return first.groupBy("year").agg(
        median("distance_km").alias("median_km"), F.max(F.col("distance_km").cast("double")).alias("max_km"),
        F.count_if(F.col("distance_km") > max_km).alias("beyond_50")).orderBy("year")



# Reference SQL of the reports above (DuckDB), for the tests. The weather part reads
# the decoded archive lines as the view weather_text.
_WEATHER_CTES = WEATHER_MODEL_SQL.split("\nWITH\n", 1)[1]
OUTAGE_AND_WEATHER_SQL = OUTAGE_MODEL_SQL.rstrip() + ",\n" + _WEATHER_CTES

BUILD_DAILY_WEATHER_SQL = WEATHER_MODEL_SQL + "SELECT * FROM daily_weather"

BUILD_STATION_DIMENSION_SQL = WEATHER_MODEL_SQL + "SELECT * FROM station"

BUILD_NEAREST_STATIONS_SQL = WEATHER_MODEL_SQL + "SELECT * FROM nearest_station"

MONTHLY_CLIMATE_SQL = WEATHER_MODEL_SQL + """
SELECT CAST(month(local_date) AS INTEGER) AS month, CAST(round(CAST(avg(temp_max) AS DECIMAL(38,9)), 1) AS DOUBLE) AS temp_max,
       CAST(round(CAST(avg(temp_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS temp_min, CAST(round(CAST(avg(rain_mm) AS DECIMAL(38,9)), 1) AS DOUBLE) AS rain_mm, count(rain_mm) AS rain_days,
       count(*) AS station_days
FROM daily_weather WHERE year(local_date) BETWEEN 2021 AND 2025 GROUP BY 1 ORDER BY 1
"""

MONTHLY_GUSTS_SQL = WEATHER_MODEL_SQL + """
SELECT CAST(month(local_date) AS INTEGER) AS month, CAST(round(CAST(avg(gust_max) AS DECIMAL(38,9)), 1) AS DOUBLE) AS gust_mean,
       CAST(round(CAST(max(gust_max) AS DECIMAL(38,9)), 1) AS DOUBLE) AS gust_max
FROM daily_weather WHERE year(local_date) BETWEEN 2021 AND 2025 GROUP BY 1 ORDER BY 1
"""

WEATHER_COVERAGE_SQL = WEATHER_MODEL_SQL + """
SELECT file_year, station_id, hours, CAST(round(CAST(100.0 * none / hours AS DECIMAL(38,9)), 1) AS DOUBLE) AS pct_no_rain FROM (
    SELECT file_year, station_id, count(*) AS hours, count(*) FILTER (WHERE rain_mm IS NULL) AS none
    FROM hourly_cut GROUP BY 1, 2
    UNION ALL
    SELECT NULL, 'ALL', count(*), count(*) FILTER (WHERE rain_mm IS NULL) FROM daily_weather) t
ORDER BY file_year NULLS LAST, station_id
"""

STATION_DISTANCE_SUMMARY_SQL = WEATHER_MODEL_SQL + """
SELECT year, quantile_cont(CAST(distance_km AS DOUBLE), 0.5) AS median_km,
       CAST(max(distance_km) AS DOUBLE) AS max_km, count(*) FILTER (WHERE distance_km > 50) AS beyond_50
FROM nearest_station WHERE rank = 1 GROUP BY year ORDER BY year
"""

WEATHER_CAUSED_INCIDENTS_SQL = OUTAGE_MODEL_SQL + """
SELECT incident_key, municipality_id, detail, started_at, CAST(year(started_at) AS INTEGER) AS year,
       CAST(started_at AS DATE) AS event_date
FROM incident_causes
WHERE started_at < TIMESTAMP '2026-01-01' AND municipality_id <> '0000000'
  AND (upper(detail) LIKE '%VENTO%' OR upper(detail) LIKE '%DESCARGA ATMOSF%'
       OR upper(detail) LIKE '%INUNDA%' OR upper(detail) LIKE '%VEGETA%')
"""

_ATTACHED = OUTAGE_AND_WEATHER_SQL + """
, weather_incidents AS (
    SELECT incident_key, municipality_id, detail, started_at, CAST(year(started_at) AS INTEGER) AS year,
           CAST(started_at AS DATE) AS event_date
    FROM incident_causes
    WHERE started_at < TIMESTAMP '2026-01-01' AND municipality_id <> '0000000'
      AND (upper(detail) LIKE '%VENTO%' OR upper(detail) LIKE '%DESCARGA ATMOSF%'
           OR upper(detail) LIKE '%INUNDA%' OR upper(detail) LIKE '%VEGETA%')
), attached AS (
    SELECT w.incident_key, w.municipality_id, w.event_date, b.station_id, b.rank, b.distance_km,
           b.rain_mm, b.gust_max
    FROM weather_incidents w,
    LATERAL (SELECT n.station_id, n.rank, n.distance_km, d.rain_mm, d.gust_max
             FROM nearest_station n JOIN daily_weather d
               ON d.station_id = n.station_id AND d.local_date = w.event_date
             WHERE n.municipality_id = w.municipality_id AND n.year = w.year AND n.distance_km <= 50
             ORDER BY n.rank LIMIT 1) b
)
"""

ATTACH_WEATHER_SQL = _ATTACHED + "SELECT * FROM attached"

WEATHER_HOTSPOTS_SQL = _ATTACHED + """
SELECT m.name AS municipality, CAST(date_trunc('month', a.event_date) AS DATE) AS month_start,
       count(*) AS incidents, CAST(round(CAST(avg(a.rain_mm) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_rain, CAST(round(CAST(avg(a.gust_max) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_gust
FROM attached a LEFT JOIN municipality m USING (municipality_id)
GROUP BY 1, 2 ORDER BY incidents DESC, municipality NULLS LAST, month_start LIMIT 30
"""

WEATHER_VS_BASELINE_SQL = _ATTACHED + """
SELECT 'incidents' AS "group", CAST(round(CAST(avg(rain_mm) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_rain, CAST(round(CAST(avg(gust_max) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_gust,
       count(*) AS n_rows FROM attached
UNION ALL
SELECT 'all_days', CAST(round(CAST(avg(rain_mm) AS DECIMAL(38,9)), 1) AS DOUBLE), CAST(round(CAST(avg(gust_max) AS DECIMAL(38,9)), 1) AS DOUBLE), count(*)
FROM daily_weather WHERE local_date < DATE '2026-01-01'
"""

WEATHER_SEASONALITY_SQL = WEATHER_CAUSED_INCIDENTS_SQL.replace(
    "SELECT incident_key, municipality_id, detail, started_at,",
    "SELECT CAST(month(started_at) AS INTEGER) AS month, count(*) AS incidents FROM (\n"
    "SELECT incident_key, municipality_id, detail, started_at,").rstrip() + ") t GROUP BY 1 ORDER BY 1\n"


WEATHER_SHARE_SQL = OUTAGE_MODEL_SQL + """
, w AS (
    SELECT incident_key FROM incident_causes
    WHERE started_at < TIMESTAMP '2026-01-01' AND municipality_id <> '0000000'
      AND (upper(detail) LIKE '%VENTO%' OR upper(detail) LIKE '%DESCARGA ATMOSF%'
           OR upper(detail) LIKE '%INUNDA%' OR upper(detail) LIKE '%VEGETA%')
), per AS (
    SELECT i.municipality_id, count(*) AS incidents, count(w.incident_key) AS weather_incidents
    FROM incident i LEFT JOIN w USING (incident_key)
    WHERE i.started_at < TIMESTAMP '2026-01-01' AND i.municipality_id <> '0000000'
    GROUP BY i.municipality_id
)
SELECT p.municipality_id, m.name AS municipality, p.incidents, p.weather_incidents,
       CAST(round(CAST(100.0 * p.weather_incidents / p.incidents AS DECIMAL(38,9)), 1) AS DOUBLE) AS pct
FROM per p LEFT JOIN municipality m USING (municipality_id)
WHERE p.incidents >= 1000 AND p.weather_incidents > 0
ORDER BY pct DESC, municipality_id LIMIT 20
"""


TABLE_COUNTS_SQL = OUTAGE_AND_WEATHER_SQL + """
SELECT 'staged_calls' AS table_name, count(*) AS row_count FROM staged_calls
UNION ALL SELECT 'staged_outages', count(*) FROM staged_outages
UNION ALL SELECT 'staged_hourly', count(*) FROM hourly_cut
UNION ALL SELECT 'staged_stations', count(*) FROM station
UNION ALL SELECT 'municipality', count(*) FROM municipality
UNION ALL SELECT 'cause', count(*) FROM cause
UNION ALL SELECT 'grid_area', count(*) FROM grid_area
UNION ALL SELECT 'incident', count(*) FROM incident
UNION ALL SELECT 'outage', count(*) FROM outage
UNION ALL SELECT 'station', count(*) FROM station
UNION ALL SELECT 'daily_weather', count(*) FROM daily_weather
UNION ALL SELECT 'nearest_station', count(*) FROM nearest_station
"""

MUNICIPALITY_DAY_WEATHER_SQL = OUTAGE_AND_WEATHER_SQL + """
, days AS (
    SELECT municipality_id, CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE)
             AS event_date
    FROM municipality WHERE municipality_id <> '0000000'
), counts AS (
    SELECT municipality_id, CAST(started_at AS DATE) AS event_date, count(*) AS incidents,
           count(*) FILTER (regexp_matches(upper(detail), 'VENTO|DESCARGA ATMOSF|INUNDA|VEGETA')) AS weather_incidents
    FROM incident_causes WHERE started_at IS NOT NULL GROUP BY ALL
), near AS (
    SELECT n.municipality_id, d.local_date AS event_date, n.rank, d.station_id, d.rain_mm, d.gust_max
    FROM nearest_station n JOIN daily_weather d ON d.station_id = n.station_id AND year(d.local_date) = n.year
    WHERE n.distance_km <= 50
), rain AS (
    SELECT * FROM near WHERE rain_mm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY municipality_id, event_date ORDER BY rank) = 1
), gust AS (
    SELECT * FROM near WHERE gust_max IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY municipality_id, event_date ORDER BY rank) = 1
)
SELECT municipality_id, event_date, coalesce(incidents, 0) AS incidents,
       coalesce(weather_incidents, 0) AS weather_incidents, rain.rain_mm, rain.station_id AS rain_station,
       gust.gust_max
FROM days LEFT JOIN counts USING (municipality_id, event_date) LEFT JOIN rain USING (municipality_id, event_date)
LEFT JOIN gust USING (municipality_id, event_date)
"""
