"""Weather model: stations per year, daily weather per station, and the nearest
stations of every municipality.

The nearest-station search is a grid join: stations are bucketed into square cells
of latitude and longitude, every municipality looks at the cells within a ring
around its own, and the ring doubles for municipalities whose k-th candidate could
still be beaten by a station outside it. Only equi-joins on (year, cell) are used,
so the work grows with the stations near each municipality, never with all pairs.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import DECIMAL, haversine_km
from gridlens.operators import first_by
from gridlens.session import checkpoint_dir, new_output_dir
from gridlens.sources import weather as wx


# Reference SQL of the weather model (DuckDB dialect), used by the tests as an oracle.
WEATHER_MODEL_SQL = Path(__file__).with_name("weather_model.sql").read_text(encoding="utf-8")


def build_station(station_rows: DataFrame) -> DataFrame:
    """One record per (station, file year) with name and coordinates."""
    rows = station_rows.select("station_id", F.col("file_year").alias("year"), "name", "latitude",
                               "longitude", "altitude")
    return first_by(rows, ["station_id", "year"], ["name"])


def local_hour(utc_date: Column, utc_hour: Column, offset_hours: int) -> Column:
    """Local wall-clock timestamp of a UTC date and an 'HHMM UTC' hour text."""
    hour = F.substring(utc_hour, 1, 2).try_cast("int")
    base = F.to_timestamp_ntz(F.date_format(utc_date, "yyyy-MM-dd"))
    return base + F.make_dt_interval(hours=hour + F.lit(offset_hours))


def build_daily_weather(hourly: DataFrame, offset_hours: int = config.LOCAL_UTC_OFFSET_HOURS,
                        first=config.DAILY_FIRST_DATE, last=config.DAILY_LAST_DATE) -> DataFrame:
    """Hourly rows aggregated to local days per station, across file years.

    Rain is the sum of measured hours (NULL when none was measured); gust is the
    maximum; temperature keeps the extremes; each has its count of measured hours.
    """
    local = hourly.withColumn("local_date", F.to_date(local_hour(F.col("utc_date"), F.col("utc_hour"),
                                                                 offset_hours)))
    local = local.filter(F.col("local_date").between(F.lit(first), F.lit(last)))
    return local.groupBy("station_id", "local_date").agg(
        F.sum("rain_mm").cast(DECIMAL).alias("rain_mm"),
        F.count("rain_mm").cast("int").alias("rain_hours"),
        F.max("gust").alias("gust_max"),
        F.count("gust").cast("int").alias("gust_hours"),
        F.max("temp_max").alias("temp_max"),
        F.min("temp_min").alias("temp_min"),
        F.count("temp_max").cast("int").alias("temp_hours"))


# ------------------------------------------------------------------ nearest stations

CELL_DEGREES = 0.5


def _cell(deg: Column, cell: float) -> Column:
    return F.floor(deg / F.lit(cell)).cast("int")


def _covered_km(lat: Column, ring: int, cell: float, radius: float) -> Column:
    """A lower bound of the distance from a point to anything outside its ring of cells.

    Along a meridian the gap is at least ring * cell degrees of latitude. Across
    meridians the points lie at most ``phi_max`` from the equator, and the haversine
    formula bounds the distance by 2R asin(cos(phi_max) sin(gap / 2)).
    """
    gap = math.radians(ring * cell)
    phi_max = F.least(F.lit(89.999), F.abs(lat) + F.lit((ring + 1) * cell))
    lon_bound = F.lit(2 * radius) * F.asin(F.cos(F.radians(phi_max)) * F.lit(math.sin(gap / 2)))
    return F.least(F.lit(radius * gap), lon_bound)


def build_nearest_stations(places: DataFrame, station: DataFrame, k: int = config.NEAREST_STATIONS,
                           radius_km: float = config.EARTH_RADIUS_KM, cell: float = CELL_DEGREES,
                           first_ring: int = 4) -> DataFrame:
    """For each municipality and each year with stations, the ``k`` nearest stations.

    Distance is the haversine distance, rounded half to even to 0.1 km before ranking;
    ties go to the smaller station id. A year with fewer than ``k`` stations gives
    fewer ranks. ``places`` has (municipality_id, latitude, longitude); a place without
    coordinates has no nearest station.
    """
    st = station.select("year", "station_id", F.col("latitude").alias("s_lat"),
                        F.col("longitude").alias("s_lon")).filter(
        F.col("s_lat").isNotNull() & F.col("s_lon").isNotNull()).withColumn(
        "cx", _cell(F.col("s_lon"), cell)).withColumn("cy", _cell(F.col("s_lat"), cell))
    # The cell box that holds each year's stations bounds every ring.
    boxes = st.groupBy("year").agg(F.min("cx").alias("x0"), F.max("cx").alias("x1"),
                                   F.min("cy").alias("y0"), F.max("cy").alias("y1"))
    years = boxes.select(F.sort_array(F.collect_list("year")).alias("_years")).scalar()
    todo = places.dropna(subset=["latitude", "longitude"]).select("municipality_id", F.col("latitude").alias("m_lat"),
                         F.col("longitude").alias("m_lon")).select(
        "*", F.explode(years).alias("year")).join(boxes, "year").withColumn(
        "mx", _cell(F.col("m_lon"), cell)).withColumn("my", _cell(F.col("m_lat"), cell))

    # Each round reads the previous one; checkpoints in the shared folder keep the
    # lineage short and let a lost executor resume from the last round.
    checkpoint_dir(places.sparkSession)
    st = st.checkpoint()
    todo = todo.checkpoint()
    results = []
    ring = first_ring
    while True:
        lo_x, hi_x = F.greatest(F.col("mx") - ring, F.col("x0")), F.least(F.col("mx") + ring, F.col("x1"))
        lo_y, hi_y = F.greatest(F.col("my") - ring, F.col("y0")), F.least(F.col("my") + ring, F.col("y1"))
        whole_box = ((F.col("mx") - ring <= F.col("x0")) & (F.col("mx") + ring >= F.col("x1"))
                     & (F.col("my") - ring <= F.col("y0")) & (F.col("my") + ring >= F.col("y1")))
        probe = todo.select(
            "municipality_id", "year", "m_lat", "m_lon",
            whole_box.alias("_whole"), _covered_km(F.col("m_lat"), ring, cell, radius_km).alias("_cover"),
            F.explode(F.when(lo_x <= hi_x, F.sequence(lo_x, hi_x)).otherwise(F.array())).alias("cx"),
            F.when(lo_y <= hi_y, F.sequence(lo_y, hi_y)).otherwise(F.array()).alias("_ys"),
        ).select("*", F.explode("_ys").alias("cy")).drop("_ys")
        cand = probe.join(st, ["year", "cx", "cy"]).withColumn(
            "distance", F.bround(haversine_km(F.col("m_lat"), F.col("m_lon"), F.col("s_lat"), F.col("s_lon"),
                                              radius_km), 1))
        w = Window.partitionBy("municipality_id", "year").orderBy("distance", "station_id")
        ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        group = Window.partitionBy("municipality_id", "year")
        # Resolved: the ring already spans the year's whole box, or k candidates were
        # found and no station outside the ring can round to a distance this small.
        assessed = ranked.withColumn(
            "_resolved", F.col("_whole") | ((F.count(F.lit(1)).over(group) >= k)
                                            & (F.max("distance").over(group) + F.lit(0.1) <= F.col("_cover")))
        ).select("municipality_id", "year", "rank", "station_id", "distance", "_resolved").checkpoint()
        results.append(assessed.filter("_resolved").drop("_resolved"))
        done_keys = assessed.filter("_resolved").select("municipality_id", "year").distinct()
        # Municipality-years whose ring spans the whole box are finished even without a candidate.
        finished = todo.filter(whole_box).select("municipality_id", "year").unionByName(done_keys)
        todo = todo.join(finished, ["municipality_id", "year"], "left_anti").checkpoint()
        if todo.isEmpty():
            break
        ring *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("municipality_id", "year", F.col("rank").cast("int").alias("rank"), "station_id",
                      F.col("distance").cast(DECIMAL).alias("distance_km"))


class WeatherModel:
    """Staged weather and the three weather tables (lazy DataFrames).

    The nearest-station table runs its ring search only when first used.
    """

    def __init__(self, members: DataFrame | None, hourly: DataFrame, stations: DataFrame,
                 station: DataFrame, daily_weather: DataFrame, places: DataFrame | None = None,
                 nearest_station: DataFrame | None = None):
        self.members = members
        self.hourly = hourly
        self.stations = stations
        self.station = station
        self.daily_weather = daily_weather
        self._places = places
        self._nearest = nearest_station

    @property
    def nearest_station(self) -> DataFrame:
        if self._nearest is None:
            self._nearest = build_nearest_stations(self._places, self.station)
        return self._nearest


def build_weather_model(lines: DataFrame, places: DataFrame) -> WeatherModel:
    decoded = wx.decoded_lines(lines)
    member_rows = wx.members(decoded)
    hourly = wx.hourly_rows(decoded, member_rows)
    stations = wx.station_rows(member_rows, hourly)
    station = build_station(stations)
    daily = build_daily_weather(hourly)
    return WeatherModel(member_rows, hourly, stations, station, daily, places=places)


def parsed_weather_model(lines: DataFrame, places: DataFrame) -> WeatherModel:
    """The weather model over archives that are parsed once.

    Hourly rows, file headers and stations are written to the shared folder, and every table of
    the model reads them there. Use it where a report needs more than one of the tables.
    """
    spark, path = lines.sparkSession, new_output_dir(lines.sparkSession, "parsed-weather")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    decoded = wx.decoded_lines(lines)
    member_rows = written(wx.members(decoded), "members")
    hourly = written(wx.hourly_rows(decoded, member_rows), "hourly")
    stations = wx.station_rows(member_rows, hourly)
    station = written(build_station(stations), "station")
    return WeatherModel(member_rows, hourly, stations, station, build_daily_weather(hourly), places=places)


def weather_model_from_source(spark, source) -> WeatherModel:
    return build_weather_model(source.weather_lines_df(spark), source.coords(spark))
