"""Loads and rebuilds that write tables.

Staging tables are partitioned by file year. Loading a year replaces exactly that
year's folder: a rerun gives the same table, other years are untouched, and an
empty load leaves the year empty. Rebuilds replace all tables of one model (the
outage model or the weather model) and never touch the other's tables.

Every write goes through Spark's commit protocol, so a lost executor only makes
its tasks run again. A failed yearly load leaves the old rows in place. A failed
rebuild is run again: staging, from which it starts, is never touched by it. To keep
the old tables readable during a rebuild, use ``refresh.full_refresh``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import config
from gridlens.operators import lookup_join
from gridlens.plans import outage_model as om
from gridlens.plans import weather_model as wm
from gridlens.sources import utility
from gridlens.sources import weather as wx
from gridlens.sources.tables import SourceFolder


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the written tables."""

    root: str

    def staging(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/staging/{name}"

    def model(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/model/{name}"

    def report(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/report/{name}"

    def work(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/work/{name}"


STAGED_HOURLY_TYPES = T.StructType(
    [T.StructField("file_year", T.IntegerType()), T.StructField("station_id", T.StringType()),
     T.StructField("utc_date", T.DateType()), T.StructField("utc_hour", T.StringType())]
    + [T.StructField(m, T.DecimalType(18, 6)) for m in config.HOURLY_MEASURES])
STAGED_STATION_TYPES = T.StructType([
    T.StructField("file_year", T.IntegerType()), T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()), T.StructField("founded", T.StringType())])


def replace_year(df: DataFrame, table_path: str, year: int) -> None:
    """Replace one ``file_year`` of a partitioned table with ``df``'s rows of that year.

    The new rows are written in full before the old ones go, so a failed load leaves the year as
    it was. An empty frame empties the year.
    """
    rows = df.filter(F.col("file_year") == year)
    if rows.isEmpty():
        rows.drop("file_year").write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/file_year={year}")
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("file_year").parquet(table_path)


def published_calls(spark: SparkSession, source: SourceFolder, year: int) -> DataFrame:
    """The calls of a file year in common columns, from whichever layout has them."""
    old = utility.read_utility_file(spark, source.calls_old, utility.CALLS_OLD_SCHEMA, year)
    new = utility.read_utility_file(spark, source.calls_new, utility.CALLS_NEW_SCHEMA, year)
    return utility.conform_calls(old).unionByName(utility.conform_calls(new))


def published_outages(spark: SparkSession, source: SourceFolder, year: int) -> DataFrame:
    """The outages of a file year in common columns, from whichever layout has them."""
    old = utility.read_utility_file(spark, source.outages_old, utility.OUTAGES_OLD_SCHEMA, year)
    new = utility.read_utility_file(spark, source.outages_new, utility.OUTAGES_NEW_SCHEMA, year)
    return utility.conform_outages(old).unionByName(utility.conform_outages(new))


def read_staged(spark: SparkSession, table_path: str, types: T.StructType) -> DataFrame:
    """A staged table with its declared column types and order."""
    df = spark.read.schema(types).parquet(table_path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in types.fields])


def load_calls_year(spark: SparkSession, source: SourceFolder, wh: Warehouse, year: int,
                    pattern: str = config.AGENT_PATTERN) -> DataFrame:
    """Load the calls file of ``year`` (either layout) into staging; returns its load audit."""
    raw = published_calls(spark, source, year)
    replace_year(utility.stage(raw, pattern), wh.staging("calls"), year)
    return utility.load_audit(raw, "calls", pattern)


def load_outages_year(spark: SparkSession, source: SourceFolder, wh: Warehouse, year: int,
                      pattern: str = config.AGENT_PATTERN) -> DataFrame:
    """Load the outages file of ``year`` (either layout) into staging; returns its load audit."""
    raw = published_outages(spark, source, year)
    replace_year(utility.stage(raw, pattern), wh.staging("outages"), year)
    return utility.load_audit(raw, "outages", pattern)


class BadWeatherHeader(ValueError):
    """A weather file whose column header differs from the expected one."""


def load_weather_year(spark: SparkSession, source: SourceFolder, wh: Warehouse, year: int) -> DataFrame:
    """Parse the weather archive of ``year`` into staged hourly rows and station rows.

    Every member's header is validated first; any mismatch fails the load before a
    file is touched. An archive that yields no hourly rows fails too. Returns the rain
    coverage of each loaded station file.
    """
    lines = source.weather_lines_df(spark).filter(F.col("archive") == f"{year}.zip")
    decoded = wx.decoded_lines(lines)
    member_rows = wx.members(decoded).persist()
    try:
        bad = wx.bad_headers(member_rows).agg(F.count(F.lit(1)).alias("n"), F.min("member").alias("first")).first()
        if bad.n:
            raise BadWeatherHeader(f"unexpected weather header in {bad.n} files, such as {bad.first}")
        hourly = wx.hourly_rows(decoded, member_rows)
        if hourly.isEmpty():
            raise ValueError(f"weather archive {year}.zip yields no hourly rows")
        replace_year(hourly, wh.staging("hourly"), year)
        staged = staged_hourly(spark, wh).filter(F.col("file_year") == year)
        replace_year(wx.station_rows(member_rows, staged), wh.staging("stations"), year)
        return wx.rain_coverage(staged)
    finally:
        member_rows.unpersist()


def file_years(df: DataFrame) -> list[int]:
    """The yearly files present in a published dataset (a handful of values)."""
    return sorted(r[0] for r in df.select("file_year").distinct().collect() if r[0] is not None)


def weather_years(lines: DataFrame) -> list[int]:
    """The years of the archives; a name other than ``yyyy.zip`` fails rather than being skipped."""
    names = [r[0] for r in lines.select("archive").distinct().collect()]
    if odd := sorted(n for n in names if not re.fullmatch(r"\d{4}\.zip", n)):
        raise ValueError(f"{len(odd)} weather archives are not named by year, such as {odd[0]}")
    return sorted(int(n[:4]) for n in names)


def load_all_calls(spark: SparkSession, source: SourceFolder, wh: Warehouse) -> DataFrame:
    """Load every yearly calls file, one year at a time; returns the load audit of all years."""
    return _load_all(spark, source, wh, (source.calls_old, source.calls_new), load_calls_year)


def load_all_outages(spark: SparkSession, source: SourceFolder, wh: Warehouse) -> DataFrame:
    """Load every yearly outages file, one year at a time; returns the load audit of all years."""
    return _load_all(spark, source, wh, (source.outages_old, source.outages_new), load_outages_year)


def _load_all(spark, source, wh, paths, load_year) -> DataFrame:
    years = sorted({y for p in paths for y in file_years(spark.read.parquet(p))})
    return reduce(DataFrame.unionByName, [load_year(spark, source, wh, y) for y in years])


def load_all_weather(spark: SparkSession, source: SourceFolder, wh: Warehouse) -> DataFrame:
    """Parse every yearly weather archive; returns the rain coverage of all station files."""
    years = weather_years(source.weather_lines_df(spark))
    return reduce(DataFrame.unionByName, [load_weather_year(spark, source, wh, y) for y in years])


def staged_calls(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_staged(spark, wh.staging("calls"), utility.STAGED_CALL_TYPES)


def staged_outages(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_staged(spark, wh.staging("outages"), utility.STAGED_OUTAGE_TYPES)


def staged_hourly(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_staged(spark, wh.staging("hourly"), STAGED_HOURLY_TYPES)


def staged_stations(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_staged(spark, wh.staging("stations"), STAGED_STATION_TYPES)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def rebuild_outage_model(spark: SparkSession, wh: Warehouse, lookup: DataFrame) -> om.OutageModel:
    """Rebuild the five outage-model tables from all of staging and return them as
    read back from the warehouse.

    The linked outages are written once and feed both facts, so the deduplication and
    the link run a single time. The written cause texts have a known size, so incidents find
    their cause without a shuffle, or with common causes spread over many tasks.
    """
    calls, outs = staged_calls(spark, wh), staged_outages(spark, wh)
    municipality = write_table(om.build_municipality(lookup), wh.model("municipality"))
    cause = write_table(om.build_cause(outs), wh.model("cause"))
    grid_area = write_table(om.build_grid_area(outs), wh.model("grid_area"))
    linked = write_table(om.link_outages(om.dedup_outages(outs), om.earliest_calls(calls)), wh.work("linked"))
    text_ids = write_table(om.cause_text_ids(outs, cause), wh.work("cause_text_ids"))
    incidents = lookup_join(om.incidents_with_text(linked, municipality), text_ids, "cause_text")
    incident = write_table(om.cause_ids(incidents), wh.model("incident"))
    outage = write_table(om.build_outage(linked), wh.model("outage"))
    return om.OutageModel(calls, outs, municipality=municipality, cause=cause, grid_area=grid_area,
                          linked=linked, incident=incident, outage=outage)


def rebuild_weather_model(spark: SparkSession, wh: Warehouse, places: DataFrame) -> wm.WeatherModel:
    """Rebuild station, daily weather and nearest-station tables from all staged weather."""
    hourly, stations = staged_hourly(spark, wh), staged_stations(spark, wh)
    station = write_table(wm.build_station(stations), wh.model("station"))
    daily = write_table(wm.build_daily_weather(hourly), wh.model("daily_weather"))
    nearest = write_table(wm.build_nearest_stations(places, station), wh.model("nearest_station"))
    return wm.WeatherModel(None, hourly, stations, station, daily, nearest_station=nearest)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outage_table_counts(model: om.OutageModel) -> DataFrame:
    """Row counts of the staged utility files and the outage model."""
    return row_counts({
        "staged_calls": model.staged_calls, "staged_outages": model.staged_outages,
        "municipality": model.municipality, "cause": model.cause, "grid_area": model.grid_area,
        "incident": model.incident, "outage": model.outage,
    })


def table_counts(model: om.OutageModel, weather: wm.WeatherModel) -> DataFrame:
    """Row counts of every staged and modelled table."""
    return outage_table_counts(model).unionByName(row_counts({
        "staged_hourly": weather.hourly, "staged_stations": weather.stations, "station": weather.station,
        "daily_weather": weather.daily_weather, "nearest_station": weather.nearest_station,
    }))
