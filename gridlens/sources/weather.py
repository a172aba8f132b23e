"""Hourly weather archives.

Each yearly archive holds one text file per station-year. A file starts with eight
``KEY:;value`` lines describing the station, then a line of 19 column headers, then
one ``;``-separated line per UTC hour with decimal commas and blanks for missing
values. The files arrive here as rows of (archive, member, line_no, line bytes);
parsing is done with built-in string functions, line by line, on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import DECIMAL, strip

HEADER_LINES = 8
COLUMNS_LINE = 9


def decoded_lines(lines: DataFrame, member_tag: str = config.WEATHER_MEMBER_TAG) -> DataFrame:
    """The state's members only, lines decoded from Latin-1, with the file year of the archive."""
    rows = lines.filter(F.col("member").contains(member_tag))
    return rows.select(
        F.regexp_extract("archive", r"(\d{4})", 1).cast("int").alias("file_year"),
        "archive", "member", "line_no",
        F.decode("line", "ISO-8859-1").alias("text"))


def decimal_comma(c: Column, type_: str = DECIMAL) -> Column:
    """A number written with a decimal comma, as ``type_``; blank or malformed is NULL.

    The cast itself ignores surrounding whitespace, so no per-field trimming is needed.
    """
    return F.translate(c, ",", ".").try_cast(type_)


def members(decoded: DataFrame) -> DataFrame:
    """One row per member: its station fields from lines 1-8 and whether line 9 holds
    exactly the expected 19 headers."""
    head = decoded.filter(F.col("line_no") <= COLUMNS_LINE).select(
        "file_year", "archive", "member", "line_no", strip("text").alias("text"))
    key = F.regexp_replace(F.substring_index("text", ";", 1), ":$", "")
    value = F.when(F.instr("text", ";") > 0, F.expr("substr(text, instr(text, ';') + 1)"))
    head = head.select("file_year", "archive", "member", "line_no", "text", key.alias("key"),
                       value.alias("value"))
    expected = ";".join(config.HOURLY_HEADERS)
    fields = {name: F.max(F.when((F.col("line_no") <= HEADER_LINES) & (F.col("key") == k), F.col("value")))
              for name, k in config.STATION_KEYS.items()}
    header = F.max(F.when(F.col("line_no") == COLUMNS_LINE, F.regexp_replace("text", ";+$", "")))
    agg = head.groupBy("file_year", "archive", "member").agg(
        *[v.alias(f"_{n}") for n, v in fields.items()], header.alias("_header"))
    return agg.select(
        "file_year", "archive", "member",
        F.col("_station_id").alias("station_id"),
        F.col("_name").alias("name"),
        F.col("_state").alias("state"),
        decimal_comma(F.col("_latitude"), "double").alias("latitude"),
        decimal_comma(F.col("_longitude"), "double").alias("longitude"),
        decimal_comma(F.col("_altitude"), "double").alias("altitude"),
        F.col("_founded").alias("founded"),
        F.coalesce(F.col("_header") == F.lit(expected), F.lit(False)).alias("header_ok"))


def bad_headers(member_rows: DataFrame) -> DataFrame:
    """Members whose column header line differs from the expected one."""
    return member_rows.filter(~F.col("header_ok")).select("file_year", "archive", "member")


def hourly_rows(decoded: DataFrame, member_rows: DataFrame,
                last_utc_date=config.WEATHER_LAST_UTC_DATE) -> DataFrame:
    """One row per data line: station, UTC date and hour text, then the 17 measures.

    A member with an unexpected header makes the job fail when its rows are read, so
    a wrongly laid-out file can never be loaded with shifted columns.
    """
    data = decoded.filter(F.col("line_no") > COLUMNS_LINE)
    info = member_rows.select("archive", "member", "station_id", "header_ok")
    rows = data.join(info, ["archive", "member"])
    checked = rows.filter(F.col("header_ok") | F.raise_error(
        F.concat(F.lit("unexpected weather header in "), F.col("archive"), F.lit("/"),
                 F.col("member"))).cast("boolean"))
    parts = F.split(F.col("text"), ";", -1)
    measures = [decimal_comma(F.try_element_at(parts, F.lit(i + 3))).alias(name)
                for i, name in enumerate(config.HOURLY_MEASURES)]
    parsed = checked.select(
        "file_year", "station_id",
        F.to_date(F.trim(F.try_element_at(parts, F.lit(1))), "yyyy/MM/dd").alias("utc_date"),
        F.trim(F.try_element_at(parts, F.lit(2))).alias("utc_hour"),
        *measures)
    return parsed.filter(F.col("utc_date") <= F.lit(last_utc_date))


def station_rows(member_rows: DataFrame, hourly: DataFrame) -> DataFrame:
    """Station records of the members that still have hourly rows after the date cut."""
    with_rows = hourly.select("file_year", "station_id").distinct()
    return member_rows.join(with_rows, ["file_year", "station_id"], "left_semi").select(
        "file_year", "station_id", "name", "state", "latitude", "longitude", "altitude", "founded")


def rain_coverage(hourly: DataFrame) -> DataFrame:
    """Per station file: hours and percent of hours without a rain reading."""
    per = hourly.groupBy("file_year", "station_id").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("rain_mm").isNull()).alias("_no_rain"))
    return per.select("file_year", "station_id", "hours",
                      F.round(F.col("_no_rain") * 100.0 / F.col("hours"), 1).cast("double").alias("pct_no_rain"))
