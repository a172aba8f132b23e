"""Constraint checks with planted violations, and weather archives that are parsed once."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.plans import outage_model, quality, weather_model
from gridlens.sources.tables import SourceFolder

from . import frames
from .conftest import data_dir


def found(checks) -> dict[str, int]:
    return {r.rule: r.violations for r in checks.collect()}


def test_every_rule_counts_its_planted_violations(spark):
    def table(rows, types):
        return spark.createDataFrame(rows, types)

    incident_types = "incident_key string, municipality_id string, cause_id int, area_id string"
    model = outage_model.OutageModel(
        None, None,
        municipality=table([("m",), ("m",), ("n",)], "municipality_id string"),
        grid_area=table([("a",), ("a",), ("a",)], "area_id string"),
        cause=table([(1, "x", None, None, None), (1, "y", None, None, None), (2, "x", None, None, None)],
                    "cause_id int, origin string, type string, cause_group string, detail string"),
        incident=table([("i", "m", 1, "a"), ("i", "m", 1, "a"), ("j", None, None, None), ("k", "?", 9, "?"),
                        ("l", "?", 1, "a")], incident_types),
        outage=table([(None, 2021, "i"), (None, 2021, "i"), (None, 2022, "gone"), ("", 2021, None)],
                     "order_no string, file_year int, incident_key string"))
    weather = SimpleNamespace(
        station=table([("s", 2021), ("s", 2021), ("s", 2022)], "station_id string, year int"),
        daily_weather=table([("s", "d"), ("s", "d"), ("t", "d")], "station_id string, local_date string"),
        nearest_station=table([("m", 2021, 1, "s"), ("m", 2021, 1, "s"), ("m", 2023, 1, "s")],
                              "municipality_id string, year int, rank int, station_id string"))
    assert found(quality.check_constraints(model, weather)) == {
        "municipality.pk.municipality_id": 2, "grid_area.pk.area_id": 3, "cause.pk.cause_id": 2,
        "cause.unique.levels": 2, "incident.unique.incident_key": 2, "incident.not_null.municipality_id": 1,
        "incident.not_null.cause_id": 1, "incident.not_null.area_id": 1, "incident.fk.municipality_id": 2,
        "incident.fk.cause_id": 1, "incident.fk.area_id": 1, "outage.unique.order_no_file_year": 2,
        "outage.fk.incident_key": 1, "station.pk.station_id_year": 2, "daily_weather.pk.station_id_local_date": 2,
        "nearest_station.pk.municipality_id_year_rank": 2, "nearest_station.fk.station_id_year": 1}


def test_empty_and_missing_order_numbers_have_their_own_incidents(spark):
    model = frames.model(spark, [], [{"order_no": n, "file_year": y} for n in ("", None, "_") for y in (2021, 2022)])
    keys = [r.incident_key for r in model.incident.collect()]
    assert sorted(keys) == ["2021", "2022", "_2021", "_2022", "__2021", "__2022"]
    assert set(found(quality.check_constraints(model)).values()) == {0}


def test_built_models_are_sound(spark):
    assert set(found(jobs.check_constraints(spark, data_dir("odd"))).values()) == {0}


def test_weather_tables_share_one_parse(spark):
    source = SourceFolder(data_dir("odd"))
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(line):
        read.add(1)
        return line

    lines = source.weather_lines_df(spark).withColumn("line", counted("line"))
    model = weather_model.parsed_weather_model(lines, source.coords(spark))
    parsed = read.value
    assert parsed > 0
    for table in (model.nearest_station, model.daily_weather, model.station, model.stations, model.hourly):
        assert table.count() > 0
    assert read.value == parsed
