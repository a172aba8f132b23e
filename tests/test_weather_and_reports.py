"""Hand-computed cases of the weather model, severity, outliers and seasonality."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridlens import config
from gridlens.plans import exploration, pipeline, quality, severity, weather, weather_model
from gridlens.sources import weather as wx

from .frames import model, staged_calls, ts

HOURLY = "file_year int, station_id string, utc_date date, utc_hour string, rain_mm decimal(18,6), " \
         "gust decimal(18,6), temp_max decimal(18,6), temp_min decimal(18,6)"


def test_local_day_is_three_hours_behind_utc(spark):
    rows = [(2022, "S1", dt.date(2022, 1, 1), "0200 UTC", Decimal("1"), None, None, None),
            (2022, "S1", dt.date(2022, 1, 1), "0300 UTC", Decimal("2"), None, None, None)]
    daily = weather_model.build_daily_weather(spark.createDataFrame(rows, HOURLY))
    got = sorted((r.local_date, float(r.rain_mm)) for r in daily.collect())
    assert got == [(dt.date(2021, 12, 31), 1.0), (dt.date(2022, 1, 1), 2.0)]


def test_unmeasured_rain_stays_null(spark):
    rows = [(2021, "S1", dt.date(2021, 5, 1), "1200 UTC", None, None, None, None),
            (2021, "S1", dt.date(2021, 5, 1), "1300 UTC", None, None, None, None),
            (2021, "S1", dt.date(2021, 5, 2), "1200 UTC", Decimal("0"), None, None, None),
            (2021, "S1", dt.date(2021, 5, 2), "1300 UTC", None, None, None, None)]
    daily = weather_model.build_daily_weather(spark.createDataFrame(rows, HOURLY))
    got = {r.local_date: (r.rain_mm, r.rain_hours) for r in daily.collect()}
    assert got[dt.date(2021, 5, 1)] == (None, 0)
    assert got[dt.date(2021, 5, 2)][1] == 1 and float(got[dt.date(2021, 5, 2)][0]) == 0.0


def _stations(spark, rows):
    return spark.createDataFrame(rows, "station_id string, year int, name string, latitude double, "
                                       "longitude double, altitude double")


def _places(spark, rows):
    return spark.createDataFrame(rows, "municipality_id string, latitude double, longitude double")


def test_one_degree_of_longitude_on_the_equator(spark):
    near = weather_model.build_nearest_stations(_places(spark, [("M", 0.0, 0.0)]),
                                                _stations(spark, [("S", 2021, "s", 0.0, 1.0, 0.0)]))
    row = near.first()
    assert (row.rank, row.station_id, float(row.distance_km)) == (1, "S", 111.2)


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * config.EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def test_nearest_stations_match_a_brute_force_search(spark):
    rnd = random.Random(7)
    places = [(f"M{i}", rnd.uniform(-10, -7), rnd.uniform(-41, -34)) for i in range(40)]
    # A far-away municipality forces several ring doublings.
    places.append(("FAR", -3.0, -50.0))
    stations = [(f"S{j:02d}", y, "s", rnd.uniform(-9.5, -7.5), rnd.uniform(-40, -35), 0.0)
                for y in (2021, 2022) for j in range(12 if y == 2021 else 2)]
    got = {(r.municipality_id, r.year, r.rank): (r.station_id, float(r.distance_km))
           for r in weather_model.build_nearest_stations(_places(spark, places),
                                                         _stations(spark, stations)).collect()}
    expected = {}
    for m, mlat, mlon in places:
        for y in (2021, 2022):
            cands = sorted((round(_haversine(mlat, mlon, la, lo), 1), s)
                           for s, yy, _, la, lo, _ in stations if yy == y)
            for k, (d, s) in enumerate(cands[:3], start=1):
                expected[(m, y, k)] = (s, d)
    assert got.keys() == expected.keys()
    for key, (s, d) in expected.items():
        assert got[key][0] == s and abs(got[key][1] - d) < 1e-9, key


class _Weather:
    def __init__(self, nearest, daily):
        self.nearest_station = nearest
        self.daily_weather = daily


def test_attach_weather_takes_the_best_station_with_a_row(spark):
    nearest = spark.createDataFrame(
        [("M", 2021, 1, "S1", Decimal("10")), ("M", 2021, 2, "S2", Decimal("50.0")),
         ("M", 2021, 3, "S3", Decimal("50.1"))],
        "municipality_id string, year int, rank int, station_id string, distance_km decimal(18,6)")
    day = dt.date(2021, 3, 5)
    daily = spark.createDataFrame(
        [("S2", day, None, Decimal("3")), ("S3", day, Decimal("7"), Decimal("4")),
         ("S1", dt.date(2021, 3, 6), Decimal("1"), Decimal("1"))],
        "station_id string, local_date date, rain_mm decimal(18,6), gust_max decimal(18,6)")
    incidents = spark.createDataFrame([("K1", "M", 2021, day)],
                                      "incident_key string, municipality_id string, year int, event_date date")
    row = weather.attach_weather(incidents, _Weather(nearest, daily)).first()
    assert (row.station_id, row.rank, row.rain_mm) == ("S2", 2, None)
    idle = daily.withColumn("gust_max", F.lit(None).cast("decimal(18,6)")).filter("station_id = 'S2'")
    assert weather.attach_weather(incidents, _Weather(nearest, idle)).count() == 1
    assert weather.attach_weather(incidents, _Weather(nearest, idle), require_measured=True).count() == 0
    assert weather.attach_weather(incidents, _Weather(nearest, daily), require_measured=True).count() == 1


def test_mentions_nulls_and_long_stage_times(spark):
    m = model(spark, [dict(incident_no="1", prep_min=1.5, travel_min=2), dict(incident_no="2", channel=None)],
              [dict(order_no="1", substation="S", feeder=" "), dict(order_no="2", substation="S", feeder="F"),
               dict(order_no="3", feeder="F"), dict(order_no="4")])
    assert tuple(severity.asset_mentions(severity.locate_outages(m)).first()) == (4, 2, 2, 1)
    long = exploration.stage_minutes_long(m).collect()
    assert sorted((r.stage, float(r.minutes)) for r in long) == [("prep", 1.5), ("travel", 2.0)]
    nulls = {r.column: (r.nulls, r.pct) for r in quality.null_counts(m.staged_calls).collect()}
    assert nulls["channel"] == (1, 50.0) == nulls["prep_min"] and nulls["incident_no"] == (0, 0.0)


def test_quartiles_interpolate_linearly(spark):
    calls = staged_calls(spark, [dict(incident_no=str(i), prep_min=v) for i, v in enumerate([1, 2, 4, 10])])

    class M:
        staged_calls = calls
    prep = {r.stage: r for r in exploration.stage_quartiles(M).collect()}["prep"]
    assert (prep.q1, prep.median, prep.q3, prep.valid) == (1.75, 3.0, 5.5, 4)


def test_travel_outliers_use_the_upper_fence_only(spark):
    calls = staged_calls(spark, [dict(incident_no=str(i), travel_min=v) for i, v in enumerate([0, 1, 2, 3, 4, 100])])

    class M:
        staged_calls = calls
    rows = severity.flag_travel_outliers(M).collect()
    assert len(rows) == 5
    assert {float(r.travel_min) for r in rows if r.is_outlier} == {100.0}
    assert rows[0].fence == 7.0


def test_severity_bands_and_summary(spark):
    values = [None, -1, 0, 1, 2, 3, 4, 100]
    located = spark.createDataFrame(
        [(f"{i}_1", 2021, "M", "Cidade", None, None, v) for i, v in enumerate(values)],
        "order_no string, file_year int, municipality_id string, municipality_name string, "
        "substation string, feeder string, customers int")
    classified = severity.classify_severity(located)
    summary = [(r.severity, r.events) for r in severity.severity_summary(classified).collect()]
    assert summary == [("Crítica", 1), ("Alta", 0), ("Moderada", 1), ("Baixa", 3), ("Sem impacto", 2),
                       ("Sem dado", 1)]
    none = severity.severity_summary(classified).filter("severity = 'Sem impacto'").first()
    assert none.customers == -1 and none.median_customers == -0.5
    assert severity.severe_by_municipality(classified).first().customers == 109
    alta = severity.severity_summary(classified).filter("severity = 'Alta'").first()
    assert alta.customers == 0 and alta.median_customers is None


def test_duration_buckets_are_half_open(spark):
    base = ts("2021-05-01 00:00")
    calls = staged_calls(spark, [
        dict(incident_no=str(i), started_at=base, ended_at=base + dt.timedelta(minutes=m))
        for i, m in enumerate([-1, 29.5, 30, 120, 360, 1440])])

    class M:
        staged_calls = calls
    got = {r.bucket: r.calls for r in exploration.duration_histogram(M).collect()}
    assert got == {label: 1 for _, label in config.DURATION_BUCKETS}


def test_seasonal_index_and_peak(spark):
    rows = [("src", y, m, "A", "B", "C", "D", "A / B / C / D", n)
            for y, m, n in [(2021, 1, 3), (2021, 2, 1), (2022, 1, 1), (2022, 3, 1)]]
    counts = spark.createDataFrame(rows, "source string, year int, month int, origin string, type string, "
                                         "cause string, detail string, path string, events long")
    index = {r.month: r.seasonal_index for r in exploration.seasonal_index(counts).collect()}
    assert index[1] == 7.5 and index[2] == 1.5 and index[3] == 3.0 and index[4] == 0.0
    assert abs(sum(index.values()) / 12 - 1.0) < 1e-12
    peak = exploration.seasonal_peak(exploration.seasonal_index(counts), counts).first()
    assert (peak.peak_month, peak.month_name, peak.events) == (1, "Janeiro", 6)


def _lines(spark, archive, member, header_line):
    text = ["REGIAO:;NE", "UF:;PE", "ESTACAO:;TESTE", "CODIGO (WMO):;A999", "LATITUDE:;-8,05",
            "LONGITUDE:;-34,9", "ALTITUDE:;10,5", "DATA DE FUNDACAO:;2000-01-01", header_line,
            "2021/01/01;0100 UTC;1,5;" + ";".join([""] * 16) + ";"]
    return [(archive, member, i + 1, t.encode("latin-1")) for i, t in enumerate(text)]


def test_weather_load_checks_headers_and_replaces_only_its_year(spark):
    good = ";".join(config.HOURLY_HEADERS) + ";"
    swapped = list(config.HOURLY_HEADERS)
    swapped[2], swapped[3] = swapped[3], swapped[2]
    bad = ";".join(swapped) + ";"
    member = "WX_NE_PE_A999_TESTE_01-01-2021_A_31-12-2021.CSV"
    schema = "archive string, member string, line_no int, line binary"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    class Source:
        def __init__(self, rows):
            self.rows = rows

        def weather_lines_df(self, _spark):
            return spark.createDataFrame(self.rows, schema)

    wh = pipeline.Warehouse(root)
    pipeline.load_weather_year(spark, Source(_lines(spark, "2021.zip", member, good)), wh, 2021)
    staged = pipeline.staged_hourly(spark, wh).collect()
    assert len(staged) == 1 and float(staged[0].rain_mm) == 1.5 and staged[0].station_id == "A999"
    with pytest.raises(pipeline.BadWeatherHeader):
        pipeline.load_weather_year(spark, Source(_lines(spark, "2021.zip", member, bad)), wh, 2021)
    assert pipeline.staged_hourly(spark, wh).count() == 1
    other = member.replace("_PE_", "_PB_")
    with pytest.raises(ValueError):
        pipeline.load_weather_year(spark, Source(_lines(spark, "2021.zip", other, good)), wh, 2021)
    assert os.path.isdir(os.path.join(root, "staging", "hourly", "file_year=2021"))


def test_reloading_a_year_is_idempotent_and_an_empty_load_clears_it(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(root, "calls")
    y21 = staged_calls(spark, [dict(incident_no="1", file_year=2021), dict(incident_no="2", file_year=2021)])
    y22 = staged_calls(spark, [dict(incident_no="3", file_year=2022)])
    pipeline.replace_year(y21, table, 2021)
    pipeline.replace_year(y22, table, 2022)
    pipeline.replace_year(y21, table, 2021)
    assert pipeline.read_staged(spark, table, y21.schema).count() == 3
    pipeline.replace_year(y21.filter(F.lit(False)), table, 2021)
    left = pipeline.read_staged(spark, table, y21.schema).collect()
    assert [(r.incident_no, r.file_year) for r in left] == [("3", 2022)]


def test_header_parse_reads_decimal_commas(spark):
    member = "WX_NE_PE_A999_TESTE_01-01-2021_A_31-12-2021.CSV"
    rows = _lines(spark, "2021.zip", member, ";".join(config.HOURLY_HEADERS) + ";")
    lines = spark.createDataFrame(rows, "archive string, member string, line_no int, line binary")
    m = wx.members(wx.decoded_lines(lines)).first()
    assert (m.station_id, m.latitude, m.longitude, m.altitude, m.header_ok) == ("A999", -8.05, -34.9, 10.5, True)
