"""Hand-computed cases of staging and the incident model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions import minutes_between, to_int
from gridlens.plans import outage_model as om
from gridlens.plans import exploration, severity, where
from gridlens.sources import utility

from .frames import model, staged_calls, staged_outages, ts


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_fan_out_keeps_the_earliest_call(spark):
    m = model(spark, calls=[
        dict(incident_no="100", started_at=ts("2021-05-01 10:00"), municipality_id="2600001"),
        dict(incident_no="100", started_at=ts("2021-05-01 09:00"), municipality_id="2600002"),
        dict(incident_no="100", started_at=None, municipality_id="2600003"),
    ], outages=[dict(order_no="100_1"), dict(order_no="100_2")])
    assert _rows(m.incident, "incident_key", "municipality_id", "is_substitute") == [
        ("100_2021", "2600002", False)]
    assert m.outage.count() == 2
    assert {r.incident_key for r in m.outage.collect()} == {"100_2021"}


def test_incident_numbers_restart_each_year(spark):
    m = model(spark, calls=[
        dict(incident_no="100", file_year=2021, started_at=ts("2021-03-01 08:00")),
        dict(incident_no="100", file_year=2022, started_at=ts("2022-03-01 08:00")),
    ], outages=[dict(order_no="100_1", file_year=2021), dict(order_no="100_1", file_year=2022)])
    assert _rows(m.incident, "incident_key") == [("100_2021",), ("100_2022",)]


def test_repeated_outage_in_two_areas_is_one_outage_but_both_areas_exist(spark):
    m = model(spark, calls=[dict(started_at=ts("2021-01-01 00:00"))],
              outages=[dict(order_no="100_1", area_id="A2", started_at=ts("2021-01-01 01:00")),
                       dict(order_no="100_1", area_id="A1", started_at=ts("2021-01-01 01:00"))])
    assert m.outage.count() == 1
    assert _rows(m.incident, "area_id") == [("A1",)]
    assert {r.area_id for r in m.grid_area.collect()} == {"A1", "A2", "0000000"}


def test_orphan_outages_become_substitutes_without_times(spark):
    m = model(spark, calls=[dict(incident_no="1", started_at=ts("2021-01-01 00:00"))],
              outages=[dict(order_no="900_1"), dict(order_no="900_2")])
    subs = m.incident.filter("is_substitute").collect()
    assert sorted(r.incident_key for r in subs) == ["900_1_2021", "900_2_2021"]
    assert all(r.started_at is None and r.municipality_id == "0000000" for r in subs)
    assert where.sentinel_counts(m).first().total == 0


def test_foreign_municipality_code_becomes_the_sentinel(spark):
    start = ts("2021-02-02 10:00")
    m = model(spark, calls=[dict(municipality_id="2511202", started_at=start)],
              outages=[dict(order_no="100_1")])
    row = m.incident.first()
    assert row.municipality_id == "0000000" and row.started_at == start


def test_cause_levels_missing_empty_extra_and_null(spark):
    outs = staged_outages(spark, [
        dict(order_no="1_1", cause_text="A - B"),
        dict(order_no="2_1", cause_text="A - B - C - "),
        dict(order_no="3_1", cause_text="A - B - C - D - E"),
        dict(order_no="4_1", cause_text=None),
    ])
    cause = om.build_cause(outs)
    got = _rows(cause, "origin", "type", "cause_group", "detail")
    assert ("A", "B", None, None) in got and ("A", "B", "C", "") in got and ("A", "B", "C", "D") in got
    assert ("NAO IDENTIFICADA", None, None, None) in got
    assert len(got) == 4
    calls = staged_calls(spark, [dict(incident_no=str(i), started_at=ts("2021-01-01 00:00"))
                                 for i in range(1, 5)])
    m = om.build_outage_model(calls, outs, spark.createDataFrame(
        [(1, "X", "2600001", "PE")], "line_no int, name string, municipality_id string, state string"))
    by_key = {r.incident_key: (r.origin, r.detail) for r in m.incident_causes().collect()}
    assert by_key["4_2021"] == ("NAO IDENTIFICADA", None)
    assert by_key["2_2021"] == ("A", "")


def test_latest_area_snapshot_prefers_undated_rows(spark):
    rows = [dict(order_no="1_1", started_at=ts("2021-01-10 00:00"), area_customers=10),
            dict(order_no="2_1", started_at=ts("2021-06-10 00:00"), area_customers=20)]
    undated = [dict(order_no="3_1", started_at=None, area_customers=30)]
    area = om.build_grid_area(staged_outages(spark, rows + undated)).filter("area_id = 'A1'").first()
    assert area.customers == 30
    area = om.build_grid_area(staged_outages(spark, rows)).filter("area_id = 'A1'").first()
    assert area.customers == 20


def test_period_cut_applies_to_the_last_file_only(spark):
    calls = staged_calls(spark, [
        dict(incident_no="1", file_year=2026, started_at=ts("2026-06-30 23:59:59")),
        dict(incident_no="2", file_year=2026, started_at=ts("2026-07-01 00:00:00")),
        dict(incident_no="3", file_year=2026, started_at=None),
        dict(incident_no="4", file_year=2025, started_at=None),
    ])
    kept = utility.stage(calls)
    assert sorted(r.incident_no for r in kept.collect()) == ["1", "4"]


def test_agent_filter_ignores_case_and_drops_null_names(spark):
    calls = staged_calls(spark, [dict(incident_no="1", agent="Distribuidora Luz de Pernambuco S/A"),
                                 dict(incident_no="2", agent="OUTRA"),
                                 dict(incident_no="3", agent=None)])
    assert [r.incident_no for r in utility.stage(calls).collect()] == ["1"]


def test_numbers_published_as_text(spark):
    df = spark.createDataFrame([("",), ("abc",), ("12.0",), (" 7 ",)], "v string")
    assert [r[0] for r in df.select(to_int("v")).collect()] == [None, None, 12, 7]


def test_new_layout_is_recognised_by_its_marker(spark):
    raw = spark.createDataFrame(
        [(dt.date(2026, 8, 1), 900, 7, "INTERNA", None, "MEIO AMBIENTE", "VENTO", "12.0", "", "5", "2026",
          "X PERNAMBUCO")],
        "DatGeracaoConjuntoDados date, CodOcorrencia long, CodInterrupcao long, "
        "DscFatoGeradorOrigem string, DscFatoGeradorTipo string, DscFatoGeradorCausa string, "
        "DscFatoGeradorDetalhe string, NumNivelTensao string, QtdConsumidoresAfetados string, "
        "QtdConsumidoresAtivos string, AnoCompetencia string, NomAgente string")
    for c in ("CodConjUnidadeConsumidora", "DscConjuntoUnidadeConsumidora", "SigAgente",
              "NumCNPJDistribuidora"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    raw = raw.withColumn("DatInicioInterrupcao", F.lit(None).cast("timestamp_ntz")).withColumn(
        "DatFimInterrupcao", F.lit(None).cast("timestamp_ntz")).withColumn("file_year", F.lit(2026))
    row = utility.conform_outages(raw).first()
    assert row.order_no == "900_7"
    assert row.cause_text == "INTERNA -  - MEIO AMBIENTE - VENTO"
    assert row.customers is None and row.area_customers == 5 and row.reported_year == 2026
    assert float(row.voltage) == 12.0 and row.feeder is None


def test_durations_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(ts("2021-03-14 02:30"), ts("2021-03-14 04:00"))],
                                   "s timestamp_ntz, e timestamp_ntz")
        assert float(df.select(minutes_between("s", "e")).first()[0]) == 90.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_outage_fact_row_count_equals_distinct_keys(spark):
    outs = [dict(order_no="1_1"), dict(order_no="1_1"), dict(order_no=None), dict(order_no=None),
            dict(order_no="2_1", file_year=2022), dict(order_no="noseparator")]
    m = model(spark, calls=[dict(incident_no="1", started_at=ts("2021-01-01 00:00"))], outages=outs)
    assert m.outage.count() == 4
    keys = [r.incident_key for r in m.incident.collect()]
    assert len(keys) == len(set(keys))


def test_causes_are_numbered_in_order(spark):
    texts = ["B - X - Y - Z", "A", "A - T", "A - T - G", "A - T - G - D", "B - X - Y - A", "", "B - A", "A - T"]
    m = model(spark, [], [dict(order_no=str(i), cause_text=t) for i, t in enumerate(texts)])
    causes = sorted(m.cause.collect(), key=lambda r: r.cause_id)
    assert [r.cause_id for r in causes] == list(range(len(causes)))
    tuples = [tuple(r)[1:] for r in causes[1:]]
    assert tuples == sorted(tuples, key=lambda t: [(v is not None, v or "") for v in t]) and len(set(tuples)) == 8


def test_a_model_of_some_file_years_has_no_other_rows(spark):
    years = (2021, 2022, 2023)
    m = model(spark, [dict(file_year=y, travel_min=float(y)) for y in years], [dict(file_year=y) for y in years])
    some = m.of_file_years(2021, 2022)
    assert {r.file_year for r in severity.flag_travel_outliers(some).collect()} == {2021, 2022}
    assert {r.file_year for r in severity.locate_outages(some).collect()} == {2021, 2022}
    assert exploration.stage_quartiles(some).filter("stage = 'travel'").first().median == 2021.5
    assert some.incident.count() == 2
