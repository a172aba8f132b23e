"""Plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from gridlens import jobs
from gridlens.plans import outage_model as om
from gridlens.sources.tables import SourceFolder

from .conftest import data_dir

REPORTS = ("municipality_impact", "top_grid_areas", "cause_duration_tail", "slowest_areas", "monthly_impact",
           "largest_outages", "seasonal_index", "severity_summary", "rank_assets", "outliers_by_municipality",
           "monthly_climate", "missing_profile", "link_audit", "stage_quartiles", "duration_histogram")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan, f"{name} evaluates Python: {op}"


def test_keyed_pick_limits_each_key_before_the_shuffle(spark):
    src = SourceFolder(data_dir("sf0.001"))
    plan = _plan(om.dedup_outages(src.staged_outages(spark)))
    limit = plan.find("WindowGroupLimit", plan.find("Exchange"))
    assert plan.find("Exchange") != -1 and limit != -1, plan


def test_yearly_read_pushes_the_year_into_the_scan(spark):
    from gridlens.sources import utility

    src = SourceFolder(data_dir("sf0.001"))
    df = utility.read_utility_file(spark, src.calls_old, utility.CALLS_OLD_SCHEMA, 2021).select("NumOcorrencia")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_year), EqualTo(file_year,2021)]" in plan
    assert "ReadSchema: struct<NumOcorrencia:string,file_year:int>" in plan


@pytest.mark.parametrize("name", ["cause_group_share", "impact_by_cause", "duration_by_group", "weather_share"])
def test_cause_reports_neither_join_nor_shuffle_by_cause(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for line in plan.splitlines():
        if "Join" in line or "hashpartitioning" in line:
            keys = line.split("hashpartitioning", 1)[-1] if "hashpartitioning" in line else line
            assert "cause_text#" not in keys and "cause_id#" not in keys, line


@pytest.mark.parametrize("name", ["build_municipality_dimension", "build_cause_dimension",
                                  "build_outage_fact", "build_station_dimension"])
def test_model_table_jobs_write_their_table(spark, name):
    table = getattr(jobs, name)(spark, data_dir("sf0.001"))
    files = table.inputFiles()
    assert files and all("/model/" in f for f in files)
    assert spark.read.parquet(*files).count() == table.count() > 0


def test_weather_share_counts_the_weather_caused_incidents(spark):
    from gridlens.plans import weather

    m = jobs.outage_model_of(spark, data_dir("sf0.001"))
    expected = {r.municipality_id: r["count"] for r in weather.weather_caused_incidents(m)
                .groupBy("municipality_id").count().collect()}
    got = weather.weather_share(m, min_n=1, n=1000).collect()
    assert expected and {r.municipality_id: r.weather_incidents for r in got} == expected
