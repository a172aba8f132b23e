"""Reports without reference SQL, checked against plain pandas recomputations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridlens import jobs
from gridlens.plans import exploration, how_long, where

from .conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return jobs.outage_model_of(spark, data_dir("odd"))


def _incidents(model) -> pd.DataFrame:
    df = model.incident.select("incident_key", "municipality_id", "started_at", "total_min").toPandas()
    df["total_min"] = df["total_min"].astype(float)
    return df


def test_monthly_worse_ranking_matches_pandas(model):
    inc = _incidents(model).dropna(subset=["total_min", "started_at"])
    inc = inc[inc["started_at"].dt.year.between(2021, 2025)]
    inc = inc.assign(year=inc["started_at"].dt.year, month=inc["started_at"].dt.month)
    per = inc.groupby(["year", "month"])["total_min"].median().rename("m").reset_index()
    per = per.merge(inc.groupby("year")["total_min"].median().rename("y").reset_index(), on="year")
    per["rank"] = per.groupby("year")["m"].rank(method="min", ascending=False)
    want = per.groupby("month").agg(years=("m", "size"), years_slower=("m", lambda s: 0),
                                    mean_rank=("rank", "mean"))
    want["years_slower"] = per.assign(s=per["m"] > per["y"]).groupby("month")["s"].sum()
    got = how_long.monthly_worse_ranking(model).toPandas().set_index("month")
    for month, row in want.iterrows():
        assert got.loc[month, "years"] == row["years"]
        assert got.loc[month, "years_slower"] == row["years_slower"]
        assert abs(got.loc[month, "mean_rank"] - round(row["mean_rank"] + 1e-12, 1)) < 1e-9


def test_regional_rollup_totals_add_up(spark, model):
    weather = jobs.weather_model_of(spark, data_dir("odd"))
    out = where.regional_rollups(model, weather.nearest_station, weather.station).toPandas()
    state = out[out["region"].isna() & out["municipality"].isna()]
    assert len(state) == 1
    assert int(state["incidents"].iloc[0]) == model.incident.count()
    regions = out[out["region"].notna() & out["municipality"].isna()]
    assert int(regions["incidents"].sum()) + int(
        out[out["region"].isna() & out["municipality"].notna()]["incidents"].sum()) == model.incident.count()
    assert int(state["outages"].iloc[0]) == model.outage.count()


def test_approximate_quartiles_stay_within_one_percent_of_rank(model):
    inc = model.incident.select("area_id", "total_min").toPandas().dropna()
    inc["total_min"] = inc["total_min"].astype(float)
    got = how_long.approx_area_service_quantiles(model).toPandas().set_index("area_id")
    for area, values in inc.groupby("area_id")["total_min"]:
        v = np.sort(values.to_numpy())
        n = len(v)
        assert got.loc[area, "incidents"] == n
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            q = got.loc[area, col]
            assert q in set(v), (area, col)
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            exact = p * (n - 1)
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n, (area, col)


def test_cause_path_ranking_matches_pandas(model):
    counts = exploration.cause_month_counts(model)
    pdf = counts.toPandas()
    got = exploration.cause_path_ranking(counts).toPandas()
    for source, rows in pdf.groupby("source"):
        per = rows.groupby("path")["events"].sum().reset_index()
        per = per.sort_values(["events", "path"], ascending=[False, True]).head(10).reset_index(drop=True)
        mine = got[got["source"] == source].sort_values("rank").reset_index(drop=True)
        assert list(mine["path"]) == list(per["path"])
        assert list(mine["events"]) == list(per["events"])
        assert np.allclose(mine["pct"], 100.0 * per["events"] / rows["events"].sum())
