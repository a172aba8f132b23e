"""A refresh of the years that changed against a full rebuild."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from gridlens.plans import changed_years, outage_model, pipeline
from gridlens.sources.tables import SourceFolder

from .conftest import data_dir

TABLES = ("municipality", "cause", "grid_area", "incident", "outage")


def contents(model, table: str) -> list[str]:
    rows = getattr(model, table)
    return sorted(str(tuple(r)) for r in rows.select(sorted(rows.columns)).collect())


def written(wh: pipeline.Warehouse, year: int) -> dict[str, int]:
    return {str(f): f.stat().st_mtime_ns for f in Path(wh.root).rglob(f"file_year={year}/*.parquet")}


def test_only_changed_years_are_rebuilt(spark, tmp_path):
    original, folder = Path(data_dir("odd")), tmp_path / "published"
    folder.mkdir()
    for name in ("calls_new", "outages_old", "outages_new", "municipality_names"):
        os.symlink(original / f"{name}.parquet", folder / f"{name}.parquet")
    source, wh = SourceFolder(str(folder)), pipeline.Warehouse(str(tmp_path / "warehouse"))
    calls = spark.read.parquet(str(original / "calls_old.parquet"))
    calls.write.parquet(source.calls_old)
    assert changed_years.refresh_changed_years(spark, source, wh) == [2021, 2022, 2023, 2024, 2025, 2026]
    assert changed_years.refresh_changed_years(spark, source, wh) == []

    # Half the calls of a year are withdrawn, so their incidents turn into substitutes.
    kept = (F.col("file_year") != 2023) | (F.crc32("NumOcorrencia") % 2 == 0)
    calls.filter(kept).write.mode("overwrite").parquet(source.calls_old)
    before = {year: written(wh, year) for year in (2022, 2023)}
    assert changed_years.refresh_changed_years(spark, source, wh) == [2023]
    assert written(wh, 2022) == before[2022] and not set(written(wh, 2023)) & set(before[2023])

    refreshed = changed_years.current_model(spark, wh)
    rebuilt = outage_model.model_from_source(spark, source)
    for table in TABLES:
        assert contents(refreshed, table) == contents(rebuilt, table), table
    counts = {r.file_year: (r.incidents, r.outages) for r in changed_years.year_counts(spark, wh).collect()}
    assert sum(n for n, _ in counts.values()) == rebuilt.incident.count()
    assert counts[2023][1] == rebuilt.outage.filter("file_year = 2023").count()
