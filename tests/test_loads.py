"""Yearly loads: complete whatever the layout, and safe when they fail."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.plans import pipeline
from gridlens.sources.tables import SourceFolder

from .conftest import data_dir


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_rows_of_the_new_layout_load_under_an_old_year(spark):
    given, root = SourceFolder(data_dir("sf0.001")), new_folder()
    spark.read.parquet(given.calls_old).write.parquet(os.path.join(root, "calls_old.parquet"))
    spark.read.parquet(given.calls_new).withColumn("file_year", F.lit(2025)).write.parquet(
        os.path.join(root, "calls_new.parquet"))
    source, wh = SourceFolder(root), pipeline.Warehouse(new_folder())
    pipeline.load_calls_year(spark, source, wh, 2025)
    expected = source.staged_calls(spark).filter("file_year = 2025").count()
    old = given.staged_calls(spark).filter("file_year = 2025").count()
    assert pipeline.staged_calls(spark, wh).count() == expected > old


def test_a_failed_reload_keeps_the_year_and_an_empty_one_clears_it(spark):
    table = os.path.join(new_folder(), "table")
    rows = spark.range(10).withColumn("file_year", F.lit(2021))
    pipeline.replace_year(rows, table, 2021)
    broken = rows.withColumn("id", F.when(F.col("id") == 9, F.raise_error(F.lit("broken file"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="broken file"):
        pipeline.replace_year(broken, table, 2021)
    assert spark.read.parquet(table).count() == 10
    pipeline.replace_year(rows.filter("id < 0"), table, 2021)
    assert spark.read.schema("id long, file_year int").parquet(table).count() == 0


def test_an_archive_without_a_year_in_its_name_fails(spark):
    lines = spark.createDataFrame([("2021.zip",), ("latest.zip",)], "archive string")
    with pytest.raises(ValueError, match="latest.zip"):
        pipeline.weather_years(lines)
