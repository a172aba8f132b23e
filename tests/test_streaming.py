"""The landing-folder loader stages each arriving yearly file once."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from gridlens.plans import pipeline
from gridlens.sources import utility
from gridlens.sources.tables import SourceFolder
from gridlens.streaming import start_landing_loader

from .conftest import data_dir


def test_landing_loader_stages_new_years_and_keeps_old_ones(spark):
    src = SourceFolder(data_dir("sf0.001"))
    raw = spark.read.schema(utility.CALLS_OLD_SCHEMA).parquet(src.calls_old)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "stream-checkpoint")
    wh = pipeline.Warehouse(os.path.join(root, "warehouse"))
    expected = utility.stage(utility.conform_calls(raw))

    raw.filter(F.col("file_year") == 2021).write.parquet(os.path.join(landing, "2021"))
    start_landing_loader(spark, landing + "/*", "calls_old", wh, ckpt).awaitTermination()
    staged = pipeline.staged_calls(spark, wh)
    assert staged.count() == expected.filter("file_year = 2021").count()

    raw.filter(F.col("file_year") == 2022).write.parquet(os.path.join(landing, "2022"))
    start_landing_loader(spark, landing + "/*", "calls_old", wh, ckpt).awaitTermination()
    staged = pipeline.staged_calls(spark, wh)
    got = {r.file_year: r.n for r in staged.groupBy("file_year").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = {r.file_year: r.n for r in expected.filter("file_year IN (2021, 2022)").groupBy("file_year")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_a_year_in_two_files_keeps_all_rows_and_a_correction_replaces_it(spark):
    src = SourceFolder(data_dir("sf0.001"))
    raw = spark.read.schema(utility.CALLS_OLD_SCHEMA).parquet(src.calls_old).filter("file_year = 2021")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "stream-checkpoint")
    wh = pipeline.Warehouse(os.path.join(root, "warehouse"))
    first = F.pmod(F.hash("NumOcorrencia"), F.lit(2)) == 0
    later = raw.withColumn("DatGeracaoConjuntoDados", F.date_add("DatGeracaoConjuntoDados", 30))
    for name, rows in (("a", raw.filter(first)), ("b", raw.filter(~first)), ("c", later)):
        if name == "c":
            # A delivery that is replaced isn't read again, so its files may be broken by now.
            for file in Path(landing, "a").glob("*.parquet"):
                file.write_bytes(b"broken")
        rows.write.parquet(os.path.join(landing, name))
        start_landing_loader(spark, landing + "/*", "calls_old", wh, ckpt).awaitTermination()
        if name != "a":
            assert pipeline.staged_calls(spark, wh).count() == utility.stage(utility.conform_calls(raw)).count()
