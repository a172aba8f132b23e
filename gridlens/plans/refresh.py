"""A whole refresh: load every yearly file, rebuild both models, check them, then publish.

Each run writes its tables to a release folder of its own, so the tables in use are never
touched. A release counts as published once its report is in the shared ``reports`` table,
which is written last. A run that fails on the way leaves the previous release current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans import pipeline, quality
from gridlens.sources.tables import SourceFolder


class BrokenConstraints(ValueError):
    """Rebuilt tables that break the rules of the model."""


def _reports(root: str) -> str:
    return f"{root.rstrip('/')}/reports"


def _figures(df: DataFrame, report: str, item, measures: list[str]) -> DataFrame:
    """One row per measure of every row of ``df``."""
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value")) for m in measures]
    return df.select(F.lit(report).alias("report"), item.alias("item"), F.inline(F.array(*rows)))


def full_refresh(spark: SparkSession, source: SourceFolder, root: str) -> DataFrame:
    """Load, rebuild, check and publish under ``root``; returns the run's report as written.

    The report has the load audit of every yearly file, the link audit, the row count of every
    table and the number of broken constraints. Any broken constraint fails the run before it
    is published.
    """
    release = uuid.uuid4().hex
    wh = pipeline.Warehouse(f"{root.rstrip('/')}/releases/{release}")
    audits = pipeline.load_all_calls(spark, source, wh).unionByName(pipeline.load_all_outages(spark, source, wh))
    pipeline.load_all_weather(spark, source, wh)
    model = pipeline.rebuild_outage_model(spark, wh, source.municipality_lookup(spark))
    weather = pipeline.rebuild_weather_model(spark, wh, source.coords(spark))

    broken = quality.check_constraints(model, weather).filter("violations > 0").collect()
    if broken:
        raise BrokenConstraints(", ".join(f"{r.rule}: {r.violations}" for r in broken))
    links = quality.link_audit(model).drop("match_pct")
    figures = [
        _figures(audits, "load_audit", F.concat_ws(" ", "source", "file_year"), ["rows_read", "rows_kept", "rows_cut"]),
        _figures(links, "link_audit", F.lit("outage"), links.columns),
        _figures(pipeline.table_counts(model, weather), "table_counts", F.col("table_name"), ["row_count"]),
        spark.sql("select 'check_constraints' report, 'all' item, 'violations' measure, 0L value"),
    ]
    report = figures[0]
    for more in figures[1:]:
        report = report.unionByName(more)
    report.select(F.lit(release).alias("release"), F.current_timestamp().alias("published_at"), "*") \
        .coalesce(1).write.mode("append").parquet(_reports(root))
    return spark.read.parquet(_reports(root)).filter(F.col("release") == release) \
        .select("report", "item", "measure", "value")


def current_release(spark: SparkSession, root: str) -> pipeline.Warehouse:
    """The tables of the latest published refresh under ``root``."""
    latest = spark.read.parquet(_reports(root)).agg(F.max_by("release", "published_at")).first()[0]
    return pipeline.Warehouse(f"{root.rstrip('/')}/releases/{latest}")
