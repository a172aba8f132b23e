"""Refresh the outage model for the file years that changed, and leave the others as they are.

Calls and outages are only linked within a file year, so each year's facts have a folder of their
own. The dimensions cover all years. They are merged from small yearly summaries: the cause texts of
a year, and the latest outage of each grid area. A new cause can shift the ids of others, so incidents
are stored with their cause text and get the ids when they are read.

What each year was built from is recorded last. A run that fails on the way is simply run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import last_by
from gridlens.plans import outage_model as om
from gridlens.plans import pipeline
from gridlens.sources.tables import SourceFolder

RECORD = "source string, file_year int, row_count long, digest string"


def fingerprint(rows: DataFrame, source: str) -> DataFrame:
    """Row count and a digest of the rows of each file year, whatever their order."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
    return rows.groupBy("file_year").agg(F.count(F.lit(1)).alias("row_count"), digest.alias("digest")).select(
        F.lit(source).alias("source"), "file_year", "row_count", "digest")


def source_record(spark: SparkSession, source: SourceFolder) -> set[tuple]:
    """What the published files hold now: a few rows for each file year."""
    lookup = source.municipality_lookup(spark).withColumn("file_year", F.lit(None).cast("int"))
    parts = fingerprint(source.staged_calls(spark), "calls").union(
        fingerprint(source.staged_outages(spark), "outages")).union(fingerprint(lookup, "municipalities"))
    return set(map(tuple, parts.collect()))


def built_record(spark: SparkSession, wh: pipeline.Warehouse) -> set[tuple]:
    """What the tables were built from; nothing before the first run."""
    try:
        return set(map(tuple, spark.read.schema(RECORD).parquet(wh.report("file_years")).collect()))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def rebuild_year(spark: SparkSession, source: SourceFolder, wh: pipeline.Warehouse, year: int,
                 municipality: DataFrame) -> None:
    """Stage one file year again and replace its facts and summaries."""
    pipeline.load_calls_year(spark, source, wh, year)
    pipeline.load_outages_year(spark, source, wh, year)
    of_year = F.col("file_year") == year
    calls = pipeline.staged_calls(spark, wh).filter(of_year)
    outages = pipeline.staged_outages(spark, wh).filter(of_year)
    links = om.link_outages(om.dedup_outages(outages), om.earliest_calls(calls))
    pipeline.replace_year(links, wh.model("linked"), year)
    linked = spark.read.parquet(wh.model("linked")).filter(of_year)
    incidents = om.incidents_with_text(linked, municipality).withColumn("file_year", F.lit(year))
    pipeline.replace_year(incidents, wh.model("incident_text"), year)
    pipeline.replace_year(outages.select("cause_text", "file_year").distinct(), wh.work("cause_texts"), year)
    snapshot = ["area_name", "area_customers", "started_at", "file_year"]
    latest = last_by(outages.filter(F.col("area_id").isNotNull()).select("area_id", *snapshot), ["area_id"],
                     [(c, "first") for c in ("started_at", "area_customers", "area_name")], take=snapshot)
    pipeline.replace_year(latest, wh.work("grid_areas"), year)


def refresh_changed_years(spark: SparkSession, source: SourceFolder, wh: pipeline.Warehouse) -> list[int]:
    """Bring the outage model up to date with the published files; returns the years rebuilt.

    A year counts as changed if any staged row of its calls or outages did, or if it is gone. A
    changed municipality list changes every year. The tables equal those of a full rebuild.
    """
    now, built = source_record(spark, source), built_record(spark, wh)
    changed = {year for _, year, *_ in now ^ built}
    if None in changed:
        changed = {year for _, year, *_ in now | built} - {None}
    if not changed:
        return []
    lookup = source.municipality_lookup(spark)
    municipality = pipeline.write_table(om.build_municipality(lookup), wh.model("municipality"))
    for year in sorted(changed):
        rebuild_year(spark, source, wh, year, municipality)
    pipeline.write_table(om.build_cause(spark.read.parquet(wh.work("cause_texts"))), wh.model("cause"))
    pipeline.write_table(om.build_grid_area(spark.read.parquet(wh.work("grid_areas"))), wh.model("grid_area"))
    record = spark.createDataFrame(sorted(now, key=str), RECORD).coalesce(1)
    record.write.mode("overwrite").parquet(wh.report("file_years"))
    return sorted(changed)


def current_model(spark: SparkSession, wh: pipeline.Warehouse) -> om.OutageModel:
    """The model as last refreshed, for any report."""
    def read(path: str) -> DataFrame:
        return spark.read.parquet(path)

    cause, linked = read(wh.model("cause")), read(wh.model("linked"))
    text_ids = om.cause_text_ids(read(wh.work("cause_texts")), cause)
    incident = om.cause_ids(read(wh.model("incident_text")).join(text_ids, "cause_text", "left"))
    return om.OutageModel(
        pipeline.staged_calls(spark, wh), pipeline.staged_outages(spark, wh),
        municipality=read(wh.model("municipality")), cause=cause, grid_area=read(wh.model("grid_area")), linked=linked, incident=incident,
        outage=om.build_outage(linked))


def year_counts(spark: SparkSession, wh: pipeline.Warehouse) -> DataFrame:
    """Incidents and outages of each file year as last refreshed."""
    def per_year(table: str, name: str) -> DataFrame:
        return spark.read.parquet(wh.model(table)).groupBy("file_year").agg(F.count(F.lit(1)).alias(name))

    return per_year("incident_text", "incidents").join(per_year("linked", "outages"), "file_year", "full") \
        .na.fill(0).orderBy("file_year")
