"""Stage yearly utility files as they land in a folder.

The regulator republishes a yearly file whenever it corrects it, and late records
mean reloading that year. This loader watches a landing folder with Structured
Streaming. A ledger beside the staged tables says which file years each landed file
has rows of, and of which delivery. Every micro-batch adds its files to it. The years
that it touches are staged again from the files of their latest delivery, and no other
file is read. The stream's checkpoint records which files were already seen, so a
restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens import config
from gridlens.plans.pipeline import Warehouse, replace_year
from gridlens.sources import utility

GENERATED = "DatGeracaoConjuntoDados"
_LAYOUTS = {
    "calls_old": (utility.CALLS_OLD_SCHEMA, utility.conform_calls, "calls"),
    "calls_new": (utility.CALLS_NEW_SCHEMA, utility.conform_calls, "calls"),
    "outages_old": (utility.OUTAGES_OLD_SCHEMA, utility.conform_outages, "outages"),
    "outages_new": (utility.OUTAGES_NEW_SCHEMA, utility.conform_outages, "outages"),
}


def stage_batch(batch: DataFrame, layout: str, wh: Warehouse, pattern: str = config.AGENT_PATTERN) -> list[int]:
    """Stage the file years that a micro-batch brings rows of; returns these years.

    ``batch`` has the rows as published and the ``file`` of each. A year can arrive in several files
    and batches. Of a year delivered again, only the rows of the latest generation date count.
    """
    spark = batch.sparkSession
    schema, conform, table = _LAYOUTS[layout]
    ledger = wh.report(f"landed_{layout}")
    # One row for each file, year and delivery. A repeated batch adds the same rows again.
    batch.filter("file_year is not null").select("file", "file_year", GENERATED).distinct() \
        .write.mode("append").parquet(ledger)
    landed = spark.read.parquet(ledger).select("file", "file_year", GENERATED).distinct()
    years = sorted(r[0] for r in batch.select("file_year").distinct().collect() if r[0] is not None)
    for year in years:
        of_year = landed.filter(F.col("file_year") == year)
        latest = of_year.agg(F.max(GENERATED)).first()[0]
        files = [r.file for r in of_year.filter(F.col(GENERATED).eqNullSafe(F.lit(latest))).collect()]
        rows = spark.read.schema(schema).parquet(*files).withColumn("file_year", F.col("file_year").cast("int"))
        delivered = rows.filter((F.col("file_year") == year) & F.col(GENERATED).eqNullSafe(F.lit(latest)))
        replace_year(utility.stage(conform(delivered), pattern), wh.staging(table), year)
    return years


def start_landing_loader(spark: SparkSession, landing_dir: str, layout: str, wh: Warehouse,
                         checkpoint: str, available_now: bool = True,
                         pattern: str = config.AGENT_PATTERN) -> StreamingQuery:
    """Start a stream that stages every file arriving in ``landing_dir``.

    ``layout`` names the published layout of the folder's files (``calls_old``,
    ``calls_new``, ``outages_old`` or ``outages_new``). With ``available_now`` the
    stream stages what is there and stops; otherwise it keeps watching.
    """
    schema = _LAYOUTS[layout][0]
    stream = spark.readStream.schema(schema).parquet(landing_dir).withColumns(
        {"file_year": F.col("file_year").cast("int"), "file": F.col("_metadata.file_path")})
    writer = stream.writeStream.foreachBatch(
        lambda batch, _batch_id: stage_batch(batch, layout, wh, pattern)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
