"""The flat CSV file of calls that analysts share.

One record per staged call, with a header line. Every value is quoted, so commas, quotes and
line breaks inside a text survive; empty text and NULL are the same in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import minutes_between
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL
from gridlens.sources.utility import STAGED_CALL_TYPES

COLUMNS = ("incident_no", "file_year", "municipality_id", "area_id", "started_at", "ended_at", "channel",
           "cause_text", "prep_min", "travel_min", "repair_min")
# A record may span lines, so one task reads a whole part file. This bounds its size.
RECORDS_PER_PART = 1_000_000

_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_incident_file(staged_calls: DataFrame, path: str) -> None:
    """Write the staged calls as CSV; fails if ``path`` exists."""
    staged_calls.select(*COLUMNS).write.options(**_FORMAT, quoteAll=True, emptyValue="",
                                                maxRecordsPerFile=RECORDS_PER_PART).csv(path)


def read_incident_file(spark: SparkSession, path: str) -> DataFrame:
    """The records with their declared types, the minutes from start to end, and the month of
    start as 'YYYY-MM'. A malformed record fails the read."""
    schema = ", ".join(f"{c} {STAGED_CALL_TYPES[c].dataType.simpleString()}" for c in COLUMNS)
    rows = spark.read.options(**_FORMAT, multiLine=True, mode="FAILFAST").schema(schema).csv(path)
    return rows.withColumn("duration_min", minutes_between("started_at", "ended_at")) \
        .withColumn("month", F.date_format("started_at", "yyyy-MM"))


# Reference SQL (DuckDB), for the tests.
READ_INCIDENT_FILE_SQL = OUTAGE_MODEL_SQL + """
SELECT nullif(incident_no, '') AS incident_no, file_year, nullif(municipality_id, '') AS municipality_id,
       nullif(area_id, '') AS area_id, started_at, ended_at, nullif(channel, '') AS channel,
       nullif(cause_text, '') AS cause_text, prep_min, travel_min, repair_min,
       (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS duration_min, strftime(started_at, '%Y-%m') AS month
FROM staged_calls
"""
