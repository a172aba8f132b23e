"""When do outages happen: month, hour and year patterns of the outage fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import in_years, round_half_up
from gridlens.operators import top_k
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL, OutageModel


def _outages_in_years(model: OutageModel, first: int, last: int) -> DataFrame:
    return model.outage.filter(in_years(F.year("started_at"), first, last))


def outages_by_month(model: OutageModel, first_year: int = config.FIRST_YEAR,
                     last_year: int = config.LAST_YEAR) -> DataFrame:
    """Outages per month of year, starts within the whole years."""
    out = _outages_in_years(model, first_year, last_year)
    return (out.groupBy(F.month("started_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("outages")).orderBy("month"))


def outages_by_hour(model: OutageModel) -> DataFrame:
    """Outages per hour of day, any year, dated outages only."""
    out = model.outage.filter(F.col("started_at").isNotNull())
    return (out.groupBy(F.hour("started_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("outages")).orderBy("hour"))


def outages_by_year_month(model: OutageModel) -> DataFrame:
    """Outages per calendar year and month, dated outages only."""
    out = model.outage.filter(F.col("started_at").isNotNull())
    return (out.groupBy(F.year("started_at").alias("year"), F.month("started_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("outages")).orderBy("year", "month"))


def monthly_impact(model: OutageModel, first_year: int = config.FIRST_YEAR,
                   last_year: int = config.LAST_YEAR) -> DataFrame:
    """Outages, customers affected and customers per outage by month of year."""
    out = _outages_in_years(model, first_year, last_year)
    per = out.groupBy(F.month("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum("customers").cast("bigint").alias("customers"))
    return per.select(
        "month", "outages", "customers",
        round_half_up(F.col("customers").cast("decimal(38,6)") / F.col("outages"), 1).alias("per_outage"),
    ).orderBy("month")


def _outages_with_cause(model: OutageModel, first_year: int, last_year: int) -> DataFrame:
    causes = model.incident_causes().select("incident_key", "cause_group")
    return _outages_in_years(model, first_year, last_year).join(causes, "incident_key", "left")


def causes_in_month(model: OutageModel, month: int = 10, first_year: int = config.FIRST_YEAR,
                    last_year: int = config.LAST_YEAR) -> DataFrame:
    """Outages per cause group (as stored, NULL kept) in one month of year."""
    out = _outages_with_cause(model, first_year, last_year).filter(F.month("started_at") == month)
    counts = out.groupBy("cause_group").agg(F.count(F.lit(1)).alias("outages"))
    return counts.orderBy(F.col("outages").desc(), F.col("cause_group").asc_nulls_last())


def impact_by_cause(model: OutageModel, first_year: int = config.FIRST_YEAR,
                    last_year: int = config.LAST_YEAR) -> DataFrame:
    """Outages and mean customers affected per cause group (as stored, NULL kept)."""
    out = _outages_with_cause(model, first_year, last_year)
    per = out.groupBy("cause_group").agg(
        F.count(F.lit(1)).alias("outages"),
        round_half_up(F.avg(F.col("customers").cast("decimal(18,6)")), 1).alias("mean_customers"))
    return per.orderBy(F.col("mean_customers").desc_nulls_first(), F.col("cause_group").asc_nulls_last())


def largest_outages(model: OutageModel, month: int = 10, n: int = 20,
                    first_year: int = config.FIRST_YEAR, last_year: int = config.LAST_YEAR) -> DataFrame:
    """The largest single outages of one month of year, with cause group and start year."""
    out = _outages_with_cause(model, first_year, last_year).filter(F.month("started_at") == month)
    sel = out.select("order_no", "file_year", "customers", "cause_group",
                     F.year("started_at").alias("year"))
    return top_k(sel, [F.col("customers").desc_nulls_first(), F.col("order_no").asc_nulls_last(),
                       F.col("file_year").asc()], n)


def monthly_call_series(model: OutageModel, first_year: int = config.FIRST_YEAR,
                        last_year: int = config.LAST_YEAR) -> DataFrame:
    """Staged calls per calendar month (first day of the month), whole file years."""
    calls = model.staged_calls.filter(in_years("file_year", first_year, last_year)
                                      & F.col("started_at").isNotNull())
    return (calls.groupBy(F.trunc(F.to_date("started_at"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("calls")).orderBy("month_start"))


def monthly_call_labels(model: OutageModel) -> DataFrame:
    """Staged calls per 'YYYY-MM' label, every file year, dated calls only."""
    calls = model.staged_calls.filter(F.col("started_at").isNotNull())
    return (calls.groupBy(F.date_format("started_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("calls")).orderBy("month"))


# Reference SQL of the reports above (DuckDB), for the tests.

OUTAGES_BY_MONTH_SQL = OUTAGE_MODEL_SQL + """
SELECT CAST(month(started_at) AS INTEGER) AS month, count(*) AS outages FROM outage
WHERE year(started_at) BETWEEN 2021 AND 2025 GROUP BY 1 ORDER BY 1
"""

OUTAGES_BY_HOUR_SQL = OUTAGE_MODEL_SQL + """
SELECT CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS outages FROM outage
WHERE started_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""

OUTAGES_BY_YEAR_MONTH_SQL = OUTAGE_MODEL_SQL + """
SELECT CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month,
       count(*) AS outages
FROM outage WHERE started_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_IMPACT_SQL = OUTAGE_MODEL_SQL + """
SELECT CAST(month(started_at) AS INTEGER) AS month, count(*) AS outages,
       CAST(sum(customers) AS BIGINT) AS customers,
       CAST(round(CAST(CAST(sum(customers) AS DECIMAL(38,6)) / count(*) AS DECIMAL(38,9)), 1) AS DOUBLE) AS per_outage
FROM outage WHERE year(started_at) BETWEEN 2021 AND 2025 GROUP BY 1 ORDER BY 1
"""

CAUSES_IN_MONTH_SQL = OUTAGE_MODEL_SQL + """
SELECT c.cause_group, count(*) AS outages
FROM outage o LEFT JOIN incident_causes c USING (incident_key)
WHERE year(o.started_at) BETWEEN 2021 AND 2025 AND month(o.started_at) = 10
GROUP BY c.cause_group ORDER BY outages DESC, cause_group NULLS LAST
"""

IMPACT_BY_CAUSE_SQL = OUTAGE_MODEL_SQL + """
SELECT c.cause_group, count(*) AS outages, CAST(round(CAST(avg(o.customers) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_customers
FROM outage o LEFT JOIN incident_causes c USING (incident_key)
WHERE year(o.started_at) BETWEEN 2021 AND 2025
GROUP BY c.cause_group ORDER BY mean_customers DESC NULLS FIRST, cause_group NULLS LAST
"""

LARGEST_OUTAGES_SQL = OUTAGE_MODEL_SQL + """
SELECT o.order_no, o.file_year, o.customers, c.cause_group, CAST(year(o.started_at) AS INTEGER) AS year
FROM outage o LEFT JOIN incident_causes c USING (incident_key)
WHERE year(o.started_at) BETWEEN 2021 AND 2025 AND month(o.started_at) = 10
ORDER BY o.customers DESC NULLS FIRST, o.order_no NULLS LAST, o.file_year LIMIT 20
"""

MONTHLY_CALL_SERIES_SQL = OUTAGE_MODEL_SQL + """
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month_start, count(*) AS calls
FROM staged_calls WHERE file_year BETWEEN 2021 AND 2025 AND started_at IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


CAUSES_IN_MARCH_SQL = CAUSES_IN_MONTH_SQL.replace("month(o.started_at) = 10", "month(o.started_at) = 3")

MONTHLY_CALL_LABELS_SQL = OUTAGE_MODEL_SQL + """
SELECT strftime(started_at, '%Y-%m') AS month, count(*) AS calls FROM staged_calls
WHERE started_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""
