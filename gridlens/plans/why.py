"""Why do outages happen: cause shares and the service time of each cause.

Complete incidents (started before the end of the last whole year) are grouped on
the upper-cased, space-trimmed cause group and detail, so spelling variants merge.
"Timed" incidents have all three service stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import is_complete, round_half_up
from gridlens.operators import median, quantiles, share_of_total, top_k
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL, OutageModel

STAGES = ("prep_min", "travel_min", "repair_min")


def _complete(model: OutageModel) -> DataFrame:
    inc = model.incident_causes().filter(is_complete("started_at"))
    return inc.withColumn("group_key", F.upper(F.trim("cause_group"))).withColumn(
        "detail_key", F.upper(F.trim("detail")))


def _timed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("prep_min").isNotNull() & F.col("travel_min").isNotNull()
                     & F.col("repair_min").isNotNull())


def _r1(c) -> F.Column:
    return round_half_up(c, 1)


def cause_group_share(model: OutageModel) -> DataFrame:
    """Complete incidents per cause group (NULL is a group) and their share of all."""
    counts = _complete(model).groupBy(F.col("group_key").alias("cause_group")).agg(
        F.count(F.lit(1)).alias("incidents"))
    return share_of_total(counts, "incidents").orderBy(
        F.col("incidents").desc(), F.col("cause_group").asc_nulls_last())


def cause_detail_share(model: OutageModel, n: int = 20) -> DataFrame:
    """Top (group, detail) pairs of complete incidents with a detail; share taken before the limit."""
    inc = _complete(model).filter(F.col("detail").isNotNull())
    counts = inc.groupBy(F.col("group_key").alias("cause_group"), F.col("detail_key").alias("detail")).agg(
        F.count(F.lit(1)).alias("incidents"))
    shared = share_of_total(counts, "incidents")
    return top_k(shared, [F.col("incidents").desc(), F.col("cause_group").asc_nulls_last(),
                          F.col("detail").asc_nulls_last()], n)


def cause_group_duration(model: OutageModel) -> DataFrame:
    """Timed complete incidents per cause group: count, mean and median total, stage means."""
    inc = _timed(_complete(model))
    per = inc.groupBy(F.col("group_key").alias("cause_group")).agg(
        F.count(F.lit(1)).alias("incidents"),
        _r1(F.avg("total_min")).alias("mean_total"),
        _r1(median("total_min")).alias("median_total"),
        _r1(F.avg("prep_min")).alias("mean_prep"),
        _r1(F.avg("travel_min")).alias("mean_travel"),
        _r1(F.avg("repair_min")).alias("mean_repair"))
    return per.orderBy(F.col("median_total").desc_nulls_first(), F.col("cause_group").asc_nulls_last())


def _timed_details(model: OutageModel) -> DataFrame:
    return _timed(_complete(model)).filter(F.col("detail").isNotNull())


def cause_frequency_duration(model: OutageModel, min_n: int = 30, n: int = 20) -> DataFrame:
    """Most frequent timed details (at least ``min_n``) with their median total time."""
    per = _timed_details(model).groupBy(
        F.col("group_key").alias("cause_group"), F.col("detail_key").alias("detail")).agg(
        F.count(F.lit(1)).alias("incidents"), _r1(median("total_min")).alias("median_total"))
    per = per.filter(F.col("incidents") >= min_n)
    return top_k(per, [F.col("incidents").desc(), F.col("median_total").desc_nulls_first(),
                       F.col("cause_group").asc_nulls_last(), F.col("detail").asc_nulls_last()], n)


def cause_stage_breakdown(model: OutageModel, min_n: int = 30) -> DataFrame:
    """Per timed detail (at least ``min_n``): stage means and median total."""
    per = _timed_details(model).groupBy(
        F.col("group_key").alias("cause_group"), F.col("detail_key").alias("detail")).agg(
        F.count(F.lit(1)).alias("incidents"),
        _r1(F.avg("prep_min")).alias("mean_prep"),
        _r1(F.avg("travel_min")).alias("mean_travel"),
        _r1(F.avg("repair_min")).alias("mean_repair"),
        _r1(median("total_min")).alias("median_total"))
    return per.filter(F.col("incidents") >= min_n).orderBy(
        F.col("median_total").desc_nulls_first(), "cause_group", "detail")


def cause_duration_tail(model: OutageModel, min_n: int = 30) -> DataFrame:
    """Per timed detail (at least ``min_n``): mean, P50, P75 and P90 of total time."""
    per = _timed_details(model).groupBy(
        F.col("group_key").alias("cause_group"), F.col("detail_key").alias("detail")).agg(
        F.count(F.lit(1)).alias("incidents"),
        _r1(F.avg("total_min")).alias("mean_total"),
        quantiles("total_min", [0.5, 0.75, 0.9]).alias("_q"))
    return per.filter(F.col("incidents") >= min_n).select(
        "cause_group", "detail", "incidents", "mean_total",
        _r1(F.col("_q")[0]).alias("p50"), _r1(F.col("_q")[1]).alias("p75"),
        _r1(F.col("_q")[2]).alias("p90"),
    ).orderBy(F.col("p50").desc_nulls_first(), "cause_group", "detail")


def cause_value_counts(model: OutageModel, n_details: int = 10) -> DataFrame:
    """Frequency tables over all incidents: cause groups as stored (no NULL), and the
    ``n_details`` most common details (NULL counted as a value).

    Both tables come from one aggregation with two grouping sets, so the incidents are
    read once.
    """
    from pyspark.sql import Window

    inc = model.incident_causes()
    sets = inc.groupingSets([["cause_group"], ["detail"]], "cause_group", "detail").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
    # grouping_id 1 = grouped by cause_group (detail rolled up), 2 = grouped by detail.
    long = sets.select(
        F.when(F.col("_gid") == 1, F.lit("group")).otherwise(F.lit("detail")).alias("kind"),
        F.when(F.col("_gid") == 1, F.col("cause_group")).otherwise(F.col("detail")).alias("value"),
        "count")
    long = long.filter((F.col("kind") == "detail") | F.col("value").isNotNull())
    w = Window.partitionBy("kind").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    ranked = long.withColumn("_r", F.row_number().over(w))
    return ranked.filter((F.col("kind") == "group") | (F.col("_r") <= n_details)).select("kind", "value", "count")


__all__ = [
    "cause_detail_share", "cause_duration_tail", "cause_frequency_duration", "cause_group_duration",
    "cause_group_share", "cause_stage_breakdown", "cause_value_counts",
]


# Reference SQL of the reports above (DuckDB), for the tests.

CAUSE_GROUP_SHARE_SQL = OUTAGE_MODEL_SQL + """
SELECT upper(trim(cause_group)) AS cause_group, count(*) AS incidents,
       CAST(round(CAST(100.0 * count(*) / sum(count(*)) OVER () AS DECIMAL(38,9)), 2) AS DOUBLE) AS pct
FROM incident_causes WHERE started_at < TIMESTAMP '2026-01-01'
GROUP BY 1 ORDER BY incidents DESC, cause_group NULLS LAST
"""

CAUSE_DETAIL_SHARE_SQL = OUTAGE_MODEL_SQL + """
SELECT upper(trim(cause_group)) AS cause_group, upper(trim(detail)) AS detail, count(*) AS incidents,
       CAST(round(CAST(100.0 * count(*) / sum(count(*)) OVER () AS DECIMAL(38,9)), 2) AS DOUBLE) AS pct
FROM incident_causes WHERE started_at < TIMESTAMP '2026-01-01' AND detail IS NOT NULL
GROUP BY 1, 2 ORDER BY incidents DESC, cause_group NULLS LAST, detail NULLS LAST LIMIT 20
"""

CAUSE_GROUP_DURATION_SQL = OUTAGE_MODEL_SQL + """
SELECT upper(trim(cause_group)) AS cause_group, count(*) AS incidents,
       CAST(round(CAST(avg(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_total, CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total,
       CAST(round(CAST(avg(prep_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_prep, CAST(round(CAST(avg(travel_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_travel,
       CAST(round(CAST(avg(repair_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_repair
FROM incident_causes WHERE started_at < TIMESTAMP '2026-01-01' AND prep_min IS NOT NULL AND travel_min IS NOT NULL AND repair_min IS NOT NULL
GROUP BY 1 ORDER BY median_total DESC NULLS FIRST, cause_group NULLS LAST
"""

CAUSE_FREQUENCY_DURATION_SQL = OUTAGE_MODEL_SQL + """
SELECT upper(trim(cause_group)) AS cause_group, upper(trim(detail)) AS detail, count(*) AS incidents,
       CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total
FROM incident_causes WHERE started_at < TIMESTAMP '2026-01-01' AND prep_min IS NOT NULL AND travel_min IS NOT NULL AND repair_min IS NOT NULL AND detail IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30
ORDER BY incidents DESC, median_total DESC NULLS FIRST, cause_group NULLS LAST, detail NULLS LAST LIMIT 20
"""

CAUSE_STAGE_BREAKDOWN_SQL = OUTAGE_MODEL_SQL + """
SELECT upper(trim(cause_group)) AS cause_group, upper(trim(detail)) AS detail, count(*) AS incidents,
       CAST(round(CAST(avg(prep_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_prep, CAST(round(CAST(avg(travel_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_travel,
       CAST(round(CAST(avg(repair_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_repair, CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total
FROM incident_causes WHERE started_at < TIMESTAMP '2026-01-01' AND prep_min IS NOT NULL AND travel_min IS NOT NULL AND repair_min IS NOT NULL AND detail IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30 ORDER BY median_total DESC NULLS FIRST, cause_group, detail
"""

CAUSE_DURATION_TAIL_SQL = OUTAGE_MODEL_SQL + """
SELECT upper(trim(cause_group)) AS cause_group, upper(trim(detail)) AS detail, count(*) AS incidents,
       CAST(round(CAST(avg(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_total,
       CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS p50,
       CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.75) AS DECIMAL(38,9)), 1) AS DOUBLE) AS p75,
       CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.9) AS DECIMAL(38,9)), 1) AS DOUBLE) AS p90
FROM incident_causes WHERE started_at < TIMESTAMP '2026-01-01' AND prep_min IS NOT NULL AND travel_min IS NOT NULL AND repair_min IS NOT NULL AND detail IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30 ORDER BY p50 DESC NULLS FIRST, cause_group, detail
"""


CAUSE_VALUE_COUNTS_SQL = OUTAGE_MODEL_SQL + """
SELECT 'group' AS kind, cause_group AS value, count(*) AS count FROM incident_causes
WHERE cause_group IS NOT NULL GROUP BY cause_group
UNION ALL
SELECT * FROM (SELECT 'detail', detail, count(*) AS n FROM incident_causes GROUP BY detail
               ORDER BY n DESC, detail NULLS LAST LIMIT 10)
"""
