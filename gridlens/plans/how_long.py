"""How long does service take: preparation, travel and repair minutes of incidents.

Each stage is summarised over its own non-NULL values; ``total_min`` is NULL when
any stage is. Incidents of the last, partial file carry no stage times, and the
reports that count all incidents still count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import round_half_up
from gridlens.operators import median, quantiles, top_k
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL, OutageModel

STAGES = ("prep", "travel", "repair")


def _r1(c) -> F.Column:
    return round_half_up(c, 1)


def _known(df: DataFrame) -> DataFrame:
    return df.filter(F.col("municipality_id") != config.SENTINEL_ID)


def _with_prep(model: OutageModel) -> DataFrame:
    return model.incident.filter(F.col("prep_min").isNotNull())


def _named_municipality(df: DataFrame, model: OutageModel) -> DataFrame:
    names = model.municipality.select("municipality_id", F.col("name").alias("municipality"))
    return df.join(names, "municipality_id", "left")


def _named_area(df: DataFrame, model: OutageModel) -> DataFrame:
    names = model.grid_area.select("area_id", F.col("name").alias("grid_area"))
    return df.join(names, "area_id", "left")


def incident_durations(model: OutageModel, n: int = 20) -> DataFrame:
    """Service times of the ``n`` smallest incident keys that have a prep time."""
    rows = _named_municipality(_with_prep(model), model).select(
        "incident_key", "municipality", "prep_min", "travel_min", "repair_min", "total_min")
    return top_k(rows, [F.col("incident_key").asc()], n)


def stage_summary(model: OutageModel) -> DataFrame:
    """Mean and median of each stage over all incidents."""
    inc = model.incident
    aggs = []
    for s in STAGES:
        aggs += [_r1(F.avg(f"{s}_min")).alias(f"mean_{s}"), _r1(median(f"{s}_min")).alias(f"median_{s}")]
    return inc.agg(*aggs)


def municipality_median(model: OutageModel) -> DataFrame:
    """Per known municipality: all incidents and median total time (NULL if none timed)."""
    per = _named_municipality(_known(model.incident), model).groupBy("municipality_id", "municipality").agg(
        F.count(F.lit(1)).alias("incidents"), _r1(median("total_min")).alias("median_total"))
    return per.orderBy(F.col("median_total").desc_nulls_first(), "municipality_id")


def area_median(model: OutageModel, min_n: int = 30) -> DataFrame:
    """Per grid area (id and name), incidents with a prep time: count and median total."""
    per = _named_area(_with_prep(model), model).groupBy("area_id", "grid_area").agg(
        F.count(F.lit(1)).alias("incidents"), _r1(median("total_min")).alias("median_total"))
    return per.filter(F.col("incidents") >= min_n).orderBy(
        F.col("median_total").desc_nulls_first(), "area_id")


def stage_shares(model: OutageModel) -> DataFrame:
    """Over incidents with a prep time: stage means and medians, and each stage's share
    of the summed total time."""
    inc = _with_prep(model)
    aggs = [F.count(F.lit(1)).alias("incidents")]
    for s in (*STAGES, "total"):
        aggs += [_r1(F.avg(f"{s}_min")).alias(f"mean_{s}"), _r1(median(f"{s}_min")).alias(f"median_{s}")]
    sums = [F.sum(f"{s}_min").alias(f"_sum_{s}") for s in (*STAGES, "total")]
    one = inc.agg(*aggs, *sums)
    shares = [_r1(F.try_divide(F.col(f"_sum_{s}") * F.lit(100), F.col("_sum_total"))).alias(f"share_{s}")
              for s in STAGES]
    keep = [c for c in one.columns if not c.startswith("_sum_")]
    return one.select(*keep, *shares)


def yearly_stage_trend(model: OutageModel) -> DataFrame:
    """Per file year (the key's last four characters), incidents with a prep time:
    medians of each stage and of total, and mean total."""
    inc = _with_prep(model).withColumn("file_year", F.right("incident_key", F.lit(4)).try_cast("int"))
    aggs = [F.count(F.lit(1)).alias("incidents")]
    aggs += [_r1(median(f"{s}_min")).alias(f"median_{s}") for s in (*STAGES, "total")]
    aggs.append(_r1(F.avg("total_min")).alias("mean_total"))
    return inc.groupBy("file_year").agg(*aggs).orderBy("file_year")


def _slowest(df: DataFrame, keys: list[str], min_n: int, n: int) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("incidents")]
    aggs += [_r1(median(f"{s}_min")).alias(f"median_{s}") for s in (*STAGES, "total")]
    aggs.append(_r1(F.avg("total_min")).alias("mean_total"))
    per = df.groupBy(*keys).agg(*aggs).filter(F.col("incidents") >= min_n)
    return top_k(per, [F.col("median_total").desc_nulls_first(), F.col(keys[0]).asc()], n)


def slowest_municipalities(model: OutageModel, min_n: int = 30, n: int = 20) -> DataFrame:
    """Known municipalities with the longest median total time (all their incidents)."""
    return _slowest(_named_municipality(_known(model.incident), model),
                    ["municipality_id", "municipality"], min_n, n)


def slowest_areas(model: OutageModel, min_n: int = 30, n: int = 20) -> DataFrame:
    """Grid areas with the longest median total time, incidents with a prep time."""
    return _slowest(_named_area(_with_prep(model), model), ["area_id", "grid_area"], min_n, n)


def describe_durations(model: OutageModel) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of each stage and total."""
    inc = model.incident
    fields = [f"{s}_min" for s in (*STAGES, "total")]
    aggs = []
    for f in fields:
        c = F.col(f).cast("double")
        aggs += [F.count(f).alias(f"{f}__count"), F.avg(c).alias(f"{f}__mean"),
                 F.stddev_samp(c).alias(f"{f}__stddev"), F.min(c).alias(f"{f}__min"),
                 quantiles(f, [0.25, 0.5, 0.75]).alias(f"{f}__q"), F.max(c).alias(f"{f}__max")]
    one = inc.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("field"), F.col(f"{f}__count").alias("count"),
                     F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__stddev").alias("stddev"),
                     F.col(f"{f}__min").alias("min"), F.col(f"{f}__q")[0].alias("q1"),
                     F.col(f"{f}__q")[1].alias("median"), F.col(f"{f}__q")[2].alias("q3"),
                     F.col(f"{f}__max").alias("max")) for f in fields]
    return one.select(F.inline(F.array(*rows)))


def duration_by_group(model: OutageModel) -> DataFrame:
    """Total time per non-NULL cause group (as stored): count, mean, median, min, max."""
    inc = model.incident_causes().filter(F.col("cause_group").isNotNull() & F.col("total_min").isNotNull())
    t = F.col("total_min").cast("double")
    per = inc.groupBy("cause_group").agg(
        F.count(F.lit(1)).alias("count"), F.avg(t).alias("mean"), median("total_min").alias("median"),
        F.min(t).alias("min"), F.max(t).alias("max"))
    return per.orderBy(F.col("median").desc_nulls_first(), "cause_group")


def approx_area_service_quantiles(model: OutageModel, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of total time per grid area, for groups too large to buffer.

    Each quantile is a value of the group whose rank is within ``1/accuracy`` of the
    group's size of the exact rank; the incident count is exact.
    """
    inc = model.incident.filter(F.col("total_min").isNotNull())
    per = inc.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.percentile_approx(F.col("total_min").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return per.select("area_id", "incidents", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3")).orderBy("area_id")



def monthly_worse_ranking(model: OutageModel, first_year: int = config.FIRST_YEAR,
                          last_year: int = config.LAST_YEAR) -> DataFrame:
    """Calendar months that are systematically slow to serve.

    Over timed incidents that started in the whole years: the median total time of each
    (year, month) is compared with that year's median over all its incidents and ranked
    among the year's months (1 = slowest; equal medians share a rank). Per month: the
    years seen, the years in which the month was slower than its year, the mean rank, and
    the pooled median. Months that are slower in most years come first.
    """
    from pyspark.sql import Window

    inc = model.incident.filter(F.col("total_min").isNotNull()
                                & F.year("started_at").between(first_year, last_year)).select(
        F.year("started_at").alias("year"), F.month("started_at").alias("month"), "total_min")
    per_month = inc.groupBy("year", "month").agg(median("total_min").alias("_m"))
    per_year = inc.groupBy("year").agg(median("total_min").alias("_y"))
    w = Window.partitionBy("year").orderBy(F.col("_m").desc())
    ranked = per_month.join(per_year, "year").withColumn("_rank", F.rank().over(w))
    pooled = inc.groupBy("month").agg(median("total_min").alias("_pooled"), F.count(F.lit(1)).alias("incidents"))
    per = ranked.groupBy("month").agg(
        F.count(F.lit(1)).alias("years"),
        F.count_if(F.col("_m") > F.col("_y")).alias("years_slower"),
        _r1(F.avg("_rank")).alias("mean_rank"))
    return per.join(pooled, "month").select(
        "month", "years", "years_slower", "mean_rank", "incidents",
        _r1("_pooled").alias("median_total")).orderBy(
        F.col("years_slower").desc(), F.col("mean_rank").asc(), "month")


# Reference SQL of the reports above (DuckDB), for the tests.

INCIDENT_DURATIONS_SQL = OUTAGE_MODEL_SQL + """
SELECT i.incident_key, m.name AS municipality, i.prep_min, i.travel_min, i.repair_min, i.total_min
FROM incident i LEFT JOIN municipality m USING (municipality_id)
WHERE i.prep_min IS NOT NULL ORDER BY i.incident_key LIMIT 20
"""

STAGE_SUMMARY_SQL = OUTAGE_MODEL_SQL + """
SELECT CAST(round(CAST(avg(prep_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_prep, CAST(round(CAST(quantile_cont(CAST(prep_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_prep,
       CAST(round(CAST(avg(travel_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_travel, CAST(round(CAST(quantile_cont(CAST(travel_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_travel,
       CAST(round(CAST(avg(repair_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_repair, CAST(round(CAST(quantile_cont(CAST(repair_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_repair
FROM incident
"""

MUNICIPALITY_MEDIAN_SQL = OUTAGE_MODEL_SQL + """
SELECT i.municipality_id, m.name AS municipality, count(*) AS incidents,
       CAST(round(CAST(quantile_cont(CAST(i.total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total
FROM incident i JOIN municipality m USING (municipality_id)
WHERE i.municipality_id <> '0000000'
GROUP BY 1, 2 ORDER BY median_total DESC NULLS FIRST, municipality_id
"""

AREA_MEDIAN_SQL = OUTAGE_MODEL_SQL + """
SELECT i.area_id, g.name AS grid_area, count(*) AS incidents, CAST(round(CAST(quantile_cont(CAST(i.total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total
FROM incident i LEFT JOIN grid_area g USING (area_id)
WHERE i.prep_min IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30 ORDER BY median_total DESC NULLS FIRST, area_id
"""

STAGE_SHARES_SQL = OUTAGE_MODEL_SQL + """
SELECT count(*) AS incidents,
       CAST(round(CAST(avg(prep_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_prep, CAST(round(CAST(quantile_cont(CAST(prep_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_prep,
       CAST(round(CAST(avg(travel_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_travel, CAST(round(CAST(quantile_cont(CAST(travel_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_travel,
       CAST(round(CAST(avg(repair_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_repair, CAST(round(CAST(quantile_cont(CAST(repair_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_repair,
       CAST(round(CAST(avg(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_total, CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total,
       CAST(round(CAST(100 * sum(prep_min) / sum(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS share_prep,
       CAST(round(CAST(100 * sum(travel_min) / sum(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS share_travel,
       CAST(round(CAST(100 * sum(repair_min) / sum(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS share_repair
FROM incident WHERE prep_min IS NOT NULL
"""

YEARLY_STAGE_TREND_SQL = OUTAGE_MODEL_SQL + """
SELECT CAST(right(incident_key, 4) AS INTEGER) AS file_year, count(*) AS incidents,
       CAST(round(CAST(quantile_cont(CAST(prep_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_prep, CAST(round(CAST(quantile_cont(CAST(travel_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_travel,
       CAST(round(CAST(quantile_cont(CAST(repair_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_repair, CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total,
       CAST(round(CAST(avg(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_total
FROM incident WHERE prep_min IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SLOWEST_MUNICIPALITIES_SQL = OUTAGE_MODEL_SQL + """
SELECT i.municipality_id, m.name AS municipality, count(*) AS incidents,
       CAST(round(CAST(quantile_cont(CAST(prep_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_prep, CAST(round(CAST(quantile_cont(CAST(travel_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_travel,
       CAST(round(CAST(quantile_cont(CAST(repair_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_repair, CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total,
       CAST(round(CAST(avg(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_total
FROM incident i JOIN municipality m USING (municipality_id)
WHERE i.municipality_id <> '0000000'
GROUP BY 1, 2 HAVING count(*) >= 30 ORDER BY median_total DESC NULLS FIRST, municipality_id LIMIT 20
"""

SLOWEST_AREAS_SQL = OUTAGE_MODEL_SQL + """
SELECT i.area_id, g.name AS grid_area, count(*) AS incidents,
       CAST(round(CAST(quantile_cont(CAST(prep_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_prep, CAST(round(CAST(quantile_cont(CAST(travel_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_travel,
       CAST(round(CAST(quantile_cont(CAST(repair_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_repair, CAST(round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total,
       CAST(round(CAST(avg(total_min) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_total
FROM incident i LEFT JOIN grid_area g USING (area_id)
WHERE i.prep_min IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30 ORDER BY median_total DESC NULLS FIRST, area_id LIMIT 20
"""

DURATION_BY_GROUP_SQL = OUTAGE_MODEL_SQL + """
SELECT cause_group, count(*) AS count, avg(CAST(total_min AS DOUBLE)) AS mean,
       quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS median, CAST(min(total_min) AS DOUBLE) AS min, CAST(max(total_min) AS DOUBLE) AS max
FROM incident_causes WHERE cause_group IS NOT NULL AND total_min IS NOT NULL
GROUP BY 1 ORDER BY median DESC NULLS FIRST, cause_group
"""


DESCRIBE_DURATIONS_SQL = OUTAGE_MODEL_SQL + """
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count({f}) AS count, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({f} AS DOUBLE)) AS stddev, CAST(min({f}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({f} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({f} AS DOUBLE), 0.5) AS median, "
    f"quantile_cont(CAST({f} AS DOUBLE), 0.75) AS q3, CAST(max({f}) AS DOUBLE) AS max FROM incident"
    for f in ("prep_min", "travel_min", "repair_min", "total_min")) + "\n"
