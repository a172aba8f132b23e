"""Outliers, severity bands and asset rankings over the staged rows.

Outages are located through their earliest same-year call, banded by customers
affected against percentiles of the positive counts, and summarised by
municipality and by grid asset (substation, feeder and both).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import blank_to_null, pct, strip
from gridlens.operators import median, quantiles, top_k
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL, OutageModel, earliest_calls, link_key


def locate_outages(model: OutageModel) -> DataFrame:
    """Every staged outage row (repeats kept) with the municipality of its earliest
    same-year call and that municipality's name.

    An empty or NULL link key matches nothing; a code missing from the dimension
    keeps its value but is named 'Município não identificado'.
    """
    lk = link_key("order_no")
    outs = model.staged_outages.select(
        "order_no", "file_year", "area_id", "substation", "feeder", "customers", "started_at",
        F.when(lk != "", lk).alias("_link"))
    calls = earliest_calls(model.staged_calls).select(
        F.col("incident_no").alias("_link"), "file_year", F.col("municipality_id"))
    # Rows that can't match go round the join, so that they don't all meet in one task.
    located = outs.filter(F.col("_link").isNotNull()).join(calls, ["_link", "file_year"], "left").unionByName(
        outs.filter(F.col("_link").isNull()).withColumn("municipality_id", F.lit(None).cast("string")))
    names = model.municipality.select("municipality_id", F.col("name").alias("_name"))
    return located.join(names, "municipality_id", "left").select(
        "order_no", "file_year", "area_id", "substation", "feeder", "customers", "started_at",
        "municipality_id",
        F.coalesce("_name", F.lit(config.UNIDENTIFIED_MUNICIPALITY)).alias("municipality_name"))


def flag_travel_outliers(model: OutageModel, k: float = 1.5) -> DataFrame:
    """Staged calls with a positive travel time and a municipality code, flagged above
    the global fence Q3 + k * IQR. There is no lower fence.

    The quartiles are one global aggregate evaluated once as a scalar subquery.
    """
    calls = model.staged_calls.filter((F.col("travel_min") > 0) & F.col("municipality_id").isNotNull())
    q = calls.agg(quantiles("travel_min", [0.25, 0.75]).alias("_q"))
    fence = q.select(F.col("_q")[1] + F.lit(k) * (F.col("_q")[1] - F.col("_q")[0])).scalar()
    return calls.select("incident_no", "file_year", "municipality_id", "travel_min",
                        fence.alias("fence"),
                        (F.col("travel_min").cast("double") > fence).alias("is_outlier"))


def outliers_by_municipality(flagged: DataFrame, model: OutageModel, min_n: int = 30,
                             n: int = 20) -> DataFrame:
    """Per municipality code (with its name, or 'Município sem nome'): flagged rows,
    median and max travel, outliers and their percent."""
    names = model.municipality.select("municipality_id", F.col("name").alias("_name"))
    named = flagged.join(names, "municipality_id", "left").withColumn(
        "municipality", F.coalesce("_name", F.lit(config.NAMELESS_MUNICIPALITY)))
    per = named.groupBy("municipality_id", "municipality").agg(
        F.count(F.lit(1)).alias("records"),
        median("travel_min").alias("median_travel"),
        F.max(F.col("travel_min").cast("double")).alias("max_travel"),
        F.count_if("is_outlier").alias("outliers"))
    per = per.filter(F.col("records") >= min_n).withColumn("pct", pct("outliers", "records", 2))
    return top_k(per.select("municipality_id", "municipality", "records", "median_travel", "max_travel",
                            "outliers", "pct"),
                 [F.col("pct").desc(), F.col("outliers").desc(), F.col("municipality_id").asc()], n)


def classify_severity(located: DataFrame) -> DataFrame:
    """Band each located outage by customers affected.

    Counts stay as published. NULL is 'Sem dado', 0 and below 'Sem impacto'. P50, P75 and
    P95 of the positive counts (exact, one global aggregate) split the rest: up to P50
    'Baixa', P75 'Moderada', P95 'Alta', above 'Crítica'.
    """
    thresholds = located.filter(F.col("customers") > 0).agg(
        quantiles("customers", [0.5, 0.75, 0.95]).alias("_q")).scalar()
    p50, p75, p95 = (thresholds[i] for i in range(3))
    c = F.col("customers")
    crit, high, mod, low, none_, nodata = config.SEVERITY_BANDS
    band = (F.when(c.isNull(), nodata).when(c <= 0, none_).when(c <= p50, low)
            .when(c <= p75, mod).when(c <= p95, high).otherwise(crit))
    return located.select("order_no", "file_year", "municipality_id", "municipality_name", "substation",
                          "feeder", "customers", band.alias("severity"))


def _is_severe():
    return F.col("severity").isin(*config.SEVERE_BANDS)


def severity_summary(classified: DataFrame) -> DataFrame:
    """Always the six bands, worst first: events, customers (0 if none), median, percent."""
    per = classified.groupBy("severity").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("customers").alias("_customers"),
        median("customers").alias("median_customers"))
    bands = classified.sparkSession.createDataFrame(
        list(enumerate(config.SEVERITY_BANDS)), "_order int, severity string")
    total = classified.agg(F.count(F.lit(1))).scalar()
    out = bands.join(per, "severity", "left")
    return out.select(
        "severity",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("_customers", F.lit(0)).cast("bigint").alias("customers"),
        "median_customers",
        pct(F.coalesce("events", F.lit(0)), total, 2).alias("pct"),
        "_order").orderBy("_order").drop("_order")


def _impact_aggs():
    return [
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.count_if(_is_severe()).alias("severe_events"),
        F.coalesce(F.sum(F.when(_is_severe(), F.col("customers"))), F.lit(0)).cast("bigint")
        .alias("severe_customers"),
    ]


def severe_by_municipality(classified: DataFrame, n: int = 20) -> DataFrame:
    """Municipalities (NULL code kept) ranked by customers in severe outages."""
    per = classified.groupBy("municipality_id", "municipality_name").agg(*_impact_aggs())
    per = per.withColumn("pct_severe", pct("severe_events", "events", 2))
    return top_k(per, [F.col("severe_customers").desc(), F.col("severe_events").desc(),
                       F.col("municipality_id").asc_nulls_last()], n)


def top_critical(classified: DataFrame, n: int = 20) -> DataFrame:
    """The largest 'Crítica' outages."""
    crit = classified.filter(F.col("severity") == config.SEVERITY_BANDS[0]).select(
        "file_year", "order_no", "municipality_name", "customers")
    return top_k(crit, [F.col("customers").desc(), F.col("file_year").asc(),
                        F.col("order_no").asc_nulls_last()], n)


def rank_assets(classified: DataFrame, n: int = 20) -> DataFrame:
    """Substations, feeders and substation-feeder pairs ranked by customers in severe
    outages; rows missing a key part are left out of that level.

    The three levels are grouping sets of one aggregation, so the located outages are
    read and shuffled once for all of them.
    """
    rows = classified.select(blank_to_null(strip("substation")).alias("substation"),
                             blank_to_null(strip("feeder")).alias("feeder"), "customers", "severity")
    aggs = [F.count(F.lit(1)).alias("outages"), *_impact_aggs()[1:],
            median("customers").alias("median_customers"), F.grouping_id().alias("_gid")]
    sets = rows.groupingSets([["substation"], ["feeder"], ["substation", "feeder"]],
                             "substation", "feeder").agg(*aggs)
    # grouping_id bits: substation is the high bit, feeder the low bit (1 = rolled up).
    level = (F.when(F.col("_gid") == 1, F.lit("substation"))
             .when(F.col("_gid") == 2, F.lit("feeder"))
             .otherwise(F.lit("substation_feeder")))
    complete = (((F.col("_gid") == 1) & F.col("substation").isNotNull())
                | ((F.col("_gid") == 2) & F.col("feeder").isNotNull())
                | ((F.col("_gid") == 0) & F.col("substation").isNotNull() & F.col("feeder").isNotNull()))
    per = sets.filter(complete).withColumn("level", level).withColumn(
        "pct_severe", pct("severe_events", "outages", 2))
    w = Window.partitionBy("level").orderBy(
        F.col("severe_customers").desc(), F.col("severe_events").desc(),
        F.col("substation").asc_nulls_last(), F.col("feeder").asc_nulls_last())
    ranked = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return ranked.select("level", "substation", "feeder", "outages", "customers", "severe_events",
                         "severe_customers", "median_customers", "pct_severe").orderBy("level", F.col(
                             "severe_customers").desc(), F.col("severe_events").desc(), "substation", "feeder")


def asset_mentions(classified: DataFrame) -> DataFrame:
    """How many located outages name a substation, a feeder, and both."""
    s = blank_to_null(strip("substation")).isNotNull()
    f = blank_to_null(strip("feeder")).isNotNull()
    return classified.agg(F.count(F.lit(1)).alias("outages"), F.count_if(s).alias("with_substation"),
                          F.count_if(f).alias("with_feeder"), F.count_if(s & f).alias("with_both"))



# Reference SQL of the reports above (DuckDB), for the tests.

LOCATE_OUTAGES_SQL = OUTAGE_MODEL_SQL + """
, located AS (
    SELECT o.order_no, o.file_year, o.area_id, o.substation, o.feeder, o.customers, o.started_at,
           c.municipality_id,
           coalesce(m.name, 'Município não identificado') AS municipality_name
    FROM staged_outages o
    LEFT JOIN earliest_calls c
      ON c.incident_no = nullif(split_part(o.order_no, '_', 1), '') AND c.file_year = o.file_year
    LEFT JOIN municipality m ON m.municipality_id = c.municipality_id
)
SELECT * FROM located
"""

_CLASSIFIED = LOCATE_OUTAGES_SQL.replace("SELECT * FROM located", """
, q AS (SELECT quantile_cont(CAST(customers AS DOUBLE), 0.5) AS p50,
             quantile_cont(CAST(customers AS DOUBLE), 0.75) AS p75,
             quantile_cont(CAST(customers AS DOUBLE), 0.95) AS p95 FROM located WHERE customers > 0),
classified AS (
    SELECT order_no, file_year, municipality_id, municipality_name, substation, feeder, customers,
           CASE WHEN customers IS NULL THEN 'Sem dado' WHEN customers <= 0 THEN 'Sem impacto'
                WHEN customers <= p50 THEN 'Baixa' WHEN customers <= p75 THEN 'Moderada'
                WHEN customers <= p95 THEN 'Alta' ELSE 'Crítica' END AS severity
    FROM located, q)
""")

CLASSIFY_SEVERITY_SQL = _CLASSIFIED + "SELECT * FROM classified"

SEVERITY_SUMMARY_SQL = _CLASSIFIED + """
SELECT b.severity, coalesce(count(c.severity), 0) AS events, coalesce(CAST(sum(c.customers) AS BIGINT), 0) AS customers,
       quantile_cont(CAST(c.customers AS DOUBLE), 0.5) AS median_customers,
       CAST(round(CAST(100.0 * count(c.severity) / (SELECT count(*) FROM classified) AS DECIMAL(38,9)), 2) AS DOUBLE) AS pct
FROM (VALUES (0, 'Crítica'), (1, 'Alta'), (2, 'Moderada'), (3, 'Baixa'), (4, 'Sem impacto'), (5, 'Sem dado'))
     b(o, severity)
LEFT JOIN classified c USING (severity)
GROUP BY b.o, b.severity ORDER BY b.o
"""

SEVERE_BY_MUNICIPALITY_SQL = _CLASSIFIED + """
SELECT municipality_id, municipality_name, count(*) AS events,
       coalesce(CAST(sum(customers) AS BIGINT), 0) AS customers,
       count(*) FILTER (WHERE severity IN ('Alta', 'Crítica')) AS severe_events,
       coalesce(CAST(sum(customers) FILTER (WHERE severity IN ('Alta', 'Crítica')) AS BIGINT), 0) AS severe_customers,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE severity IN ('Alta', 'Crítica')) / count(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS pct_severe
FROM classified GROUP BY 1, 2
ORDER BY severe_customers DESC, severe_events DESC, municipality_id NULLS LAST LIMIT 20
"""

TOP_CRITICAL_SQL = _CLASSIFIED + """
SELECT file_year, order_no, municipality_name, customers FROM classified WHERE severity = 'Crítica'
ORDER BY customers DESC, file_year, order_no NULLS LAST LIMIT 20
"""

FLAG_TRAVEL_OUTLIERS_SQL = OUTAGE_MODEL_SQL + """
, base AS (SELECT * FROM staged_calls WHERE travel_min > 0 AND municipality_id IS NOT NULL),
q AS (SELECT quantile_cont(CAST(travel_min AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(travel_min AS DOUBLE), 0.75) AS q3 FROM base)
SELECT incident_no, file_year, municipality_id, travel_min, q3 + 1.5 * (q3 - q1) AS fence,
       CAST(travel_min AS DOUBLE) > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM base, q
"""

OUTLIERS_BY_MUNICIPALITY_SQL = FLAG_TRAVEL_OUTLIERS_SQL.replace(
    "SELECT incident_no, file_year, municipality_id, travel_min, q3", "\n, flagged AS (SELECT incident_no, "
    "file_year, municipality_id, travel_min, q3").replace("FROM base, q\n", "FROM base, q)\n") + """
SELECT f.municipality_id, coalesce(m.name, 'Município sem nome') AS municipality, count(*) AS records,
       quantile_cont(CAST(f.travel_min AS DOUBLE), 0.5) AS median_travel, max(CAST(f.travel_min AS DOUBLE)) AS max_travel,
       count(*) FILTER (WHERE is_outlier) AS outliers,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE is_outlier) / count(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS pct
FROM flagged f LEFT JOIN municipality m USING (municipality_id)
GROUP BY 1, 2 HAVING count(*) >= 30 ORDER BY pct DESC, outliers DESC, municipality_id LIMIT 20
"""


RANK_ASSETS_SQL = _CLASSIFIED + """
, assets AS (
    SELECT nullif(trim(substation), '') AS substation, nullif(trim(feeder), '') AS feeder, customers,
           severity IN ('Alta', 'Crítica') AS severe
    FROM classified
), levels AS (
    SELECT 'substation' AS level, substation, CAST(NULL AS VARCHAR) AS feeder, customers, severe
    FROM assets WHERE substation IS NOT NULL
    UNION ALL
    SELECT 'feeder', NULL, feeder, customers, severe FROM assets WHERE feeder IS NOT NULL
    UNION ALL
    SELECT 'substation_feeder', substation, feeder, customers, severe FROM assets
    WHERE substation IS NOT NULL AND feeder IS NOT NULL
), per AS (
    SELECT level, substation, feeder, count(*) AS outages, coalesce(CAST(sum(customers) AS BIGINT), 0) AS customers,
           count(*) FILTER (WHERE severe) AS severe_events,
           coalesce(CAST(sum(customers) FILTER (WHERE severe) AS BIGINT), 0) AS severe_customers,
           quantile_cont(CAST(customers AS DOUBLE), 0.5) AS median_customers,
           CAST(round(CAST(100.0 * count(*) FILTER (WHERE severe) / count(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS pct_severe
    FROM levels GROUP BY ALL
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY level ORDER BY severe_customers DESC, severe_events DESC,
                                 substation NULLS LAST, feeder NULLS LAST) AS rn FROM per)
WHERE rn <= 20
ORDER BY level, severe_customers DESC, severe_events DESC, substation, feeder
"""
