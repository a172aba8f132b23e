"""Exploratory reports over the staged rows: service stages, durations, causes and
their seasonality. These read staging directly (repeats counted), as an analyst
profiling the loads would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import in_years, minutes_between, round_half_up, split_levels, split_part
from gridlens.operators import exact_medians, median, quantiles, top_k
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL, OutageModel

STAGE_COLUMNS = (("prep", "prep_min"), ("travel", "travel_min"), ("repair", "repair_min"))


def _whole_years(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.filter(in_years("file_year", first, last))


def stage_quartiles(model: OutageModel) -> DataFrame:
    """Per service stage over all staged calls: valid count, mean and quartiles (2 places)."""
    calls = model.staged_calls
    aggs = []
    for name, c in STAGE_COLUMNS:
        aggs += [F.count(c).alias(f"{name}__n"), F.avg(c).alias(f"{name}__mean"),
                 quantiles(c, [0.25, 0.5, 0.75]).alias(f"{name}__q")]
    one = calls.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("stage"), F.col(f"{name}__n").alias("valid"),
                     round_half_up(F.col(f"{name}__mean"), 2).alias("mean"),
                     round_half_up(F.col(f"{name}__q")[0], 2).alias("q1"),
                     round_half_up(F.col(f"{name}__q")[1], 2).alias("median"),
                     round_half_up(F.col(f"{name}__q")[2], 2).alias("q3"))
            for name, _ in STAGE_COLUMNS]
    return one.select(F.inline(F.array(*rows))).orderBy(F.col("median").desc_nulls_last(), "stage")


def stage_minutes_long(model: OutageModel) -> DataFrame:
    """The long (stage, minutes) form of the staged calls' stage times, NULLs dropped."""
    long = model.staged_calls.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(c).alias("minutes")) for name, c in STAGE_COLUMNS])))
    return long.filter(F.col("minutes").isNotNull())


def stage_medians(model: OutageModel, first_year: int = config.FIRST_YEAR,
                  last_year: int = config.LAST_YEAR) -> DataFrame:
    """Unrounded median of each stage over staged calls of the whole file years."""
    one = _whole_years(model.staged_calls, first_year, last_year).agg(
        *[median(c).alias(name) for name, c in STAGE_COLUMNS])
    rows = [F.struct(F.lit(name).alias("stage"), F.col(name).alias("median")) for name, _ in STAGE_COLUMNS]
    return one.select(F.inline(F.array(*rows)))


def _timed_calls(model: OutageModel, first: int, last: int) -> DataFrame:
    calls = _whole_years(model.staged_calls, first, last).filter(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
        & (F.col("ended_at") >= F.col("started_at")))
    return calls.withColumn("minutes", minutes_between("started_at", "ended_at"))


def duration_bucket(minutes: Column) -> Column:
    """Label of the half-open duration bucket holding ``minutes`` (NULL below 0)."""
    expr = F.lit(None).cast("string")
    for low, label in config.DURATION_BUCKETS:
        expr = F.when(minutes >= low, F.lit(label)).otherwise(expr)
    return expr


def duration_histogram(model: OutageModel, first_year: int = config.FIRST_YEAR,
                       last_year: int = config.LAST_YEAR) -> DataFrame:
    """Staged calls of the whole file years per wall-clock duration bucket (non-empty buckets)."""
    calls = _timed_calls(model, first_year, last_year)
    order = F.create_map(*[x for i, (_, label) in enumerate(config.DURATION_BUCKETS)
                           for x in (F.lit(label), F.lit(i))])
    counts = calls.groupBy(duration_bucket(F.col("minutes")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("calls"))
    return counts.orderBy(order[F.col("bucket")])


def _label(level3: Column, level4: Column, fallback: str) -> Column:
    a, b = F.trim(level3), F.trim(level4)
    ok = a.isNotNull() & b.isNotNull() & (a != "") & (b != "")
    return F.when(ok, F.concat(a, F.lit(" / "), b)).otherwise(F.lit(fallback))


def slowest_call_causes(model: OutageModel, min_n: int = 100, n: int = 8,
                        first_year: int = config.FIRST_YEAR, last_year: int = config.LAST_YEAR) -> DataFrame:
    """Call cause labels ('group / detail') with the longest median call duration."""
    calls = _timed_calls(model, first_year, last_year)
    sep = config.CALL_CAUSE_SEP
    label = _label(split_part("cause_text", sep, 3), split_part("cause_text", sep, 4),
                   config.NOT_INFORMED_FEMININE)
    # Durations to the microsecond are nearly all distinct, so they can't be held by group.
    per = exact_medians(calls.select(label.alias("cause"), "minutes"), "cause", "minutes", min_n).select(
        "cause", F.col("median").alias("median_minutes"), F.col("rows").alias("calls"))
    return top_k(per, [F.col("median_minutes").desc(), F.col("cause").asc()], n)


def _informed(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.isNotNull() & (t != ""), t).otherwise(F.lit(config.NOT_INFORMED))


def top_origins(model: OutageModel, n: int = 8, first_year: int = config.FIRST_YEAR,
                last_year: int = config.LAST_YEAR) -> DataFrame:
    """Most frequent first cause levels of staged outages."""
    outs = _whole_years(model.staged_outages, first_year, last_year)
    per = outs.groupBy(_informed(split_part("cause_text", config.OUTAGE_CAUSE_SEP, 1)).alias("origin")).agg(
        F.count(F.lit(1)).alias("outages"))
    return top_k(per, [F.col("outages").desc(), F.col("origin").asc()], n)


def top_specific_causes(model: OutageModel, n: int = 8, first_year: int = config.FIRST_YEAR,
                        last_year: int = config.LAST_YEAR) -> DataFrame:
    """Most frequent 'group / detail' labels of staged outages."""
    outs = _whole_years(model.staged_outages, first_year, last_year)
    sep = config.OUTAGE_CAUSE_SEP
    label = _label(split_part("cause_text", sep, 3), split_part("cause_text", sep, 4), config.NOT_INFORMED)
    per = outs.groupBy(label.alias("cause")).agg(F.count(F.lit(1)).alias("outages"))
    return top_k(per, [F.col("outages").desc(), F.col("cause").asc()], n)


def top_channels(model: OutageModel, n: int = 8, first_year: int = config.FIRST_YEAR,
                 last_year: int = config.LAST_YEAR) -> DataFrame:
    """Most used contact channels of staged calls (trimmed, case kept)."""
    calls = _whole_years(model.staged_calls, first_year, last_year)
    per = calls.groupBy(_informed(F.col("channel")).alias("channel")).agg(F.count(F.lit(1)).alias("calls"))
    return top_k(per, [F.col("calls").desc(), F.col("channel").asc()], n)


# ------------------------------------------------------------------ cause seasonality

_LEVEL_NAMES = ("origin", "type", "cause", "detail")


def _stacked_events(model: OutageModel, first: int, last: int) -> DataFrame:
    def one(df: DataFrame, source: str, sep: str) -> DataFrame:
        rows = df.filter(in_years("file_year", first, last) & F.col("started_at").isNotNull()
                         & in_years(F.year("started_at"), first, last))
        levels = split_levels(F.coalesce(F.col("cause_text"), F.lit("")), sep, 4)
        return rows.select(
            F.lit(source).alias("source"), F.year("started_at").alias("year"),
            F.month("started_at").alias("month"),
            *[_informed(lv).alias(name) for lv, name in zip(levels, _LEVEL_NAMES)])
    return (one(model.staged_outages, config.SOURCE_OUTAGES, config.OUTAGE_CAUSE_SEP)
            .unionByName(one(model.staged_calls, config.SOURCE_CALLS, config.CALL_CAUSE_SEP)))


def cause_month_counts(model: OutageModel, first_year: int = config.FIRST_YEAR,
                       last_year: int = config.LAST_YEAR) -> DataFrame:
    """Events per source, year, month and four cleaned cause levels, with the path label."""
    counts = _stacked_events(model, first_year, last_year).groupBy(
        "source", "year", "month", *_LEVEL_NAMES).agg(F.count(F.lit(1)).alias("events"))
    return counts.select("source", "year", "month", *_LEVEL_NAMES,
                         F.concat_ws(" / ", *_LEVEL_NAMES).alias("path"), "events")


def cause_path_ranking(counts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` cause paths per source: events, share of the source (unrounded), rank."""
    per = counts.groupBy("source", "path").agg(F.sum("events").alias("events"))
    source_total = counts.groupBy("source").agg(F.sum("events").alias("_total"))
    w = Window.partitionBy("source").orderBy(F.col("events").desc(), F.col("path").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.join(source_total, "source").select(
        "source", "path", "events",
        (F.col("events").cast("double") * 100.0 / F.col("_total").cast("double")).alias("pct"),
        F.col("rank").cast("int").alias("rank")).orderBy("source", "rank")


def seasonal_index(counts: DataFrame, top: int = 6) -> DataFrame:
    """Monthly seasonal index of each source's ``top`` largest cause paths.

    For every year of the source and month 1-12 (missing months count 0):
    index = 12 * month count / the path's count that year (NULL for an empty year);
    the result is the mean over years of the non-NULL indices, so a path's twelve
    values average 1.
    """
    # Levels that hold the separator can give one path in two ways; the path takes one label.
    label = F.concat(F.col("cause"), F.lit(" / "), F.col("detail"))
    totals = counts.groupBy("source", "path").agg(F.sum("events").alias("events"), F.min(label).alias("label"))
    w = Window.partitionBy("source").orderBy(F.col("events").desc(), F.col("path").asc())
    top_paths = totals.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top).select(
        "source", "path", "label")
    years = counts.groupBy("source").agg(F.sort_array(F.collect_set("year")).alias("_years"))
    grid = (top_paths.join(years, "source")
            .select("source", "path", "label", F.explode("_years").alias("year"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    monthly = counts.groupBy("source", "path", "year", "month").agg(F.sum("events").alias("n"))
    filled = grid.join(monthly, ["source", "path", "year", "month"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)))
    year_total = filled.groupBy("source", "path", "year").agg(F.sum("n").alias("_year_total"))
    idx = filled.join(year_total, ["source", "path", "year"]).withColumn(
        "_index", F.when(F.col("_year_total") > 0,
                         F.col("n").cast("double") * 12.0 / F.col("_year_total").cast("double")))
    return (idx.groupBy("source", "path", "label", "month").agg(F.avg("_index").alias("seasonal_index"))
            .orderBy("source", "path", "month"))


def seasonal_peak(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Per (source, path), the month with the highest seasonal index (earliest on ties)."""
    from gridlens.operators import last_by

    valid = index.filter(F.col("seasonal_index").isNotNull()).select(
        "source", "path", F.col("seasonal_index").alias("peak_index"), F.col("month").alias("peak_month"),
        (-F.col("month")).alias("_neg_month"))
    peak = last_by(valid, ["source", "path"], ["peak_index", "_neg_month"], take=["peak_month", "peak_index"])
    names = F.array(*[F.lit(m) for m in config.MONTH_NAMES])
    totals = counts.groupBy("source", "path").agg(F.sum("events").alias("events"))
    return peak.join(totals, ["source", "path"], "left").select(
        "source", "path", F.col("peak_month").cast("int").alias("peak_month"),
        F.element_at(names, F.col("peak_month").cast("int")).alias("month_name"),
        "peak_index", "events").orderBy("source", "path")



# Reference SQL of the reports above (DuckDB), for the tests.

TOP_ORIGINS_SQL = OUTAGE_MODEL_SQL + """
SELECT CASE WHEN trim(split_part(cause_text, ' - ', 1)) <> '' THEN trim(split_part(cause_text, ' - ', 1))
            ELSE 'Não informado' END AS origin, count(*) AS outages
FROM staged_outages WHERE file_year BETWEEN 2021 AND 2025
GROUP BY 1 ORDER BY outages DESC, origin LIMIT 8
"""

TOP_SPECIFIC_CAUSES_SQL = OUTAGE_MODEL_SQL + """
SELECT CASE WHEN coalesce(trim(split_part(cause_text, ' - ', 3)), '') <> ''
             AND coalesce(trim(split_part(cause_text, ' - ', 4)), '') <> ''
            THEN trim(split_part(cause_text, ' - ', 3)) || ' / ' || trim(split_part(cause_text, ' - ', 4))
            ELSE 'Não informado' END AS cause, count(*) AS outages
FROM staged_outages WHERE file_year BETWEEN 2021 AND 2025
GROUP BY 1 ORDER BY outages DESC, cause LIMIT 8
"""

TOP_CHANNELS_SQL = OUTAGE_MODEL_SQL + """
SELECT CASE WHEN trim(channel) <> '' THEN trim(channel) ELSE 'Não informado' END AS channel, count(*) AS calls
FROM staged_calls WHERE file_year BETWEEN 2021 AND 2025
GROUP BY 1 ORDER BY calls DESC, channel LIMIT 8
"""

DURATION_HISTOGRAM_SQL = OUTAGE_MODEL_SQL + """
SELECT bucket, count(*) AS calls FROM (
    SELECT (epoch(ended_at) - epoch(started_at)) / 60.0 AS m FROM staged_calls
    WHERE file_year BETWEEN 2021 AND 2025 AND started_at IS NOT NULL AND ended_at IS NOT NULL
      AND ended_at >= started_at) t,
LATERAL (SELECT CASE WHEN m < 30 THEN '<30 min' WHEN m < 120 THEN '30-120 min' WHEN m < 360 THEN '2-6 h'
                     WHEN m < 1440 THEN '6-24 h' ELSE '>24 h' END AS bucket,
                CASE WHEN m < 30 THEN 0 WHEN m < 120 THEN 1 WHEN m < 360 THEN 2
                     WHEN m < 1440 THEN 3 ELSE 4 END AS o) b
GROUP BY bucket, o ORDER BY o
"""

STAGE_MEDIANS_SQL = OUTAGE_MODEL_SQL + """
SELECT * FROM (
    SELECT 'prep' AS stage, quantile_cont(CAST(prep_min AS DOUBLE), 0.5) AS median FROM staged_calls WHERE file_year BETWEEN 2021 AND 2025
    UNION ALL
    SELECT 'travel', quantile_cont(CAST(travel_min AS DOUBLE), 0.5) FROM staged_calls WHERE file_year BETWEEN 2021 AND 2025
    UNION ALL
    SELECT 'repair', quantile_cont(CAST(repair_min AS DOUBLE), 0.5) FROM staged_calls WHERE file_year BETWEEN 2021 AND 2025)
"""

STAGE_QUARTILES_SQL = OUTAGE_MODEL_SQL + """
SELECT stage, count(m) AS valid, CAST(round(CAST(avg(m) AS DECIMAL(38,9)), 2) AS DOUBLE) AS mean,
       CAST(round(CAST(quantile_cont(CAST(m AS DOUBLE), 0.25) AS DECIMAL(38,9)), 2) AS DOUBLE) AS q1,
       CAST(round(CAST(quantile_cont(CAST(m AS DOUBLE), 0.5) AS DECIMAL(38,9)), 2) AS DOUBLE) AS median,
       CAST(round(CAST(quantile_cont(CAST(m AS DOUBLE), 0.75) AS DECIMAL(38,9)), 2) AS DOUBLE) AS q3
FROM (SELECT 'prep' AS stage, prep_min AS m FROM staged_calls
      UNION ALL SELECT 'travel', travel_min FROM staged_calls
      UNION ALL SELECT 'repair', repair_min FROM staged_calls) s
GROUP BY stage ORDER BY median DESC NULLS LAST, stage
"""

SLOWEST_CALL_CAUSES_SQL = OUTAGE_MODEL_SQL + """
SELECT cause, quantile_cont(CAST(m AS DOUBLE), 0.5) AS median_minutes, count(*) AS calls FROM (
    SELECT CASE WHEN coalesce(trim(split_part(cause_text, ';', 3)), '') <> ''
                 AND coalesce(trim(split_part(cause_text, ';', 4)), '') <> ''
                THEN trim(split_part(cause_text, ';', 3)) || ' / ' || trim(split_part(cause_text, ';', 4))
                ELSE 'Não informada' END AS cause,
           (epoch(ended_at) - epoch(started_at)) / 60.0 AS m
    FROM staged_calls
    WHERE file_year BETWEEN 2021 AND 2025 AND started_at IS NOT NULL AND ended_at IS NOT NULL
      AND ended_at >= started_at) t
GROUP BY cause HAVING count(*) >= 100 ORDER BY median_minutes DESC, cause LIMIT 8
"""

CAUSE_MONTH_COUNTS_SQL = OUTAGE_MODEL_SQL + """
, stacked AS (
    SELECT 'Interrupções' AS source, started_at, string_split(coalesce(cause_text, ''), ' - ') AS lv
    FROM staged_outages WHERE file_year BETWEEN 2021 AND 2025
    UNION ALL
    SELECT 'Ocorrências Emergenciais', started_at, string_split(coalesce(cause_text, ''), ';')
    FROM staged_calls WHERE file_year BETWEEN 2021 AND 2025
), cleaned AS (
    SELECT source, CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month,
           coalesce(nullif(trim(lv[1]), ''), 'Não informado') AS origin, coalesce(nullif(trim(lv[2]), ''), 'Não informado') AS type,
           coalesce(nullif(trim(lv[3]), ''), 'Não informado') AS cause, coalesce(nullif(trim(lv[4]), ''), 'Não informado') AS detail
    FROM stacked WHERE started_at IS NOT NULL AND year(started_at) BETWEEN 2021 AND 2025
)
SELECT source, year, month, origin, type, cause, detail,
       origin || ' / ' || type || ' / ' || cause || ' / ' || detail AS path, count(*) AS events
FROM cleaned GROUP BY ALL
"""


SEASONAL_INDEX_SQL = CAUSE_MONTH_COUNTS_SQL.replace(
    "\nSELECT source, year, month, origin, type, cause, detail,",
    "\n, counts AS (SELECT source, year, month, origin, type, cause, detail,", 1).rstrip() + """)
, totals AS (SELECT source, path, cause, detail, sum(events) AS ev FROM counts GROUP BY ALL),
top_paths AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY ev DESC, path) AS rn
                            FROM totals) t WHERE rn <= 6),
source_years AS (SELECT DISTINCT source, year FROM counts),
grid AS (SELECT p.source, p.path, p.cause || ' / ' || p.detail AS label, y.year, CAST(m.month AS INTEGER) AS month
         FROM top_paths p JOIN source_years y USING (source), range(1, 13) m(month)),
filled AS (SELECT g.*, coalesce(c.n, 0) AS n FROM grid g
           LEFT JOIN (SELECT source, path, year, month, sum(events) AS n FROM counts GROUP BY ALL) c
           USING (source, path, year, month)),
indexed AS (SELECT *, CASE WHEN sum(n) OVER (PARTITION BY source, path, year) > 0
                           THEN 12.0 * n / sum(n) OVER (PARTITION BY source, path, year) END AS i FROM filled)
SELECT source, path, label, month, avg(i) AS seasonal_index FROM indexed
GROUP BY source, path, label, month ORDER BY source, path, month
"""


_COUNTS_CTE = CAUSE_MONTH_COUNTS_SQL.replace(
    "\nSELECT source, year, month, origin, type, cause, detail,",
    "\n, counts AS (SELECT source, year, month, origin, type, cause, detail,", 1).rstrip() + ")\n"

CAUSE_PATH_RANKING_SQL = _COUNTS_CTE + """
, per AS (SELECT source, path, sum(events) AS events FROM counts GROUP BY ALL)
SELECT source, path, events, pct, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT source, path, events, 100.0 * events / sum(events) OVER (PARTITION BY source) AS pct,
           row_number() OVER (PARTITION BY source ORDER BY events DESC, path) AS rnk FROM per) r
WHERE rnk <= 10 ORDER BY source, rank
"""

SEASONAL_PEAK_SQL = SEASONAL_INDEX_SQL.replace(
    "SELECT source, path, label, month, avg(i) AS seasonal_index FROM indexed\n"
    "GROUP BY source, path, label, month ORDER BY source, path, month",
    """, seasonal AS (SELECT source, path, month, avg(i) AS seasonal_index FROM indexed GROUP BY ALL)
SELECT s.source, s.path, s.month AS peak_month,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][s.month] AS month_name,
       s.seasonal_index AS peak_index, t.ev AS events
FROM (SELECT *, row_number() OVER (PARTITION BY source, path ORDER BY seasonal_index DESC, month) AS rn
      FROM seasonal WHERE seasonal_index IS NOT NULL) s
JOIN totals t USING (source, path)
WHERE rn = 1 ORDER BY source, path""")
