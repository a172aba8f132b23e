"""How reliable is each place over time: supply continuity, failures that come back,
response times, incidents open at once, and places that are always slow.

Every report has one row per place and period, without rounding or a minimum count, so
that its rows can be summed or charted as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import blank_to_null, minutes_between, pct, round_half_up
from gridlens.operators import first_by, median
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL, OutageModel, link_key

STAGE_FIELDS = ("prep_min", "travel_min", "repair_min")


def _hours(start: str, end: str) -> Column:
    return minutes_between(start, end) / 60


def supply_continuity(model: OutageModel) -> DataFrame:
    """Per grid area and year of start: outages, customer interruptions and customer hours
    without supply, in all and per customer of the area.

    Repeated rows count once. An outage belongs whole to the year in which it starts, and the
    area's customers are those of its latest outage. Without a positive number of them the
    figures per customer are NULL.
    """
    outages = model.staged_outages.filter(
        F.col("area_id").isNotNull() & (F.col("customers") > 0) & (F.col("ended_at") > F.col("started_at")))
    per = outages.distinct().groupBy("area_id", F.year("started_at").alias("year")).agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum("customers").alias("customer_interruptions"),
        F.sum(F.col("customers") * _hours("started_at", "ended_at")).alias("customer_hours"))
    areas = model.grid_area.select("area_id", F.col("name").alias("grid_area"),
                                   F.col("customers").alias("area_customers"))
    base = F.when(F.col("area_customers") > 0, F.col("area_customers"))
    return per.join(areas, "area_id", "left").select(
        "area_id", "year", "grid_area", "area_customers", "outages", "customer_interruptions", "customer_hours",
        (F.col("customer_interruptions") / base).alias("interruptions_per_customer"),
        (F.col("customer_hours") / base).alias("hours_per_customer"))


def feeder_recurrence(model: OutageModel) -> DataFrame:
    """Per feeder: its failures, the latest one, and the median and shortest hours between
    the starts of successive ones.

    A failure is one unplanned incident on one feeder, however many outage rows it has.
    """
    planned = F.coalesce(F.upper(F.trim("outage_type")) == "PROGRAMADA", F.lit(False))
    rows = model.staged_outages.filter(~planned & F.col("started_at").isNotNull()).select(
        blank_to_null("substation").alias("substation"), blank_to_null("feeder").alias("feeder"),
        link_key("order_no").alias("link_key"), "file_year", "started_at")
    failures = rows.filter("substation is not null and feeder is not null and link_key <> ''").groupBy(
        "substation", "feeder", "link_key", "file_year").agg(F.min("started_at").alias("started_at"))
    before = F.lag("started_at").over(Window.partitionBy("substation", "feeder").orderBy("started_at"))
    gaps = failures.withColumn("before", before).withColumn("gap", _hours("before", "started_at"))
    return gaps.groupBy("substation", "feeder").agg(
        F.count(F.lit(1)).alias("failures"), F.max("started_at").alias("last_failure"),
        median("gap").alias("median_gap_hours"), F.min("gap").alias("shortest_gap_hours"))


def monthly_response_indicators(model: OutageModel) -> DataFrame:
    """Per grid area and month of start: reported incidents, the share with an outage, and the
    mean response times of those with all three stages.

    Takes every reported incident once, also those that never led to an outage.
    """
    calls = first_by(model.staged_calls.filter(F.col("started_at").isNotNull()), ["incident_no", "file_year"],
                     ["started_at", "ended_at", "area_id", *STAGE_FIELDS], take=["started_at", "area_id", *STAGE_FIELDS])
    links = model.staged_outages.select(link_key("order_no").alias("incident_no"), "file_year",
                                        F.lit(True).alias("has_outage")).distinct()
    total = sum((F.col(f) for f in STAGE_FIELDS[1:]), F.col(STAGE_FIELDS[0]))
    stages = {"prep": "prep_min", "travel": "travel_min", "repair": "repair_min", "total": total}
    per = calls.join(links, ["incident_no", "file_year"], "left").groupBy(
        F.coalesce("area_id", F.lit(config.SENTINEL_ID)).alias("area_id"),
        F.trunc("started_at", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count("has_outage").alias("with_outage"),
        F.count(total).alias("timed"),
        *[F.avg(F.when(total.isNotNull(), c if isinstance(c, Column) else F.col(c)).cast("double")).alias(f"mean_{s}")
          for s, c in stages.items()])
    return per.select("area_id", "month_start", "incidents", "with_outage",
                      pct("with_outage", "incidents", None).alias("pct_with_outage"), "timed",
                      *[f"mean_{s}" for s in stages])


def open_incident_peaks(model: OutageModel, first: dt.date = config.DAILY_FIRST_DATE,
                        last: dt.date = config.DAILY_LAST_DATE) -> DataFrame:
    """Per municipality and day with an open incident: the most open at once, the first instant
    with that many, and the hours that incidents were open.

    An incident is open from its start up to, not including, its end. It is cut at midnight, so
    every day is counted on its own and a busy municipality is spread over its days.
    """
    calls = first_by(model.staged_calls, ["incident_no", "file_year"], ["started_at", "ended_at", "municipality_id"],
                     take=["started_at", "ended_at", "municipality_id"]).filter("ended_at > started_at")
    known = model.municipality.select("municipality_id", F.lit(True).alias("known"))
    days = calls.join(known, "municipality_id", "left").select(
        F.when(F.col("known"), F.col("municipality_id")).otherwise(config.SENTINEL_ID).alias("municipality_id"),
        "started_at", "ended_at",
        F.greatest(F.to_date("started_at"), F.lit(first)).alias("from"),
        F.least(F.to_date(F.expr("ended_at - interval 1 microsecond")), F.lit(last)).alias("to")) \
        .filter("from <= to").withColumn("day", F.explode(F.sequence("from", "to")))
    midnight, next_midnight = (F.date_add("day", n).cast("timestamp_ntz") for n in (0, 1))
    spans = days.select("municipality_id", "day", F.greatest("started_at", midnight).alias("start"),
                        F.least("ended_at", next_midnight).alias("end"))
    changes = spans.select("municipality_id", "day", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), _hours("start", "end").alias("hours")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0.0).alias("hours"))))) \
        .groupBy("municipality_id", "day", "at").agg(F.sum("change").alias("change"), F.sum("hours").alias("hours"))
    day = Window.partitionBy("municipality_id", "day")
    counted = changes.withColumn("open", F.sum("change").over(day.orderBy("at"))) \
        .withColumn("peak", F.max("open").over(day))
    return counted.groupBy("municipality_id", "day").agg(
        F.max("open").alias("peak_open"), F.min(F.when(F.col("open") == F.col("peak"), F.col("at"))).alias("peak_at"),
        F.sum("hours").alias("open_hours"))


def stage_trend_by_area_year(model: OutageModel) -> DataFrame:
    """Per grid area and file year, over incidents with a prep time: median of each stage and
    of the total, to see whether slow areas improve."""
    per = model.incident.filter(F.col("prep_min").isNotNull()).groupBy(
        "area_id", F.right("incident_key", F.lit(4)).try_cast("int").alias("file_year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        *[median(f"{s}_min").alias(f"median_{s}") for s in ("prep", "travel", "repair", "total")])
    areas = model.grid_area.select("area_id", F.col("name").alias("grid_area"))
    return per.join(areas, "area_id", "left").select(
        "area_id", "file_year", "grid_area", "incidents", "median_prep", "median_travel", "median_repair",
        "median_total")


def persistently_slow_places(model: OutageModel) -> DataFrame:
    """Per known municipality and grid area: in how many months its median total time was above
    the state's, and the longest run of such months.

    The state's median covers all incidents of the month. Medians are compared after rounding to
    three places. A month without incidents ends a run.
    """
    incidents = model.incident.filter("total_min is not null and started_at is not null").withColumn(
        "month", F.year("started_at") * 12 + F.month("started_at"))
    state, by_municipality, by_area = 3, 1, 2
    medians = incidents.groupingSets([["month"], ["month", "municipality_id"], ["month", "area_id"]],
                                     "month", "municipality_id", "area_id").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("incidents"),
        round_half_up(median("total_min"), 3).alias("median"))
    of_state = F.max(F.when(F.col("level") == state, F.col("median"))).over(Window.partitionBy("month"))
    months = medians.withColumn("slower", F.col("median") > of_state).filter(F.col("level") != state).select(
        F.when(F.col("level") == by_municipality, "municipality").when(F.col("level") == by_area, "grid_area")
        .alias("kind"), F.coalesce("municipality_id", "area_id").alias("place_id"), "month", "incidents", "slower") \
        .filter(F.col("place_id") != config.SENTINEL_ID)
    # Successive months of one run have the same distance to their row number.
    place = Window.partitionBy("kind", "place_id", "slower").orderBy("month")
    runs = months.withColumn("run", F.col("month") - F.row_number().over(place)) \
        .groupBy("kind", "place_id", "slower", "run").agg(F.sum("incidents").alias("incidents"),
                                                          F.count(F.lit(1)).alias("months"))
    slower = F.when(F.col("slower"), F.col("months")).otherwise(0)
    places = runs.groupBy("kind", "place_id").agg(
        F.sum("incidents").alias("incidents"), F.sum("months").alias("months"),
        F.sum(slower).alias("slower_months"), F.max(slower).alias("longest_run"))
    names = model.municipality.select(F.lit("municipality").alias("kind"), F.col("municipality_id").alias("place_id"),
                                      F.col("name").alias("place_name")).unionByName(
        model.grid_area.select(F.lit("grid_area").alias("kind"), F.col("area_id").alias("place_id"),
                               F.col("name").alias("place_name")))
    return places.join(names, ["kind", "place_id"], "left").select(
        "kind", "place_id", "place_name", "incidents", "months", "slower_months",
        pct("slower_months", "months", None).alias("pct_slower"), "longest_run")


# Reference SQL of the reports above (DuckDB), for the tests.

SUPPLY_CONTINUITY_SQL = OUTAGE_MODEL_SQL + """
SELECT p.area_id, p.year, g.name AS grid_area, g.customers AS area_customers, outages, customer_interruptions,
       customer_hours, CASE WHEN g.customers > 0 THEN customer_interruptions / g.customers END
         AS interruptions_per_customer,
       CASE WHEN g.customers > 0 THEN customer_hours / g.customers END AS hours_per_customer
FROM (SELECT area_id, CAST(year(started_at) AS INTEGER) AS year, count(*) AS outages,
             CAST(sum(customers) AS BIGINT) AS customer_interruptions,
             sum(customers * (epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9) AS customer_hours
      FROM (SELECT DISTINCT * FROM staged_outages) o
      WHERE area_id IS NOT NULL AND customers > 0 AND ended_at > started_at
      GROUP BY ALL) p LEFT JOIN grid_area g USING (area_id)
"""

FEEDER_RECURRENCE_SQL = OUTAGE_MODEL_SQL + """
, failures AS (
    SELECT trim(substation) AS substation, trim(feeder) AS feeder, min(started_at) AS started_at
    FROM staged_outages
    WHERE trim(substation) <> '' AND trim(feeder) <> '' AND split_part(order_no, '_', 1) <> ''
      AND started_at IS NOT NULL AND coalesce(upper(trim(outage_type)), '') <> 'PROGRAMADA'
    GROUP BY trim(substation), trim(feeder), split_part(order_no, '_', 1), file_year
), gaps AS (
    SELECT *, (epoch_us(started_at) - epoch_us(lag(started_at) OVER (
        PARTITION BY substation, feeder ORDER BY started_at))) / 3.6e9 AS gap FROM failures
)
SELECT substation, feeder, count(*) AS failures, max(started_at) AS last_failure,
       quantile_cont(gap, 0.5) AS median_gap_hours, min(gap) AS shortest_gap_hours
FROM gaps GROUP BY substation, feeder
"""

MONTHLY_RESPONSE_INDICATORS_SQL = OUTAGE_MODEL_SQL + """
, reported AS (
    SELECT *, (incident_no, file_year) IN (SELECT (split_part(order_no, '_', 1), file_year) FROM staged_outages
                                           WHERE order_no IS NOT NULL) AS has_outage,
           CAST(prep_min + travel_min + repair_min AS DOUBLE) AS total
    FROM staged_calls WHERE started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_no, file_year ORDER BY started_at, ended_at NULLS LAST,
        area_id NULLS LAST, prep_min NULLS LAST, travel_min NULLS LAST, repair_min NULLS LAST) = 1
)
SELECT coalesce(area_id, '0000000') AS area_id, CAST(date_trunc('month', started_at) AS DATE) AS month_start,
       count(*) AS incidents, count(*) FILTER (has_outage) AS with_outage,
       100.0 * count(*) FILTER (has_outage) / count(*) AS pct_with_outage, count(total) AS timed,
       avg(prep_min) FILTER (total IS NOT NULL) AS mean_prep, avg(travel_min) FILTER (total IS NOT NULL) AS mean_travel,
       avg(repair_min) FILTER (total IS NOT NULL) AS mean_repair, avg(total) AS mean_total
FROM reported GROUP BY 1, 2
"""

OPEN_INCIDENT_PEAKS_SQL = OUTAGE_MODEL_SQL + """
, picked AS (
    SELECT * FROM staged_calls
    QUALIFY row_number() OVER (PARTITION BY incident_no, file_year ORDER BY started_at NULLS LAST,
                               ended_at NULLS LAST, municipality_id NULLS LAST) = 1
), spans AS (
    SELECT CASE WHEN municipality_id IN (SELECT municipality_id FROM municipality) THEN municipality_id
                ELSE '0000000' END AS municipality_id, CAST(d.day AS DATE) AS day,
           greatest(started_at, d.day) AS s, least(ended_at, d.day + INTERVAL 1 DAY) AS e
    FROM picked JOIN (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY))
                      AS day) d
      ON started_at < d.day + INTERVAL 1 DAY AND ended_at > d.day AND ended_at > started_at
), counted AS (
    SELECT a.municipality_id, a.day, a.s, count(*) AS open
    FROM (SELECT DISTINCT municipality_id, day, s FROM spans) a
    JOIN spans b ON a.municipality_id = b.municipality_id AND a.day = b.day AND b.s <= a.s AND b.e > a.s
    GROUP BY ALL
), peaks AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY municipality_id, day ORDER BY open DESC, s) = 1
)
SELECT municipality_id, day, p.open AS peak_open, p.s AS peak_at, h.open_hours
FROM peaks p JOIN (SELECT municipality_id, day, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS open_hours
                   FROM spans GROUP BY ALL) h USING (municipality_id, day)
"""

STAGE_TREND_BY_AREA_YEAR_SQL = OUTAGE_MODEL_SQL + """
SELECT i.area_id, CAST(right(incident_key, 4) AS INTEGER) AS file_year, any_value(g.name) AS grid_area,
       count(*) AS incidents, quantile_cont(CAST(prep_min AS DOUBLE), 0.5) AS median_prep,
       quantile_cont(CAST(travel_min AS DOUBLE), 0.5) AS median_travel,
       quantile_cont(CAST(repair_min AS DOUBLE), 0.5) AS median_repair,
       quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS median_total
FROM incident i LEFT JOIN grid_area g USING (area_id) WHERE prep_min IS NOT NULL GROUP BY 1, 2
"""

PERSISTENTLY_SLOW_PLACES_SQL = OUTAGE_MODEL_SQL + """
, timed AS (
    SELECT *, date_trunc('month', started_at) AS month FROM incident
    WHERE total_min IS NOT NULL AND started_at IS NOT NULL
), state AS (
    SELECT month, round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 3) AS state_median
    FROM timed GROUP BY month
), places AS (
    SELECT 'municipality' AS kind, municipality_id AS place_id, month, total_min FROM timed
    UNION ALL SELECT 'grid_area', area_id, month, total_min FROM timed
), months AS (
    SELECT kind, place_id, month, count(*) AS n,
           round(CAST(quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS DECIMAL(38,9)), 3) > any_value(state_median)
             AS slower
    FROM places JOIN state USING (month) WHERE place_id <> '0000000' GROUP BY ALL
), runs AS (
    SELECT kind, place_id, count(*) AS length FROM (
        SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY kind, place_id ORDER BY month) AS INTEGER))
                    AS run
        FROM months WHERE slower) s
    GROUP BY kind, place_id, run
), names AS (
    SELECT 'municipality' AS kind, municipality_id AS place_id, name AS place_name FROM municipality
    UNION ALL SELECT 'grid_area', area_id, name FROM grid_area
)
SELECT kind, place_id, any_value(place_name) AS place_name, CAST(sum(n) AS BIGINT) AS incidents, count(*) AS months,
       count(*) FILTER (slower) AS slower_months, 100.0 * count(*) FILTER (slower) / count(*) AS pct_slower,
       coalesce((SELECT max(length) FROM runs r WHERE r.kind = m.kind AND r.place_id = m.place_id), 0) AS longest_run
FROM months m LEFT JOIN names USING (kind, place_id) GROUP BY kind, place_id
"""
