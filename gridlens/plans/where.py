"""Where do outages concentrate: municipalities and grid areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import in_years, is_complete, round_half_up, strip
from gridlens.operators import median, top_k
from gridlens.plans.outage_model import OUTAGE_MODEL_SQL, OutageModel


def _known(col: str = "municipality_id"):
    return F.col(col) != config.SENTINEL_ID


def _with_municipality_name(df: DataFrame, model: OutageModel, out: str = "municipality") -> DataFrame:
    names = model.municipality.select("municipality_id", F.col("name").alias(out))
    return df.join(names, "municipality_id", "left")


def top_municipalities(model: OutageModel, n: int = 20) -> DataFrame:
    """Complete incidents per known municipality name; equal names merge."""
    inc = model.incident.filter(is_complete("started_at") & _known())
    counts = _with_municipality_name(inc, model).groupBy("municipality").agg(
        F.count(F.lit(1)).alias("incidents"))
    return top_k(counts, [F.col("incidents").desc(), F.col("municipality").asc_nulls_last()], n)


def top_grid_areas(model: OutageModel, n: int = 20) -> DataFrame:
    """Complete incidents per grid-area name (known areas); equal names merge."""
    inc = model.incident.filter(is_complete("started_at") & (F.col("area_id") != config.SENTINEL_ID))
    areas = model.grid_area.select("area_id", F.col("name").alias("grid_area"))
    counts = inc.join(areas, "area_id").groupBy("grid_area").agg(F.count(F.lit(1)).alias("incidents"))
    return top_k(counts, [F.col("incidents").desc(), F.col("grid_area").asc_nulls_last()], n)


def municipality_impact(model: OutageModel, n: int = 20) -> DataFrame:
    """Customers affected by complete incidents per known municipality name.

    Customers are summed over the incidents' outages, so a customer hit twice counts
    twice; incidents are those with at least one outage.
    """
    inc = model.incident.filter(is_complete("started_at") & _known()).select(
        "incident_key", "municipality_id")
    joined = inc.join(model.outage.select("incident_key", "customers"), "incident_key")
    per_name = _with_municipality_name(joined, model).groupBy("municipality").agg(
        F.count_distinct("incident_key").alias("incidents"),
        F.sum("customers").cast("bigint").alias("customers"))
    return top_k(per_name, [F.col("customers").desc_nulls_first(),
                            F.col("municipality").asc_nulls_last()], n)


def municipality_area_matrix(model: OutageModel) -> DataFrame:
    """Dashboard feed: all incidents per (municipality name, grid-area name), unknowns included."""
    areas = model.grid_area.select("area_id", F.col("name").alias("grid_area"))
    named = _with_municipality_name(model.incident, model).join(areas, "area_id", "left")
    counts = named.groupBy("municipality", "grid_area").agg(F.count(F.lit(1)).alias("incidents"))
    return counts.orderBy(F.col("incidents").desc(), F.col("municipality").asc_nulls_last(),
                          F.col("grid_area").asc_nulls_last())


def municipality_volume(model: OutageModel) -> DataFrame:
    """All incidents per known municipality (id and name), any year."""
    inc = model.incident.filter(_known())
    counts = _with_municipality_name(inc, model).groupBy("municipality_id", "municipality").agg(
        F.count(F.lit(1)).alias("incidents"))
    return counts.orderBy(F.col("incidents").desc(), "municipality_id")


def area_incident_rate(model: OutageModel, min_n: int = 30) -> DataFrame:
    """Incidents per 1,000 area customers and median service time per grid area.

    Incidents of known municipalities, all years; areas with at least ``min_n``.
    The rate is NULL when the area's customer count is NULL or 0.
    """
    inc = model.incident.filter(_known())
    per_area = inc.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        median("total_min").alias("_median"))
    areas = model.grid_area.select("area_id", F.col("name").alias("grid_area"), "customers")
    out = per_area.filter(F.col("incidents") >= min_n).join(areas, "area_id", "left")
    rate = F.try_divide(F.col("incidents").cast("double") * F.lit(1000.0),
                        F.when(F.col("customers") != 0, F.col("customers")).cast("double"))
    return out.select(
        "area_id", "grid_area", F.col("customers").cast("int").alias("customers"), "incidents",
        round_half_up(rate, 1).alias("rate_per_1000"),
        round_half_up("_median", 1).alias("median_total"),
    ).orderBy(F.col("rate_per_1000").desc_nulls_first(), "area_id")


def top_call_municipalities(model: OutageModel, n: int = 10, first_year: int = config.FIRST_YEAR,
                            last_year: int = config.LAST_YEAR) -> DataFrame:
    """Staged calls of whole years per municipality name, unknown codes labelled."""
    calls = model.staged_calls.filter(in_years("file_year", first_year, last_year)).select(
        "municipality_id")
    names = model.municipality.select("municipality_id", strip("name").alias("_name"))
    named = calls.join(names, "municipality_id", "left").select(
        F.coalesce("_name", F.lit(config.UNIDENTIFIED_MUNICIPALITY)).alias("municipality"))
    counts = named.groupBy("municipality").agg(F.count(F.lit(1)).alias("calls"))
    return top_k(counts, [F.col("calls").desc(), F.col("municipality").asc()], n)


def sentinel_counts(model: OutageModel) -> DataFrame:
    """Complete incidents with an unknown municipality, with an unknown area, and in all."""
    inc = model.incident.filter(is_complete("started_at"))
    return inc.agg(
        F.count_if(F.col("municipality_id") == config.SENTINEL_ID).alias("unknown_municipality"),
        F.count_if(F.col("area_id") == config.SENTINEL_ID).alias("unknown_area"),
        F.count(F.lit(1)).alias("total"),
    )



def regional_rollups(model: OutageModel, nearest_station: DataFrame, station: DataFrame) -> DataFrame:
    """Outage figures rolled up by region, then by municipality, then for the state.

    The inputs name no official regions, so a municipality's region is the catchment
    of its nearest weather station in the latest year with stations: municipalities
    sharing a nearest station share a region, named after the station. Incidents of
    unknown municipalities form their own region. Rows with a NULL municipality are
    region totals; the row with a NULL region is the state total.
    """
    latest = nearest_station.filter(F.col("rank") == 1).groupBy("municipality_id").agg(
        F.max("year").alias("year"))
    home = nearest_station.filter(F.col("rank") == 1).join(latest, ["municipality_id", "year"]).join(
        station.select("station_id", "year", F.col("name").alias("region")), ["station_id", "year"]).select(
        "municipality_id", "region")
    inc = model.incident.join(home, "municipality_id", "left").withColumn(
        "region", F.when(F.col("municipality_id") == config.SENTINEL_ID, F.lit(config.SENTINEL_NAME))
        .otherwise(F.col("region")))
    per_incident = model.outage.groupBy("incident_key").agg(
        F.count(F.lit(1)).alias("_outages"), F.sum("customers").alias("_customers"))
    named = _with_municipality_name(inc.join(per_incident, "incident_key", "left"), model)
    return named.rollup("region", "municipality").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("_outages"), F.lit(0)).cast("bigint").alias("outages"),
        F.coalesce(F.sum("_customers"), F.lit(0)).cast("bigint").alias("customers"),
        round_half_up(median("total_min"), 1).alias("median_total"),
    ).orderBy(F.col("region").asc_nulls_first(), F.col("municipality").asc_nulls_first())


__all__ = [
    "area_incident_rate", "municipality_area_matrix", "municipality_impact", "municipality_volume",
    "regional_rollups", "sentinel_counts", "top_call_municipalities", "top_grid_areas",
    "top_municipalities",
]


# Reference SQL of the reports above (DuckDB), for the tests.
TOP_MUNICIPALITIES_SQL = OUTAGE_MODEL_SQL + """
SELECT m.name AS municipality, count(*) AS incidents
FROM incident i JOIN municipality m USING (municipality_id)
WHERE i.started_at < TIMESTAMP '2026-01-01' AND i.municipality_id <> '0000000'
GROUP BY m.name ORDER BY incidents DESC, municipality ASC NULLS LAST LIMIT 20
"""

TOP_GRID_AREAS_SQL = OUTAGE_MODEL_SQL + """
SELECT g.name AS grid_area, count(*) AS incidents
FROM incident i JOIN grid_area g USING (area_id)
WHERE i.started_at < TIMESTAMP '2026-01-01' AND i.area_id <> '0000000'
GROUP BY g.name ORDER BY incidents DESC, grid_area ASC NULLS LAST LIMIT 20
"""

MUNICIPALITY_IMPACT_SQL = OUTAGE_MODEL_SQL + """
SELECT m.name AS municipality, count(DISTINCT i.incident_key) AS incidents,
       CAST(sum(o.customers) AS BIGINT) AS customers
FROM incident i JOIN outage o USING (incident_key) JOIN municipality m USING (municipality_id)
WHERE i.started_at < TIMESTAMP '2026-01-01' AND i.municipality_id <> '0000000'
GROUP BY m.name ORDER BY customers DESC NULLS FIRST, municipality ASC NULLS LAST LIMIT 20
"""

MUNICIPALITY_AREA_MATRIX_SQL = OUTAGE_MODEL_SQL + """
SELECT m.name AS municipality, g.name AS grid_area, count(*) AS incidents
FROM incident i LEFT JOIN municipality m USING (municipality_id) LEFT JOIN grid_area g USING (area_id)
GROUP BY m.name, g.name ORDER BY incidents DESC, municipality NULLS LAST, grid_area NULLS LAST
"""

MUNICIPALITY_VOLUME_SQL = OUTAGE_MODEL_SQL + """
SELECT i.municipality_id, m.name AS municipality, count(*) AS incidents
FROM incident i JOIN municipality m USING (municipality_id)
WHERE i.municipality_id <> '0000000'
GROUP BY i.municipality_id, m.name ORDER BY incidents DESC, municipality_id
"""

AREA_INCIDENT_RATE_SQL = OUTAGE_MODEL_SQL + """
SELECT a.area_id, g.name AS grid_area, g.customers, a.incidents,
       CAST(round(CAST(1000.0 * a.incidents / nullif(g.customers, 0) AS DECIMAL(38,9)), 1) AS DOUBLE)
         AS rate_per_1000,
       CAST(round(CAST(a.med AS DECIMAL(38,9)), 1) AS DOUBLE) AS median_total
FROM (SELECT area_id, count(*) AS incidents, quantile_cont(CAST(total_min AS DOUBLE), 0.5) AS med
      FROM incident WHERE municipality_id <> '0000000' GROUP BY area_id) a
LEFT JOIN grid_area g USING (area_id)
WHERE a.incidents >= 30
ORDER BY rate_per_1000 DESC NULLS FIRST, area_id
"""

TOP_CALL_MUNICIPALITIES_SQL = OUTAGE_MODEL_SQL + """
SELECT coalesce(regexp_replace(m.name, '^\\s+|\\s+$', '', 'g'), 'Município não identificado') AS municipality,
       count(*) AS calls
FROM staged_calls c LEFT JOIN municipality m USING (municipality_id)
WHERE c.file_year BETWEEN 2021 AND 2025
GROUP BY 1 ORDER BY calls DESC, municipality ASC LIMIT 10
"""

SENTINEL_COUNTS_SQL = OUTAGE_MODEL_SQL + """
SELECT count(*) FILTER (WHERE municipality_id = '0000000') AS unknown_municipality,
       count(*) FILTER (WHERE area_id = '0000000') AS unknown_area, count(*) AS total
FROM incident WHERE started_at < TIMESTAMP '2026-01-01'
"""
