"""Data-quality reconciliations of the loads and the model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import config
from gridlens.functions import in_years, is_complete, pct
from gridlens.plans.outage_model import CAUSE_LEVELS, OUTAGE_MODEL_SQL, OutageModel, link_key


def _scalars(host: DataFrame, **values: Column) -> DataFrame:
    """One row holding scalar subqueries; ``host`` only supplies a session."""
    return host.sparkSession.range(1).select(*[v.alias(k) for k, v in values.items()])


def link_audit(model: OutageModel) -> DataFrame:
    """Reconcile the outage-to-call link in one row.

    duplicate_outages: staged outage rows beyond one per (order_no, file_year);
    collapsed_calls: staged call rows beyond one per (incident_no, file_year); then the
    deduplicated outages, how many matched a call, the match rate, real and substitute
    incidents, and how many outages have no link key at all.
    """
    linked = model.linked.agg(
        F.count(F.lit(1)).alias("outages"),
        F.count_if("matched").alias("matched"),
        F.count_distinct(F.when(F.col("matched"), F.col("incident_key"))).alias("real_incidents"),
        F.count_if(~F.col("matched")).alias("substitute_incidents"),
        F.count_if(F.col("link_key").isNull()).alias("null_link_keys"))
    staged_outages = model.staged_outages.agg(F.count(F.lit(1))).scalar()
    staged_calls = model.staged_calls.agg(F.count(F.lit(1))).scalar()
    distinct_calls = model.staged_calls.select("incident_no", "file_year").distinct().agg(
        F.count(F.lit(1))).scalar()
    return linked.select(
        (F.lit(staged_outages) - F.col("outages")).cast("bigint").alias("duplicate_outages"),
        (F.lit(staged_calls) - F.lit(distinct_calls)).cast("bigint").alias("collapsed_calls"),
        "outages", "matched",
        pct("matched", "outages", 2).alias("match_pct"),
        "real_incidents", "substitute_incidents", "null_link_keys")


def outage_date_completeness(model: OutageModel) -> DataFrame:
    """Modelled outages with no start time, and all outages."""
    return model.outage.agg(F.count_if(F.col("started_at").isNull()).alias("no_start"),
                            F.count(F.lit(1)).alias("total"))


def timing_completeness(model: OutageModel) -> DataFrame:
    """Over complete incidents: how many lack each stage or a time; plus prep coverage overall."""
    c = is_complete("started_at")
    return model.incident.agg(
        F.count_if(c).alias("total"),
        F.count_if(c & F.col("prep_min").isNull()).alias("no_prep"),
        F.count_if(c & F.col("travel_min").isNull()).alias("no_travel"),
        F.count_if(c & F.col("repair_min").isNull()).alias("no_repair"),
        F.count_if(c & (F.col("started_at").isNull() | F.col("ended_at").isNull())).alias("no_times"),
        F.count_if(F.col("prep_min").isNotNull()).alias("with_prep"),
        F.count(F.lit(1)).alias("all_incidents"))


CALL_PROFILE_FIELDS = ("incident_no", "started_at", "ended_at", "channel", "cause_text", "prep_min",
                       "travel_min", "repair_min", "municipality_id")
OUTAGE_PROFILE_FIELDS = ("order_no", "started_at", "ended_at", "cause_text", "customers", "area_id")


def missing_values(df: DataFrame, source: str, fields: Sequence[str]) -> DataFrame:
    """Per field: records, missing values (NULL, and blank text) and percent missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_records")]
    for f in fields:
        miss = F.col(f).isNull()
        if isinstance(types[f], T.StringType):
            miss = miss | (F.trim(F.col(f)) == "")
        aggs.append(F.count_if(miss).alias(f))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("field"), F.col(f).alias("missing")) for f in fields]
    long = one.select("_records", F.inline(F.array(*rows)))
    return long.select(F.lit(source).alias("source"), "field", F.col("_records").alias("records"),
                       "missing", pct("missing", "_records", 2).alias("pct"))


def missing_profile(model: OutageModel, first_year: int = config.FIRST_YEAR,
                    last_year: int = config.LAST_YEAR) -> DataFrame:
    """Missing values of staged calls and outages of the whole file years."""
    calls = model.staged_calls.filter(in_years("file_year", first_year, last_year))
    outs = model.staged_outages.filter(in_years("file_year", first_year, last_year))
    return (missing_values(calls, "calls", CALL_PROFILE_FIELDS)
            .unionByName(missing_values(outs, "outages", OUTAGE_PROFILE_FIELDS)))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs in every column, largest first, with their percent of the rows."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in df.columns]
    long = one.select("_rows", F.inline(F.array(*rows)))
    return long.select("column", "nulls", pct("nulls", "_rows", 2).alias("pct")).orderBy(
        F.col("nulls").desc(), "column")


# ------------------------------------------------------------------ constraints


def violations(name: str, table: DataFrame, key: Sequence[str], kind: str = "pk", not_null: Sequence[str] = (),
               parents: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None) -> DataFrame:
    """(rule, violations) of one table, from a single aggregation by its key.

    The key rule counts rows whose key appears more than once, NULL being a value like others.
    ``parents`` maps a rule's columns, joined by ``_``, to a parent table and these columns; rows with a
    key that the parent doesn't have are counted, unless a column is NULL.
    """
    rules = {f"{name}.not_null.{c}": F.col(c).isNull() for c in not_null}
    rows = table
    for rule, (parent, columns) in (parents or {}).items():
        found = f"_has_{rule}"
        rows = rows.join(parent.select(*columns).distinct().withColumn(found, F.lit(True)), list(columns), "left")
        complete = F.forall(F.array(*[F.col(c).isNotNull() for c in columns]), lambda given: given)
        rules[f"{name}.fk.{rule}"] = complete & F.col(found).isNull()
    per_key = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    repeated = F.sum(F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0))
    totals = {f"{name}.{kind}.{'_'.join(key)}": repeated} | {rule: F.sum(f"`{rule}`") for rule in rules}
    one = per_key.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(rule) for rule, total in totals.items()])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"`{rule}`").alias("violations")) for rule in totals])))


def check_constraints(model: OutageModel, weather=None) -> DataFrame:
    """Violations of the model's key, not-null and foreign-key rules; 0 everywhere when sound.

    ``weather`` (a ``WeatherModel``) adds the rules of the station, daily weather and
    nearest-station tables. Each table is read once for its own rules and once for each table that
    refers to it, so run this on written tables.
    """
    parts = [
        violations("municipality", model.municipality, ["municipality_id"]),
        violations("grid_area", model.grid_area, ["area_id"]),
        violations("cause", model.cause, ["cause_id"]),
        violations("cause", model.cause.withColumn("levels", F.struct(*CAUSE_LEVELS)), ["levels"], "unique"),
        violations("incident", model.incident, ["incident_key"], "unique",
                   not_null=["municipality_id", "cause_id", "area_id"],
                   parents={"municipality_id": (model.municipality, ["municipality_id"]),
                            "cause_id": (model.cause, ["cause_id"]), "area_id": (model.grid_area, ["area_id"])}),
        violations("outage", model.outage, ["order_no", "file_year"], "unique",
                   parents={"incident_key": (model.incident, ["incident_key"])}),
    ]
    if weather is not None:
        parts += [
            violations("station", weather.station, ["station_id", "year"]),
            violations("daily_weather", weather.daily_weather, ["station_id", "local_date"]),
            violations("nearest_station", weather.nearest_station, ["municipality_id", "year", "rank"],
                       parents={"station_id_year": (weather.station, ["station_id", "year"])}),
        ]
    return reduce(DataFrame.unionByName, parts)


__all__ = [
    "check_constraints", "link_audit", "link_key", "missing_profile", "missing_values", "null_counts",
    "outage_date_completeness", "timing_completeness", "violations",
]


# Reference SQL of the reports above (DuckDB), for the tests.

LINK_AUDIT_SQL = OUTAGE_MODEL_SQL + """
SELECT (SELECT count(*) FROM staged_outages) - count(*) AS duplicate_outages,
       (SELECT count(*) FROM staged_calls)
         - (SELECT count(*) FROM (SELECT DISTINCT incident_no, file_year FROM staged_calls) d) AS collapsed_calls,
       count(*) AS outages, count(*) FILTER (WHERE matched) AS matched,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE matched) / nullif(count(*), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS match_pct,
       count(DISTINCT incident_key) FILTER (WHERE matched) AS real_incidents,
       count(*) FILTER (WHERE NOT matched) AS substitute_incidents,
       count(*) FILTER (WHERE link_key IS NULL) AS null_link_keys
FROM linked
"""

OUTAGE_DATE_COMPLETENESS_SQL = OUTAGE_MODEL_SQL + """
SELECT count(*) FILTER (WHERE started_at IS NULL) AS no_start, count(*) AS total FROM outage
"""

TIMING_COMPLETENESS_SQL = OUTAGE_MODEL_SQL + """
SELECT count(*) FILTER (WHERE c) AS total, count(*) FILTER (WHERE c AND prep_min IS NULL) AS no_prep,
       count(*) FILTER (WHERE c AND travel_min IS NULL) AS no_travel,
       count(*) FILTER (WHERE c AND repair_min IS NULL) AS no_repair,
       count(*) FILTER (WHERE c AND (started_at IS NULL OR ended_at IS NULL)) AS no_times,
       count(*) FILTER (WHERE prep_min IS NOT NULL) AS with_prep, count(*) AS all_incidents
FROM (SELECT *, coalesce(started_at < TIMESTAMP '2026-01-01', false) AS c FROM incident) i
"""

BUILD_OUTAGE_FACT_SQL = OUTAGE_MODEL_SQL + """
SELECT * FROM outage
"""

BUILD_GRID_AREA_DIMENSION_SQL = OUTAGE_MODEL_SQL + """
SELECT * FROM grid_area
"""

BUILD_MUNICIPALITY_DIMENSION_SQL = OUTAGE_MODEL_SQL + """
SELECT * FROM municipality
"""

REBUILD_OUTAGE_MODEL_SQL = OUTAGE_MODEL_SQL + """
SELECT * FROM incident
"""


_CALL_FIELDS_SQL = (("incident_no", True), ("started_at", False), ("ended_at", False), ("channel", True),
                    ("cause_text", True), ("prep_min", False), ("travel_min", False), ("repair_min", False),
                    ("municipality_id", True))
_OUTAGE_FIELDS_SQL = (("order_no", True), ("started_at", False), ("ended_at", False), ("cause_text", True),
                      ("customers", False), ("area_id", True))


def _missing_sql(source: str, table: str, fields) -> str:
    parts = []
    for f, text in fields:
        miss = f"{f} IS NULL OR trim({f}) = ''" if text else f"{f} IS NULL"
        parts.append(f"SELECT '{source}' AS source, '{f}' AS field, count(*) AS records, "
                     f"count(*) FILTER (WHERE {miss}) AS missing, "
                     f"CAST(round(CAST(100.0 * count(*) FILTER (WHERE {miss}) / count(*) AS DECIMAL(38,9)), 2) "
                     f"AS DOUBLE) AS pct FROM {table} WHERE file_year BETWEEN 2021 AND 2025")
    return "\nUNION ALL\n".join(parts)


MISSING_PROFILE_SQL = (OUTAGE_MODEL_SQL + _missing_sql("calls", "staged_calls", _CALL_FIELDS_SQL)
                       + "\nUNION ALL\n" + _missing_sql("outages", "staged_outages", _OUTAGE_FIELDS_SQL) + "\n")

LOAD_AUDIT_SQL = OUTAGE_MODEL_SQL + """
SELECT source, file_year, count(*) AS rows_read, count(*) FILTER (WHERE kept) AS rows_kept,
       count(*) FILTER (WHERE kept AND file_year = 2026
                        AND NOT coalesce(started_at <= TIMESTAMP '2026-06-30 23:59:59', false)) AS rows_cut,
       coalesce(list_sort(array_agg(DISTINCT agent) FILTER (WHERE kept AND agent IS NOT NULL)), []) AS agents
FROM (SELECT 'calls' AS source, file_year, started_at, agent, upper(agent) LIKE '%PERNAMBUCO%' AS kept
      FROM conformed_calls
      UNION ALL
      SELECT 'outages', file_year, started_at, agent, upper(agent) LIKE '%PERNAMBUCO%' FROM conformed_outages) t
GROUP BY source, file_year ORDER BY source, file_year
"""
