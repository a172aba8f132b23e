"""The incident star model built from staged calls and outages.

Dimensions: municipality (from the lookup), cause (four-level split of the outage
cause text) and grid area (latest snapshot per area). Facts: one incident per
matched call key plus one substitute per unmatched outage, and one outage row per
distinct (order number, file year).

Linking: an outage's link key is its order number before the first ``_``; it
matches the earliest call with the same incident number and file year. Repeated
outages and repeated calls are collapsed before the link so it cannot fan out.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens import config
from gridlens.functions import DECIMAL, split_levels, strip
from gridlens.operators import first_by, last_by

CAUSE_LEVELS = ("origin", "type", "cause_group", "detail")

# Reference SQL of the whole model (DuckDB dialect), used by the tests as an oracle.
OUTAGE_MODEL_SQL = Path(__file__).with_name("outage_model.sql").read_text(encoding="utf-8")


# ---------------------------------------------------------------- dimensions


def build_municipality(lookup: DataFrame) -> DataFrame:
    """One row per trimmed code (its first line wins), empty codes dropped, plus the sentinel."""
    rows = lookup.filter(F.col("municipality_id").isNotNull() & (F.col("municipality_id") != ""))
    first = first_by(rows, ["municipality_id"], ["line_no"], take=["name", "state"])
    sentinel = first.sparkSession.createDataFrame(
        [(config.SENTINEL_ID, config.SENTINEL_NAME, None)],
        "municipality_id string, name string, state string")
    return first.unionByName(sentinel)


def cause_levels(text: str | Column, sep: str = config.OUTAGE_CAUSE_SEP) -> list[Column]:
    """The four model levels of a cause text: split, stripped, missing levels NULL."""
    return [strip(p).alias(n) for p, n in zip(split_levels(text, sep, 4), CAUSE_LEVELS)]


def cause_text_levels(staged_outages: DataFrame) -> DataFrame:
    """Distinct non-NULL outage cause texts with their four levels."""
    texts = staged_outages.select("cause_text").filter(F.col("cause_text").isNotNull()).distinct()
    return texts.select("cause_text", *cause_levels("cause_text"))


def _sentinel_cause(spark) -> DataFrame:
    return spark.createDataFrame(
        [(0, config.SENTINEL_CAUSE_ORIGIN, None, None, None)],
        "cause_id int, origin string, type string, cause_group string, detail string")


def _is_sentinel_tuple() -> Column:
    return ((F.col("origin") == config.SENTINEL_CAUSE_ORIGIN) & F.col("type").isNull()
            & F.col("cause_group").isNull() & F.col("detail").isNull())


def build_cause(staged_outages: DataFrame) -> DataFrame:
    """Distinct four-level tuples of the outage causes, with ids in their order, plus the sentinel (id 0).

    Tuples are numbered within their origin and type, from the number of tuples before these. So
    even a free-text vocabulary is never put in order by a single task.
    """
    tuples = cause_text_levels(staged_outages).select(*CAUSE_LEVELS).distinct()
    tuples = tuples.filter(~F.coalesce(_is_sentinel_tuple(), F.lit(False)))
    group, rest = CAUSE_LEVELS[:2], CAUSE_LEVELS[2:]
    earlier = Window.orderBy(*[F.col(f"_{c}").asc_nulls_first() for c in group]).rowsBetween(
        Window.unboundedPreceding, -1)
    groups = tuples.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in rest]))
    numbered = tuples.withColumn("_inside", inside).join(
        groups, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]).withColumn(
        "cause_id", (F.col("_before") + F.col("_inside")).cast("int"))
    return _sentinel_cause(staged_outages.sparkSession).unionByName(numbered.select(
        "cause_id", *CAUSE_LEVELS))


def cause_text_ids(staged_outages: DataFrame, cause: DataFrame) -> DataFrame:
    """(cause_text, cause_id) for every distinct outage cause text.

    The result is grouped by the text, so the optimizer knows the text is unique and
    drops the lookup from plans that never read the cause id.
    """
    levels = cause_text_levels(staged_outages)
    cond = [levels[c].eqNullSafe(cause[c]) for c in CAUSE_LEVELS]
    pairs = levels.join(cause, cond, "left").select(levels["cause_text"], cause["cause_id"])
    return pairs.groupBy("cause_text").agg(F.min("cause_id").alias("cause_id"))


def build_grid_area(staged_outages: DataFrame) -> DataFrame:
    """Per area code, name and customers of its latest outage, plus the sentinel.

    Latest = largest start, an undated outage counting as latest; ties go to the
    largest customer count (NULL first), then the largest name.
    """
    rows = staged_outages.filter(F.col("area_id").isNotNull()).select(
        "area_id", F.col("area_name").alias("name"), F.col("area_customers").alias("customers"),
        "started_at")
    latest = last_by(rows, ["area_id"], [("started_at", "first"), ("customers", "first"),
                                         ("name", "first")], take=["name", "customers"])
    sentinel = rows.sparkSession.createDataFrame(
        [(config.SENTINEL_ID, config.SENTINEL_NAME, None)], "area_id string, name string, customers int")
    return latest.unionByName(sentinel)


# ---------------------------------------------------------------- link


def link_key(order_no: str | Column = "order_no") -> Column:
    """Order number before its first ``_`` (the whole number when it has none)."""
    c = F.col(order_no) if isinstance(order_no, str) else order_no
    return F.substring_index(c, "_", 1)


def dedup_outages(staged_outages: DataFrame) -> DataFrame:
    """One outage per (order_no, file_year): earliest start, then smallest area (NULLs last).

    A NULL order number is one value per file year.
    """
    return first_by(staged_outages, ["order_no", "file_year"], ["started_at", "area_id"])


def earliest_calls(staged_calls: DataFrame) -> DataFrame:
    """One call per (incident_no, file_year): earliest start, then earliest end (NULLs last)."""
    return first_by(staged_calls, ["incident_no", "file_year"], ["started_at", "ended_at"])


def substitute_key(order_no: Column, file_year: Column) -> Column:
    """``{order number}_{year}``; the year alone for a NULL order number, which no text can give."""
    return F.concat_ws("_", order_no, file_year.cast("string"))


def incident_key(key: Column, file_year: Column) -> Column:
    return F.concat(key, F.lit("_"), file_year.cast("string"))


_CALL_FIELDS = ("municipality_id", "started_at", "ended_at", "prep_min", "travel_min", "repair_min")


def link_outages(outages: DataFrame, calls: DataFrame) -> DataFrame:
    """Deduplicated outages with their call's fields and a ``matched`` flag.

    ``outages`` and ``calls`` are already one row per key, so the left join keeps the
    outage count. A NULL link key never matches.
    """
    o = outages.select(
        "order_no", "file_year", "area_id", "cause_text", "customers", "started_at", "ended_at",
        link_key("order_no").alias("link_key"))
    c = calls.select(
        F.col("incident_no").alias("link_key"), "file_year", F.lit(True).alias("matched"),
        *[F.col(f).alias(f"call_{f}") for f in _CALL_FIELDS])
    linked = o.join(c, ["link_key", "file_year"], "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    return linked.withColumn("matched", matched).withColumn(
        "incident_key",
        F.when(matched, incident_key(F.col("link_key"), F.col("file_year")))
        .otherwise(substitute_key(F.col("order_no"), F.col("file_year"))))


def incidents_with_text(linked: DataFrame, municipality: DataFrame) -> DataFrame:
    """One incident per matched key, plus one substitute per unmatched outage, with its cause text.

    Matched: place, times and stage minutes from the call (a code missing from the
    municipality dimension becomes the sentinel); cause and area from the earliest
    outage (by start, then order number). Substitutes: sentinel place, NULL times.
    """
    real_rows = linked.filter("matched").select(
        "incident_key", "started_at", "order_no", "cause_text", "area_id",
        *[f"call_{f}" for f in _CALL_FIELDS])
    real = first_by(real_rows, ["incident_key"], ["started_at", "order_no"],
                    take=["cause_text", "area_id", *[f"call_{f}" for f in _CALL_FIELDS]])
    known = municipality.select(F.col("municipality_id").alias("call_municipality_id"),
                                F.lit(True).alias("_known"))
    real = real.join(known, "call_municipality_id", "left").select(
        "incident_key",
        F.when(F.col("_known"), F.col("call_municipality_id"))
        .otherwise(F.lit(config.SENTINEL_ID)).alias("municipality_id"),
        "cause_text", "area_id",
        *[F.col(f"call_{f}").alias(f) for f in _CALL_FIELDS[1:]],
        F.lit(False).alias("is_substitute"))
    subs = linked.filter(~F.col("matched")).select(
        "incident_key",
        F.lit(config.SENTINEL_ID).alias("municipality_id"),
        "cause_text", "area_id",
        F.lit(None).cast("timestamp_ntz").alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"),
        *[F.lit(None).cast(DECIMAL).alias(f) for f in ("prep_min", "travel_min", "repair_min")],
        F.lit(True).alias("is_substitute"))
    total = (F.col("prep_min") + F.col("travel_min") + F.col("repair_min")).cast(DECIMAL)
    return real.unionByName(subs).select(
        "incident_key", "municipality_id", "cause_text",
        F.coalesce(F.col("area_id"), F.lit(config.SENTINEL_ID)).alias("area_id"),
        "started_at", "ended_at", "prep_min", "travel_min", "repair_min",
        total.alias("total_min"), "is_substitute")


def build_incident(linked: DataFrame, municipality: DataFrame, text_ids: DataFrame) -> DataFrame:
    """The incident fact: every incident with the id of its cause; a missing cause has id 0."""
    return cause_ids(incidents_with_text(linked, municipality).join(text_ids, "cause_text", "left"))


def cause_ids(incidents: DataFrame) -> DataFrame:
    """The incident fact from incidents that were joined with the ids of their cause texts."""
    return incidents.select(
        "incident_key", "municipality_id",
        F.coalesce(F.col("cause_id"), F.lit(0)).cast("int").alias("cause_id"),
        "area_id", "started_at", "ended_at", "prep_min", "travel_min", "repair_min", "total_min",
        "is_substitute")


def build_outage(linked: DataFrame) -> DataFrame:
    """One row per deduplicated outage with its incident key; values untouched."""
    return linked.select("order_no", "file_year", "incident_key", "customers", "started_at", "ended_at")


class OutageModel:
    """Staged inputs, dimensions and facts of the incident model (lazy DataFrames).

    Each table is defined on first use, so a report only plans the parts it reads.
    Tables already written elsewhere can be passed in by name.
    """

    _TABLES = ("municipality", "cause", "grid_area", "linked", "incident", "outage")

    def __init__(self, staged_calls: DataFrame, staged_outages: DataFrame, lookup: DataFrame | None = None,
                 **tables: DataFrame):
        unknown = set(tables) - set(self._TABLES)
        if unknown:
            raise TypeError(f"unknown model tables {sorted(unknown)}")
        self.staged_calls = staged_calls
        self.staged_outages = staged_outages
        self._lookup = lookup
        self._tables = dict(tables)
        self._given = frozenset(tables)

    @property
    def lookup(self) -> DataFrame | None:
        """The municipality lookup the dimension is built from."""
        return self._lookup

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @property
    def municipality(self) -> DataFrame:
        return self._get("municipality", lambda: build_municipality(self._lookup))

    @property
    def cause(self) -> DataFrame:
        return self._get("cause", lambda: build_cause(self.staged_outages))

    @property
    def grid_area(self) -> DataFrame:
        return self._get("grid_area", lambda: build_grid_area(self.staged_outages))

    @property
    def linked(self) -> DataFrame:
        return self._get("linked", lambda: link_outages(dedup_outages(self.staged_outages),
                                                        earliest_calls(self.staged_calls)))

    @property
    def incident(self) -> DataFrame:
        return self._get("incident", lambda: build_incident(
            self.linked, self.municipality, cause_text_ids(self.staged_outages, self.cause)))

    @property
    def outage(self) -> DataFrame:
        return self._get("outage", lambda: build_outage(self.linked))

    def of_file_years(self, first: int, last: int) -> OutageModel:
        """The model of the yearly files from ``first`` to ``last`` only, for any report.

        Reports over staged rows, such as outliers, severity bands and stage quartiles, have no
        year filter of their own.
        """
        years = F.col("file_year").between(first, last)
        return OutageModel(self.staged_calls.filter(years), self.staged_outages.filter(years), self._lookup,
                           municipality=self.municipality)

    def incident_causes(self) -> DataFrame:
        """Incidents with their four cause levels.

        A written incident table finds the levels by the cause id. Otherwise they are split from
        the incident's own cause text, so nothing is looked up or shuffled by cause.
        """
        if "incident" in self._given:
            return self.incident.join(self.cause, "cause_id", "left")
        missing = F.when(F.col("cause_text").isNull(), F.lit(config.SENTINEL_CAUSE_ORIGIN))
        origin, *others = cause_levels("cause_text")
        return incidents_with_text(self.linked, self.municipality).select(
            "*", F.coalesce(missing, origin).alias("origin"), *others).drop("cause_text")


def build_outage_model(staged_calls: DataFrame, staged_outages: DataFrame,
                       lookup: DataFrame) -> OutageModel:
    return OutageModel(staged_calls, staged_outages, lookup)


def model_from_source(spark, source) -> OutageModel:
    """The model computed from the published files of a ``SourceFolder``."""
    return build_outage_model(source.staged_calls(spark), source.staged_outages(spark),
                              source.municipality_lookup(spark))
