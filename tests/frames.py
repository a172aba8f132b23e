"""Builders of small staged frames for hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from gridlens.plans import outage_model as om
from gridlens.sources import utility

CALL_DEFAULTS = dict(generated_on=dt.date(2022, 1, 1), agent="DISTRIBUIDORA PERNAMBUCO",
                     agent_tax_id="1", incident_no="100", area_id="A1", started_at=None, channel="TEL",
                     ended_at=None, cause_text="N;X;Y;Z", outage_ref=None, prep_min=None,
                     travel_min=None, repair_min=None, vehicle=None, municipality_id="2600001",
                     file_year=2021)
OUTAGE_DEFAULTS = dict(generated_on=dt.date(2022, 1, 1), area_id="A1", area_name="AREA", feeder=None,
                       substation=None, order_no="100_1", outage_type=None, reason_id=None,
                       started_at=None, ended_at=None, cause_text="N - X - Y - Z", voltage=None,
                       customers=10, area_customers=1000, reported_year=2021,
                       agent="DISTRIBUIDORA PERNAMBUCO", agent_code="D", agent_tax_id="1", file_year=2021)


def _dec(v):
    return None if v is None else Decimal(str(v))


def staged_calls(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = []
    for r in rows:
        full = {**CALL_DEFAULTS, **r}
        for k in ("prep_min", "travel_min", "repair_min"):
            full[k] = _dec(full[k])
        data.append(tuple(full[c] for c in utility.STAGED_CALL_COLUMNS))
    return spark.createDataFrame(data, utility.STAGED_CALL_TYPES)


def staged_outages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = []
    for r in rows:
        full = {**OUTAGE_DEFAULTS, **r}
        full["voltage"] = _dec(full["voltage"])
        data.append(tuple(full[c] for c in utility.STAGED_OUTAGE_COLUMNS))
    return spark.createDataFrame(data, utility.STAGED_OUTAGE_TYPES)


def lookup(spark: SparkSession, codes=("2600001", "2600002", "2600003")) -> DataFrame:
    rows = [(i + 1, f"Cidade {i + 1}", c, "PE") for i, c in enumerate(codes)]
    return spark.createDataFrame(rows, "line_no int, name string, municipality_id string, state string")


def model(spark: SparkSession, calls: list[dict], outages: list[dict]) -> om.OutageModel:
    return om.build_outage_model(staged_calls(spark, calls), staged_outages(spark, outages), lookup(spark))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
