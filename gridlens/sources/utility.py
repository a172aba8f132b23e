"""Yearly utility files: emergency calls and outages, in both published layouts.

A national file holds every distributor. Loading keeps the rows of one distributor
(a case-insensitive substring of the agent name), maps either layout onto the staged
columns, coerces numbers published as text, and cuts the last file at the end of
the study period. The old layout covers file years up to 2025; from 2026 the
regulator renamed columns, split the cause into four columns and publishes the
numbers as text. The layout is recognised by a marker column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import config
from gridlens.functions import DECIMAL, to_decimal, to_int

_S, _TS, _D, _DBL, _I, _L = (T.StringType(), T.TimestampNTZType(), T.DateType(),
                              T.DoubleType(), T.IntegerType(), T.LongType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the four published layouts.
CALLS_OLD_SCHEMA = _schema(
    ("DatGeracaoConjuntoDados", _D), ("NomAgente", _S), ("NumCPFCNPJ", _S), ("NumOcorrencia", _S),
    ("IdeConjUndConsumidoras", _S), ("DthInicioOcorrenciaAberta", _TS), ("DscCanalAtendimento", _S),
    ("DthFimOcorrenciaAberta", _TS), ("DscOcorrenciaAberta", _S), ("DscNumInterrupcao", _S),
    ("MdaPreparo", _DBL), ("MdaDeslocamento", _DBL), ("MdaExecucao", _DBL), ("NumVeiculo", _S),
    ("CodIBGE", _S), ("file_year", _I),
)
CALLS_NEW_SCHEMA = _schema(
    ("DatGeracaoConjuntoDados", _D), ("NomAgente", _S), ("NumCnpjDistribuidora", _S),
    ("CodOcorrenciaEmergencial", _L), ("CodConjUnidConsumidora", _S), ("DthIniOcorrencia", _TS),
    ("DscFormaConhecimento", _S), ("DthFimOcorrencia", _TS), ("DscInterrupcaoAssociada", _S),
    ("DscFatoGeradorOrigem", _S), ("DscFatoGeradorTipo", _S), ("DscFatoGeradorCausa", _S),
    ("DscFatoGeradorDetalhe", _S), ("NumTempoPreparacao", _S), ("NumTempoDeslocamento", _S),
    ("NumTempoExecucao", _S), ("CodMunicipioIBGE", _S), ("file_year", _I),
)
OUTAGES_OLD_SCHEMA = _schema(
    ("DatGeracaoConjuntoDados", _D), ("IdeConjuntoUnidadeConsumidora", _S),
    ("DscConjuntoUnidadeConsumidora", _S), ("DscAlimentadorSubestacao", _S),
    ("DscSubestacaoDistribuicao", _S), ("NumOrdemInterrupcao", _S), ("DscTipoInterrupcao", _S),
    ("IdeMotivoInterrupcao", _S), ("DatInicioInterrupcao", _TS), ("DatFimInterrupcao", _TS),
    ("DscFatoGeradorInterrupcao", _S), ("NumNivelTensao", _DBL), ("NumUnidadeConsumidora", _L),
    ("NumConsumidorConjunto", _L), ("NumAno", _I), ("NomAgenteRegulado", _S), ("SigAgente", _S),
    ("NumCPFCNPJ", _S), ("file_year", _I),
)
OUTAGES_NEW_SCHEMA = _schema(
    ("DatGeracaoConjuntoDados", _D), ("CodConjUnidadeConsumidora", _S),
    ("DscConjuntoUnidadeConsumidora", _S), ("CodOcorrencia", _L), ("CodInterrupcao", _L),
    ("DatInicioInterrupcao", _TS), ("DatFimInterrupcao", _TS), ("DscFatoGeradorOrigem", _S),
    ("DscFatoGeradorTipo", _S), ("DscFatoGeradorCausa", _S), ("DscFatoGeradorDetalhe", _S),
    ("NumNivelTensao", _S), ("QtdConsumidoresAfetados", _S), ("QtdConsumidoresAtivos", _S),
    ("AnoCompetencia", _S), ("NomAgente", _S), ("SigAgente", _S), ("NumCNPJDistribuidora", _S),
    ("file_year", _I),
)

# Markers of the new layouts.
CALLS_NEW_MARKER = "CodOcorrenciaEmergencial"
OUTAGES_NEW_MARKER = "CodInterrupcao"

# Staged columns, in order.
STAGED_CALL_TYPES = _schema(
    ("generated_on", _D), ("agent", _S), ("agent_tax_id", _S), ("incident_no", _S), ("area_id", _S),
    ("started_at", _TS), ("channel", _S), ("ended_at", _TS), ("cause_text", _S), ("outage_ref", _S),
    ("prep_min", T.DecimalType(18, 6)), ("travel_min", T.DecimalType(18, 6)),
    ("repair_min", T.DecimalType(18, 6)), ("vehicle", _S), ("municipality_id", _S), ("file_year", _I),
)
STAGED_OUTAGE_TYPES = _schema(
    ("generated_on", _D), ("area_id", _S), ("area_name", _S), ("feeder", _S), ("substation", _S),
    ("order_no", _S), ("outage_type", _S), ("reason_id", _S), ("started_at", _TS), ("ended_at", _TS),
    ("cause_text", _S), ("voltage", T.DecimalType(18, 6)), ("customers", _I), ("area_customers", _I),
    ("reported_year", T.ShortType()), ("agent", _S), ("agent_code", _S), ("agent_tax_id", _S),
    ("file_year", _I),
)
STAGED_CALL_COLUMNS = STAGED_CALL_TYPES.fieldNames()
STAGED_OUTAGE_COLUMNS = STAGED_OUTAGE_TYPES.fieldNames()


def read_utility_file(spark: SparkSession, path: str, schema: T.StructType,
                      file_year: int | None = None) -> DataFrame:
    """Read a published file with its declared schema; ``file_year`` selects one yearly file.

    The year filter is pushed into the Parquet scan.
    """
    df = spark.read.schema(schema).parquet(path)
    return df if file_year is None else df.filter(F.col("file_year") == file_year)


def _joined_levels(cols: list[str], sep: str) -> Column:
    # A NULL level is written as empty text, so the level count never changes.
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def conform_calls(df: DataFrame) -> DataFrame:
    """Map either calls layout onto the staged call columns (no rows dropped)."""
    if CALLS_NEW_MARKER in df.columns:
        out = df.select(
            F.col("DatGeracaoConjuntoDados").alias("generated_on"),
            F.col("NomAgente").alias("agent"),
            F.col("NumCnpjDistribuidora").alias("agent_tax_id"),
            F.col("CodOcorrenciaEmergencial").cast("string").alias("incident_no"),
            F.col("CodConjUnidConsumidora").alias("area_id"),
            F.col("DthIniOcorrencia").alias("started_at"),
            F.col("DscFormaConhecimento").alias("channel"),
            F.col("DthFimOcorrencia").alias("ended_at"),
            _joined_levels(["DscFatoGeradorOrigem", "DscFatoGeradorTipo", "DscFatoGeradorCausa",
                            "DscFatoGeradorDetalhe"], config.CALL_CAUSE_SEP).alias("cause_text"),
            F.col("DscInterrupcaoAssociada").alias("outage_ref"),
            to_decimal("NumTempoPreparacao").alias("prep_min"),
            to_decimal("NumTempoDeslocamento").alias("travel_min"),
            to_decimal("NumTempoExecucao").alias("repair_min"),
            F.lit(None).cast("string").alias("vehicle"),
            F.col("CodMunicipioIBGE").alias("municipality_id"),
            F.col("file_year").cast("int").alias("file_year"),
        )
    else:
        out = df.select(
            F.col("DatGeracaoConjuntoDados").alias("generated_on"),
            F.col("NomAgente").alias("agent"),
            F.col("NumCPFCNPJ").alias("agent_tax_id"),
            F.col("NumOcorrencia").cast("string").alias("incident_no"),
            F.col("IdeConjUndConsumidoras").alias("area_id"),
            F.col("DthInicioOcorrenciaAberta").alias("started_at"),
            F.col("DscCanalAtendimento").alias("channel"),
            F.col("DthFimOcorrenciaAberta").alias("ended_at"),
            F.col("DscOcorrenciaAberta").alias("cause_text"),
            F.col("DscNumInterrupcao").alias("outage_ref"),
            to_decimal("MdaPreparo").alias("prep_min"),
            to_decimal("MdaDeslocamento").alias("travel_min"),
            to_decimal("MdaExecucao").alias("repair_min"),
            F.col("NumVeiculo").alias("vehicle"),
            F.col("CodIBGE").alias("municipality_id"),
            F.col("file_year").cast("int").alias("file_year"),
        )
    return out


def conform_outages(df: DataFrame) -> DataFrame:
    """Map either outages layout onto the staged outage columns (no rows dropped)."""
    if OUTAGES_NEW_MARKER in df.columns:
        null_s = F.lit(None).cast("string")
        return df.select(
            F.col("DatGeracaoConjuntoDados").alias("generated_on"),
            F.col("CodConjUnidadeConsumidora").alias("area_id"),
            F.col("DscConjuntoUnidadeConsumidora").alias("area_name"),
            null_s.alias("feeder"),
            null_s.alias("substation"),
            F.concat(F.col("CodOcorrencia").cast("string"), F.lit("_"),
                     F.col("CodInterrupcao").cast("string")).alias("order_no"),
            null_s.alias("outage_type"),
            null_s.alias("reason_id"),
            F.col("DatInicioInterrupcao").alias("started_at"),
            F.col("DatFimInterrupcao").alias("ended_at"),
            _joined_levels(["DscFatoGeradorOrigem", "DscFatoGeradorTipo", "DscFatoGeradorCausa",
                            "DscFatoGeradorDetalhe"], config.OUTAGE_CAUSE_SEP).alias("cause_text"),
            to_decimal("NumNivelTensao").alias("voltage"),
            to_int("QtdConsumidoresAfetados").alias("customers"),
            to_int("QtdConsumidoresAtivos").alias("area_customers"),
            to_int("AnoCompetencia", "smallint").alias("reported_year"),
            F.col("NomAgente").alias("agent"),
            F.col("SigAgente").alias("agent_code"),
            F.col("NumCNPJDistribuidora").alias("agent_tax_id"),
            F.col("file_year").cast("int").alias("file_year"),
        )
    return df.select(
        F.col("DatGeracaoConjuntoDados").alias("generated_on"),
        F.col("IdeConjuntoUnidadeConsumidora").alias("area_id"),
        F.col("DscConjuntoUnidadeConsumidora").alias("area_name"),
        F.col("DscAlimentadorSubestacao").alias("feeder"),
        F.col("DscSubestacaoDistribuicao").alias("substation"),
        F.col("NumOrdemInterrupcao").alias("order_no"),
        F.col("DscTipoInterrupcao").alias("outage_type"),
        F.col("IdeMotivoInterrupcao").alias("reason_id"),
        F.col("DatInicioInterrupcao").alias("started_at"),
        F.col("DatFimInterrupcao").alias("ended_at"),
        F.col("DscFatoGeradorInterrupcao").alias("cause_text"),
        to_decimal("NumNivelTensao").alias("voltage"),
        to_int("NumUnidadeConsumidora").alias("customers"),
        to_int("NumConsumidorConjunto").alias("area_customers"),
        to_int("NumAno", "smallint").alias("reported_year"),
        F.col("NomAgenteRegulado").alias("agent"),
        F.col("SigAgente").alias("agent_code"),
        F.col("NumCPFCNPJ").alias("agent_tax_id"),
        F.col("file_year").cast("int").alias("file_year"),
    )


def agent_matches(agent: str | Column, pattern: str = config.AGENT_PATTERN) -> Column:
    """The agent name contains ``pattern``, ignoring case; NULL names never match."""
    c = F.col(agent) if isinstance(agent, str) else agent
    return F.coalesce(F.upper(c).contains(pattern.upper()), F.lit(False))


def within_period(started_at: str | Column = "started_at", file_year: str | Column = "file_year",
                  cut_year: int = config.PERIOD_END_FILE_YEAR,
                  period_end=config.PERIOD_END) -> Column:
    """Rows of the cut file start no later than the period end; other files pass whole."""
    s = F.col(started_at) if isinstance(started_at, str) else started_at
    y = F.col(file_year) if isinstance(file_year, str) else file_year
    end = F.lit(period_end).cast("timestamp_ntz")
    return (y != cut_year) | F.coalesce(s <= end, F.lit(False))


def stage(conformed: DataFrame, pattern: str = config.AGENT_PATTERN,
          cut_year: int = config.PERIOD_END_FILE_YEAR, period_end=config.PERIOD_END) -> DataFrame:
    """Keep the distributor's rows and cut the last file at the period end."""
    return conformed.filter(agent_matches("agent", pattern)).filter(
        within_period(cut_year=cut_year, period_end=period_end))


def staged_calls(spark: SparkSession, calls_old_path: str, calls_new_path: str,
                 pattern: str = config.AGENT_PATTERN) -> DataFrame:
    """Staged calls of every file year, both layouts, straight from the published files."""
    old = conform_calls(read_utility_file(spark, calls_old_path, CALLS_OLD_SCHEMA))
    new = conform_calls(read_utility_file(spark, calls_new_path, CALLS_NEW_SCHEMA))
    return stage(old.unionByName(new), pattern)


def staged_outages(spark: SparkSession, outages_old_path: str, outages_new_path: str,
                   pattern: str = config.AGENT_PATTERN) -> DataFrame:
    """Staged outages of every file year, both layouts, straight from the published files."""
    old = conform_outages(read_utility_file(spark, outages_old_path, OUTAGES_OLD_SCHEMA))
    new = conform_outages(read_utility_file(spark, outages_new_path, OUTAGES_NEW_SCHEMA))
    return stage(old.unionByName(new), pattern)


def load_audit(conformed: DataFrame, source: str, pattern: str = config.AGENT_PATTERN,
               cut_year: int = config.PERIOD_END_FILE_YEAR, period_end=config.PERIOD_END) -> DataFrame:
    """Per file year: rows read, rows kept by the agent filter, kept rows cut by the period
    end, and the sorted distinct matching agent names."""
    kept = agent_matches("agent", pattern)
    cut = kept & ~within_period(cut_year=cut_year, period_end=period_end)
    return (
        conformed.groupBy("file_year")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(kept).alias("rows_kept"),
            F.count_if(cut).alias("rows_cut"),
            F.sort_array(F.collect_set(F.when(kept, F.col("agent")))).alias("agents"),
        )
        .select(F.lit(source).alias("source"), "file_year", "rows_read", "rows_kept", "rows_cut", "agents")
    )


__all__ = [
    "CALLS_NEW_SCHEMA", "CALLS_OLD_SCHEMA", "OUTAGES_NEW_SCHEMA", "OUTAGES_OLD_SCHEMA",
    "STAGED_CALL_COLUMNS", "STAGED_OUTAGE_COLUMNS", "DECIMAL",
    "agent_matches", "conform_calls", "conform_outages", "load_audit", "read_utility_file",
    "stage", "staged_calls", "staged_outages", "within_period",
]
