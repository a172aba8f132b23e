"""Default parameters of the outage and weather analytics.

Every job takes these as keyword arguments; the values below are the defaults the
reports were designed around.
"""

from __future__ import annotations

import datetime as dt

# Distributor kept by the loads: a case-insensitive substring of the agent name.
AGENT_PATTERN = "PERNAMBUCO"

# The last yearly file is cut at the end of the study period.
PERIOD_END_FILE_YEAR = 2026
PERIOD_END = dt.datetime(2026, 6, 30, 23, 59, 59)

# "Complete" incidents start before this instant (also drops NULL starts).
COMPLETE_BEFORE = dt.datetime(2026, 1, 1)

# Reports restricted to whole years use this inclusive range.
FIRST_YEAR = 2021
LAST_YEAR = 2025

# Identifier and labels of the "unknown" dimension rows.
SENTINEL_ID = "0000000"
SENTINEL_NAME = "Não identificado"
SENTINEL_CAUSE_ORIGIN = "NAO IDENTIFICADA"
DEFAULT_STATE = "PE"

# Labels used by the reports for missing values.
NOT_INFORMED = "Não informado"
NOT_INFORMED_FEMININE = "Não informada"
UNIDENTIFIED_MUNICIPALITY = "Município não identificado"
NAMELESS_MUNICIPALITY = "Município sem nome"

# Separators of the cause text: outages use " - ", calls use ";".
OUTAGE_CAUSE_SEP = " - "
CALL_CAUSE_SEP = ";"

# Substrings of a cause detail that mark a weather-related incident (case-insensitive).
WEATHER_CAUSE_PATTERNS = ("VENTO", "DESCARGA ATMOSF", "INUNDA", "VEGETA")

# Weather archives: members of the state's stations carry this tag in their name.
WEATHER_MEMBER_TAG = "_PE_"
# Hourly rows are kept up to this UTC date (one spare day for the local-time shift).
WEATHER_LAST_UTC_DATE = dt.date(2026, 7, 1)
# Local time of the state relative to UTC, in hours.
LOCAL_UTC_OFFSET_HOURS = -3
# Daily weather is kept between these local dates.
DAILY_FIRST_DATE = dt.date(2021, 1, 1)
DAILY_LAST_DATE = dt.date(2026, 6, 30)

# The 19 column headers of an hourly weather file, in file order.
HOURLY_HEADERS = (
    "Data",
    "Hora UTC",
    "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
    "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)",
    "PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)",
    "PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)",
    "RADIACAO GLOBAL (Kj/m²)",
    "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)",
    "TEMPERATURA DO PONTO DE ORVALHO (°C)",
    "TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C)",
    "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)",
    "UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)",
    "UMIDADE RELATIVA DO AR, HORARIA (%)",
    "VENTO, DIREÇÃO HORARIA (gr) (° (gr))",
    "VENTO, RAJADA MAXIMA (m/s)",
    "VENTO, VELOCIDADE HORARIA (m/s)",
)

# Our names for the 17 hourly measures, in the order of HOURLY_HEADERS[2:].
HOURLY_MEASURES = (
    "rain_mm",
    "pressure",
    "pressure_max",
    "pressure_min",
    "radiation",
    "temp",
    "dew",
    "temp_max",
    "temp_min",
    "dew_max",
    "dew_min",
    "humidity_max",
    "humidity_min",
    "humidity",
    "wind_dir",
    "gust",
    "wind_speed",
)

# Header keys of a weather file's station block (lines 1-8), as written in the files.
STATION_KEYS = {
    "station_id": "CODIGO (WMO)",
    "name": "ESTACAO",
    "state": "UF",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "altitude": "ALTITUDE",
    "founded": "DATA DE FUNDACAO",
}

# Great-circle distances use this Earth radius.
EARTH_RADIUS_KM = 6371.0
NEAREST_STATIONS = 3
MAX_STATION_KM = 50

# Column aliases accepted by the municipality lookup, in order of preference.
LOOKUP_CODE_ALIASES = ("codigo_ibge", "cod_ibge", "codigoibge", "ibge", "codigo")
LOOKUP_NAME_ALIASES = ("nome_municipio", "municipio", "nome")
LOOKUP_STATE_ALIASES = ("uf", "estado")

# Severity bands, worst first, and the two that count as severe.
SEVERITY_BANDS = ("Crítica", "Alta", "Moderada", "Baixa", "Sem impacto", "Sem dado")
SEVERE_BANDS = ("Alta", "Crítica")

# Call duration buckets: lower bounds in minutes and labels.
DURATION_BUCKETS = (
    (0, "<30 min"),
    (30, "30-120 min"),
    (120, "2-6 h"),
    (360, "6-24 h"),
    (1440, ">24 h"),
)

# Source labels of the stacked cause counts.
SOURCE_OUTAGES = "Interrupções"
SOURCE_CALLS = "Ocorrências Emergenciais"

# Portuguese month names, January first.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
