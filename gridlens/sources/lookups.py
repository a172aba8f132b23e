"""Municipality lookups: the code-and-name list and the coordinates list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import config
from gridlens.functions import strip


def _resolve(columns: Sequence[str], aliases: Sequence[str]) -> str | None:
    """The first alias present among ``columns``, compared trimmed and lower-cased."""
    normal = {c.strip().lower(): c for c in columns}
    for a in aliases:
        if a in normal:
            return normal[a]
    return None


def conform_municipality_lookup(df: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Map a municipality list with any accepted header spelling to
    (line_no, municipality_id, name, state).

    Fails when the code or the name column is absent. The state defaults to the
    configured one when the list has no state column.
    """
    code = _resolve(df.columns, config.LOOKUP_CODE_ALIASES)
    name = _resolve(df.columns, config.LOOKUP_NAME_ALIASES)
    state = _resolve(df.columns, config.LOOKUP_STATE_ALIASES)
    if code is None or name is None:
        raise ValueError(
            f"municipality lookup needs a code column {config.LOOKUP_CODE_ALIASES} and a name "
            f"column {config.LOOKUP_NAME_ALIASES}; found {df.columns}")
    if order_col not in df.columns:
        raise ValueError(f"municipality lookup needs its line order column {order_col!r}")
    return df.select(
        F.col(order_col).cast("long").alias("line_no"),
        strip(F.col(code).cast("string")).alias("municipality_id"),
        strip(F.col(name)).alias("name"),
        (strip(F.col(state)) if state else F.lit(config.DEFAULT_STATE)).alias("state"),
    )


def read_municipality_names(spark: SparkSession, path: str) -> DataFrame:
    return conform_municipality_lookup(spark.read.parquet(path))


COORDS_SCHEMA = T.StructType([
    T.StructField("codigo_ibge", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def read_municipality_coords(spark: SparkSession, path: str) -> DataFrame:
    """(municipality_id, name, latitude, longitude), code read as text and trimmed."""
    df = spark.read.schema(COORDS_SCHEMA).parquet(path)
    return df.select(
        strip("codigo_ibge").alias("municipality_id"),
        F.col("nome").alias("name"),
        F.col("latitude"),
        F.col("longitude"),
    )
