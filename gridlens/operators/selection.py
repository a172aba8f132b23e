"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch is off by one row in 10,000 at most, so these shares always have the median between them.
ACCURACY = 10_000
LOW, HIGH = 0.499, 0.501


def exact_medians(df: DataFrame, key: str, value: str, min_rows: int = 1) -> DataFrame:
    """(key, median, rows) of every group with at least ``min_rows`` rows.

    A sketch of fixed size first narrows each group down to a small range around its median. Rows
    below the range are only counted, and only the values inside it are put in order, so no task ever
    holds a group's values. The result is that of ``percentile(value, 0.5)``. NULL values are counted
    as rows only; a group of nothing else has a NULL median. A NULL key is a group of its own.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_value"))
    groups = rows.groupBy(F.col("_key").alias(key)).agg(
        F.percentile_approx("_value", [LOW, HIGH], ACCURACY).alias("_range"),
        F.count("_value").alias("_values"), F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= min_rows)
    near = rows.join(groups, F.col("_key").eqNullSafe(F.col(key)), "right").filter(
        F.col("_value").isNull() | (F.col("_value") <= F.col("_range")[1]))
    inside = F.when(F.col("_value") >= F.col("_range")[0], F.col("_value"))
    counts = near.groupBy(key, "rows", "_values", inside.alias("_value")).agg(
        F.count("_value").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(key).orderBy(F.col("_value").asc_nulls_first()))

    def at(rank: str) -> F.Column:
        return F.min(F.when(F.col("_upto") > F.expr(rank), F.col("_value")))

    return counts.withColumn("_upto", upto).groupBy(key, "rows").agg(
        (at("(_values - 1) div 2") * 0.5 + at("_values div 2") * 0.5).alias("median")).select(key, "median", "rows")
