"""Joins with lookup tables when some keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_ROWS = 100_000
HEAVY_SHARE = 0.001


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, parts: int = 64,
                small_rows: int = SMALL_ROWS) -> DataFrame:
    """Left join with a table that has one row per key.

    A lookup of up to ``small_rows`` rows goes to every task, and the rows stay where they are.
    Beyond that both sides are dealt by key. Keys with more than a thousandth of the rows, of which
    there can't be more than a thousand, are then dealt over ``parts`` tasks, each with its own
    copy of the lookup row. A NULL key matches nothing.
    """
    if lookup.limit(small_rows + 1).count() <= small_rows:
        return rows.join(F.broadcast(lookup), key, "left")
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    least = counts.agg(F.sum("_n") * HEAVY_SHARE).scalar()
    heavy = F.broadcast(counts.filter(F.col("_n") > least).select(F.col(key).alias("_heavy")))
    is_heavy = F.col(key).eqNullSafe(F.col("_heavy"))
    spread = F.when(F.col(key).isNull() | F.col("_heavy").isNotNull(),
                    F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).otherwise(F.lit(0))
    copies = F.when(F.col("_heavy").isNotNull(), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(heavy, is_heavy, "left").withColumn("_part", spread.cast("int")).drop("_heavy")
    copied = lookup.join(heavy, is_heavy, "left").withColumn("_part", F.explode(copies)).drop("_heavy")
    return dealt.join(copied, [key, "_part"], "left").drop("_part")
