"""Pick one row per key by a total order.

``first_by`` and ``last_by`` number the rows of each key with ``row_number`` and keep
the first. Spark plans ``row_number() ... <= 1`` as a group limit that runs twice:
once inside every map task before the shuffle (each task sends at most one row
per key) and once after it. A key that holds a large share of the rows is
therefore cut down in every task rather than shipped whole to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An order item is a column name, or (column name, "first" | "last") for where NULLs go.
OrderItem = str | tuple[str, str]


def _sort_cols(order: Sequence[OrderItem], descending: bool) -> list[Column]:
    cols = []
    for item in order:
        name, nulls = (item, "last") if isinstance(item, str) else item
        c = F.col(name)
        if descending:
            cols.append(c.desc_nulls_first() if nulls == "first" else c.desc_nulls_last())
        else:
            cols.append(c.asc_nulls_first() if nulls == "first" else c.asc_nulls_last())
    return cols


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem],
          take: Sequence[str] | None, descending: bool) -> DataFrame:
    keys = list(keys)
    ordered = [o if isinstance(o, str) else o[0] for o in order]
    if take is None:
        take = [c for c in df.columns if c not in keys]
    # Every remaining column breaks ties, so the same input always gives the same row.
    tie = [c for c in df.columns if c not in keys and c not in ordered]
    sort = _sort_cols(order, descending) + [F.col(c).asc_nulls_last() for c in tie]
    w = Window.partitionBy(*keys).orderBy(*sort)
    ranked = df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)
    return ranked.select(*keys, *take)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem],
             take: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (ascending; NULLs last by default).

    Ties left by ``order`` are broken by the remaining columns, ascending. Returns
    ``keys`` plus ``take`` (default: all other columns).
    """
    return _pick(df, keys, order, take, descending=False)


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem],
            take: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the largest by ``order`` (descending; NULLs last by default).

    Pass ``(name, "first")`` to treat NULL as larger than every value.
    """
    return _pick(df, keys, order, take, descending=True)
