"""Ranking, shares and distribution summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import pct, round_half_up


def top_k(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """The first ``n`` rows by ``order`` (all rows, sorted, when ``n`` is None).

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of ``n`` rows
    per task, so no task sorts the whole input.
    """
    out = df.orderBy(*order)
    return out if n is None else out.limit(n)


def share_of_total(counts: DataFrame, count_col: str, out_col: str = "pct",
                   digits: int | None = 2) -> DataFrame:
    """Add 100 * count / sum(count) to a frame of already-aggregated group counts.

    The total is a window sum over the aggregated groups (one row per group, such as a
    cause), so it reads the group counts once instead of recomputing the input for a
    separate total. Only the group rows, never the input rows, meet in one task.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(out_col, pct(F.col(count_col), total, digits))


def quantiles(c: str | Column, probs: Sequence[float]) -> Column:
    """Exact, linearly interpolated quantiles of ``c`` as an array of doubles.

    One aggregate computes all of them, so the group's values are buffered once.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile(col.cast("double"), [float(p) for p in probs])


def median(c: str | Column) -> Column:
    """Exact median (linear interpolation), NULL for an empty group."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile(col.cast("double"), 0.5)


def rounded(c: str | Column, digits: int = 1) -> Column:
    return round_half_up(c, digits)
