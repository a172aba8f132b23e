"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens import config

DECIMAL = "decimal(18,6)"

# Leading or trailing Unicode whitespace, as Python's str.strip removes it.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, line breaks too)."""
    return F.regexp_replace(col_(c), _EDGE_WHITESPACE, "")




def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result as NULL."""
    t = F.trim(col_(c))
    return F.when(t != "", t)




def split_levels(c: str | Column, sep: str, levels: int = 4) -> list[Column]:
    """The first ``levels`` parts of ``c`` split on the literal ``sep``.

    Missing parts are NULL, empty parts stay empty, parts past ``levels`` are dropped.
    Parts are not trimmed.
    """
    parts = F.split(col_(c), re.escape(sep), -1)
    return [F.try_element_at(parts, F.lit(i)) for i in range(1, levels + 1)]


def split_part(c: str | Column, sep: str, index: int) -> Column:
    """SQL split_part: the ``index``-th part, or an empty string past the end."""
    return F.split_part(col_(c), F.lit(sep), F.lit(index))


def to_decimal(c: str | Column) -> Column:
    """Numbers as decimal(18,6); empty or malformed text becomes NULL."""
    return col_(c).try_cast(DECIMAL)


def to_int(c: str | Column, type_: str = "int") -> Column:
    """Whole numbers from text or numbers; ``'12.0'`` gives 12, malformed text NULL."""
    return col_(c).try_cast("decimal(38,6)").try_cast(type_)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero, as a double.

    The value goes through decimal(38,9) first, so a double such as an interpolated
    median that lands a hair below a half (121.64999999999999) rounds as the exact
    half it stands for.
    """
    return F.round(col_(c).try_cast("decimal(38,9)"), digits).cast("double")


def pct(part: str | Column, whole: str | Column, digits: int | None = 2) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL; rounded unless ``digits`` is None."""
    ratio = F.try_divide(col_(part).cast("double") * F.lit(100.0), col_(whole).cast("double"))
    return ratio if digits is None else round_half_up(ratio, digits)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock minutes from ``start`` to ``end`` as a double, unrounded.

    Timestamps are subtracted directly, so the session time zone never shifts a span.
    """
    seconds = (col_(end) - col_(start)).cast("interval second").cast("decimal(24,6)")
    return seconds.cast("double") / F.lit(60.0)




def contains_any_ci(c: str | Column, patterns: Sequence[str]) -> Column:
    """True when ``c`` contains any of ``patterns`` as a plain substring, ignoring case."""
    upper = F.upper(col_(c))
    out = F.lit(False)
    for p in patterns:
        out = out | upper.contains(p.upper())
    return out


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = config.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def in_years(c: str | Column, first: int = config.FIRST_YEAR, last: int = config.LAST_YEAR) -> Column:
    """Year of a date or timestamp column (or an integer year) within [first, last]."""
    return col_(c).between(first, last)


def is_complete(started_at: str | Column, before=config.COMPLETE_BEFORE) -> Column:
    """Incidents that started before the end of the last whole year (drops NULL starts)."""
    return col_(started_at) < F.lit(before).cast("timestamp_ntz")
