"""Built-in column expressions used across the jobs."""

from gridlens.functions.columns import (
    DECIMAL,
    blank_to_null,
    contains_any_ci,
    haversine_km,
    in_years,
    is_complete,
    minutes_between,
    pct,
    round_half_up,
    split_levels,
    split_part,
    strip,
    to_decimal,
    to_int,
)

__all__ = [
    "DECIMAL",
    "blank_to_null",
    "contains_any_ci",
    "haversine_km",
    "in_years",
    "is_complete",
    "minutes_between",
    "pct",
    "round_half_up",
    "split_levels",
    "split_part",
    "strip",
    "to_decimal",
    "to_int",
]
