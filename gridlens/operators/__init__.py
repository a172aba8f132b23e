"""Reusable DataFrame operators: keyed picks, rankings and summaries."""

from gridlens.operators.joins import lookup_join
from gridlens.operators.keyed import first_by, last_by
from gridlens.operators.ranking import median, quantiles, rounded, share_of_total, top_k
from gridlens.operators.selection import exact_medians

__all__ = ["exact_medians", "first_by", "last_by", "lookup_join", "median",
           "quantiles", "rounded", "share_of_total", "top_k"]
