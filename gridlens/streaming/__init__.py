"""Streaming loads: stage yearly files as they arrive."""

from gridlens.streaming.landing import stage_batch, start_landing_loader

__all__ = ["stage_batch", "start_landing_loader"]
