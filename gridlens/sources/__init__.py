"""Readers of the published inputs and the staging loads."""
