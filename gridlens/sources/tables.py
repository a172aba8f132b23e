"""Where the published inputs live.

A source folder holds one Parquet dataset per published input. Jobs take the
folder as an argument and read only the datasets they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources import lookups, utility


@dataclass(frozen=True)
class SourceFolder:
    """Paths of the published inputs under one folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def calls_old(self) -> str:
        return self.path("calls_old")

    @property
    def calls_new(self) -> str:
        return self.path("calls_new")

    @property
    def outages_old(self) -> str:
        return self.path("outages_old")

    @property
    def outages_new(self) -> str:
        return self.path("outages_new")

    @property
    def weather_lines(self) -> str:
        return self.path("weather_lines")

    @property
    def municipality_names(self) -> str:
        return self.path("municipality_names")

    @property
    def municipality_coords(self) -> str:
        return self.path("municipality_coords")

    # Staged inputs of every file year, computed from the published files.
    def staged_calls(self, spark: SparkSession) -> DataFrame:
        return utility.staged_calls(spark, self.calls_old, self.calls_new)

    def staged_outages(self, spark: SparkSession) -> DataFrame:
        return utility.staged_outages(spark, self.outages_old, self.outages_new)

    def municipality_lookup(self, spark: SparkSession) -> DataFrame:
        return lookups.read_municipality_names(spark, self.municipality_names)

    def coords(self, spark: SparkSession) -> DataFrame:
        return lookups.read_municipality_coords(spark, self.municipality_coords)

    def weather_lines_df(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.weather_lines)
