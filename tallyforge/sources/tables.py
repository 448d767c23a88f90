"""Reading the input tables of a catalog folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyforge.profile import ReportProfile
from tallyforge.schemas import CATALOG


@dataclass(frozen=True)
class TableFolder:
    """A folder holding one Parquet dataset per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = CATALOG.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def profile(self) -> ReportProfile:
        return ReportProfile.from_tables(self.read("report_headings"), self.read("platform_labels"))
