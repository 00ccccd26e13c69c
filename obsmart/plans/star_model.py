"""The six tables of a star schema, read together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from obsmart.config import read_table
from obsmart.schemas import STORED_TABLES


@dataclass(frozen=True)
class Star:
    """Dimension and fact tables sharing the warehouse column layout."""

    location: DataFrame
    metadata: DataFrame
    fact: DataFrame
    condition: DataFrame
    date: DataFrame
    time: DataFrame

    @staticmethod
    def stored(spark: SparkSession, root: str) -> "Star":
        """The star schema as stored in the input tables of ``root`` (``wh_*``)."""
        t = {name: read_table(spark, root, stored) for name, stored in STORED_TABLES.items()}
        return Star(
            location=t["dim_location"],
            metadata=t["ingest_metadata"],
            fact=t["fact_weather"],
            condition=t["dim_weather_condition"],
            date=t["dim_date"],
            time=t["dim_time"],
        )

    def table(self, name: str) -> DataFrame:
        return {
            "dim_location": self.location,
            "ingest_metadata": self.metadata,
            "fact_weather": self.fact,
            "dim_weather_condition": self.condition,
            "dim_date": self.date,
            "dim_time": self.time,
        }[name]
