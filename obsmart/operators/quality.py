"""Data-quality checks: required values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group and column: how many rows hold NULL (or NaN for floats), unpivoted."""
    from obsmart.functions.values import is_missing

    aggs = [F.count_if(is_missing(c)).alias(c) for c in columns]
    wide = df.groupBy(*by).agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_rows")) for c in columns])
    )
    return wide.select(*by, stacked.alias("_c")).select(*by, "_c.column_name", "_c.missing_rows")
