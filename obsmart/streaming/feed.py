"""Landed objects as a file feed that a stream reads in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.functions import clock

FEED_DDL = "object_key STRING, landed_ts TIMESTAMP_NTZ, body STRING"


def write_feed(landing: DataFrame, feed_dir: str, slices: int = 8, then: Callable[[], None] | None = None) -> int:
    """Add the landing table to the feed in ``slices`` parts, by ``landed_ts``.

    Slice bounds come from approximate quantiles of the landing time (a few
    numbers on the driver); every row lands in exactly one slice, rows without a
    time in the first. A slice may be many files, so a stream must take it as a
    whole: ``then`` is called after each slice, to run the stream until it has
    caught up. The folder exists afterwards even if there are no rows. Returns
    the number of slices.

    A landing table is often stored in order of time, so a slice comes from a few of its
    files only. Its rows are dealt out evenly, for writing them and for those who read the feed.
    """
    tasks = landing.sparkSession.sparkContext.defaultParallelism
    timed = landing.select("object_key", "landed_ts", "body").withColumn(
        "_t", F.coalesce(clock.epoch_seconds(F.col("landed_ts")).cast("double"), F.lit(0.0))
    )
    probs = [i / slices for i in range(1, slices)]
    bounds = sorted(set(timed.approxQuantile("_t", probs, 0.001))) if slices > 1 else []
    edges = [None, *bounds, None]
    written = 0
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = timed
        if lo is not None:
            part = part.where(F.col("_t") >= lo)
        if hi is not None:
            part = part.where(F.col("_t") < hi)
        part.drop("_t").repartition(tasks, "object_key", "landed_ts").write.mode("append").parquet(feed_dir)
        written += 1
        if then is not None:
            then()
    return written


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The feed as a stream with a fixed schema; a micro-batch takes all files there are."""
    return spark.readStream.schema(FEED_DDL).parquet(feed_dir)
