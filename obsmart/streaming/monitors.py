"""Streaming monitors: arrivals per hour and the current weather per city.

Arrivals are counted in hourly windows that are written once, when no more files can
arrive for them. The current weather is a keyed table that every micro-batch merges its
newer observations into.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsmart.functions import clock
from obsmart.plans import transform as TR
from obsmart.sources import landing as L
from obsmart.streaming.feed import FEED_DDL

ARRIVALS_DDL = "window_start TIMESTAMP_NTZ, files BIGINT, valid BIGINT, rejected BIGINT"
#: How much later than the newest file an older one may still be read and count.
MOST_DELAY_SECONDS = 3600


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table with a fixed schema; empty if it was never written."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def arrival_counts(stream: DataFrame) -> DataFrame:
    """Files per hour of arrival, split into readable and rejected, as a streaming aggregate.

    Rows without an object key only tell how far time has come.
    """
    parsed = L.parse_objects(stream)
    # Event time must be a TIMESTAMP; build it from the UTC epoch second, independent of the session zone.
    parsed = parsed.withColumn("_event", F.timestamp_seconds(clock.epoch_seconds(F.col("landed_ts"))))
    is_file, valid = F.col("object_key").isNotNull(), F.col("state") == "valid"
    counted = (
        parsed.withWatermark("_event", f"{MOST_DELAY_SECONDS} seconds")
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(F.count_if(is_file & valid).alias("valid"), F.count_if(is_file & ~valid).alias("rejected"))
    )
    files = F.col("valid") + F.col("rejected")
    start = clock.timestamp_of_seconds(F.unix_seconds(F.col("w.start"))).alias("window_start")
    return counted.where(files > 0).select(start, files.alias("files"), "valid", "rejected")


def start_arrival_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append each window to the table at ``out_dir`` once it is complete; the file sink writes it exactly once."""
    return (
        arrival_counts(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def close_feed(spark: SparkSession, feed_dir: str) -> None:
    """Mark the end of a feed that gets no more files, so that its last windows are complete.

    A live feed needs no mark: the files of later hours do the same.
    """
    last = spark.read.schema(FEED_DDL).parquet(feed_dir).agg(F.max("landed_ts").alias("t"))
    end = F.col("t") + F.make_dt_interval(secs=F.lit(3600 + MOST_DELAY_SECONDS))
    last.where("t IS NOT NULL").select(F.lit(None).cast("string").alias("object_key"), end.alias("landed_ts"), F.lit(None).cast("string").alias("body")).write.mode(
        "append"
    ).parquet(feed_dir)


def read_arrival_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, ARRIVALS_DDL)


CURRENT_COLUMNS = ["city_id", "city_name", "dt", "date", "time", "temperature_c", "condition_id", "fetch_id"]
CURRENT_DDL = (
    "city_id INT, city_name STRING, dt BIGINT, date DATE, time STRING, temperature_c DOUBLE, "
    "condition_id INT, fetch_id STRING, landed_ts TIMESTAMP_NTZ, object_key STRING, batch BIGINT"
)


def newest_per_city(observations: DataFrame) -> DataFrame:
    """Per city, the observation with the greatest dt; ties: earliest landed, then object key."""
    rest = [c for c in [*CURRENT_COLUMNS, "landed_ts", "object_key"] if c != "city_id"]
    order = F.struct((-F.col("dt")).alias("age"), F.col("landed_ts").alias("landed"), F.col("object_key").alias("key"), F.struct(*rest).alias("row"))
    return observations.groupBy("city_id").agg(F.min(order).alias("best")).select("city_id", "best.row.*")


def _slot(out_dir: str, batch: int) -> str:
    return f"{out_dir}/slot-{batch % 2}"


def merge_current_weather(files: DataFrame, batch: int, out_dir: str) -> None:
    """Write the table as of micro-batch ``batch``: what stood before, with newer observations in its place.

    Two copies take turns, so a stopped or repeated micro-batch always finds the one before
    it whole, and the table never holds more than one row for each city and copy.
    """
    spark = files.sparkSession
    seen = TR.normalize(L.spread(files), extra=("dt", "landed_ts")).where("city_id IS NOT NULL AND dt IS NOT NULL AND temperature_c IS NOT NULL")
    columns = [*CURRENT_COLUMNS, "landed_ts", "object_key"]
    before = _read(spark, _slot(out_dir, batch - 1), CURRENT_DDL).where(F.col("batch") < batch)
    merged = newest_per_city(seen.select(*columns).unionByName(before.select(*columns)))
    merged.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("overwrite").parquet(_slot(out_dir, batch))


def start_current_weather(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Merge each newer observation per city into the keyed table at ``out_dir``."""
    return (
        stream.writeStream.foreachBatch(lambda files, batch: merge_current_weather(files, batch, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_current_weather(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newer of the two copies."""
    both = _read(spark, _slot(out_dir, 0), CURRENT_DDL).unionByName(_read(spark, _slot(out_dir, 1), CURRENT_DDL))
    newest = both.agg(F.max("batch")).first()[0]
    return both.where(F.col("batch") == F.lit(newest)).select(*CURRENT_COLUMNS)
