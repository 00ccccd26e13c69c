"""The landing zone: raw objects ``raw/YYYY/MM/DD/HH/<fetch_id>.json``.

The landing table has one row per object: ``object_key``, ``landed_ts``
(TIMESTAMP_NTZ, UTC) and ``body`` (the file text).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.config import new_work_dir
from obsmart.functions import jsonvalues as J

log = logging.getLogger(__name__)

KEY_HOUR_PATTERN = r"^raw/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/"


def key_hour(object_key: Column) -> Column:
    """Hour label 'yyyy/MM/dd/HH' of an object key (NULL when it has none)."""
    return F.nullif(F.regexp_extract(object_key, KEY_HOUR_PATTERN, 1), F.lit(""))


def hour_prefix(hour: str) -> str:
    return f"raw/{hour}/"


def scan_hour(landing: DataFrame, hour: str) -> DataFrame:
    """Every object of one UTC hour, whatever its name or count; nothing else.

    The prefix test is a ``startsWith`` filter that Parquet can push down.
    """
    return landing.where(F.col("object_key").startswith(hour_prefix(hour))).withColumn("request_hour", F.lit(hour))


def parse_objects(landing: DataFrame) -> DataFrame:
    """Adds ``request_hour``, ``doc`` (strict JSON as VARIANT) and ``state``.

    ``state`` is 'empty' (no text), 'malformed' (not exactly one JSON object in
    strict JSON) or 'valid'. The body is parsed once per object.
    """
    cols = [c for c in landing.columns if c != "request_hour"]
    # The body is parsed in a projection, where repeated expressions are computed
    # once. The document then comes out of a one-element generator: filters on
    # fields read from it cannot be pushed below the parse, which would re-parse
    # the body once per pushed predicate.
    parsed = landing.select(*cols, J.parse(F.col("body")).alias("_doc")).select(
        *cols,
        key_hour(F.col("object_key")).alias("request_hour"),
        F.explode(F.array("_doc")).alias("doc"),
    )
    return parsed.withColumn("state", J.body_state(F.col("body"), F.col("doc")))


def valid_objects(landing: DataFrame) -> DataFrame:
    """The tolerant scan: objects whose body is one strict JSON object."""
    return parse_objects(landing).where(F.col("state") == "valid")


def rejected_objects(landing: DataFrame) -> DataFrame:
    """The complement of the tolerant scan: object_key, reason, bytes."""
    parsed = parse_objects(landing).where(F.col("state") != "valid")
    return parsed.select(
        "object_key",
        F.col("state").alias("reason"),
        F.octet_length(F.coalesce(F.col("body"), F.lit(""))).cast("bigint").alias("bytes"),
    )


def log_rejects(rejects: DataFrame) -> str:
    """Write every skipped object to a table, log how many there are, and return the table's path."""
    spark, path = rejects.sparkSession, new_work_dir(rejects.sparkSession, "rejects")
    rejects.write.parquet(path)
    log.warning("skipped %d objects, listed in %s", spark.read.schema(rejects.schema).parquet(path).count(), path)
    return path


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    Parsing bodies is CPU-bound. A landing table stored in few large files
    scans as few partitions; those are redistributed round-robin before the
    parse. Inputs that already scan as enough partitions are left alone.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df


def read_landing(spark, path: str) -> DataFrame:
    """The landing table at ``path``, spread for parsing."""
    return spread(spark.read.parquet(path))
