"""A compact archive of the landing zone: many tiny objects in few Parquet files per UTC day.

Objects are packed as they are, readable or not. A run compares what has landed with
what the archive holds and adds only the difference, so late objects of old days are
picked up and nothing is archived twice. Bodies are compared by a digest that the
archive keeps as a column, so a run never reads archived bodies again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IDENTITY = ["archive_day", "object_key", "landed_ts", "digest"]
ARCHIVE_DDL = "object_key STRING, landed_ts TIMESTAMP_NTZ, body STRING, digest STRING, archive_day STRING"


def archive_day(object_key: Column) -> Column:
    """'yyyy-MM-dd' of the object's hour folder, NULL without one."""
    day = F.regexp_extract(object_key, r"^raw/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.translate(F.nullif(day, F.lit("")), "/", "-")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(ARCHIVE_DDL).parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ARCHIVE_DDL)


def _identified(objects: DataFrame) -> DataFrame:
    """Adds ``identity``, one value that also compares objects without a day, key or time."""
    return objects.withColumn("identity", F.struct(*IDENTITY))


def missing_objects(landing: DataFrame, archived: DataFrame) -> DataFrame:
    """The landed objects that ``archived`` lacks, as a difference of multisets.

    An object that landed three times and is archived once comes out twice.
    """
    landed = landing.select("object_key", "landed_ts", "body", F.sha2("body", 256).alias("digest"), archive_day(F.col("object_key")).alias("archive_day"))
    landed = _identified(landed)
    # Only identities are counted and compared; bodies are read for the difference alone.
    counts = landed.groupBy("identity").agg(F.count("*").alias("landed"))
    days = counts.select(F.coalesce("identity.archive_day", F.lit("")).alias("day")).distinct()
    held = archived.withColumn("day", F.coalesce("archive_day", F.lit(""))).join(days, "day", "left_semi")
    held = _identified(held).groupBy("identity").agg(F.count("*").alias("held"))
    more = counts.join(held, "identity", "left").select("identity", (F.col("landed") - F.coalesce("held", F.lit(0))).alias("more")).where("more > 0")
    # Equal objects are interchangeable: one of them is taken as often as needed.
    one = landed.join(more, "identity").groupBy("identity", "body").agg(F.first("more").alias("more"))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("more")))
    return one.select("identity.*", "body", copies.alias("copy")).drop("copy")


def archive_new_objects(landing: DataFrame, root: str) -> int:
    """Add what has landed since the last run to the archive at ``root``; returns how many objects that is.

    Rows are written in ranges of day and key: a day becomes about as many files as its size asks for.
    """
    spark = landing.sparkSession
    new = missing_objects(landing, _stored(spark, root)).checkpoint()
    count = new.count()
    if count:
        ranged = new.repartitionByRange("archive_day", "object_key").sortWithinPartitions("archive_day", "object_key")
        ranged.write.mode("append").partitionBy("archive_day").parquet(root)
    return count


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived objects with their day as 'yyyy/MM/dd'; a filter on the stored day prunes folders."""
    return _stored(spark, root).select(F.translate("archive_day", "-", "/").alias("archive_day"), "object_key", "landed_ts", "body")
