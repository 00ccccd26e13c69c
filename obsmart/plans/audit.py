"""Constraint checks of a stored star schema: required values, keys, references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.plans.star_model import Star

# Stored table -> natural key of each table, as text.
def _key_text(table: str) -> Column:
    if table == "wh_location":
        return F.col("city_id").cast("string")
    if table == "wh_ingest":
        return F.col("fetch_id")
    if table == "wh_date":
        return F.col("date").cast("string")
    if table == "wh_time":
        return F.col("time")
    if table == "wh_condition":
        return F.col("condition_id").cast("string")
    return F.concat_ws(
        "|", F.col("location_id").cast("string"), F.col("date_id").cast("string"), F.col("time_id").cast("string")
    )


def _stored(star: Star) -> dict[str, DataFrame]:
    return {
        "wh_location": star.location,
        "wh_ingest": star.metadata,
        "wh_date": star.date,
        "wh_time": star.time,
        "wh_condition": star.condition,
        "wh_fact": star.fact,
    }


# Fact reference column -> the stored table it points at.
FACT_REFERENCES = [
    ("location_id", "wh_location"),
    ("metadata_id", "wh_ingest"),
    ("date_id", "wh_date"),
    ("time_id", "wh_time"),
    ("weather_condition_id", "wh_condition"),
]


def check_unique(star: Star) -> DataFrame:
    """Natural keys held by more than one row, per stored table."""
    parts = []
    for name, df in _stored(star).items():
        key = _key_text(name)
        if name == "wh_fact":
            key = F.when(
                F.col("location_id").isNotNull() & F.col("date_id").isNotNull() & F.col("time_id").isNotNull(), key
            )
        parts.append(
            df.groupBy(key.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(star: Star) -> DataFrame:
    """Per fact and reference column: the dangling id (NULL references dangle too).

    The facts are scanned once and joined to the ids of all dimensions in turn.
    """
    tables = _stored(star)
    facts = star.fact.select("id", *[fk for fk, _ in FACT_REFERENCES])
    misses = []
    for fk, target in FACT_REFERENCES:
        ids = tables[target].select(F.col("id").alias(fk)).where(F.col(fk).isNotNull()).distinct()
        facts = facts.join(ids.withColumn(f"_has_{fk}", F.lit(True)), fk, "left")
        miss = F.struct(F.lit(fk).alias("column_name"), F.col(fk).alias("value"))
        misses.append(F.when(F.col(f"_has_{fk}").isNull(), miss))
    return facts.select(F.col("id").alias("fact_id"), F.explode(F.array_compact(F.array(*misses))).alias("_m")).select("fact_id", "_m.*")


def warehouse_integrity_audit(star: Star) -> DataFrame:
    """One row per (table, check) with its violation count, 0 when clean."""
    parts = []
    for name, df in _stored(star).items():
        cols = [c for c in df.columns if not (name == "wh_fact" and c in ("rain_volume_last_1h", "snow_volume_last_1h"))]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        not_null = df.agg(F.count_if(any_null).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("not_null").alias("check_name"), "violations"
        )
        key = _key_text(name)
        if name == "wh_fact":
            key = F.when(
                F.col("location_id").isNotNull() & F.col("date_id").isNotNull() & F.col("time_id").isNotNull(), key
            )
        groups = df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        unique = groups.agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")
        ).select(F.lit(name).alias("table_name"), F.lit("unique").alias("check_name"), "violations")
        parts += [not_null, unique]
    dangling = check_foreign_keys(star).select("fact_id").distinct()
    parts.append(
        dangling.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("wh_fact").alias("table_name"), F.lit("foreign_key").alias("check_name"), "violations"
        )
    )
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "check_name", F.col("violations").cast("bigint").alias("violations")
    )


def orphan_metadata_rows(star: Star) -> DataFrame:
    """Stored ingest metadata rows that no fact references."""
    used = star.fact.select(F.col("metadata_id").alias("id")).where(F.col("id").isNotNull())
    return star.metadata.join(used, "id", "left_anti").select("id", "fetch_id", "fetch_ts")
