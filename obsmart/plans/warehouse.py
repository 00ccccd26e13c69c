"""A star-schema warehouse on Parquet folders, loaded insert-if-absent.

Tables live in one folder each below a root. Parquet has no unique keys or
MERGE, so every load validates first, then appends: staging rows, the rows
each dimension lacks (stored rows never change), and facts last. New ids are
dense and above every stored id. A load stopped between tables is finished by
running it again: each step only adds what is still missing.

Each step reads its tables afresh from storage, because plans are lazy and a
DataFrame that produced new rows must not be reused after they are appended.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from obsmart.functions.values import violation_list
from obsmart.operators.keys import assign_dense_ids, max_id, restrict_to_keys
from obsmart.plans import star as S
from obsmart.plans.star_model import Star
from obsmart.schemas import (
    DIMENSIONS,
    STORED_TABLES,
    FACT_MEASURES,
    OBSERVATION_KEY,
    PROCESSED_COLUMNS,
    PROCESSED_NAMES,
    RESOLVED_FACT_COLUMNS,
    WAREHOUSE_DDL,
)

log = logging.getLogger(__name__)

EXTRA_DDL = {
    "quarantine": "request_hour STRING, violations ARRAY<STRING>, "
    + ", ".join(f"`{n}` {t}" for n, t in PROCESSED_COLUMNS if n != "request_hour"),
    "rejected_hours": "request_hour STRING, rows BIGINT, violations ARRAY<STRING>",
    "load_audit": "load_id STRING, request_hour STRING, outcome STRING, staged_rows BIGINT, new_locations BIGINT, new_metadata BIGINT, "
    "new_dates BIGINT, new_times BIGINT, new_conditions BIGINT, new_facts BIGINT",
    "load_log": "stream STRING, batch_id BIGINT, step STRING",
    "fact_times": "id BIGINT, dt BIGINT, fetch_ts BIGINT",
}


class Warehouse:
    """The staging, dimension and fact tables below ``root``.

    With a ``base`` star schema, its tables are a read-only lower layer: every
    read is the base rows plus the rows appended below ``root``, and loads only
    ever append there. Starting from a stored warehouse thus copies nothing.
    """

    def __init__(self, spark: SparkSession, root: str, base: Star | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def ddl(self, table: str) -> str:
        return WAREHOUSE_DDL.get(table) or EXTRA_DDL[table]

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Appended facts are partitioned by date, so the conflict check of a load
    # reads only the dates that load touches.
    PARTITIONS = {"fact_weather": ["date_id"]}

    def read(self, table: str) -> DataFrame:
        """The table as stored now (base rows and appended rows); absent reads as empty."""
        cols = self.spark.createDataFrame([], self.ddl(table)).columns
        try:
            added = self.spark.read.schema(self.ddl(table)).parquet(self.path(table)).select(*cols)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
            added = self.spark.createDataFrame([], self.ddl(table))
        if self.base is not None and table in STORED_TABLES:
            return self.base.table(table).select(*added.columns).unionByName(added)
        return added

    def append(self, table: str, rows: DataFrame) -> None:
        cols = self.spark.createDataFrame([], self.ddl(table)).columns
        rows = rows.select(*cols)
        if table in self.PARTITIONS:
            keys = self.PARTITIONS[table]
            # Contiguous runs of partition values per task: few files per value.
            writer = rows.repartitionByRange(*keys, "id").write.mode("append").partitionBy(*keys)
        else:
            writer = rows.write.mode("append")
        writer.parquet(self.path(table))

    def create(self) -> "Warehouse":
        """Create every table that does not exist yet, empty (create-if-absent)."""
        for table in list(WAREHOUSE_DDL) + list(EXTRA_DDL):
            if not self._has_folder(table):
                self.append(table, self.spark.createDataFrame([], self.ddl(table)))
        return self

    def _has_folder(self, table: str) -> bool:
        try:
            self.spark.read.schema(self.ddl(table)).parquet(self.path(table))
            return True
        except AnalysisException:
            return False

    def seed(self, stored: Star) -> "Warehouse":
        """Start from stored tables, used in place as the base layer; staging starts empty."""
        self.base = stored
        return self

    def star(self) -> Star:
        return Star(
            location=self.read("dim_location"),
            metadata=self.read("ingest_metadata"),
            fact=self.read("fact_weather"),
            condition=self.read("dim_weather_condition"),
            date=self.read("dim_date"),
            time=self.read("dim_time"),
        )

    def counts(self) -> dict[str, int]:
        return {t: self.read(t).count() for t in WAREHOUSE_DDL}


def resolved_facts(star: Star, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every fact with its surrogate keys resolved to natural keys; ``extra`` names more columns of the facts to keep."""
    loc = star.location.select(F.col("id").alias("location_id"), "city_id")
    meta = star.metadata.select(F.col("id").alias("metadata_id"), "fetch_id")
    # Bounded by calendar days and seconds of a day.
    dates = F.broadcast(star.date.select(F.col("id").alias("date_id"), "date"))
    times = F.broadcast(star.time.select(F.col("id").alias("time_id"), "time"))
    conds = star.condition.select(F.col("id").alias("weather_condition_id"), "condition_id")
    f = (
        star.fact.join(dates, "date_id", "left")
        .join(times, "time_id", "left")
        .join(conds, "weather_condition_id", "left")
        .join(loc, "location_id", "left")
        .join(meta, "metadata_id", "left")
    )
    return f.select(*[F.col(n).cast(t).alias(n) for n, t in RESOLVED_FACT_COLUMNS], *extra)


def _key_ids(dim: DataFrame, key: str, id_name: str) -> DataFrame:
    """natural key -> smallest id, one row per key even if a key was stored twice."""
    return dim.groupBy(key).agg(F.min("id").alias(id_name))


def max_ids(wh: Warehouse) -> dict[str, int]:
    """Greatest id of every warehouse table (0 when empty), in one job."""
    parts = [wh.read(t).select(F.lit(t).alias("t"), F.col("id")) for t in WAREHOUSE_DDL]
    rows = reduce(DataFrame.unionByName, parts).groupBy("t").agg(F.max("id").alias("m")).collect()
    found = {r["t"]: int(r["m"]) for r in rows if r["m"] is not None}
    return {t: found.get(t, 0) for t in WAREHOUSE_DDL}


def append_staging(wh: Warehouse, rows: DataFrame, base: int | None = None) -> None:
    base = max_id(wh.read("staging_weather")) if base is None else base
    order = S.staged_order(["request_hour", "fetch_id"], rows.columns)
    wh.append("staging_weather", assign_dense_ids(rows.select(*PROCESSED_NAMES), order, base))


def _order_key(key: str) -> list[Column]:
    """A natural key as a number and a text, one of them NULL, that sort like the key."""
    if key in ("date", "condition_id", "city_id"):
        number = F.unix_date(key) if key == "date" else F.col(key)
        return [number.cast("bigint").alias("number"), F.lit(None).cast("string").alias("text")]
    return [F.lit(None).cast("bigint").alias("number"), F.col(key).alias("text")]


def number_additions(additions: dict[str, DataFrame], bases: dict[str, int], id_group: str | None = None) -> dict[str, DataFrame]:
    """New dimension rows with their ids: above each dimension's ``bases``, by ``id_group`` (if any), then the natural key.

    The rows of all dimensions are sorted and numbered in one pass; each dimension's ids
    then start over after its own base.
    """
    group = [id_group] if id_group else []
    parts = []
    for dim, rows in additions.items():
        key, columns = S.DIMENSION_COLUMNS[dim]
        parts.append(rows.select(F.lit(dim).alias("dimension"), *group, *_order_key(key), F.struct(*columns).alias(dim)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    numbered = assign_dense_ids(rows, ["dimension", *group, "number", "text"], 0)
    # One row for each dimension.
    before = {r["dimension"]: r["least"] - 1 for r in numbered.groupBy("dimension").agg(F.min("id").alias("least")).collect()}
    return {
        dim: numbered.where(F.col("dimension") == dim).select(*group, f"{dim}.*", (F.col("id") - before.get(dim, 0) + bases[dim]).alias("id"))
        for dim in additions
    }


def dimension_additions(wh: Warehouse, rows: DataFrame, dimension: str, order: list[str], batch_rows: int | None = None) -> DataFrame:
    """The rows ``dimension`` lacks, with the columns of ``rows`` beside them."""
    table, key, _ = DIMENSIONS[dimension]
    current = wh.read(table)
    if dimension in ("metadata", "location"):
        # These grow with the data: compare against the stored rows of the batch's keys only.
        current = restrict_to_keys(current, rows, key, at_most=batch_rows)
    return S.dimension_additions(rows, current, dimension, order)


def add_facts(
    wh: Warehouse,
    rows: DataFrame,
    order: list[str],
    id_group: str | None,
    base: int | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Append one fact per (city_id, date, time) of ``rows`` not yet stored. Returns them.

    If ``rows`` have the time of observation (``dt``), it is kept with the fetch time in ``fact_times``. That
    table is written first, so a load that stops in between repeats its rows but never lacks one.
    """
    star = wh.star()
    base = max_id(star.fact) if base is None else base
    firsts = S.first_facts(rows, order)
    batch_dates = rows.select("date").distinct().join(star.date.select(F.col("id").alias("date_id"), "date"), "date")
    # Only stored facts of the batch's dates can conflict; dates are few per batch.
    stored = star.fact.join(F.broadcast(batch_dates.select("date_id")), "date_id", "left_semi")
    stored_keys = (
        stored.join(F.broadcast(star.date.select(F.col("id").alias("date_id"), "date")), "date_id")
        .join(F.broadcast(star.time.select(F.col("id").alias("time_id"), "time")), "time_id")
        .join(star.location.select(F.col("id").alias("location_id"), "city_id"), "location_id")
        .select(*OBSERVATION_KEY)
    )
    # Materialized once: the key lookups below count it and the write reads it.
    new = firsts.join(stored_keys, OBSERVATION_KEY, "left_anti").checkpoint()
    keyed = (
        new.join(F.broadcast(_key_ids(star.date, "date", "date_id")), "date")
        .join(F.broadcast(_key_ids(star.time, "time", "time_id")), "time")
        .join(_key_ids(star.condition, "condition_id", "weather_condition_id"), "condition_id")
        .join(_key_ids(restrict_to_keys(star.location, new, "city_id", at_most=batch_rows), "city_id", "location_id"), "city_id")
        .join(_key_ids(restrict_to_keys(star.metadata, new, "fetch_id", at_most=batch_rows), "fetch_id", "metadata_id"), "fetch_id")
    )
    facts = keyed.select(
        *(([id_group] if id_group else [])),
        "date", "time", "city_id",
        "location_id", "metadata_id", "date_id", "time_id", "weather_condition_id",
        *[F.col(src).alias(dst) for src, dst in FACT_MEASURES],
        *[c for c in ("dt", "fetch_ts") if "dt" in rows.columns],
    )
    id_order = ([id_group] if id_group else []) + ["date", "time", "city_id"]
    added = assign_dense_ids(facts, id_order, base)
    if "dt" in rows.columns:
        wh.append("fact_times", added)
    wh.append("fact_weather", added)
    return added


DIMENSION_LOAD_ORDER = ["date", "time", "condition", "metadata", "location"]


def load_steps(
    wh: Warehouse, rows: DataFrame, order: list[str], id_group: str | None = None
) -> list[tuple[str, Callable[[], DataFrame | None]]]:
    """The steps of loading validated rows, in order: staging, five dimensions, facts.

    A step returns the rows it added to a dimension or to the facts.

    The greatest ids of all tables are read once, in one job, when the first
    step runs; each table is appended only by its own step, so they stay
    valid for the whole load.
    """
    bases: dict[str, int] = {}

    def base(table: str) -> int:
        if not bases:
            bases.update(max_ids(wh))
            # Every addition of this load is bounded by the batch's row count.
            bases["_rows"] = rows.count()
        return bases[table]

    steps: list[tuple[str, Callable[[], DataFrame | None]]] = [
        ("staging_weather", lambda: append_staging(wh, rows, base("staging_weather")))
    ]
    numbered: dict[str, DataFrame] = {}

    def add_dimension(dimension: str) -> DataFrame:
        if not numbered:
            ids = {d: base(DIMENSIONS[d][0]) for d in DIMENSION_LOAD_ORDER}
            additions = {d: dimension_additions(wh, rows, d, order, bases["_rows"]) for d in DIMENSION_LOAD_ORDER}
            numbered.update(number_additions(additions, ids, id_group))
        wh.append(DIMENSIONS[dimension][0], numbered[dimension])
        return numbered[dimension]

    for dim in DIMENSION_LOAD_ORDER:
        steps.append((DIMENSIONS[dim][0], lambda d=dim: add_dimension(d)))
    steps.append(("fact_weather", lambda: add_facts(wh, rows, order, id_group, base("fact_weather"), bases["_rows"])))
    return steps


def hour_violations(staged: DataFrame) -> DataFrame:
    """Per hour: rows, whether it may load, and the sorted violated column names."""
    found = staged.select("request_hour", violation_list().alias("_v"))
    # Rows without an hour belong to no batch that could be rejected.
    lists = F.collect_set(F.when(F.col("request_hour").isNotNull() & (F.size("_v") > 0), F.col("_v")))
    out = found.groupBy("request_hour").agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.array_distinct(F.flatten(lists))).alias("violations"))
    v = F.col("violations")
    return out.select("request_hour", "rows", (F.size(v) == 0).alias("accepted"), v.alias("violations"))


def load_batch(wh: Warehouse, batch: DataFrame, order: list[str] | None = None) -> bool:
    """Load one hour batch: rejected whole if any row violates, else staged and loaded.

    Returns whether the batch was accepted. A rejected batch changes no table
    and is recorded in ``rejected_hours``.
    """
    order = order or S.staged_order(["request_hour", "fetch_id"], batch.columns)
    batch = batch.checkpoint()
    per_hour = hour_violations(batch)
    rejected = per_hour.where(~F.col("accepted"))
    bad = rejected.collect()
    if bad:
        for row in bad:
            log.warning("rejected hour %s: %s", row["request_hour"], row["violations"])
        wh.append("rejected_hours", rejected.drop("accepted"))
        return False
    for _, step in load_steps(wh, batch, order):
        step()
    return True


AUDIT_COUNTS = {
    "dim_location": "new_locations",
    "ingest_metadata": "new_metadata",
    "dim_date": "new_dates",
    "dim_time": "new_times",
    "dim_weather_condition": "new_conditions",
    "fact_weather": "new_facts",
}


def record_loads(wh: Warehouse, hours: DataFrame, per_hour: DataFrame, added: dict[str, DataFrame]) -> None:
    """Append one row for each of ``hours`` to ``load_audit``: what loading that hour added to every table."""
    parts = [rows.groupBy("request_hour").agg(F.count("*").alias("rows")).withColumn("name", F.lit(AUDIT_COUNTS[t])) for t, rows in added.items()]
    counts = reduce(DataFrame.unionByName, parts).groupBy("request_hour").pivot("name", list(AUDIT_COUNTS.values())).agg(F.sum("rows"))
    trail = hours.join(per_hour, "request_hour", "left").join(counts, "request_hour", "left")
    outcome = F.when(F.col("rows").isNull(), "empty").when(F.col("accepted"), "loaded").otherwise("rejected")
    staged = F.when(F.col("accepted"), F.col("rows"))
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for c, n in [(staged, "staged_rows"), *((F.col(n), n) for n in AUDIT_COUNTS.values())]]
    wh.append("load_audit", trail.select(F.lit(uuid.uuid4().hex).alias("load_id"), "request_hour", outcome.alias("outcome"), *numbers))


def catch_up(
    wh: Warehouse, staged: DataFrame, per_row: bool = False, materialize: bool = True, audited_hours: DataFrame | None = None
) -> dict[str, DataFrame | None]:
    """Load many hours at once with the outcome of loading them one by one in order.

    A (city_id, date, time) without a stored fact gets the row of the earliest
    accepted hour holding it; dimension values come from stored rows, else the
    first accepted occurrence; new ids follow hour order, then natural key.
    With ``per_row`` only violating rows are set aside (in ``quarantine``)
    instead of their whole hour (in ``rejected_hours``). Pass
    ``materialize=False`` when ``staged`` is already checkpointed or a scan of
    written rows; otherwise the accepted rows are checkpointed once so the
    load steps do not recompute them. With ``audited_hours`` (request_hour), the loads
    of whole hours are recorded in ``load_audit``, hours without rows included.
    Returns the rows added to every dimension and to the facts, by table.
    """
    if per_row and audited_hours is not None:
        raise ValueError("only loads of whole hours are recorded")
    if per_row:
        flagged = staged.withColumn("violations", violation_list()).checkpoint()
        wh.append("quarantine", flagged.where(F.size("violations") > 0))
        accepted = flagged.where(F.size("violations") == 0).drop("violations")
    else:
        per_hour = hour_violations(staged).checkpoint()
        wh.append("rejected_hours", per_hour.where(~F.col("accepted")).drop("accepted"))
        # One row per hour: 24 a day.
        ok_hours = F.broadcast(per_hour.where(F.col("accepted")).select("request_hour"))
        accepted = staged.join(ok_hours, "request_hour", "left_semi")
    if materialize:
        accepted = accepted.checkpoint()
    order = S.staged_order(["request_hour", "fetch_id"], accepted.columns)
    added = {table: step() for table, step in load_steps(wh, accepted, order, id_group="request_hour")}
    if audited_hours is not None:
        record_loads(wh, audited_hours, per_hour, {t: rows for t, rows in added.items() if t in AUDIT_COUNTS})
    return added
