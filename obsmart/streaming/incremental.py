"""Continuous load of the landing zone into the star schema.

Each micro-batch is normalized like a batch run, violating rows go to
quarantine with their reasons, and the rest is loaded with the same
insert-if-absent steps as the batch loader: staging, five dimensions, facts
last. There is no watermark: the fact table itself is the state that decides
whether an observation is new, so a new key of any age is loaded and a known
key is ignored. Replaying a micro-batch after a failure adds nothing twice.
"""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsmart.functions.values import violation_list
from obsmart.plans import star as S
from obsmart.plans import transform as TR
from obsmart.plans.warehouse import Warehouse, load_steps
from obsmart.sources.landing import spread

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ["landed_ts", "object_key"]

# Steps whose writes are plain appends: replays must skip them.
LOGGED_STEPS = ("quarantine", "staging_weather")


class LoadStopped(Exception):
    """A load was asked to stop between two tables."""


def prepare_rows(batch: DataFrame) -> DataFrame:
    """Landed objects of a micro-batch as observations with their violations."""
    return TR.normalize(spread(batch), extra=("dt", "landed_ts")).withColumn("violations", violation_list())


def load_micro_batch(wh: Warehouse, batch: DataFrame, steps: int | None = None, batch_id: int | None = None, stream: str = "") -> None:
    """Quarantine violating rows and load the rest; earliest-landed rows win.

    With a ``batch_id`` the append-only steps (quarantine, staging) are
    recorded in ``load_log`` when finished, under the name of the ``stream``,
    and a replay of the same micro-batch skips them, so their rows are not written twice. Dimensions
    and facts are insert-if-absent, so running them again adds nothing. ``steps`` limits the load to its first steps,
    which is what a load interrupted between tables leaves behind.
    """
    done: set[str] = set()
    if batch_id is not None:
        log_rows = wh.read("load_log").where((F.col("batch_id") == batch_id) & (F.col("stream") == stream)).select("step").collect()
        done = {r["step"] for r in log_rows}
    flagged = prepare_rows(batch).checkpoint()
    rows = flagged.where(F.size("violations") == 0).drop("violations")
    order = S.staged_order(ARRIVAL_ORDER, rows.columns)
    todo = [("quarantine", lambda: wh.append("quarantine", flagged.where(F.size("violations") > 0)))]
    todo += load_steps(wh, rows, order)
    for name, step in todo[: 1 + steps] if steps is not None else todo:
        if name in done:
            continue
        step()
        if batch_id is not None and name in LOGGED_STEPS:
            wh.append("load_log", wh.spark.createDataFrame([(stream, batch_id, name)], "stream string, batch_id bigint, step string"))


def start(
    spark: SparkSession, stream: DataFrame, wh: Warehouse, checkpoint: str, continuous: bool = False, steps: int | None = None
) -> StreamingQuery:
    """Start the load; with ``continuous`` it polls hourly, else it stops once caught up.

    With ``steps`` it fails in its first micro-batch, after so many steps.
    """

    def load(files: DataFrame, epoch: int) -> None:
        load_micro_batch(wh, files, steps, batch_id=epoch, stream=checkpoint)
        if steps is not None:
            raise LoadStopped(f"after {steps} steps")

    writer = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .queryName(f"weather_load_{abs(hash(checkpoint)) % 10**8}")
    )
    writer = writer.trigger(processingTime="1 hour") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(spark: SparkSession, stream: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    query = start(spark, stream, wh, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_until_stopped(spark: SparkSession, stream: DataFrame, wh: Warehouse, checkpoint: str, steps: int) -> None:
    """Run the load until it fails in a micro-batch after ``steps`` steps, as a crash between two tables would."""
    try:
        start(spark, stream, wh, checkpoint, steps=steps).awaitTermination()
    except StreamingQueryException as failed:
        if LoadStopped.__name__ not in str(failed):
            raise
