"""Session-level settings the jobs rely on: shared scratch space and sizing."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and checkpoints below it, so that
    lineage can be cut and work survives the loss of an executor. The folder
    must be on storage every executor can reach.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage every executor can reach")
        # A single-machine session has no shared storage to name; use a fresh local folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="obsmart-checkpoints-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/obsmart/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a Parquet input table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one of the input tables (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(root, name))
