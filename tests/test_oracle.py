"""Jobs compared with their reference SQL run in DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from obsmart import jobs
from obsmart.oracle import ORACLE_SQL
from tests.conftest import data_dir


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    want = con.execute(ORACLE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, root).collect()
    assert _rows(got) == _rows(want)
