"""Landing-zone jobs compared with their reference SQL run in DuckDB."""

import glob
import os

import duckdb
import pytest

from obsmart import jobs
from obsmart.oracle_landing import ORACLE_SQL
from tests.conftest import data_dir
from tests.test_oracle import _rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_landing_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    want = con.execute(ORACLE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, root).collect()
    assert _rows(got) == _rows(want)
