"""Results must not depend on how the input is partitioned or ordered."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from obsmart.config import read_table
from obsmart.plans import transform as TR
from tests.conftest import data_dir


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=10_000))
def test_dedup_independent_of_partitioning_and_order(spark, partitions, seed):
    raw = read_table(spark, data_dir("odd"), "raw_landing")
    shuffled = raw.orderBy(F.rand(seed)).repartition(partitions)
    for plan in (TR.transform_backfill, TR.dedup_observations):
        a = sorted(tuple(r) for r in plan(raw).collect())
        b = sorted(tuple(r) for r in plan(shuffled).collect())
        assert a == b
