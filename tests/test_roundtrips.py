"""Laws of the file and staging round trips."""

from collections import Counter

from obsmart import jobs
from obsmart.plans import transform as TR
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_parquet_roundtrip_equals_backfill_with_rewritten_hour_once(spark):
    root = data_dir("sf0.001")
    raw = jobs._landing(spark, root)
    assert _rows(jobs.parquet_roundtrip(spark, root)) == _rows(TR.transform_backfill(raw))


def test_staging_append_repeats_only_the_rewritten_hour(spark):
    root = data_dir("sf0.001")
    raw = jobs._landing(spark, root)
    backfill = _rows(TR.transform_backfill(raw))
    hour = jobs.latest_hour(raw)
    again = _rows(TR.transform_batch(raw, hour))
    assert _rows(jobs.staging_append(spark, root)) == backfill + again


def test_jdbc_roundtrip_is_exact(spark):
    root = data_dir("sf0.01")
    stored = jobs.Star.stored(spark, root).location.select("id", "city_id", "city_name", "lat", "lon")
    assert _rows(jobs.jdbc_roundtrip(spark, root)) == _rows(stored)
