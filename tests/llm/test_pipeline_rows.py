"""Stages that join documents to what was computed from them keep the same rows, however files are split."""

import json
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

WORDS = "the river ran past old stones and quiet fields while children watched boats drift toward town".split()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources])
def test_rows_do_not_depend_on_how_files_are_split(spark, scratch, stage):
    texts = [" ".join(np.random.default_rng(k % 400).choice(WORDS, 30 + k % 50)) for k in range(600)]
    rows = [(k % 500, t, f"s{k % 3}", k) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, row long").repartition(3).write.option("parquet.block.size", 4096).parquet(scratch + "/docs")
    found = []
    try:
        for first, second in (("1k", "64m"), ("64m", "1k"), ("64m", "64m")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", first)
            kept = stage(spark, spark.read.parquet(scratch + "/docs"), scratch)
            # The groups were computed with one way of splitting; the join reads the files with another.
            spark.conf.set("spark.sql.files.maxPartitionBytes", second)
            found.append(Counter(json.dumps(r.asDict(), sort_keys=True) for r in kept.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] == found[2] and found[0]
