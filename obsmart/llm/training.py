"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds``; null keys are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``text``, ``label``: about ``most`` labelled texts outside the held-out fold, or all if there are fewer.

    Rows are chosen by a hash of their key. Of repeated labels or
    texts for one key the least counts; null keys, labels and texts are left out.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out).groupBy(key).agg(F.min(label).alias("label"))
    share = most / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else known
    texts = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text"))
    # About ``most`` keys, so the broadcast is bounded.
    return texts.join(F.broadcast(chosen), key).groupBy(F.col(key).alias("key")).agg(F.min("text").alias("text"), F.min("label").alias("label"))
