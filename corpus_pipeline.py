"""From raw documents to training tokens, in stages that each read what the one before wrote.

Texts of poor quality go, one document of each group of near duplicates stays, personal
data is replaced by marks, sources are mixed to their target weights, and the result is
encoded. Columns of the input are kept up to the last stage, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.config import new_work_dir, read_table
from obsmart.llm import bpe, mixing, pii, quality, simhash


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as a struct, with the file and the place it stands at, however that file is split among tasks.

    Documents that do not come straight from files are stored first, which fixes their places.
    """
    at = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    columns = [F.struct(*docs.columns).alias("doc"), "doc_id", "text", "source"]
    try:
        return docs.select(at.alias("row"), *columns)
    except AnalysisException as missing:
        if missing.getCondition() != "UNRESOLVED_COLUMN.WITH_SUGGESTION":
            raise
        return docs.checkpoint().select(F.monotonically_increasing_id().alias("row"), *columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores at 0.7 or more; empty texts are judged like others."""
    scored = docs.select(F.struct("*").alias("doc"), quality.quality(F.col("text"), quality.train(spark, sf_dir)).alias("score"))
    return scored.where(F.col("score") >= quality.KEEP).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; of equal ids, the first in the files."""
    rows = _numbered(docs)
    groups = simhash.near_duplicate_groups(rows.select(F.struct("doc_id", "row").alias("key"), "text"), key="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by marks; ``n_chars`` follows. Null texts stay, and repeated rows are treated alike."""
    found = pii.redact(docs)
    doc = F.col("doc").withField("text", F.col("redacted")).withField("n_chars", F.length("redacted").cast("long"))
    return found.select(F.when(F.col("redacted") == F.col("doc.text"), F.col("doc")).otherwise(doc).alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for; documents that it leaves out, and those without words, go."""
    rows = _numbered(docs)
    times = mixing.mix_sources(rows, key="row", order="doc_id").where("times > 0").select("row", "times")
    return rows.join(times, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text back; a null text has none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = docs.select("doc_id", "source", "text", bpe.encode_and_decode(F.col("text"), path).alias("coded"))
    coded = coded.select("doc_id", "source", "text", "coded.*")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
