"""Cleans a corpus of documents for language-model training, stage by stage.

``STAGES`` names the stages in order.  Each takes (spark, docs, data folder) and
returns the documents that go on, with the columns of ``documents``; the last
returns token digests.  ``run`` stores the result of every stage as Parquet under
the shared checkpoint folder and reads it back for the next, so a stage that
fails can be repeated from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.bpe import encode_and_decode
from sensorlake.llm.decontaminate import without_contaminated
from sensorlake.llm.neardup import similar_groups
from sensorlake.llm.secrets import redact_secrets
from sensorlake.llm.tokenizer_files import tokenizer_path
from sensorlake.llm.toxicity import THRESHOLD, fit_toxicity, fold, toxicity
from sensorlake.session import work_folder
from sensorlake.sources.tables import read_named


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not rated toxic; labels of held-out ids play no part."""
    model = fit_toxicity(docs, read_named(spark, sf_dir, "labels"), fold(3) != 1)
    return toxicity(docs, model).where(F.col("toxicity") < THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of similar documents: one with the smallest id, or without an id if none has any.

    Rows are numbered in the order of their ids and judged by number, so that repeated and null ids do no harm.
    """
    path = work_folder(spark, "numbered")
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    ordered.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = similar_groups(numbered.select(F.col("row_number").alias("doc_id"), "text"))
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row_number"))
    return numbered.join(copies, "row_number", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return without_contaminated(docs, read_named(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left.

    Few words are remembered, as executors still hold memory from the stages before.
    """
    return encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"), kept_words=100_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_named(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
