"""Clean a document table step by step and pack what is left into training sequences.

Every stage takes (spark, documents, folder of tables) and works on all that the
stage before kept. The first four return documents as they came, only fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import decontamination, near_duplicates, packing, quality, toxicity
from frostline.llm.tokens import default_tokenizer
from frostline.session import materialize


def _training_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    model = toxicity.train_from_labels(*_training_tables(spark, folder), "toxic")
    scored = toxicity.score_toxicity(docs, model, score_column="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality model does not reject."""
    model = quality.train_from_labels(*_training_tables(spark, folder), "quality")
    scored = quality.score_quality(docs, model, score_column="_quality")
    return scored.where(F.col("_quality") >= quality.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle=3, radius=3)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents in which no benchmark item occurs."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaked = materialize(spark, decontamination.find_benchmark_passages(docs, items).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of the kept documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, default_tokenizer(), capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
