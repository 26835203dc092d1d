"""Standard corpus jobs: one function per job, each taking (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import decontamination, html_text, near_duplicates, packing, passages, quality, sharding, toxicity, urls
from frostline.llm.tokens import default_tokenizer

# Host and path start of each URL rule, with its verdict.
URL_RULES = {
    ("com", "/"): "allow",
    ("example.com", "/en/"): "block",
    ("www.example.com", "/en/"): "allow",
    ("net", "/es/"): "block",
    ("net", "/fr/"): "block",
}

# Sites of adverts, betting, fake pharmacies, adult content and link farms, under each of their endings.
BLOCKED_SITES = ["ads-track", "free-bets", "cheap-pills", "spam-farm", "casino-win", "adult-x"]
BLOCKED_ENDINGS = ["example.com", "example.net", "example.org"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_column: str, parts: int, part: int) -> Column:
    """True for one of ``parts`` nearly equal parts of the rows, chosen by the id's checksum."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes, copies of a text together."""
    placed = sharding.shard_by_bytes(table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, by the rule that fits it best or else by the blocklist."""
    blocked = [(f"{site}.{ending}", "") for site in BLOCKED_SITES for ending in BLOCKED_ENDINGS]
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES, blocked)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), default_tokenizer(), capacity=2048, end_id=0)


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with the place and the similarity."""
    return decontamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def remove_corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes when passages of 20 words stay only where they come first."""
    kept = passages.remove_repeated_passages(table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def score_corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = toxicity.train_from_labels(docs, table(spark, folder, "labels").where(~held_out("doc_id", 3, 1)), "toxic")
    scored = toxicity.score_toxicity(docs.withColumn("held_out", held_out("doc_id", 3, 1)), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def score_corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = quality.train_from_labels(docs, table(spark, folder, "labels").where(~held_out("doc_id", 5, 0)), "quality")
    scored = quality.score_quality(docs.withColumn("held_out", held_out("doc_id", 5, 0)), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extract_pages(table(spark, folder, "pages"), html_text.train_article_model())
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
