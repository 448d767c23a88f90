"""From raw documents to training tokens: rules, near duplicates, personal data, mixing, tokens.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before it kept, and
returns documents with the columns of the documents table; the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm import byte_bpe, mixing, near_duplicates, private_data, quality
from tallyforge.llm.jobs import rank_file
from tallyforge.llm.words import small_batches
from tallyforge.sources.scratch import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and read like trusted ones."""
    small_batches(spark)
    ratios = quality.learn_from_labels(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return quality.with_verdict(docs, ratios).where("quality.kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    small_batches(spark)
    dropped = near_duplicates.near_duplicate_groups(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    small_batches(spark)
    redacted = docs.withColumn("text", private_data.redacted(F.col("text")))
    return redacted.withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order in which all sources advance evenly."""
    return mixing.mixture(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    small_batches(spark)
    rows = docs.select("doc_id", "source", byte_bpe.encoded(F.col("text"), rank_file()).alias("token_ids"))
    return rows.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("private_data", redact_private_data),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
