"""Ready-to-run jobs over a folder of tables, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm import byte_bpe, fingerprints, language_model, mixing, near_duplicates, packing, private_data, quality, search, substrings, toxicity, warc
from tallyforge.session import shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _remainder(by: int) -> Column:
    """A fixed split of the documents by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def rank_file() -> str:
    """The default rank file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 13-word windows that an earlier document already has: counts and a digest of what is left."""
    kept = substrings.without_repeated_passages(_table(spark, folder, "documents"))
    return kept.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
        F.size("removed").alias("n_intervals"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of lower-case word pairs are at least 80 % alike, directly or through others."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=2)
    return groups.withColumnRenamed("id", "doc_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded into byte-level BPE tokens and decoded again: token count and digests of ids and text."""
    found = _table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), rank_file()).alias("found"))
    return found.select(
        "doc_id",
        F.size("found.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to an edited copy and to the next document."""
    found = fingerprints.fingerprints_with_edits(_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of a fifth of them."""
    documents = _table(spark, folder, "documents")
    model = toxicity.learn_from_labels(documents, _table(spark, folder, "labels").where(_remainder(5) != 0))
    scored = documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those of the four main kinds."""
    main = private_data.KINDS[:4]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = _table(spark, folder, "documents").select("doc_id", private_data.private_spans(F.col("text")).alias("found"))
    of_kind = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in main]
    base = F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*main))), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), listed(F.col("found")).alias("spans"), "found")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    documents = _table(spark, folder, "documents")
    judged = quality.with_verdict(documents, quality.learn_from_labels(documents, _table(spark, folder, "labels")))
    return judged.select("document.doc_id", "quality.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources 3, 1, 2, 3, 1, 2 and so on."""
    taken = mixing.mixed(_table(spark, folder, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "finish")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text under a model learned from six sevenths of them, beside a plain word-frequency model."""
    texts = _table(spark, folder, "documents").withColumn("training", _remainder(7) != 2)
    scores = language_model.scores(texts).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (_remainder(7) == 2).alias("held_out"), *scores.columns[1:])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: size, digest, and which page a repeated payload refers to."""
    archives = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find test material in a collection."""
    found = search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 1,024 tokens, with a checksum of its tokens."""
    pieces = packing.packed(_table(spark, folder, "documents"), rank_file())
    return pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
