"""The corpus queries: each applies one operator to its whole table, given (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.llm.contamination import find_contamination
from triplens.llm.filter_audit import failure_counts, order_effects
from triplens.llm.licenses import scan_licenses
from triplens.llm.line_dedup import drop_repeated_lines
from triplens.llm.near_vectors import link_near_vectors
from triplens.llm.packing import pack_documents
from triplens.llm.passages import remove_repeated_passages
from triplens.llm.personal_data import KINDS, find_personal_data
from triplens.llm.prefix_counts import prefix_token_counts
from triplens.llm.secret_scan import BASE_RULES, scan_versions
from triplens.llm.similar_texts import link_similar_texts
from triplens.llm.spans import count_of, span_digest, span_list
from triplens.llm.token_alignment import align_tokens
from triplens.llm.tokenizer import default_piece_tokenizer, default_tokenizer
from triplens.llm.toxicity import score_toxicity
from triplens.plans.workspace import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), default_tokenizer())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, whether it passes 1024, and how much of it fits in them."""
    counts = prefix_token_counts(table(spark, folder, "documents"), default_tokenizer(), 1024)
    over = (F.col("n_tokens") > 1024).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over, "fitting_chars")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return link_near_vectors(table(spark, folder, "embeddings"), cosine=0.9)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a ledger of its own for the run."""
    ledger = scratch_path(spark, "secret-ledger")
    found = scan_versions(table(spark, folder, "documents"), ledger, ["doc_id"])
    base = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id",
        *[count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in base],
        span_digest(F.col("spans"), base).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: 13-word windows, from 5 % of the words on."""
    docs, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    items = F.col("items")
    return find_contamination(docs, benchmark, n=13, least_share=0.05).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of documents that share 0.8 or more of their five-word sequences."""
    return link_similar_texts(table(spark, folder, "documents"), threshold=0.8, n=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    score = F.col("toxicity")
    return score_toxicity(docs.select("doc_id", "text"), labels, usable=~held_out).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    starts = F.col("starts")
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document without the 20-word passages that stand earlier."""
    docs = table(spark, folder, "documents")
    return remove_repeated_passages(docs, window=20, period=13, keep_text=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms that give it away."""
    found, spans = find_personal_data(table(spark, folder, "documents")), F.col("spans")
    return found.select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in KINDS],
        span_digest(spans, list(KINDS)).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokens(table(spark, folder, "documents"), default_tokenizer(), default_piece_tokenizer())


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of running them."""
    return order_effects(failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left in every document without those that stand in an earlier one."""
    left = drop_repeated_lines(table(spark, folder, "documents"), min_documents=2, min_chars=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
