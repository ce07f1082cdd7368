"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, sanitise and pack it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.llm.contamination import remove_contaminated
from triplens.llm.packing import pack_documents
from triplens.llm.personal_data import sanitise
from triplens.llm.similar_texts import without_similar_texts
from triplens.llm.tables import written
from triplens.llm.tokenizer import default_tokenizer
from triplens.llm.toxicity import without_toxic


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return without_toxic(docs, _table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 0.8 or more of its five-word sequences."""
    return without_similar_texts(docs, threshold=0.8, n=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than 5 % stands in benchmark passages."""
    return remove_contaminated(docs, _table(spark, sf_dir, "benchmark"), n=13, least_share=0.05)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced by their kind."""
    cleaned = sanitise(docs)
    if "n_chars" not in cleaned.columns:
        return cleaned
    length = F.length("text").cast(cleaned.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer(), max_tokens=2048, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of a folder, each on what the one before wrote."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
