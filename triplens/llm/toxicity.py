"""Score texts for toxicity on their words after undoing disguises."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplens.llm.deobfuscation import Restorer, count_letter_triples
from triplens.llm.tables import unused_name, written

WORDS = re.compile(r"[^\W\d_]+")
STEM = 4


def features_of(text: str, restorer: Restorer) -> set[str]:
    """The distinct words of a text, disguised ones restored too, and their first letters with a ``^``."""
    text = text.lower()
    words = {*WORDS.findall(text), *restorer.words(text)}
    return words | {"^" + word[:STEM] for word in words}


def feature_weights(
    labelled: DataFrame, triples: np.ndarray, least_texts: int, least_odds: float
) -> tuple[dict[str, float], float]:
    """Weights of telling features and the score of a text that has none of them, as log odds.

    A feature is kept if it occurs in at least ``least_texts`` toxic texts and is
    ``exp(least_odds)`` times as frequent there as in other texts. The number of
    labelled texts bounds how many there are.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(triples)
        for batch in batches:
            found = [sorted(features_of(text.as_py() or "", restorer)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names)

    names = ["toxic", "features"]
    rows = labelled.select("toxic", "text").mapInArrow(features, "toxic int, features array<string>")
    rows = written(rows, "toxic-features")
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    toxic, clean = total["toxic"], total["n"] - total["toxic"]
    if not toxic or not clean:
        return {}, math.log((toxic + 0.5) / (clean + 0.5))
    counts = (
        rows.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where(F.col("toxic") >= least_texts)
    )
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    weights, base = {}, math.log(toxic / clean)
    for row in counts.where(odds >= least_odds).collect():
        p, q = (row["toxic"] + 0.5) / (toxic + 1), (row["clean"] + 0.5) / (clean + 1)
        absent = math.log((1 - p) / (1 - q))
        weights[row["feature"]] = math.log(p / q) - absent
        base += absent
    return weights, base


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    training_rows: int = 50_000,
    least_texts: int = 3,
    least_odds: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    score_column: str = "toxicity",
) -> DataFrame:
    """A toxicity score from 0 to 1 for every text, learned from labelled ones.

    ``labels`` has the documents' ids and ``toxic`` 0 or 1; rows with a null in
    either are not used, nor those for which ``usable`` is false. Up to
    ``training_rows`` labels, picked by a hash of the id, teach a naive Bayes
    model which words and stems tell toxic texts; texts that occur twice teach
    once, as toxic if any of their labels says so. Disguised words are restored under a letter model counted over all of
    ``docs`` and stand beside the words as written. Returns ``docs`` with the
    score in ``score_column``, which replaces a column of that name; a null or
    empty text has the score of one without any telling word.
    """
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("text"))
    triples = count_letter_triples(texts)
    sample = labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull())
    if usable is not None:
        sample = sample.where(usable)
    sample = sample.select(F.col(id_column).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("_id"), "_id").limit(training_rows)
    # At most training_rows ids and labels, so broadcasting them is safe.
    labelled = texts.join(F.broadcast(sample), texts["_doc"] == sample["_id"])
    labelled = labelled.groupBy("text").agg(F.max("toxic").alias("toxic")).select("toxic", "text")
    weights, base = feature_weights(labelled, triples, least_texts, least_odds)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(triples)
        for texts in batches:
            sums = [
                base + sum(weights.get(f, 0.0) for f in features_of(text.as_py() or "", restorer)) for text in texts
            ]
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())

    return docs.withColumn(score_column, score(text_column))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    score = unused_name(docs, "toxicity")
    scored = score_toxicity(docs, labels, score_column=score, **options)
    return scored.where(F.col(score) < threshold).drop(score)
