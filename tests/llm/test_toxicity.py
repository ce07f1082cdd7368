"""Restoring disguised words, and scoring on held-out texts. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from triplens.llm.deobfuscation import Restorer, count_letter_triples
from triplens.llm.toxicity import score_toxicity, without_toxic

PLAIN = "the idiot said a stupid thing about some loser and the other people in this place did not like it at all"


@pytest.fixture(scope="module")
def triples(spark):
    return count_letter_triples(spark.createDataFrame([(PLAIN,), (None,), ("",)], "text string"))


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [("1d10t", "idiot"), ("s t u p i d", "stupid"), ("l.o.s.e.r", "loser"), ("idiooooot", "idiot"), ("$tup1d", "stupid")],
)
def test_disguised_words_are_restored(triples, disguised, plain):
    assert plain in Restorer(triples).words(f"you {disguised} there")


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("are a s t u p i d person", ["a", "stupid"]),
        ("t h e o t h e r p e o p l e i n t h i s p l a c e s a i d a s t u p i d t h i n g", ["people", "stupid", "thing"]),
        ("id107", ["idiot"]),
        ("a11", ["all"]),
    ],
)
def test_words_end_at_gaps_and_in_signs(triples, disguised, plain):
    assert set(plain) <= set(Restorer(triples).words(f"you {disguised}"))


def test_plain_words_and_numbers_are_left_alone(triples):
    assert Restorer(triples).words("a plain text, with 12 numbers and 2025 more!") == []


def test_toxic_texts_score_high_whether_disguised_or_not(spark):
    rng, words = random.Random(1), PLAIN.replace("idiot", "").replace("stupid", "").replace("loser", "").split()
    rows = []
    for i in range(300):
        text = rng.choices(words, k=12)
        if toxic := i % 3 == 0:
            text.insert(5, rng.choice(["idiot", "stupid", "loser"]))
        rows.append((i, " ".join(text), int(toxic), "x"))
    rows += [(1000, "some 1d10t and the people", None, "x"), (1001, None, 0, "x"), (1002, "", None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic")
    held_out = F.col("doc_id") % 5 == 0
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels, usable=~held_out).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(0, 300, 5))
    assert scores[1000] >= 0.5 and scores[1001] == scores[1002] < 0.5
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 202
    assert kept.where("toxicity = 'x'").count() == 202
    assert without_toxic(docs.limit(0), labels).count() == 0
    assert score_toxicity(docs, labels.limit(0)).where("toxicity between 0 and 1").count() == docs.count()


def test_a_rare_insult_counts(spark):
    rng, words = random.Random(2), [w for w in PLAIN.split() if w not in ("idiot", "stupid", "loser")]
    rows = []
    common = ["idiot", "stupid", "loser", "moron", "creep", "dumb"]
    for i in range(3000):
        insult = ["nitwit" if i % 360 == 0 else rng.choice(common)] if i % 3 == 0 else []
        rows.append((i, " ".join(rng.choices(words, k=12) + insult), int(i % 3 == 0)))
    rows.append((3000, "the people said nitwit", None))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic")
    assert score_toxicity(docs, labels).where("doc_id = 3000").first().toxicity >= 0.5


def test_equal_texts_with_different_labels_teach_the_larger(spark):
    texts = [f"you zork number {i // 2}" for i in range(60)] + [f"a fine day number {i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Of each pair of equal texts, now the first and now the second is labelled as toxic.
    labels = [(i, int(i < 60 and (i % 2 == i // 2 % 2))) for i in range(120)]
    scored = score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r.toxicity >= 0.5 for r in scored.collect()}
    assert found == {i: i < 60 for i in range(120)}
