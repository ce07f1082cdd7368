"""Repeated lines against a brute-force count, with odd texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import string

from pyspark.sql import functions as F

from triplens.llm.line_dedup import drop_repeated_lines
from triplens.llm.queries import repeated_lines
from triplens.llm.tables import join_by_frequency

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key_of(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def kept_lines(texts: dict[int, str | None], min_documents: int = 2) -> dict[int, list[str]]:
    holders: dict[str, set[int]] = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(i)

    def stays(i: int, line: str) -> bool:
        found = holders[key_of(line)]
        return len(key_of(line)) < 10 or len(found) < min_documents or min(found) == i

    return {i: [line for line in (text or "").split("\n") if stays(i, line)] for i, text in texts.items()}


def odd_texts(n: int = 120) -> dict[int, str | None]:
    rnd = random.Random(3)
    lines = ["All rights reserved", "  all RIGHTS reserved\t", "ÄLL RIGHTS RESERVED", "äll rights reserved", "short", ""]
    lines += ["nine char", "ten  chars", " ten  chars\r", *(f"line number {i}" for i in range(40))]
    texts = {i * 7 % n: "\n".join(rnd.choices(lines, k=rnd.randint(0, 12))) for i in range(n)}
    return texts | {n: None, n + 1: "", n + 2: "\n", n + 3: "All rights reserved\n" * 3000, n + 4: "All rights reserved"}


def test_lines_match_brute_force(spark, scratch_dir):
    texts = odd_texts()
    docs = spark.createDataFrame(
        [(i, text, "x", 1) for i, text in texts.items()], "doc_id long, text string, places string, n int"
    )
    docs.repartition(5).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    expected = {
        i: ((texts[i] or "").count("\n") + 1, (texts[i] or "").count("\n") + 1 - len(kept), "\n".join(kept))
        for i, kept in kept_lines(texts).items()
    }
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(docs).collect()}
    assert found == expected
    digests = {r.doc_id: tuple(r)[1:] for r in repeated_lines(spark, scratch_dir).collect()}
    assert digests == {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected.items()}


def test_lines_of_few_documents_can_stay(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_documents=20).collect()}
    assert found == {i: "\n".join(kept) for i, kept in kept_lines(texts, 20).items()}


def test_rows_with_one_id_or_none_and_empty_tables(spark):
    line = "the same line in all"
    docs = spark.createDataFrame([(1, line), (1, line), (None, line), (2, line)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_dropped, r.text) for r in drop_repeated_lines(docs).collect())
    assert found == [(0, 0, line), (1, 0, line), (1, 0, line), (2, 1, "")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_frequent_and_rare_keys_join_alike(spark):
    rows = spark.range(1000).select((F.col("id") * F.col("id") % 37).alias("k"), "id")
    counted = rows.groupBy("k").agg(F.count("*").alias("n")).where("k % 2 = 0")
    expected = sorted(map(tuple, rows.join(counted, "k").collect()))
    for most in (1, 20, 10_000):
        assert sorted(map(tuple, join_by_frequency(rows, counted, ["k"], most).collect())) == expected
