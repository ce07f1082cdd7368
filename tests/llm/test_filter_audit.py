"""The audit of filters against running them in every order, on texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

from triplens.llm.filter_audit import failure_counts, order_effects, with_earlier_copy
from triplens.llm.queries import filter_interactions


def failures(text: str, is_copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": is_copy,
    }
    return {letter for letter, failed in fails.items() if failed}


def every_order(rows: list[tuple], labels: dict[int, tuple[int, int]]) -> dict[tuple, tuple]:
    """Run the filters one after another, in all orders, over (id, text, source) rows."""
    smallest: dict[str, int] = {}
    for i, text, _ in rows:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts: dict[str, list] = {}
    for i, text, part in rows:
        failed = failures(text or "", smallest[text or ""] < i)
        parts.setdefault(part or "", []).append((failed, *labels.get(i, (0, 0))))
    found = {}
    for part, docs in parts.items():
        removed_at_all: Counter = Counter()
        for order in permutations("ABCDE"):
            left = list(docs)
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                failing = [d for d in docs if letter in d[0]]
                removed_at_all[letter] += len(gone)
                found[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(d[0] == {letter} for d in failing),
                    sum(d[1] == 1 for d in gone),
                    sum(d[2] == 1 for d in gone),
                )
        for (of, order, step), values in found.items():
            if of == part:
                found[of, order, step] = (*values, removed_at_all[order[step - 1]])
    return found


def odd_rows() -> list[tuple]:
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["A", "Big", "50%", "a|b"]
    texts = [None, "", "x", "x ", "\n\t "]
    for size in (150, 199, 200, 201, 500):
        for variety in (0.3, 0.5, 1):
            texts.append(" ".join(rnd.choices(words[: int(400 * variety)], k=size)))
            texts.append("\t".join(rnd.choices(words, k=size)))
    return [(i * 31 % 211, rnd.choice(texts), rnd.choice(["web", "books", None, ""])) for i in range(211)]


def test_every_order_matches_brute_force(spark, scratch_dir):
    rows, rnd = odd_rows(), random.Random(5)
    labels = [(i, rnd.randint(0, 1), rnd.choice([0, 1, None])) for i in range(0, 300, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.repartition(6).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    schema = "doc_id long, quality int, toxic int"
    spark.createDataFrame(labels, schema).write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(spark, scratch_dir).collect()}
    assert found == every_order(rows, {i: (good, toxic) for i, good, toxic in labels})


def test_frequent_texts_are_dealt_out_and_still_found(spark):
    rows = [(i, "common" if i % 3 else f"text {i % 30}", i % 5) for i in range(600)]
    texts = spark.createDataFrame(rows, "id long, text string, text_hash long")
    # Texts get one of five hashes here, so different ones share theirs.
    keyed = {(text_hash, text) for _, text, text_hash in rows}
    first = {key: min(i for i, text, h in rows if (h, text) == key) for key in keyed}
    for most in (1, 7, 1000):
        found = sorted(r.id for r in with_earlier_copy(texts, most).collect())
        assert found == sorted(i for i, text, h in rows if first[h, text] < i)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (2, "a", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(2, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    found = sorted(tuple(r) for r in failure_counts(docs, labels).collect())
    # All fail for their few words, bit 1; the copy with the larger id also has bit 16.
    assert found == [("s", 1, 3, 0, 0), ("s", 17, 1, 1, 0)]
    assert order_effects(failure_counts(docs.limit(0), labels)).count() == 0
