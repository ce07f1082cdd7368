"""Near-duplicate texts and vectors against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from triplens.llm.components import connected_components
from triplens.llm.near_vectors import link_near_vectors
from triplens.llm.similar_texts import fewest_matches, link_similar_texts, without_similar_texts


def groups(ids, links):
    """Links of each id and the least id it reaches."""
    root, count = {i: i for i in ids}, dict.fromkeys(ids, 0)

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in links:
        count[a] += 1
        count[b] += 1
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: (count[i], find(i)) for i in ids}


def shingles(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def sample_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", "...", "one", "One!", "two words"]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([20, 60, 200]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(6)):
            for _ in range(rng.randrange(1, 6)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    return texts + [texts[6]] * 3


def test_texts_link_as_in_a_comparison_of_all_pairs(spark):
    texts = sample_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, content string")
    sets = [shingles(t) for t in texts]
    links = [
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    # Small blocks, so that groups are compared in pairs of blocks too.
    found = link_similar_texts(docs, block_rows=2).collect()
    assert {r.doc_id: (r.n_links, r.component_id) for r in found} == groups(range(len(texts)), links)
    kept = without_similar_texts(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.kept for r in found)


def test_an_empty_table_has_no_links(spark):
    assert link_similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_pruning_drops_only_pairs_that_hardly_reach_the_threshold():
    assert fewest_matches(0.8, 1e-6) == sorted(fewest_matches(0.8, 1e-6))
    rng = np.random.default_rng(5)
    for n, fewest in zip(range(16, 97, 16), fewest_matches(0.8, 1e-6), strict=True):
        assert (rng.binomial(n, 0.8, 100_000) < fewest).mean() < 1e-3


def test_vectors_link_as_in_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = [c + rng.standard_normal(16) * rng.choice([0.05, 0.3, 0.6]) for c in centres for _ in range(8)]
    vectors += [vectors[0]] * 5 + [vectors[1] * 3]
    values = [[float(np.float32(x)) for x in v] for v in vectors]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(values + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    unit = np.array(values) / np.linalg.norm(values, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(a, b) for b in range(len(unit)) for a in range(b) if near[a, b]]
    want = groups(range(len(rows)), links)
    got = {r.vec_id: r for r in link_near_vectors(table, recall=0.99999, block_rows=3).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    found = sum(r.n_links for r in link_near_vectors(table).collect())
    assert 0.9 * 2 * len(links) <= found <= 2 * len(links)


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(2000):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        rows += [(2 * i, a.tolist()), (2 * i + 1, (0.9001 * a + (1 - 0.9001**2) ** 0.5 * b).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # One in 10,000 may be missed.
    assert link_near_vectors(table).where("n_links = 1").count() >= 2 * 1998


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, *star, (200, 200)], "u long, v long")
    found = {r.id: r.component_id for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(edges.where(F.lit(False))).count() == 0
