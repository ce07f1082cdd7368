"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian candidate pruning."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.llm.components import connected_components
from triplens.llm.near_vectors import least_linked
from triplens.llm.tables import written
from triplens.llm.word_hashes import PLAIN_WORDS, hash_runs, hash_words, in_portions, mixed

BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
STEP = 16


def shingles_of(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the text's n-grams; fewer than ``n`` words are one shorter n-gram."""
    return hash_runs(words, min(n, len(words))) if len(words) else words


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """After 16, 32, ... hashes compared, how many must agree for a pair to stay.

    With a uniform prior, a pair of which m of n hashes agree has a similarity
    of at least t with the probability that n + 1 tosses of a coin of bias t
    show heads m times at most. Pairs below ``tolerance`` are dropped.
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def likely_pairs(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs (a[i], b[i]) of rows stay when their hashes are compared bit by bit."""
    stay, matches = np.arange(len(a)), np.zeros(len(a), np.int16)
    for k, fewest in enumerate(least):
        part = slice(k * STEP, (k + 1) * STEP)
        matches = matches + (hashes[a[stay], part] == hashes[b[stay], part]).sum(axis=1, dtype=np.int16)
        ok = matches >= fewest
        stay, matches = stay[ok], matches[ok]
    return stay


def hash_rows(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32).reshape(-1, HASHES)


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """(id, content, hashes): a digest of the word sequence and the MinHash values of its n-grams."""
    seeds = np.random.default_rng(7).integers(0, 2**63, (2, HASHES), dtype=np.uint64)
    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType)])
    schema = schema.add("content", T.BinaryType()).add("hashes", T.BinaryType())

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, hashes = [], []
            for portion in in_portions(batch.column(1)):
                words, counts = hash_words(portion, PLAIN_WORDS)
                runs, firsts, at = [], [], 0
                for start, count in zip(np.cumsum(counts) - counts, counts, strict=True):
                    own = words[start : start + count]
                    contents.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if count else None)
                    if count:
                        runs.append(shingles_of(own, n))
                        firsts.append(at)
                        at += len(runs[-1])
                if not runs:
                    hashes += [None] * len(counts)
                    continue
                every = np.concatenate(runs)
                values = np.empty((len(firsts), HASHES), np.uint32)
                for k, (factor, shift) in enumerate(seeds.T):
                    high = (every * (factor | np.uint64(1)) + shift) >> np.uint64(32)
                    values[:, k] = np.minimum.reduceat(high.astype(np.uint32), firsts)
                rows = iter(values)
                hashes += [next(rows).tobytes() if count else None for count in counts]
            columns = [batch.column(0), pa.array(contents, pa.binary()), pa.array(hashes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("id", "text").mapInArrow(sketch, schema)


def dealt_in_blocks(rows: DataFrame, group: str, block_rows: int) -> DataFrame:
    """Rows of groups of two or more, with the blocks (low, high) whose pairs they take part in.

    A group of up to ``block_rows`` rows is one block; a larger one is dealt
    over several, and each two of them meet under a key of their own.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    return (
        rows.join(sizes.select(group, blocks.alias("blocks")), group)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", "blocks")
    )


def candidate_links(sketched: DataFrame, least: list[int], block_rows: int) -> DataFrame:
    """(u, v) edges that connect all rows which share a band of hashes and stay likely pairs."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def bands(column):
        values = np.frombuffer(b"".join(column), np.uint32).reshape(len(column), BANDS, BAND_ROWS)
        keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(column), 1), np.uint64)
        for k in range(BAND_ROWS):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
        return column.__class__(list(keys.view(np.int64)))

    keyed = sketched.select("id", F.explode(bands("hashes")).alias("band"))
    shared = dealt_in_blocks(keyed, "band", block_rows)
    rows = shared.join(sketched.select("id", "hashes"), "id")
    order = ["band", "low", "high"]

    def links(table: pa.Table) -> pa.RecordBatch:
        ids, hashes = table["id"].to_numpy(), hash_rows(table)
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in order], axis=1)
        new = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
        group = np.cumsum(new)
        found_a, found_b, distance = [], [], 1
        while True:
            a = np.flatnonzero(group[distance:] == group[:-distance])
            if not len(a):
                break
            b = a + distance
            stay = likely_pairs(hashes, a, b, least)
            found_a.append(a[stay])
            found_b.append(b[stay])
            distance += 1
        a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (found_a, found_b))
        root = least_linked(a, b, ids)
        linked = root != ids
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root[linked])], ["u", "v"])

    # Rows come in the order of their keys; a key's rows wait until the next key begins.
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            table = pa.Table.from_batches(held)
            last = [table[c][-1].as_py() for c in order]
            same = np.ones(table.num_rows, bool)
            for c, value in zip(order, last, strict=True):
                same &= table[c].to_numpy() == value
            cut = int(np.argmax(same))
            if cut:
                yield links(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    ordered = rows.select("id", "hashes", *order).repartition(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(connect, "u long, v long")


def shared_shingles(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many n-grams the sets of each pair (a[i], b[i]) have in common."""
    every, column = np.unique(np.concatenate(sets), return_inverse=True)
    if len(a) * 2e-5 < len(sets) ** 2 * len(every) * 1e-10:
        return np.array([len(np.intersect1d(sets[i], sets[j], True)) for i, j in zip(a, b, strict=True)], int)
    # Most sets share most n-grams: count by products of 0/1 matrices, some columns at a time.
    row, width = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), 4096
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    cuts = np.searchsorted(column[order], np.arange(0, len(every) + width, width))
    for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        part = order[start:end]
        there = np.zeros((len(sets), width), np.float32)
        there[row[part], column[part] - k * width] = 1
        common += there @ there.T
    return common[a, b].astype(int)


def verified_links(members: DataFrame, n: int, threshold: float, least: list[int]) -> DataFrame:
    """(id, links, root) for rows with an exact similarity of ``threshold`` or more within their cluster."""

    def verify(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        a, b = np.repeat(left, len(right)), np.tile(right, len(left))
        if low == high:
            once = a < b
            a, b = a[once], b[once]
        stay = likely_pairs(hash_rows(table), a, b, least)
        a, b = a[stay], b[stay]
        if len(a):
            sets = []
            for portion in in_portions(table["text"]):
                words, counts = hash_words(portion, PLAIN_WORDS)
                sets += [np.unique(shingles_of(w, n)) for w in np.split(words, np.cumsum(counts)[:-1])]
            common, size = shared_shingles(sets, a, b), np.array([len(x) for x in sets])
            similar = common >= threshold * (size[a] + size[b] - common) - 1e-9
            a, b = a[similar], b[similar]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = links > 0
        found = [ids[linked], links[linked].astype(np.int64), least_linked(a, b, ids)[linked]]
        return pa.table(dict(zip(("id", "links", "root"), found, strict=True)))

    return members.groupBy("cluster", "low", "high").applyInArrow(verify, "id long, links long, root long")


def link_similar_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    tolerance: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 1000,
) -> DataFrame:
    """Link texts whose sets of word n-grams have a Jaccard similarity of ``threshold`` or more.

    Returns per row the id, ``n_links`` (other rows linked directly),
    ``component_id`` (least id reachable over links, itself included) and
    ``kept`` (whether that is its own id). Words are lower-cased runs of letters
    and digits. A text of fewer than ``n`` words is one n-gram; one without
    words, null included, links with nothing. Ids are unique longs; other
    columns are ignored.

    Texts with the same words are compared once. Texts that share a band of
    MinHash values are candidates; their values are compared 16 by 16, and a
    pair is dropped once the probability that it reaches the threshold is below
    ``tolerance``. What stays connects texts to clusters, within which the
    n-grams themselves are compared. Large buckets and clusters are compared in
    pairs of blocks, and each block returns a row for each text, not for each link.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    least = fewest_matches(threshold, tolerance)
    sketched = written(sketches(texts, n), "sketches")
    classes = sketched.where("content is not null").groupBy("content").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    classes = written(classes, "text-classes")
    distinct = sketched.select("id", "hashes").join(classes.select("id", "copies"), "id")
    edges = written(candidate_links(distinct, least, block_rows), "candidates")
    clusters = connected_components(edges).withColumnRenamed("component_id", "cluster")
    members = distinct.join(clusters, "id").join(texts, "id")
    linked = verified_links(dealt_in_blocks(members, "cluster", block_rows), n, threshold, least)
    linked = written(linked, "text-links")
    components = connected_components(linked.select(F.col("id").alias("u"), F.col("root").alias("v")))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        classes.join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "content",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return sketched.select("id", "content").join(found, "content", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def without_similar_texts(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one text of each group of linked ones, the one of the least id."""
    linked = link_similar_texts(docs, id_column=id_column, **options)
    dropped = linked.where(~F.col("kept")).select(F.col(id_column).alias("_dropped"))
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")
