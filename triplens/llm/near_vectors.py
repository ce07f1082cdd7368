"""Near-duplicate embeddings: hyperplane hashing, exact cosines, connected components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.llm.components import connected_components
from triplens.llm.tables import written

LINKED = "id long, links long, root long"


def hash_layout(rows: int, cosine: float, recall: float, per_bucket: int = 64) -> tuple[int, int]:
    """Bits of a hash and number of tables for so many vectors.

    Buckets hold ``per_bucket`` spread-out vectors on average, and a pair at
    exactly ``cosine`` meets in some table with probability ``recall``.
    """
    bits = min(31, max(1, math.ceil(math.log2(max(2, rows / per_bucket)))))
    same_side = 1 - math.acos(cosine) / math.pi
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same_side**bits)))


def least_linked(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each position, the least id it reaches over the links a[i]-b[i]."""
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == root).all():
            return root
        root = new


def link_near_vectors(
    vectors: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.9999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 2000,
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them by reachability.

    Returns per row the id, ``n_links`` (other rows linked directly),
    ``component_id`` (least id reachable, itself included) and ``kept`` (whether
    that is its own id). Vectors that are null, zero, or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. No link
    is below the threshold; of the pairs at it, a share of ``recall`` is found,
    and more of the closer ones. Ids must be unique; other columns are ignored.

    Equal vectors are compared once and counted as often as they occur. Vectors
    meet in the buckets of several hash tables. Buckets of more than
    ``block_rows`` are compared in pairs of blocks, each a task of its own, and
    a block returns a row for each vector and not for each link.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = (
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    classes = written(classes, "vector-classes")
    bits, tables = hash_layout(classes.count(), cosine, recall)
    weights = 1 << np.arange(bits, dtype=np.int64)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def buckets(column):
        result, planes = [], {}
        for v in column:
            if len(v) not in planes:
                planes = {len(v): np.random.default_rng(len(v)).standard_normal((tables, bits, len(v)))}
            result.append(((planes[len(v)] @ v) > 0) @ weights)
        return column.__class__(result)

    hashed = written(classes.withColumn("keys", buckets("vector")), "vector-hashes")
    placed = hashed.select("*", F.posexplode("keys").alias("table", "key")).withColumn(
        "width", F.size("vector")
    )
    bucket = ["table", "key", "width"]
    sizes = (
        hashed.select(F.size("vector").alias("width"), F.posexplode("keys").alias("table", "key"))
        .groupBy(bucket)
        .agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"), F.count("*").alias("size"))
        .where("size > 1")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        placed.join(sizes, bucket)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compare(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        v = np.array(group["vector"].to_pylist())
        v /= np.abs(v).max(axis=1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        keys = np.array(group["keys"].to_pylist())
        copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
        low, high, table = (group[c][0].as_py() for c in ("low", "high", "table"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        a, b = np.nonzero(v[left] @ v[right].T >= cosine)
        a, b = left[a], right[b]
        once = a < b if low == high else np.ones(len(a), bool)
        a, b = a[once], b[once]
        # Pairs that share a bucket of an earlier table were counted there.
        for earlier in range(table):
            new = keys[a, earlier] != keys[b, earlier]
            a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root, linked = least_linked(a, b, ids), links > 0
        found = [ids[linked], links[linked].astype(np.int64), root[linked]]
        return pa.table(dict(zip(("id", "links", "root"), found, strict=True)))

    columns = ["id", "vector", "keys", "copies", "block", "low", "high", *bucket]
    linked = dealt.select(columns).groupBy(*bucket, "low", "high").applyInArrow(compare, LINKED)
    linked = written(linked, "vector-links")
    components = connected_components(linked.select(F.col("id").alias("u"), F.col("root").alias("v")))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        classes.join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return (
        rows.withColumn("vector", F.when(usable, F.col("vector")))
        .join(found, "vector", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
    )
