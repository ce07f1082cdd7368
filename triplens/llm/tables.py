"""Small helpers that the operators share: word patterns, written intermediate tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplens.plans.workspace import scratch_path

#: What stands between words once A-Z are lower-cased: ASCII other than digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_count(text: Column) -> Column:
    """How many words ``words_of`` gives, without making them."""
    either_case = SEPARATORS.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), either_case), "")).cast("long")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, read back.

    Cuts the lineage: a lost executor costs no recomputation of ``df``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_frequency(rows: DataFrame, counted: DataFrame, on: list[str], most: int = 10_000) -> DataFrame:
    """Inner join with a written table that has each key once, and in ``n`` how often it occurs.

    Keys that hold more than one in ``most`` of all occurrences are fewer than
    ``most``, so they are broadcast, and the many rows that have them stay where
    they are. All other keys are joined by a shuffle, none of them large.
    """
    least = (counted.agg(F.sum("n")).first()[0] or 0) / most
    frequent = rows.join(F.broadcast(counted.where(F.col("n") > least)), on)
    return frequent.unionByName(rows.join(counted.where(F.col("n") <= least).hint("merge"), on))


def perhaps_among(rows: DataFrame, others: DataFrame, column: str, groups: int = 1 << 17) -> DataFrame:
    """``rows`` without most of those whose ``column`` has no equal in ``others``, told by four bits for each hash.

    The bits are few and always as many, so every task can have them.
    """
    group = lambda: F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")
    one = lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(column, F.lit(i)), F.lit(64)))
    own = lambda: one(0).bitwiseOR(one(1)).bitwiseOR(one(2)).bitwiseOR(one(3))
    there = others.groupBy(group().cast("bigint").alias("id")).agg(F.bit_or(own()).alias("bits"))
    every = rows.sparkSession.range(groups).join(there, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    bits = written(every.agg(ordered["bits"].alias("hash_bits")), "hash-bits")
    return rows.join(F.broadcast(bits), F.get("hash_bits", group()).bitwiseAND(own()) == own(), "left_semi")
