"""What each filter of a corpus removes, and how that depends on the order in which they run."""

from __future__ import annotations

import string
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.bind import let
from triplens.llm.tables import perhaps_among, written

#: The filter for copies; it comes after those that look at a single text.
COPY = "E"


def text_failures(text: Column, min_words: int = 200, max_capitals: float = 0.02) -> dict[str, Column]:
    """The filters on a single text, by letter, as conditions under which it fails.

    A: fewer than ``min_words`` words. B: under half of the words are different.
    C: more than ``max_capitals`` of the characters are A-Z. D: it has a mark of
    code or markup.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    sizes = let(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different")))
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return {
        "A": sizes["all"] < min_words,
        "B": sizes["different"] * 2 < sizes["all"],
        "C": capitals > F.length(text) * F.lit(max_capitals).cast("decimal(9,6)"),
        "D": text.rlike("[#$%&*|]"),
    }


def with_earlier_copy(texts: DataFrame, most: int = 1000) -> DataFrame:
    """Those rows whose exact ``text`` stands in another row with a smaller ``id``, without the text.

    A left-semi join on the hash, the text and the smaller id. The side that is
    searched has each text once, with its smallest id. A text that makes up more
    than one in ``most`` of all copies is put there several times, so that the
    rows that look for it are dealt over as many tasks. There are fewer than
    ``most`` such texts.
    """
    copied = texts.groupBy("text_hash").agg(F.count("*").alias("n")).where("n > 1")
    copied = written(copied, "copied-texts")
    share = F.lit((copied.agg(F.sum("n")).first()[0] or 0) / most)
    frequent = F.broadcast(
        copied.where(F.col("n") > share).select("text_hash", F.least("n", F.ceil(F.col("n") / share)).alias("parts"))
    )
    candidates = written(perhaps_among(texts, copied, "text_hash").join(frequent, "text_hash", "left"), "copy-candidates")
    every_part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part_of_hash")
    earliest = (
        candidates.groupBy("text_hash", "text", "parts")
        .agg(F.min("id").alias("first_id"))
        .select(F.col("text_hash").alias("first_hash"), F.col("text").alias("first_text"), "first_id", every_part)
        .hint("merge")
    )
    own_part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    same = (
        (F.col("text_hash") == F.col("first_hash"))
        & (own_part == F.col("part_of_hash"))
        & (F.col("text") == F.col("first_text"))
        & (F.col("first_id") < F.col("id"))
    )
    return candidates.join(earliest, same, "left_semi").drop("text", "parts")


def failure_counts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """Documents of each part of the corpus by the exact set of filters that they fail.

    ``failed`` has a bit for each filter, the first letter the lowest. ``good`` and
    ``toxic`` count the documents that ``labels`` calls of high quality and toxic.
    A null text counts as empty and a null part as ''. Repeated rows count each;
    an id that is not smaller, like that of a repeated row or none, makes no copy.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    part = F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    texts = docs.select(
        F.col(id_column).alias("id"), part.alias("part"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    key = ["id", "part", "text_hash"]
    own = text_failures(F.col("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(own.values())), F.lit(0))
    copies = with_earlier_copy(texts).select(*key, F.lit(1 << len(own)).alias("failed"), F.lit(0).alias("n"))
    judged = (
        texts.select(*key, bits.alias("failed"), F.lit(1).alias("n"))
        .unionByName(copies)
        .groupBy(*key)
        .agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    )
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    count = lambda name: F.sum(F.col("n") * F.coalesce(F.col(name), F.lit(0))).alias(name)
    return (
        judged.join(known, "id", "left")
        .groupBy("part", "failed")
        .agg(count("good"), count("toxic"), F.sum("n").alias("n"))
        .select("part", "failed", "n", "good", "toxic")
    )


def order_effects(counts: DataFrame, letters: str = "ABCD" + COPY) -> DataFrame:
    """What every filter does at every step of every order of the filters, from ``failure_counts``.

    A filter's effect depends only on which filters ran before it, not on their
    order, so it is worked out once for each such set. ``shapley`` adds up what
    the filter removes over all orders.
    """
    spark, n = counts.sparkSession, len(letters)
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [
        ("".join(order), i + 1, sum(bit[x] for x in order[:i]), bit[letter])
        for order in permutations(letters)
        for i, letter in enumerate(order)
    ]
    orders = spark.createDataFrame(steps, "filter_order string, step int, earlier int, own int")
    weights = {
        (earlier, own): factorial(earlier.bit_count()) * factorial(n - 1 - earlier.bit_count())
        for _, _, earlier, own in steps
    }
    cases = F.array(*[
        F.struct(F.lit(earlier).alias("earlier"), F.lit(own).alias("own"), F.lit(weight).alias("weight"))
        for (earlier, own), weight in weights.items()
    ])
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) > 0
    total = lambda condition, column: F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")
    effects = (
        counts.select("*", F.inline(cases))
        .groupBy("part", "earlier", "own", "weight")
        .agg(
            total(~gone & ~fails, "n").alias("kept"),
            total(~gone & fails, "n").alias("removed"),
            total(gone & fails, "n").alias("redundant"),
            total(F.col("failed") == F.col("own"), "n").alias("unique_fails"),
            total(~gone & fails, "good").alias("good_lost"),
            total(~gone & fails, "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum(F.col("removed") * F.col("weight")).over(Window.partitionBy("part", "own")))
    )
    values = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return effects.join(F.broadcast(orders), ["earlier", "own"]).select("part", "filter_order", "step", *values)
