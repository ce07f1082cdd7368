"""Drop lines that earlier documents have too: headers, menus, notices and other boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplens.functions.bind import let
from triplens.llm.tables import join_by_frequency, lower_ascii, written

BLANKS = " \t\n\v\f\r"


def without_places(values: Column, places: Column) -> Column:
    """An array without the elements at ``places``, which count from 0 and ascend."""
    ends = F.concat(places, F.array(F.size(values)))

    def run(end: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(places, i - 1) + 1).otherwise(0)
        return F.slice(values, start + 1, end - start)

    return F.flatten(F.transform(ends, run))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Texts without the lines that ``min_documents`` or more documents have, except in the first of them.

    Lines are compared without blanks at their ends and with A-Z in lower case;
    those then shorter than ``min_chars`` always stay. The first document is the
    one with the smallest id, and it keeps all its copies of the line. Returns per
    row of ``docs`` the id, ``n_lines``, ``n_dropped`` and ``text``, what is left.
    A null text counts as an empty one, which is a single empty line. Rows with
    the same id are one document. Rows without an id stay whole and do not count.
    Other columns are ignored.

    Lines travel as 128-bit hashes. Only the texts of documents are moved once, to
    meet the places of their dropped lines.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(
        F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")).alias("row"), text.alias("text")
    )
    lines = texts.where("row.id is not null").select("row", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.select("row", "place", lower_ascii(F.btrim("line", F.lit(BLANKS))).alias("line"))
    hashes = [F.xxhash64("line").alias("hash_1"), F.xxhash64(F.lit(1), "line").alias("hash_2")]
    lines = written(lines.where(F.length("line") >= min_chars).select("row", "place", *hashes), "line-hashes")

    repeated = (
        lines.groupBy("hash_1", "hash_2")
        .agg(F.count("*").alias("n"), F.count_distinct("row.id").alias("documents"), F.min("row.id").alias("first"))
        .where(F.col("documents") >= min_documents)
    )
    found = join_by_frequency(lines, written(repeated, "repeated-lines"), ["hash_1", "hash_2"])
    dropped = (
        found.where(F.col("row.id") != F.col("first"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("place")).alias("places"))
    )
    left = let(F.split("text", "\n"), lambda every: F.array_join(without_places(every, F.col("places")), "\n"))
    return texts.join(dropped, "row", "left").select(
        F.col("row.id").alias(id_column),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(left).alias("text"),
    )
