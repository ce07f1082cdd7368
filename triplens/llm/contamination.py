"""Find and remove training documents that contain passages of evaluation benchmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplens.llm.tables import perhaps_among, word_count, words_of, written

#: Up to so many runs of benchmark words are sent to every executor, some 200 MB with their texts.
BROADCAST_WINDOWS = 1_000_000


def benchmark_windows(benchmark: DataFrame, n: int, id_column: str, text_column: str) -> DataFrame:
    """Every distinct run of ``n`` words of the items, with the ids of the items it occurs in.

    An item of fewer words is one window; one without words has none.
    """
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("words"))
    size = F.size("words")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), size - n + 1)))
    windows = items.where(size > 0).select("item", "words", start.alias("start"))
    return (
        windows.select("item", F.slice("words", F.col("start"), n).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
        .select("window", "items", F.size("window").alias("width"), F.xxhash64("window").alias("hash"))
    )


def _half(width: Column | int) -> Column:
    """Length of the runs by which windows of ``width`` words are looked up."""
    return F.floor((F.lit(width) + 1) / 2).cast("int")


def _hash(words: str, start: Column, length: Column) -> Column:
    return F.xxhash64(F.slice(words, start, length))


def occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place (key, at, width, items) where a window stands in ``docs`` (key, words).

    A place covers whole one of the runs of half its width that begin at every
    ``step``-th word of a document. Only those runs are looked up among the
    windows' runs, for all widths in one pass; where one is found, the places
    around it are compared. If the windows are too many to broadcast, the runs
    are shuffled without the words around them.
    """
    half, size = _half(F.col("width")), F.size("words")
    step = F.col("width") - half + 1
    runs = windows.select(
        "width", F.explode(F.transform(F.sequence(F.lit(1), step), lambda i: _hash("window", i, half))).alias("run")
    ).distinct()
    counts = windows.groupBy("width").count().collect()
    few = sum(r["count"] * (r["width"] // 2 + 1) for r in counts) <= BROADCAST_WINDOWS
    widths = F.array(*[F.lit(r["width"]) for r in counts]).cast("array<int>")
    marks = F.explode(F.sequence(F.lit(1), size - half + 1, step)).alias("mark")
    looked_up = (
        docs.select("key", "words", F.explode(widths).alias("width"))
        .where(size >= F.col("width"))
        .select("key", "words", "width", marks)
        .withColumn("run", _hash("words", F.col("mark"), half))
    )
    if few:
        windows = F.broadcast(windows)
        near = looked_up.join(F.broadcast(runs), ["width", "run"], "left_semi")
    else:
        found = looked_up.drop("words").join(runs, ["width", "run"], "left_semi")
        found = found.groupBy("key").agg(F.collect_set(F.struct("width", "mark")).alias("marks"))
        found = written(found, "window-marks")
        near = perhaps_among(docs, found, "key").join(found, "key").select("key", "words", F.inline("marks"))
    first = F.greatest(F.lit(1), F.col("mark") - step + 1)
    final = F.least(F.col("mark"), size - F.col("width") + 1)
    placed = near.where(first <= final).select("key", "words", "width", F.explode(F.sequence(first, final)).alias("at"))
    placed = placed.select("key", "at", "width", F.slice("words", F.col("at"), F.col("width")).alias("window"))
    same = (F.xxhash64(placed["window"]) == windows["hash"]) & (placed["window"] == windows["window"])
    return placed.join(windows.drop("width"), same).select("key", "at", "width", "items")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 13,
    least_share: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """How much of every document stands in passages that a benchmark also has.

    A document word is hit if any run of words around it equals a benchmark
    window. Returns per row of ``docs``: the id, ``n_words``, ``n_hit``,
    ``items`` (sorted ids of the items found), ``contaminated`` (at least
    ``least_share`` of the words are hit, and one at least) and ``text_hash``.
    A null or empty text has no words, an empty benchmark hits nothing; columns
    other than those named are ignored.

    The hashes of benchmark windows are broadcast to the scan while they are few;
    beyond that the join is shuffled. Windows found by hash are compared in full.
    """
    windows = written(benchmark_windows(benchmark, n, item_column, item_text_column), "windows")
    text = F.col(text_column)
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")).alias("key")
    hits = occurrences(docs.select(key, words_of(text).alias("words")), windows)
    end = F.col("at") + F.col("width")
    earlier = Window.partitionBy("key").orderBy("at", "width").rowsBetween(Window.unboundedPreceding, -1)
    new = end - F.greatest("at", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    by_doc = (
        hits.withColumn("new", F.greatest(F.lit(0), new))
        .groupBy("key")
        .agg(
            F.sum("new").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    joined = docs.select(key, word_count(text).alias("n_words")).join(by_doc, "key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        F.col("key.id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(least_share).cast("decimal(9,6)"))).alias("contaminated"),
        F.col("key.text_hash").alias("text_hash"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the contaminated documents, all columns and other rows as they are."""
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    found = find_contamination(docs, benchmark, **options).where("contaminated")
    bad = found.select(F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs[id_column].eqNullSafe(bad["_id"]) & (F.xxhash64(docs[text_column]) == bad["_hash"])
    return docs.join(bad, same, "left_anti")
