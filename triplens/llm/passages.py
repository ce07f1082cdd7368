"""Remove passages that repeat across or within texts, found by difference-cover anchors."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.tables import written
from triplens.llm.word_hashes import BLANK_SEPARATED, hash_runs, hash_words, in_portions, mixed

PLACES = "id long, at int"
#: Hashes that one task compares, about 15 MB with their places.
PER_BUCKET = 500_000


def difference_cover(period: int) -> tuple[int, ...]:
    """Smallest set of residues whose differences give every residue of ``period``.

    For any two positions there is a shift below ``period`` that takes both to
    residues of the set.
    """
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    raise ValueError("period must be positive")


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def repeated_anchors(hashes, texts, at, ids, many):
    """Places whose anchor also stands elsewhere, and one witness for each anchor.

    Equal texts count as one, of which the least id is kept. ``many`` marks
    witnesses of anchors already known to repeat. Returns the order of the rows
    kept, whether their anchor repeats, and whether they come first.
    """
    order = np.lexsort((ids, at, texts, hashes))
    known = np.zeros(0, np.uint64) if not many.any() else np.unique(hashes[many])
    order = order[_firsts(hashes[order], texts[order], at[order])]
    first = _firsts(hashes[order])
    group = np.cumsum(first) - 1
    repeats = (np.bincount(group) > 1)[group] if len(group) else first
    return order, repeats | np.isin(hashes[order], known), first


def later_windows(high, low, at, ids):
    """Order of the rows by window and place, and whether an equal window comes before."""
    order = np.lexsort((at, ids, low, high))
    return order, ~_firsts(high[order], low[order])


def _sent(bucket: np.ndarray, buckets: int, columns: dict[str, np.ndarray], done: dict) -> pa.RecordBatch:
    """One row per bucket with its part of the columns, and one with what is settled already."""
    order = np.argsort(bucket, kind="stable")
    parts, starts = np.unique(bucket[order], return_index=True)
    cuts = [*starts, len(order)]
    rows = {"bucket": pa.array([*parts, int(done["id"].sum() % buckets)], pa.int32())}
    for name, column in columns.items():
        own = column[order]
        rows[name] = pa.array([*(own[a:b].tobytes() for a, b in pairwise(cuts)), b""], pa.binary())
    for name, column in done.items():
        rows[f"done_{name}"] = pa.array([*(b"" for _ in parts), column.tobytes()], pa.binary())
    return pa.RecordBatch.from_pydict(rows)


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _settled(rows: DataFrame, settle: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(id, at) of the places that ``settle`` finds in each bucket, and of those settled before."""

    def bucket(table: pa.Table) -> pa.Table:
        ids, at = settle(table)
        done = _column(table, "done_id", np.int64), _column(table, "done_at", np.int32)
        return pa.table({"id": np.concatenate([ids, done[0]]), "at": np.concatenate([at, done[1]])})

    return rows.groupBy("bucket").applyInArrow(bucket, PLACES)


def anchor_places(docs: DataFrame, window: int, period: int, buckets: int) -> DataFrame:
    """(id, at) of the anchors of ``docs`` that occur more than once in different texts or places.

    Anchors begin only where the word's position is in a difference cover of
    ``period``. They are so short that two equal windows, wherever they begin,
    hold an equal anchor in the same place.
    """
    length = window - period + 1
    cover = np.isin(np.arange(period), difference_cover(period))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, row = batch.column(0).to_numpy(), [], 0
            for portion in in_portions(batch.column(1)):
                words, counts = hash_words(portion, BLANK_SEPARATED)
                for own in np.split(words, np.cumsum(counts)[:-1]):
                    if len(own) >= window:
                        at = np.flatnonzero(cover[np.arange(len(own) - length + 1) % period])
                        text = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest())
                        size = len(at)
                        found.append(
                            (
                                hash_runs(own, length)[at],
                                np.full(size, text, np.uint64),
                                at.astype(np.int32),
                                np.full(size, ids[row]),
                            )
                        )
                    row += 1
            if not found:
                continue
            hashes, texts, at, own = (np.concatenate(x) for x in zip(*found, strict=True))
            order, repeats, first = repeated_anchors(hashes, texts, at, own, np.zeros(len(at), bool))
            done = {"id": own[order][repeats], "at": at[order][repeats]}
            many = repeats[first]
            kept = np.sort(order[first])
            many = many[np.argsort(order[first], kind="stable")]
            columns = {"hash": hashes[kept], "text": texts[kept], "at": at[kept], "id": own[kept], "many": many}
            yield _sent((hashes[kept] % np.uint64(buckets)).astype(int), buckets, columns, done)

    def settle(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        kinds = {"hash": np.uint64, "text": np.uint64, "at": np.int32, "id": np.int64, "many": bool}
        hashes, texts, at, ids, many = (_column(table, name, kind) for name, kind in kinds.items())
        order, repeats, _ = repeated_anchors(hashes, texts, at, ids, many)
        return ids[order][repeats], at[order][repeats]

    schema = "bucket int, hash binary, text binary, at binary, id binary, many binary, done_id binary, done_at binary"
    return _settled(docs.select("id", "text").mapInArrow(anchors, schema), settle)


def repeated_windows(texts: DataFrame, window: int, period: int, buckets: int) -> DataFrame:
    """(id, at) of every window around an anchor that an equal window precedes."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, found, row = batch.column(0).to_numpy(), batch.column(2), [], 0
            for portion in in_portions(batch.column(1)):
                words, counts = hash_words(portion, BLANK_SEPARATED)
                for own in np.split(words, np.cumsum(counts)[:-1]):
                    near = np.zeros(len(own) + period, bool)
                    anchors = places[row].values.to_numpy()
                    for shift in range(period):
                        near[np.maximum(0, anchors - shift)] = True
                    at = np.flatnonzero(near[: len(own) - window + 1])
                    high, low = hash_runs(own, window)[at], hash_runs(mixed(~own), window)[at]
                    found.append((high, low, at.astype(np.int32), np.full(len(at), ids[row])))
                    row += 1
            if not found:
                continue
            high, low, at, own = (np.concatenate(x) for x in zip(*found, strict=True))
            order, later = later_windows(high, low, at, own)
            done = {"id": own[order][later], "at": at[order][later]}
            kept = np.sort(order[~later])
            columns = {"high": high[kept], "low": low[kept], "at": at[kept], "id": own[kept]}
            yield _sent((high[kept] % np.uint64(buckets)).astype(int), buckets, columns, done)

    def settle(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        kinds = {"high": np.uint64, "low": np.uint64, "at": np.int32, "id": np.int64}
        high, low, at, ids = (_column(table, name, kind) for name, kind in kinds.items())
        order, later = later_windows(high, low, at, ids)
        return ids[order][later], at[order][later]

    schema = "bucket int, high binary, low binary, at binary, id binary, done_id binary, done_at binary"
    return _settled(texts.select("id", "text", "places").mapInArrow(windows, schema), settle)


def words_kept(text: str | None, starts: np.ndarray, window: int) -> tuple[int, bytes]:
    """How many words the windows at ``starts`` cover, and the other words joined by one space."""
    words = (text or "").encode().split()
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return int(covered.sum()), b" ".join(w for w, gone in zip(words, covered, strict=True) if not gone)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    period: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Cut every run of ``window`` or more words that also stands earlier in the collection.

    Words are separated by blanks and compared unchanged. A word goes if a
    window around it has an equal one that starts earlier: in a text with a
    smaller id, or before it in the same text. Returns per row of ``docs`` the
    id, ``n_words``, ``n_removed``, ``kept_sha256`` of the kept words joined by
    one space and, with ``keep_text``, these as ``kept``. A null text has no
    words. Ids are unique longs; a row whose id is null stays whole. Other
    columns are ignored.

    Only anchors at cover positions are compared across all texts. Texts that
    hold a repeated one are read again, and the windows around it are compared
    in full. A text that repeats an earlier one word for word goes whole. What
    repeats within a batch of rows is settled there, so a passage that many
    texts share sends one row for each batch.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_words long, content binary, whole binary, whole_sha256 string"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                words = (value.as_py() or "").encode().split()
                whole = b" ".join(words)
                content = hashlib.blake2b(whole, digest_size=16).digest() if len(words) >= window else None
                rows.append((len(words), content, whole if keep_text else None, hashlib.sha256(whole).hexdigest()))
            types = [pa.int64(), pa.binary(), pa.binary(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *columns], ["id", "n_words", "content", "whole", "whole_sha256"]
                )

    measured = written(texts.mapInArrow(measure, schema), "measured")
    total = measured.agg(F.sum("n_words")).first()[0] or 0
    share = len(difference_cover(period)) / period
    texts = texts.where("id is not null")
    anchors = anchor_places(texts, window, period, int(total * share) // PER_BUCKET + 1)
    places = anchors.groupBy("id").agg(F.collect_set("at").alias("places"))
    marked = written(texts.join(places.hint("shuffle_hash"), "id"), "marked-texts")
    windows = marked.agg(F.sum(F.size("places"))).first()[0] or 0
    repeated = repeated_windows(marked, window, period, int(windows / share) // PER_BUCKET + 1)
    starts = repeated.groupBy("id").agg(F.collect_set("at").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                words_kept(text.as_py(), at.values.to_numpy(), window)
                for text, at in zip(batch.column(1), batch.column(2), strict=True)
            ]
            columns = {
                "id": batch.column(0),
                "removed": pa.array([n for n, _ in kept], pa.int64()),
                "rest": pa.array([rest if keep_text else None for _, rest in kept], pa.binary()),
                "rest_sha256": pa.array([hashlib.sha256(rest).hexdigest() for _, rest in kept], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    trimmed = marked.select("id", "text").join(starts, "id").mapInArrow(
        cut, "id long, removed long, rest binary, rest_sha256 string"
    )
    first = measured.where("content is not null").groupBy("content").agg(F.min("id").alias("first_id"))
    copy = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False))
    columns = [
        F.col("id").alias(id_column),
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256))
        .otherwise(F.coalesce("rest_sha256", "whole_sha256"))
        .alias("kept_sha256"),
    ]
    if keep_text:
        kept = F.when(copy, F.lit("")).otherwise(F.coalesce("rest", "whole").cast("string"))
        columns.append(kept.alias("kept"))
    return measured.join(first, "content", "left").join(trimmed, "id", "left").select(columns)
