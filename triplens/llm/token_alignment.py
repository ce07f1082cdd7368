"""Align the tokens of a byte-level BPE and a SentencePiece vocabulary, text by text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.llm.tables import written
from triplens.llm.tokenizer import byte_bpe

#: A pair of ids is one number, the SentencePiece id in its upper half.
HALF = 32


def ranks_by_galloping(short: np.ndarray, long: np.ndarray, apart: int = 64) -> np.ndarray:
    """How many values of ``long`` are below each value of ``short``; both ascend.

    From a place not beyond the value's own, steps double until they would pass
    it; then they halve, as in a binary search. Every 64th value starts at the
    front, the others where the last of those was found. All of them go at once.
    """
    if len(short) > apart:
        low = np.repeat(ranks_by_galloping(short[::apart], long), apart)[: len(short)]
    else:
        low = np.zeros(len(short), np.int64)
    padded, step, going = np.append(long, np.iinfo(np.int64).max), 1, np.arange(len(short))
    while len(going):
        passed = padded[np.minimum(low[going] + step - 1, len(long))]
        going = going[passed < short[going]]
        low[going] += step
        step *= 2
    while step > 1:
        step //= 2
        low += step * (padded[np.minimum(low + step - 1, len(long))] < short)
    return low


class Alignment(NamedTuple):
    """Links between two lists of tokens, and the groups of those that begin and end together."""

    #: Ranks of the linked tokens in both lists.
    link_a: np.ndarray
    link_b: np.ndarray
    #: Ranks behind the last token of each group.
    cut_a: np.ndarray
    cut_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two lists of tokens, given by where they end; both must end at the same place.

    The ends of the shorter list are looked up in the longer one. Between the places
    of two neighbours lie the tokens that the second one overlaps.
    """
    if len(ends_a) > len(ends_b):
        link_b, link_a, cut_b, cut_a = align(ends_b, ends_a)
        return Alignment(link_a, link_b, cut_a, cut_b)
    place = ranks_by_galloping(ends_a, ends_b)
    common = ends_b[place] == ends_a
    first = np.zeros_like(place)
    first[1:] = place[:-1] + common[:-1]
    overlapped = place - first + 1
    before = np.cumsum(overlapped) - overlapped
    link_a = np.repeat(np.arange(len(place)), overlapped)
    link_b = np.arange(len(link_a)) + np.repeat(first - before, overlapped)
    return Alignment(link_a, link_b, np.flatnonzero(common) + 1, place[common] + 1)


class Vocabularies:
    """Both encoders, and how many bytes each of their tokens covers."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str) -> None:
        self.byte_level = byte_bpe(byte_tokenizer)
        self.size_a = np.array([len(self.byte_level.decode_single_token_bytes(i)) for i in range(self.byte_level.n_vocab)])
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
        spelled = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(spelled)
        ]
        self.size_b = np.array([len(piece) for piece in self.bytes_b])
        # How an id is written: before another one, at the end of a group's first half, and of its second.
        numbers = [b"%d" % i for i in range(max(len(self.size_a), len(self.size_b)))]
        self.written = [number + mark for mark in (b",", b"|", b";") for number in numbers]
        #: The smallest type that holds all ids of both, which are kept by the billion.
        self.id_type = np.min_scalar_type(len(numbers)).newbyteorder("<")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and ``text`` in both vocabularies, or none if the pieces do not spell them."""
        pieces = self.pieces.encode(text) if text else []
        whole = " " + text
        if not pieces or b"".join(map(self.bytes_b.__getitem__, pieces)) != whole.encode():
            return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        return self.byte_level.encode_to_numpy(whole, disallowed_special=()), np.array(pieces, np.uint32)

    def write_groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> list[bytes]:
        """All ids as text in the order of their groups, each with the mark that follows it."""
        in_a, in_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        marks, found = len(self.written) // 3, np.empty(len(a) + len(b), np.int64)
        marked_a, marked_b = a.astype(np.int64), b.astype(np.int64)
        marked_a[cut_a - 1] += marks
        marked_b[cut_b - 1] += 2 * marks
        found[np.arange(len(a)) + np.repeat(cut_b - in_b, in_a)] = marked_a
        found[np.arange(len(b)) + np.repeat(cut_a, in_b)] = marked_b
        return list(map(self.written.__getitem__, found.tolist()))


@lru_cache(maxsize=1)
def vocabularies(byte_tokenizer: str, piece_tokenizer: str) -> Vocabularies:
    """The encoders, loaded once for all tasks of a Python worker."""
    return Vocabularies(byte_tokenizer, piece_tokenizer)


def in_portions(ids: Iterator[tuple[np.ndarray, np.ndarray]], most: int = 1 << 18) -> Iterator[list]:
    """Pairs of id lists, together about ``most`` ids at a time."""
    portion, size = [], 0
    for a, b in ids:
        portion.append((a, b))
        size += len(a)
        if size >= most:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


class Portion:
    """Several texts aligned in one go, as if they were one text."""

    def __init__(self, known: Vocabularies, ids: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.a, self.b = (np.concatenate(own) for own in zip(*ids, strict=True))
        self.n_a, self.n_b = (np.array([len(x) for x in own], np.int64) for own in zip(*ids, strict=True))
        self.found = align(np.cumsum(known.size_a[self.a]), np.cumsum(known.size_b[self.b]))
        self.links = (self.b[self.found.link_b].astype(np.int64) << HALF) | self.a[self.found.link_a]

    def per_text(self, ranks_a: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Sums of ``values`` by text, or how many there are; each belongs to a token of the first list."""
        ends = np.searchsorted(ranks_a, np.cumsum(self.n_a))
        sums = ends if values is None else np.append(0, np.cumsum(values))[ends]
        return np.diff(sums, prepend=0)


def encode_texts(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    few: int = 500,
) -> DataFrame:
    """Per row the id, and the ids of its tokens in both vocabularies as numbers of their ``id_type``.

    Ids take more room than their text, so they are handed on after every few rows.
    """
    fields = [T.StructField(id_column, docs.schema[id_column].dataType)]
    fields += [T.StructField("ids_a", T.BinaryType()), T.StructField("ids_b", T.BinaryType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(byte_tokenizer, piece_tokenizer)
        for rows in (batch.slice(i, few) for batch in batches for i in range(0, batch.num_rows, few)):
            found: tuple[list, list] = ([], [])
            for text in rows.column(1):
                for column, ids in zip(found, known.encode(text.as_py() or ""), strict=True):
                    column.append(ids.astype(known.id_type).tobytes())
            arrays = [pa.array(column, pa.binary()) for column in found]
            yield pa.RecordBatch.from_arrays([rows.column(0), *arrays], [f.name for f in fields])

    return docs.select(id_column, text_column).mapInArrow(encode, T.StructType(fields))


def ids_in(batch: pa.RecordBatch, id_type: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two id lists of each row, from the columns that ``encode_texts`` makes."""
    for a, b in zip(batch.column("ids_a"), batch.column("ids_b"), strict=True):
        yield np.frombuffer(a.as_py(), id_type), np.frombuffer(b.as_py(), id_type)


def count_links(encoded: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How often each pair of ids overlaps in all texts: ``pair``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(byte_tokenizer, piece_tokenizer)
        for ids in in_portions(ids for batch in batches for ids in ids_in(batch, known.id_type)):
            pairs, n = np.unique(Portion(known, ids).links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

    pairs = encoded.select("ids_a", "ids_b").mapInArrow(count, "pair long, n long")
    return pairs.groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_tokenizer: str,
    frequent_pairs: int = 1 << 19,
    keep_groups: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Which tokens of two vocabularies cover the same bytes, and how usual their pairs are.

    Texts are encoded after a space, with special tokens as plain text. Groups are
    the shortest runs of tokens that begin and end together. A link is a pair of
    tokens that share bytes. Its count is how many links of all texts have the same
    two ids. Returns per row the id, ``n_a`` and ``n_b`` (tokens of the byte-level
    and the SentencePiece vocabulary), ``n_groups``, ``n_links``, ``n_best`` (links
    whose count is the highest that their SentencePiece id has), ``count_sum`` (over
    all links), ``groups_sha256`` and, with ``keep_groups``, the ``groups``
    themselves, written ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not
    what their pieces spell have no tokens: zeros and ''. Repeated rows count each,
    an empty table gives no rows, and other columns are ignored.

    Each text is encoded once. The counts of the ``frequent_pairs`` most frequent
    pairs are sent to every task; links of rarer pairs are joined with their counts.
    """
    models = byte_tokenizer, piece_tokenizer
    spark, encoded = docs.sparkSession, written(encode_texts(docs, *models, id_column, text_column), "token-ids")
    counts = written(count_links(encoded, *models), "link-counts")
    piece = F.shiftright("pair", HALF)
    # No more rows than the vocabulary has pieces.
    highest = F.broadcast(counts.groupBy(piece.alias("piece")).agg(F.max("n").alias("highest")))
    judged = counts.withColumn("piece", piece).join(highest, "piece")
    judged = written(judged.select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "links")
    usual = judged.orderBy(F.desc("n")).limit(frequent_pairs).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([usual.column(name).to_numpy() for name in ("pair", "n", "best")])

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    fields = [encoded.schema[id_column], *(T.StructField(name, T.LongType()) for name in numbers)]
    fields += [T.StructField("groups_sha256", T.StringType()), T.StructField("rare", T.ArrayType(T.LongType()))]
    fields += [T.StructField("groups", T.StringType())] * keep_groups

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(*models)
        pairs, n, best = table.value
        for batch in batches:
            done = 0
            for ids in in_portions(ids_in(batch, known.id_type)):
                own = Portion(known, ids)
                found = own.found
                at = np.searchsorted(pairs, own.links)
                is_usual = np.append(pairs, -1)[at] == own.links
                sums = [own.per_text(found.link_a, np.append(x, 0)[at] * is_usual) for x in (best, n)]
                rare = own.per_text(found.link_a, ~is_usual)
                columns = [own.n_a, own.n_b, own.per_text(found.cut_a - 1), own.per_text(found.link_a), *sums]
                tokens, ends = known.write_groups(own.a, own.b, found.cut_a, found.cut_b), np.cumsum(own.n_a + own.n_b)
                groups = [b"".join(tokens[i:j])[:-1] for i, j in zip(np.append(0, ends), ends, strict=False)]
                digests = [hashlib.sha256(text).hexdigest() if text else "" for text in groups]
                offsets = pa.array(np.append(0, np.cumsum(rare)), pa.int32())
                arrays = [pa.array(column, pa.int64()) for column in columns] + [pa.array(digests, pa.string())]
                arrays.append(pa.ListArray.from_arrays(offsets, pa.array(own.links[~is_usual])))
                arrays += [pa.array([text.decode() for text in groups], pa.string())] * keep_groups
                keys = batch.column(id_column).slice(done, len(ids))
                done += len(ids)
                yield pa.RecordBatch.from_arrays([keys, *arrays], [f.name for f in fields])

    rows = written(encoded.mapInArrow(measure, T.StructType(fields)), "aligned")
    # Equal groups have equal links, so repeated rows are looked up once.
    key = F.struct(F.col(id_column).alias("id"), "groups_sha256").alias("key")
    rare = rows.where(F.size("rare") > 0).select(key, "rare").distinct().select("key", F.explode("rare").alias("pair"))
    added = rare.join(judged, "pair").groupBy("key").agg(F.sum("n").alias("n"), F.sum("best").alias("best"))
    total = lambda own, more: (F.col(own) + F.coalesce(more, F.lit(0))).alias(own)
    return rows.withColumn("key", key).join(added, "key", "left").select(
        id_column,
        *numbers[:4],
        total("n_best", "best"),
        total("count_sum", "n"),
        "groups_sha256",
        *["groups"] * keep_groups,
    )
