"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.llm.packing_plan import plan_sequences
from triplens.llm.tables import written
from triplens.llm.tokenizer import byte_bpe

END_OF_DOCUMENT = 0

PIECE_FIELDS = [
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
]


def tokenised_pieces(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
    few: int = 500,
) -> DataFrame:
    """One row per piece of each document: its place, its length and the checksum of its ids.

    A document is its token ids and a closing 0. Only documents longer than
    ``max_tokens`` are cut; all their pieces are full but the first, which
    takes the remainder. A null text counts as empty and gives the closing id
    alone. ``keep_ids`` adds the ids themselves. They take more room than their
    text, so pieces are handed on after every ``few`` documents.
    """
    fields = [T.StructField(id_column, docs.schema[id_column].dataType), *PIECE_FIELDS]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(tokenizer)
        for batch in (whole.slice(i, few) for whole in batches for i in range(0, whole.num_rows, few)):
            rows: list[list] = [[] for _ in fields]
            for at, text in enumerate(batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                start, end = 0, (len(ids) - 1) % max_tokens + 1
                piece = 0
                while start < len(ids):
                    own = ids[start:end]
                    values = [at, piece, start, len(own), zlib.crc32(own.tobytes())]
                    if keep_ids:
                        values.append(own.astype("i4"))
                    for column, value in zip(rows, values, strict=True):
                        column.append(value)
                    start, end, piece = end, end + max_tokens, piece + 1
            keys = batch.column(0).take(pa.array(rows[0], pa.int32()))
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = [pa.array(c, t) for c, t in zip(rows[1:], types, strict=False)]
            yield pa.RecordBatch.from_arrays([keys, *columns], [f.name for f in fields])

    return docs.select(id_column, text_column).mapInArrow(encode, T.StructType(fields))


def pack(pieces: DataFrame, max_tokens: int = 2048, bytes_per_group: int = 32 << 20) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``max_tokens``.

    Only the histogram of lengths reaches Spark's driver, where the patterns
    are planned. The pieces of one length are then numbered and the n-th takes
    the n-th place that the plan has for that length. Numbering runs in groups
    of about ``bytes_per_group``, token ids included where the pieces carry
    them, so that a length shared by a third of all pieces spreads over many tasks. ``pieces`` is read several times and must
    give the same rows each time, as a written table does.
    """
    spark = pieces.sparkSession
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    histogram = np.zeros(max_tokens + 1, np.int64)
    for length, count in lengths.items():
        histogram[length] = count
    places, sequence, taken = [], 0, np.zeros(max_tokens + 1, np.int64)
    for pattern, count in plan_sequences(histogram):
        offset = 0
        for length in pattern:
            first = int(taken[length])
            places.append((length, first, first + count, sequence - first, offset))
            taken[length] += count
            offset += length
        sequence += count
    # As many rows as the plan has places: a bound set by max_tokens, not by the data.
    places = spark.createDataFrame(
        places, "length long, first long, beyond long, shift long, offset long"
    )

    row_bytes = 4 * max_tokens if "ids" in pieces.columns else 100
    groups = -(-int(histogram.sum()) * row_bytes // bytes_per_group) or 1
    keys = [c for c in pieces.columns if c not in ("length", "ids")]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("length", "_group")
        .agg(F.count("*").alias("_rows"))
        .select("length", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("length", "_group").orderBy(*keys)
    numbered = (
        grouped.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["length", "_group"])
        .withColumn("_rank", F.col("_start") + F.col("_row"))
    )
    fits = (
        (numbered["length"] == places["length"])
        & (numbered["_rank"] >= places["first"])
        & (numbered["_rank"] < places["beyond"])
    )
    return numbered.join(F.broadcast(places), fits).select(
        *[numbered[c] for c in pieces.columns],
        (F.col("_rank") + F.col("shift")).alias("sequence_id"),
        places["offset"],
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise documents and pack them, uncut where they fit, into as few sequences as possible.

    Returns one row per piece. Repeated rows are packed as often as they occur;
    an empty table gives no rows; columns other than the two named are ignored.
    """
    pieces = tokenised_pieces(docs, tokenizer, max_tokens, id_column, text_column, keep_ids)
    return pack(written(pieces, "pieces"), max_tokens)
