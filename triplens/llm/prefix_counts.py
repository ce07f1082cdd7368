"""Exact token counts of a text at every prefix, so budgets need no second encoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.llm.tokenizer import byte_bpe

#: Unicode white space. No token spans the start of a run of it.
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters, and marks that open no contraction, on whose kind all Unicode versions agree.
LETTERS = (
    "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02af\u0391-\u03a1\u03a3-\u03c9\u0400-\u0481"
    "\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
)
MARKS = "!-&(-/:-@\\[-`{-~\u2013-\u2026\u3001\u3002\uff0c"
#: Parts that encode independently of each other: a run of letters, digits or marks that
#: ends where another kind begins, or else all up to the next blanks.
UNITS = re.compile(
    f" ?[{LETTERS}]+(?=[{MARKS}0-9])| ?[0-9]+(?=[{MARKS}{LETTERS}])| ?[{MARKS}]+(?=[{LETTERS}0-9])"
    f"|[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+"
)
#: Units that stay one piece however short they are cut.
WHOLE = re.compile(f" ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+|[{BLANKS}]+")
#: Units up to this many characters are kept for the next time they occur.
SHORT = 64


class PrefixCounter:
    """Steps of the token count from each prefix of a text to the next longer one.

    Within a word the counts come from dynamic programming: the encoding of a
    prefix ends in the one token t for which the prefix without t is followed
    by t unmerged, and it has one token more than that shorter prefix has.
    Steps of short units are remembered; once there are ``kept`` of them, those
    not met again are forgotten.
    """

    def __init__(self, encoding: tiktoken.Encoding, kept: int = 300_000) -> None:
        self.encoding = encoding
        self.tokens = frozenset(encoding.token_byte_values())
        self.longest = max(map(len, self.tokens))
        special = sorted(map(re.escape, encoding.special_tokens_set))
        self.special = re.compile("|".join(special) or r"(?!)")
        self.kept = kept
        self.steps: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.apart: dict[bytes, dict[bytes, bool]] = {}

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens, one after the other, encode to themselves."""
        ids = self.encoding._encode_single_piece(left + right)
        return len(ids) == 2 and self.encoding.decode_single_token_bytes(ids[0]) == left

    def counts_in_piece(self, piece: bytes) -> list[int]:
        """Token counts of the prefixes of one piece, by length in bytes, from 0."""
        tokens, apart, longest = self.tokens, self.apart, self.longest
        counts, last = [0], [b""]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                token = piece[start:end]
                if token not in tokens:
                    continue
                if start:
                    before = last[start]
                    known = apart.setdefault(token, {})
                    fits = known.get(before)
                    if fits is None:
                        fits = known[before] = self.stay_apart(before, token)
                    if not fits:
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        return counts

    def of_unit(self, unit: str, before: str = "") -> bytes:
        """Steps within a unit, or within what follows ``before`` in it."""
        if not before and WHOLE.fullmatch(unit):
            counts = self.counts_in_piece(unit.encode())
            if not unit.isascii():
                ends = accumulate(len(c.encode()) for c in unit)
                counts = [0, *(counts[e] for e in ends)]
        else:
            counts = [
                len(self.encoding.encode(before + unit[:n], allowed_special="all"))
                for n in range(len(unit) + 1)
            ]
        return bytes([(b - a) & 255 for a, b in pairwise(counts)])

    def of_plain(self, text: str) -> list[bytes]:
        steps, found = self.steps, []
        for unit in UNITS.findall(text):
            own = steps.get(unit)
            if own is None:
                own = self.older.get(unit) or self.of_unit(unit)
                if len(unit) <= SHORT:
                    if len(steps) >= self.kept:
                        self.older, self.steps = steps, {}
                        steps = self.steps
                    steps[unit] = own
            found.append(own)
        return found

    def of_text(self, text: str) -> bytes:
        """One signed byte for each character: by how much it changes the token count."""
        found, start = [], 0
        for special in self.special.finditer(text):
            plain = text[start : special.start()]
            found += self.of_plain(plain)
            # Until it is complete, a special token is ordinary text after the last unit.
            tail = UNITS.findall(plain[-SHORT:])[-1:]
            found.append(self.of_unit(special[0], "".join(tail)))
            start = special.end()
        return b"".join(found + self.of_plain(text[start:]))


def prefix_token_counts(
    docs: DataFrame,
    tokenizer: str,
    budget: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Token counts of whole texts and of all their prefixes.

    Returns per row the id, ``n_bytes``, ``n_tokens``, ``fitting_chars`` (length
    of the longest prefix of at most ``budget`` tokens) and ``count_steps``: a
    signed byte for each character, whose running sum is the token count of the
    prefix that ends there. A null text counts as empty, repeated rows are
    counted each, an empty table gives no rows, and other columns are ignored.
    """
    schema = T.StructType(
        [
            T.StructField(id_column, docs.schema[id_column].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("fitting_chars", T.LongType()),
            T.StructField("count_steps", T.BinaryType()),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(byte_bpe(tokenizer))
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                steps = counter.of_text(text)
                counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
                total = int(counts[-1]) if len(counts) else 0
                fitting = len(text)
                if total > budget:
                    fitting = int(np.flatnonzero(counts <= budget)[-1]) + 1
                rows.append((len(text.encode()), total, fitting, steps))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema.names)

    return docs.select(id_column, text_column).mapInArrow(count, schema)


@F.pandas_udf(T.LongType())
def tokens_in_prefix(count_steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Token count of the first ``n_chars`` characters, from the stored steps."""
    return pd.Series(
        int(np.frombuffer(steps[: max(0, n)], np.int8).sum(dtype=np.int64))
        for steps, n in zip(count_steps, n_chars, strict=True)
    )
