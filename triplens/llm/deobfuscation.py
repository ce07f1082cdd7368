"""Undo disguises of words (digits for letters, gaps, repeats) with a letter model and Viterbi decoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.llm.word_hashes import in_portions

#: Letters of the model: 0 is a word's edge, 1 to 26 are a to z, other letters share the rest.
SYMBOLS = 64

#: What stands for which letters.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SIGN_COST, GAP_COST, DOUBLE_COST, REPEAT_COST = 1.0, 0.1, 2.0, 0.1

DISGUISED = re.compile(
    r"(?<![\w@$!|+])(?:"
    r"[^\W\d_]++[0-9@$!|+](?:[^\W_]|[@$!|+])*+"  # letters first
    r"|[0-9@$|+]++[^\W\d_](?:[^\W_]|[@$!|+])*+"  # signs first
    r"|[^\W_](?:[ .*_-][^\W_](?![^\W_])){3,}+"  # single letters with gaps
    r")(?!\w)"
)
#: Signs that may just end a sentence or a table's cell.
PUNCTUATION = "!|+"
REPEATED = re.compile(r"([^\W\d_])\1\1")
#: Longer tokens are hardly ever met twice, so what they stand for is not kept.
LONGEST_KEPT = 48


def symbols_of(text: str) -> np.ndarray:
    """The model's symbol for each character, 0 for all but letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letters = np.where((points >= 97) & (points <= 122), points - 96, 0)
    return np.where(points >= 0xAA, 27 + points % (SYMBOLS - 27), letters).astype(np.int64)


def count_letter_triples(texts: DataFrame) -> np.ndarray:
    """Counts of three letters in a row over all ``text``; the array's size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for portion in in_portions(batch.column(0)):
                s = symbols_of(f"  {b'  '.join(portion).decode()} ")
                triples = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
                total += np.bincount(triples, minlength=SYMBOLS**3)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["triple", "n"])

    rows = texts.select("text").mapInArrow(count, "triple long, n long")
    counts = np.zeros(SYMBOLS**3)
    for row in rows.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] = row["n"]
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Finds disguised words in a text and decodes each to the likeliest plain word."""

    def __init__(self, triples: np.ndarray) -> None:
        smooth = triples + 0.1
        self.cost = -np.log(smooth / smooth.sum(axis=2, keepdims=True))
        self.decode = lru_cache(100_000)(self._decode)

    def _decode(self, token: str) -> tuple[str, ...]:
        # Paths by their last two letters: the cost so far and the letters so far, last first.
        paths = {(0, 0): (0.0, None)}
        cost, before = self.cost, ""
        run, end = 0, len(token.rstrip(PUNCTUATION))
        for place, sign in enumerate(token):
            run = run + 1 if sign == before else 1
            before = sign
            letters = [(x, SIGN_COST) for x in LOOKALIKES.get(sign, "")]
            if sign.isalpha():
                letters = [(sign, 0.0)]
            gap = not letters
            skip = GAP_COST if gap or place >= end else None
            # Two equal signs stand for two letters; only more are a drawn-out one.
            if run > 2 and letters:
                skip = REPEAT_COST
            elif run == 2 and sign.isalpha():
                skip = DOUBLE_COST
            options = [(x, price, int(symbols_of(x)[0])) for x, price in letters]
            if gap:
                options = [(" ", GAP_COST, 0)]
            new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (so_far, word) in paths.items():
                if skip is not None and so_far + skip < new.get((a, b), (np.inf,))[0]:
                    new[a, b] = so_far + skip, word
                for x, price, c in options:
                    total = so_far + price + cost[a, b, c]
                    if total < new.get((b, c), (np.inf,))[0]:
                        new[b, c] = total, (x, word)
            paths = new
        word = min(((so_far + cost[a, b, 0], word) for (a, b), (so_far, word) in paths.items()), key=lambda p: p[0])[1]
        letters = []
        while word:
            letters.append(word[0])
            word = word[1]
        return tuple("".join(reversed(letters)).split())

    def words(self, text: str) -> list[str]:
        """Plain forms of the disguised words in a lower-case text."""
        found = {m[0] for m in DISGUISED.finditer(text)}
        end = 0
        while m := REPEATED.search(text, end):
            start, end = m.span()
            while start and text[start - 1].isalpha():
                start -= 1
            while end < len(text) and text[end].isalpha():
                end += 1
            found.add(text[start:end])
        # Plain words before punctuation are no disguise.
        found = (token for token in found if not token.rstrip(PUNCTUATION).isalpha() or REPEATED.search(token))
        return [
            word
            for token in found
            for word in (self.decode(token) if len(token) <= LONGEST_KEPT else self._decode(token))
        ]
