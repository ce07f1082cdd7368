"""64-bit hashes of the words of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letter_codes(separators: bytes, lower: bool) -> np.ndarray:
    """A code above 0 for each byte that belongs to words; A-Z as a-z if ``lower``."""
    codes = np.arange(1, 257, dtype=np.uint64)
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


#: Words of letters and digits, A-Z lower-cased; every byte of a non-ASCII character is part of one.
PLAIN_WORDS = letter_codes(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True
)
#: Words between blanks, unchanged.
BLANK_SEPARATED = letter_codes(b" \t\n\v\f\r", lower=False)


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, FACTOR, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the UTF-8 texts in order, and how many words each text has."""
    data = codes[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    inside = data > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    sizes = ends - starts
    letters = data[inside]
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    powers = _powers(1 << int(sizes.max()).bit_length())
    return mixed(np.add.reduceat(letters * powers[place], firsts)), counts


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; those that pass the end are left out."""
    size = max(0, len(words) - length + 1)
    runs = np.zeros(size, np.uint64)
    for k in range(length):
        runs = runs * FACTOR + words[k : k + size]
    return mixed(runs)


def in_portions(texts: pa.Array | pa.ChunkedArray, most: int = 1 << 21) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in lists of about ``most`` bytes; null counts as empty.

    They leave the column one by one, so a large batch is not copied whole.
    """
    portion, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        if portion and size + len(data) > most:
            yield portion
            portion, size = [], 0
        portion.append(data)
        size += len(data)
    if portion:
        yield portion
