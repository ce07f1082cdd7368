"""Byte-level BPE encoding from a tokenizer file, loaded once per Python worker."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

# How byte-level BPE splits a text into pieces before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_piece_tokenizer() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _byte_letters() -> dict[str, int]:
    """The printable letter by which tokenizer files write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoding a byte-level BPE .json file defines, with the ids of that file.

    Merging by token id needs ids that rise in merge order, so a file in which
    they don't, or one with another splitter or a normalizer, is refused.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, splitter = spec["model"], spec["pre_tokenizer"] or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    if (
        model["type"] != "BPE"
        or splitter.get("type") != "ByteLevel"
        or splitter.get("add_prefix_space")
        or spec["normalizer"]
        or ids != sorted(ids)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE file with ids in merge order")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {
        bytes(letters[c] for c in token): i
        for token, i in model["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special
    )
