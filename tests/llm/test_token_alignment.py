"""Token alignment against whole texts encoded by the libraries, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from triplens.llm.queries import aligned_tokens
from triplens.llm.token_alignment import align_tokens, ranks_by_galloping
from triplens.llm.tokenizer import default_piece_tokenizer, default_tokenizer

ODD = [
    None,
    "",
    " ",
    "   ",
    " leading and trailing ",
    "two  spaces, three   spaces\n\n and\tblanks \r\n x\r",
    "def f(x):\n    return {'a': x}  # naïve café ½",
    "<|endoftext|> and </s> <s><unk> <0x0A> are plain text",
    "a piece mark ▁ is no space",
    "日本語の文章には空白がありません。" * 300,
    "🙂🙃 zero​width   \x00 \x85 end",
    "x" * 5000,
    "=" * 3000 + " " * 3000 + "y",
]


def by_whole_texts(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Encode each text as a whole and compare all pairs of tokens by the bytes they cover."""
    a_model = Tokenizer.from_file(default_tokenizer())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=default_piece_tokenizer())
    found: dict[int, tuple | None] = {}
    counts: Counter = Counter()
    for i, text in texts.items():
        found[i] = None
        if not text:
            continue
        whole = " " + text
        encoded, b = a_model.encode(whole, add_special_tokens=False), b_model.encode(text)
        pieces = [b_model.id_to_piece(x) for x in b]
        parts = [
            bytes([int(p[3:5], 16)]) if b_model.is_byte(x) else p.replace("▁", " ").encode()
            for x, p in zip(b, pieces, strict=True)
        ]
        if b"".join(parts) != whole.encode():
            continue
        # Every byte-level token is written with one letter for each byte.
        ends_a, ends_b = (list(accumulate(map(len, x))) for x in (encoded.tokens, parts))
        owner_a = [k for k, token in enumerate(encoded.tokens) for _ in token]
        owner_b = [k for k, part in enumerate(parts) for _ in part]
        links = [(encoded.ids[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b, strict=True)))]
        groups, from_a, from_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end, from_a) + 1, ends_b.index(end, from_b) + 1
            groups.append(",".join(map(str, encoded.ids[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
            from_a, from_b = to_a, to_b
        counts.update(links)
        found[i] = (len(encoded.ids), len(b), groups, links)
    best: dict[int, int] = defaultdict(int)
    for (_, b_id), n in counts.items():
        best[b_id] = max(best[b_id], n)
    return {
        i: (0, 0, 0, 0, 0, 0, "")
        if own is None
        else (
            *own[:2],
            len(own[2]),
            len(own[3]),
            sum(counts[link] == best[link[1]] for link in own[3]),
            sum(counts[link] for link in own[3]),
            ";".join(own[2]),
        )
        for i, own in found.items()
    }


def digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def test_alignment_matches_whole_texts(spark, scratch_dir):
    rnd = random.Random(2)
    words = "The quick, brown fox's (jumps) überall naïve 1234567 x=y; return\n 漢字 \t".split(" ")
    texts = dict(enumerate(ODD + [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(60)]))
    docs = spark.createDataFrame(
        [(i, text, "x", 1) for i, text in texts.items()], "doc_id long, text string, groups string, n long"
    )
    docs.repartition(4).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    expected = by_whole_texts(texts)
    assert sum(own[0] > 0 for own in expected.values()) >= 65
    found = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(spark, scratch_dir).collect()}
    assert found == {i: (*own[:6], digest(own[6])) for i, own in expected.items()}
    # With few counts sent to the tasks, most pairs are looked up by a join.
    for frequent in (1, 100):
        rows = align_tokens(docs, default_tokenizer(), default_piece_tokenizer(), frequent, keep_groups=True).collect()
        assert {r.doc_id: (*tuple(r)[1:7], r.groups) for r in rows} == expected


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (1, "six")], "doc_id int, text string")
    models = default_tokenizer(), default_piece_tokenizer()
    rows = [align_tokens(docs, *models, frequent).orderBy("doc_id", "n_a").collect() for frequent in (1, 1000)]
    assert rows[0] == rows[1]
    assert [(r.doc_id, r.n_links, r.count_sum) for r in rows[0]] == [(None, 1, 3), (1, 1, 1), (1, 2, 5), (1, 2, 5)]
    assert align_tokens(docs.limit(0), *models).count() == 0


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_galloping_finds_every_place(short, long):
    short, long = sorted(short), sorted(long)
    found = ranks_by_galloping(np.array(short, int), np.array(long, int), apart=8)
    assert found.tolist() == [bisect_left(long, x) for x in short]
