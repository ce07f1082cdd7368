"""Packing: nothing is lost or overlaps, cuts follow the rule, and few sequences are used."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from triplens.llm.packing import pack_documents, tokenised_pieces
from triplens.llm.packing_plan import best_fit, plan_sequences
from triplens.llm.tokenizer import byte_bpe, default_tokenizer


def sizes(plan):
    used: dict[int, int] = {}
    for pattern, count in plan:
        for length in pattern:
            used[length] = used.get(length, 0) + count
    return used


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=300))
def test_a_plan_uses_every_length_as_often_as_it_occurs(lengths):
    histogram = np.bincount(lengths, minlength=65)
    plan = plan_sequences(histogram)
    assert all(sum(pattern) <= 64 and count > 0 for pattern, count in plan)
    assert sizes(plan) == {n: int(c) for n, c in enumerate(histogram) if c}


def test_plans_are_close_to_the_least_number_of_sequences():
    lengths = np.random.default_rng(1).integers(1, 513, 20_000)
    histogram = np.bincount(lengths, minlength=513)
    used = sum(count for _, count in plan_sequences(histogram))
    assert used <= 1.01 * np.ceil(lengths.sum() / 512)
    assert used <= 1.003 * sum(count for _, count in best_fit(histogram))


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    texts = ["", None, "one two", "one two", "word " * 100, "Füße <|endoftext|> 東京\n\n  x", "a" * 700]
    rows = [(i, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    packed = pack_documents(docs, default_tokenizer(), max_tokens=32, keep_ids=True).collect()
    library = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [x for r in pieces for x in r.ids] == ids
        assert all(r.length == 32 for r in pieces[1:])
        for r in pieces:
            assert r.start == sum(p.length for p in pieces[: r.piece])
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 32


def test_token_ids_leave_the_worker_after_a_few_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda _, function, schema: function)
    encode = tokenised_pieces(docs, default_tokenizer(), keep_ids=True)
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(1700)), "text": ["one two"] * 1700})
    pieces = list(encode(iter([texts])))
    assert [i for batch in pieces for i in batch.column(0).to_pylist()] == list(range(1700))
    assert max(batch.num_rows for batch in pieces) <= 500


def test_an_empty_table_packs_to_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, default_tokenizer()).count() == 0


def test_files_of_another_kind_are_refused():
    with pytest.raises(ValueError):
        byte_bpe(default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k"))
