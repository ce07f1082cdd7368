"""Token counts of prefixes equal those of encoding each prefix."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from triplens.llm.prefix_counts import PrefixCounter, prefix_token_counts, tokens_in_prefix
from triplens.llm.tokenizer import byte_bpe, default_tokenizer

ODD = ["'s", "don't", "  ", "\n", " a", "<|endoftext|>", "<|endo", "naïve", "12", "東京", "。", "½", "\x1c", "!!", "🙂"]


def brute_force(text: str) -> list[int]:
    encode = byte_bpe(default_tokenizer()).encode
    return [len(encode(text[:n], allowed_special="all")) for n in range(1, len(text) + 1)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(ODD) | st.text("abtheing ,.'-", max_size=8), max_size=8))
def test_steps_add_up_to_the_count_of_every_prefix(parts):
    text = "".join(parts)
    steps = PrefixCounter(byte_bpe(default_tokenizer())).of_text(text)
    assert list(accumulate(np.frombuffer(steps, np.int8).tolist())) == brute_force(text)


def test_counts_budgets_and_lookups(spark):
    texts = [None, "", "hello there " * 50, "x", "x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    counts = prefix_token_counts(docs, default_tokenizer(), budget=10)
    rows = {r.doc_id: r for r in counts.withColumn("nine", tokens_in_prefix("count_steps", counts.doc_id + 7)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        every = [0, *brute_force(text or "")]
        assert rows[i].n_tokens == every[-1]
        assert rows[i].n_bytes == len((text or "").encode())
        assert rows[i].fitting_chars == max(n for n, count in enumerate(every) if count <= 10)
        assert rows[i].nine == every[min(i + 7, len(every) - 1)]
