"""Tests for token counts, using the tokenizers library as the reference."""

from __future__ import annotations

import os
from array import array

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import batches
from broadsheet.llm.token_counts import token_counts
from broadsheet.llm.tokenizer import (
    WordTokenizer,
    count_after_merges,
    broadcast_tokenizer,
)
from tests.llm.corpora import load_reference_tokenizer
from tests.support import assert_rows_equal

REFERENCE_TOKENIZER = load_reference_tokenizer()
TOKENIZER = WordTokenizer(REFERENCE_TOKENIZER.to_str())
COUNT = TOKENIZER.counter()
ENCODE = TOKENIZER.encoder()
FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'S",
    "'ll",
    "Σ",
    "́",
    "aaa",
    " ",
    "\n",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS)
    | st.text(st.characters(max_codepoint=0xFF))
    | st.text(max_size=4)
).map("".join)


@settings(max_examples=1_000, deadline=None)
@given(TEXTS)
def test_per_word_tokenization_matches_full_text_count_and_ids(text):
    expected = REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    words = batches.EncodedWords.of(pa.array([text]))
    assert words.totals(COUNT(words.distinct)) == [len(expected)]
    encoded = b"".join(ENCODE(words.distinct).take(words.codes).to_pylist())
    assert list(array("I", encoded)) == expected


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_after_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2})
        == 3
    )
    assert (
        count_after_merges(list("abcd"), {("b", "c"): 2, ("a", "b"): 1, ("c", "d"): 0})
        == 2
    )
    assert count_after_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_after_merges([], {}) == 0


def test_counts_tokens_of_every_document_without_truncation(
    spark, rows, corpus_dir, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10_000)
    monkeypatch.setattr(batches, "MEMORY_BYTES", 100_000)
    expected = []
    for doc_id, text, _ in rows:
        count = len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), count, count > 2_048))
    assert_rows_equal(token_counts(spark, corpus_dir), expected)


def test_empty_corpus_produces_no_counts(spark, empty_dir):
    assert token_counts(spark, empty_dir).isEmpty()


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError):
        broadcast_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
