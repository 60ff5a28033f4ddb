"""Tests for splitting documents into pieces and packing them into sequences."""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import packing
from broadsheet.llm.packing_genetics import Island, bin_count_lower_bound
from tests.llm.corpora import (
    create_documents_df,
    has_clashing_columns,
    load_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# These fill 30 bins of capacity 100 exactly, but best-fit decreasing pairs up the 44s.
ADVERSARIAL_LENGTHS = [44, 32, 24] * 30


def get_sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def count_best_fit_decreasing_bins(lengths, capacity):
    island = Island(np.array(lengths), capacity, np.random.default_rng(0))
    return island.best_fit(np.full(len(lengths), -1), noise=0).max() + 1


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=120))
def test_evolved_packings_are_valid_and_best_is_within_bounds(lengths):
    population = Island(np.array(lengths), 50, np.random.default_rng(0)).evolve([], 12)
    for bins in population:
        loads = np.bincount(bins, lengths)
        assert len(bins) == len(lengths) and 0 < loads.min() and loads.max() <= 50
    lower_bound = bin_count_lower_bound(np.array(lengths), 50)
    assert (
        sum(lengths) / 50
        <= lower_bound
        <= population[0].max() + 1
        <= count_best_fit_decreasing_bins(lengths, 50)
    )


def test_island_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    pieces_df = spark.createDataFrame(
        list(enumerate(ADVERSARIAL_LENGTHS)), "n int, length bigint"
    )
    packed_rows = (
        packing.IslandSearch().pack(with_conflicting_columns(pieces_df), 100).collect()
    )
    assert len(packed_rows) == len(ADVERSARIAL_LENGTHS) and has_clashing_columns(
        packed_rows
    )
    assert max(get_sequence_lengths(packed_rows)) <= 100
    assert len(get_sequence_lengths(packed_rows)) < count_best_fit_decreasing_bins(
        ADVERSARIAL_LENGTHS, 100
    )
    rerun_df = packing.IslandSearch().pack(
        with_conflicting_columns(pieces_df.repartition(3)), 100
    )
    assert_rows_equal(rerun_df, packed_rows)


def test_packs_all_document_pieces_near_optimally(spark, rows, corpus_dir):
    tokenizer = load_reference_tokenizer()
    expected = []
    for doc_id, text, _ in rows:
        ids = array(
            "I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
        for piece, start in enumerate(range(0, len(ids), 2_048)):
            piece_tokens = ids[start : start + 2_048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    result_df = packing.packed_sequences(spark, corpus_dir)
    assert_rows_equal(result_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(result_df.collect())
    assert max(lengths) <= 2_048 and len(lengths) < sum(lengths) / 2_048 + 2


def test_documents_round_trip_through_multi_block_packing(spark):
    texts = {n: generate_text(n, n % 9) for n in range(60)}
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, texts.items()), capacity=64
    )
    packed_df = packing.IslandSearch(block_size=16).pack(pieces_df, 64)
    actual = {}
    for sequence in packing.assemble_sequences(packed_df).collect():
        ids = list(array("I", sequence.ids))
        assert len(ids) <= 64
        spans = zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], len(ids)]
        )
        actual |= {doc_id: ids[start:end] for doc_id, start, end in spans}
    tokenizer = load_reference_tokenizer()
    assert actual == {n: [*tokenizer.encode(text).ids, 0] for n, text in texts.items()}


def test_handles_empty_corpus_and_rejects_invalid_piece_lengths(spark, empty_dir):
    assert packing.packed_sequences(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.IslandSearch().pack(
            spark.createDataFrame([(5,), (11,), (None,)], "length int"), 10
        )
