"""Tests for source mixing against a water-filling reference that uses exact fractions."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from broadsheet.llm import mixing
from broadsheet.llm.corpus import read_documents
from broadsheet.operators import joins, skew
from tests.llm.corpora import create_documents_df, has_clashing_columns
from tests.support import assert_rows_equal


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets = {}
    while True:
        level = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            name for name, weight in weights.items() if weight * level > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * level for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_targets_match_reference_and_are_met_within_tolerance(spark, rows, corpus_dir):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = reference_targets(sizes)
    assert 0 < sum(targets[name] == 3 * sizes[name] for name in sizes) < len(sizes)

    result_df = mixing.source_mix(spark, corpus_dir)
    expected = [
        (doc_id, count_words(text), sizes[name], float(targets[name]))
        for doc_id, text, name in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "size", "source_size", "target"), expected
    )
    allocations = result_df.collect()
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // sizes[source]
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_mix_is_independent_of_execution_plan(spark, corpus_dir, monkeypatch):
    docs_df = read_documents(spark, corpus_dir)
    allocations = mixing.Mixture().decide(docs_df).collect()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_ROWS", 2)
    monkeypatch.setattr(mixing, "_STRETCH_BITS", 2)
    mixed_df = mixing.Mixture().mix(docs_df.repartition(3))
    assert mixed_df.columns == docs_df.columns and has_clashing_columns(
        mixed_df.collect()
    )
    expected = [
        (row.doc_id, row.source) for row in allocations for _ in range(row.copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


@pytest.mark.parametrize(
    ("volume", "taken"), [(0.5, [38, 13, 0]), (9.0, [120, 120, 0])]
)
def test_applies_named_weights_and_caps_unreachable_volume(spark, volume, taken):
    docs_df = create_documents_df(
        spark, [(n, "word", "abc"[n // 40]) for n in range(100)]
    )
    mixed_df = mixing.Mixture(mixing.weights_by_name({"a": 3, "b": 1}), volume).mix(
        docs_df
    )
    counts = Counter(row.source for row in mixed_df.collect())
    assert [counts[source] for source in "abc"] == taken


def test_handles_empty_corpus_and_blank_documents(spark, empty_dir):
    assert mixing.source_mix(spark, empty_dir).isEmpty()
    result_df = mixing.Mixture().decide(
        create_documents_df(spark, [(1, None, None), (2, " ", "a")])
    )
    assert_rows_equal(result_df, [(1, 0, None, 0, 0.0, 0), (2, 0, "a", 0, 0.0, 0)])
