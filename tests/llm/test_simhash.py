"""Tests for SimHash clustering and the Gray-order index against an all-pairs reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from broadsheet.llm import gray_index, gray_pages, simhash
from broadsheet.llm.gray_blocks import BlockScheme
from broadsheet.operators.graph import connected_components
from tests.llm.corpora import (
    create_documents_df,
    has_clashing_columns,
    nulls_last_key,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    roots = [None] * len(fingerprints)
    for start in range(len(fingerprints)):
        stack = [start]
        while stack:
            if roots[node := stack.pop()] is None:
                roots[node] = start
                neighbor_mask = (
                    (fingerprints[node] ^ other).bit_count() <= max_distance
                    for other in fingerprints
                )
                stack += [
                    n for n, is_neighbor in enumerate(neighbor_mask) if is_neighbor
                ]
    return roots


def generate_clustered_fingerprints():
    """Generate scattered fingerprints, a dense cluster, and a chain at Hamming distance 3."""
    rng = random.Random(5)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    fingerprints += [
        flip_random_bits(value, rng.randint(1, 6)) for value in fingerprints
    ]
    fingerprints += [
        flip_random_bits(fingerprints[7], rng.randint(1, 3)) for _ in range(300)
    ]
    for _ in range(30):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    return list(dict.fromkeys(fingerprints))


def test_page_search_matches_brute_force_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(gray_pages, "PAIRS_AT_ONCE", 100)
    fingerprints = np.array(sorted(generate_clustered_fingerprints()), np.uint64)
    keys = np.zeros(len(fingerprints), np.int64)
    batches = list(
        gray_pages.PageTree(keys, fingerprints).search(keys, fingerprints, 3)
    )
    actual = sorted(
        pair for probes, entries in batches for pair in zip(probes, entries)
    )
    assert actual == list(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3))
    )
    assert max(len(probes) for probes, _ in batches) <= 100


@pytest.mark.parametrize(
    ("count", "turns"), [(1, 4), (10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_key_width_scales_with_page_count(count, turns):
    num_pages = count / gray_index.PAGE_SIZE
    scheme = BlockScheme.cheapest(3, num_pages)
    assert len(scheme.turns) == turns and num_pages <= 2**scheme.key_width


@pytest.mark.parametrize(
    ("distance", "agreeing", "page_size"),
    [(3, 1, 37), (5, 1, 10_000), (0, 1, 100), (3, 2, 200), (3, 3, 10_000)],
)
def test_index_preserves_connectivity_across_pages(
    spark, monkeypatch, distance, agreeing, page_size
):
    monkeypatch.setattr(
        BlockScheme, "cheapest", lambda *_: BlockScheme(distance, agreeing)
    )
    monkeypatch.setattr(gray_index, "PAGE_SIZE", page_size)
    monkeypatch.setattr(gray_index, "FANOUT", 5)
    signed = np.sort(
        np.array(generate_clustered_fingerprints(), np.uint64).view(np.int64)
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint bigint"
    )
    roots = signed[
        reference_connected_components(signed.view(np.uint64).tolist(), distance)
    ]
    expected = [
        (node, root)
        for node, root in zip(signed.tolist(), roots.tolist())
        if node != root
    ]
    assert_rows_equal(
        connected_components(gray_index.spanning_edges(fingerprints_df, distance)),
        expected,
    )


def test_document_fingerprints_and_components_match_reference(spark, rows, corpus_dir):
    sorted_rows = sorted(rows, key=lambda row: nulls_last_key(row[0]))
    fingerprints = [reference_simhash(text) for _, text, _ in sorted_rows]
    expected = [
        (row[0], f"{fingerprint:016x}", sorted_rows[root][0])
        for row, fingerprint, root in zip(
            sorted_rows, fingerprints, reference_connected_components(fingerprints, 3)
        )
    ]
    assert_rows_equal(simhash.near_copies(spark, corpus_dir), expected)


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 2_000)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text.upper()),
        (5, None),
        (6, ""),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, [*rows, (4, "other")]))
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(3, text), (5, None), (4, "other")]
    )
    assert has_clashing_columns(deduped_df.collect())


def test_empty_corpus_produces_no_components(spark, empty_dir):
    assert simhash.near_copies(spark, empty_dir).isEmpty()
