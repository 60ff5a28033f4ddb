"""Tests for uniformly shuffling rows into balanced shards."""

from __future__ import annotations

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from broadsheet.llm import sharding
from broadsheet.session import overriding
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    has_clashing_columns,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def round_robin_positions(num_rows, num_shards):
    return sorted((n % num_shards, n // num_shards) for n in range(num_rows))


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    group_sizes = np.array([5, 0, 7])
    observed = Counter(
        sharding.draw_without_replacement(group_sizes, 4, rng)[0] for _ in range(20_000)
    )
    for k in range(5):
        expected = comb(5, k) * comb(7, 4 - k) / comb(12, 4)
        assert observed[k] / 20_000 == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_matrix_rows_match_marginal_totals(scale):
    partition_sizes = np.array([5, 0, 30, 1, 14]) * scale
    cell_sizes = np.array([13, 13, 0, 24]) * scale
    matrix = sharding.CommunicationMatrix(partition_sizes, cell_sizes, seed=3)
    counts = np.array([matrix.sent_by(partition) for partition in range(5)])
    assert (counts.sum(axis=1) == partition_sizes).all() and (
        counts.sum(axis=0) == cell_sizes
    ).all()


def test_assigns_each_document_once_with_single_shuffle(spark, rows, corpus_dir):
    result_df = sharding.shard_assignments(spark, corpus_dir)
    assert get_physical_plan(result_df).count("Exchange") == 1
    bodies = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected = [
        (doc_id, len(body) + 1, zlib.crc32(body), "rows", None)
        for doc_id, body in bodies
    ]
    assert_rows_equal(result_df.drop("shard", "slot"), expected)
    assert_rows_equal(
        result_df.select("shard", "slot"), round_robin_positions(len(rows), 8)
    )
    assert_rows_equal(
        sharding.shard_assignments(spark, corpus_dir), result_df.collect()
    )


def test_result_is_stable_when_file_splits_change_after_counting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "PARTITION_ROWS", 256)
    pq.write_table(
        pa.table({"id": range(3_000)}), tmp_path / "a.parquet", row_group_size=100
    )
    pq.write_table(pa.table({"id": range(-9, 0)}), tmp_path / "b.parquet")
    input_df = spark.read.parquet(str(tmp_path))
    first_df, second_df = (
        sharding.shuffle_into_shards(input_df, from_files=True) for _ in range(2)
    )
    expected = first_df.collect()
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": 3_000}):
        assert_rows_equal(second_df, expected)
    assert sorted(row[1:] for row in expected) == round_robin_positions(3_009, 8)
    with pytest.raises(ValueError, match="not all the rows"):
        sharding.shuffle_into_shards(input_df.where("id <> 5"), from_files=True)


def test_positions_vary_by_seed_and_are_uncorrelated_with_input_order(spark):
    input_df = spark.range(6_000, numPartitions=5)
    first_pdf, second_pdf = (
        sharding.shuffle_into_shards(input_df, 3, seed).orderBy("id").toPandas()
        for seed in (0, 1)
    )
    assert np.abs(first_pdf.corr().to_numpy() - np.eye(3)).max() < 0.05
    assert (first_pdf.shard.diff() == 0).mean() == pytest.approx(1 / 3, abs=0.03)
    sorted_pdf = first_pdf.sort_values(["shard", "slot"])
    assert (sorted_pdf.id.diff() > 0).mean() == pytest.approx(1 / 2, abs=0.03)
    assert (first_pdf.shard == second_pdf.shard).mean() == pytest.approx(
        1 / 3, abs=0.03
    )


def test_handles_more_shards_than_rows_and_empty_corpus(spark, empty_dir):
    result_df = sharding.shuffle_into_shards(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), 20
    )
    assert_rows_equal(
        result_df.select("shard", "slot"),
        round_robin_positions(len(EDGE_CASE_ROWS), 20),
    )
    assert has_clashing_columns(result_df.collect())
    assert sharding.shard_assignments(spark, empty_dir).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharding.write_shards(
        sharding.shuffle_into_shards(spark.range(101), 2), str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/shard=0/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(51))
