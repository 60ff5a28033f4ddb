"""Tests for exact deduplication and its minimal perfect hash."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from broadsheet.llm import exact_dedup, perfect_hash
from broadsheet.llm.exact_dedup import DigestIndex, digest_rows
from broadsheet.session import overriding
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    has_clashing_columns,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    levels = perfect_hash.build_levels(keys)
    slots = perfect_hash.compute_slots(keys, levels)
    assert sorted(slots) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 4 * count + 32

    keys_by_slot = keys[np.argsort(slots)]
    bit_flipped_keys = keys ^ np.array([0, 0, 0, 1], np.uint64)
    assert (perfect_hash.find_slots(keys, levels, keys_by_slot) == slots).all()
    assert (perfect_hash.find_slots(bit_flipped_keys, levels, keys_by_slot) == -1).all()


def test_exact_dedup_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert_rows_equal(exact_dedup.exact_copies(spark, corpus_dir), expected)


def test_deduplicates_batch_against_saved_index(spark, out):
    DigestIndex.of(
        digest_rows(
            create_documents_df(spark, [(1, "old text"), (2, "short"), (3, "unseen")])
        )
    ).save(out)
    batch = [
        (4, "oldtext"),
        (5, " short "),
        (6, "new text"),
        (7, "new\ttext"),
        (8, "New text"),
    ]
    digests_df = digest_rows(create_documents_df(spark, batch))
    saved_index = DigestIndex.load(spark, out)
    lookup_df = saved_index.judge(digests_df).select("doc_id", "keep_id")
    assert_rows_equal(lookup_df, [(4, 1), (5, 2), (6, None), (7, None), (8, None)])
    assert_rows_equal(
        saved_index.extended(digests_df)
        .judge(digests_df)
        .drop("text_sha256", "identity"),
        [
            (4, 1, 2, False),
            (5, 5, 2, True),
            (6, 6, 2, True),
            (7, 6, 2, False),
            (8, 8, 1, True),
        ],
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    deduped_df = exact_dedup.drop_exact_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[3]])
        )
    )
    expected = [row for row in EDGE_CASE_ROWS if row[1] not in (None, "", "same text")]
    assert_rows_equal(deduped_df.select("doc_id", "text", "source"), expected)
    assert has_clashing_columns(deduped_df.collect())


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    docs_df = spark.range(8_000).selectExpr(
        "id AS doc_id", "string(id * (id % 2)) AS text"
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 24,
    }
    with overriding(spark, spark_conf):
        duplicates_df = exact_dedup.flag_exact_duplicates(docs_df).filter(
            "keep_id = 0 AND group_size = 4000"
        )
        partition_sizes = [
            row["count"]
            for row in duplicates_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 2_000


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert exact_dedup.exact_copies(spark, empty_dir).isEmpty()
