"""Fixtures for the sample corpus with edge-case rows and for an empty corpus."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, write_documents_table


@pytest.fixture(scope="session")
def rows(test_data):
    """Return (doc_id, text, source) tuples for the smallest sample corpus and the edge cases."""
    sample = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pylist()
    return [
        (100 + row["doc_id"], row["text"], row["source"]) for row in sample
    ] + EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus_dir(spark, rows, tmp_path_factory):
    return write_documents_table(
        create_documents_df(spark, rows), tmp_path_factory.mktemp("corpus")
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = write_documents_table(
        create_documents_df(spark, []), tmp_path_factory.mktemp("empty")
    )
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir
