"""End-to-end tests for the corpus pipeline. The injected insults are synthetic test data."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    has_clashing_columns,
    generate_text,
    write_documents_table,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, out):
    clean = [(n, generate_text(n, 60), f"source {n % 4}") for n in range(100, 400)]
    toxic = [(n, f"{generate_text(n, 60)} nitwit numbskull") for n in range(400, 460)]
    original = (500, generate_text(500, 3_000))
    duplicate = (501, original[1].replace("\n", ""))
    near_duplicate = (502, original[1] + " more")
    rows = [*clean, *toxic, original, duplicate, near_duplicate, *EDGE_CASE_ROWS]
    data_dir = write_documents_table(
        create_documents_df(spark, rows), tmp_path / "tables"
    )
    labels_df = spark.range(100, 450).selectExpr(
        "id AS doc_id", "int(id >= 400) AS toxic"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")

    pieces = corpus_pipeline.run(spark, data_dir, out).collect()

    results = [
        spark.read.parquet(f"{out}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(map(has_clashing_columns, results[:-1]))
    input_ids, non_toxic_ids, deduped_ids, near_deduped_ids, mixed_ids = (
        Counter(row[0] for row in result) for result in (rows, *results[:-1])
    )
    assert input_ids - non_toxic_ids == Counter(range(400, 460))
    assert non_toxic_ids - deduped_ids == Counter([501, 1, 2, 6, 6, None])
    assert deduped_ids - near_deduped_ids == Counter([502])
    assert mixed_ids.keys() < near_deduped_ids.keys() and max(mixed_ids.values()) == 3
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == mixed_ids


def test_empty_corpus_produces_no_pieces(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()
