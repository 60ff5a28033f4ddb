"""Tests for scanning, archiving and compacting bucket files."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from broadsheet.plans.landing import archive, inventory, land
from broadsheet.sources.bucket import Bucket
from tests import by_hand
from tests.odd_rows import make_fetch_row, make_object_row
from tests.support import assert_rows_equal, create_input_df, read_files, write_files


def test_whole_file_scan(spark, data):
    pages = by_hand.page_files(data["bucket_objects"], "unprocessed")
    expected = [(page["object_key"], len(page["body"]), page["html"]) for page in pages]
    assert_rows_equal(inventory.whole_file_scan(spark, data.dir), expected)


def test_merge_repairs_corrupt_files_and_leaves_others_unchanged(spark, out):
    key = by_hand.landing_key("<p>whole")
    write_files(out, {key: b"<p>wh", "unprocessed/other.txt": b"kept"})
    fetches_df = create_input_df(
        spark,
        "page_fetches",
        [make_fetch_row("/noticia", "<p>whole"), make_fetch_row("/about", "no")],
    )
    land.merge_into_bucket(Bucket(spark, out), fetches_df)
    assert read_files(out) == {key: b"<p>whole", "unprocessed/other.txt": b"kept"}


def test_archiving_resumes_after_partial_run(spark, out):
    write_files(
        out, {"unprocessed/a": b"new", "unprocessed/x/.b": b"", "processed/a": b"old"}
    )
    bucket = Bucket(spark, out)
    archive.archive_pending_files(
        bucket, inventory.build_landing_manifest(bucket).filter("file_name = 'a'")
    )
    for _ in range(2):
        archive.archive_pending_files(bucket)
        assert read_files(out) == {"processed/a": b"new", "processed/x/.b": b""}


def test_recompacting_one_day_leaves_other_partitions_unchanged(spark, out):
    first = make_object_row("processed/a", b"1", "2025-03-03")
    second = make_object_row("processed/b", b"", "2025-03-04")
    compacted = archive.CompactedArchive(spark, out)
    compacted.pack(create_input_df(spark, "bucket_objects", [first, second]))
    first_day_files = set(compacted.read([first["modified_at"].date()]).inputFiles())
    compacted.pack(create_input_df(spark, "bucket_objects", [second]))
    expected = [("processed/a", b"1"), ("processed/b", b"")]
    assert_rows_equal(compacted.read().select("object_key", "body"), expected)
    assert first_day_files < set(compacted.read().inputFiles())


def test_corrupt_compaction_does_not_overwrite_valid_partition(spark, out, monkeypatch):
    objects_df = create_input_df(
        spark, "bucket_objects", [make_object_row("processed/a", b"1", "2025-03-03")]
    )
    compacted = archive.CompactedArchive(spark, out)
    compacted.pack(objects_df)
    original_replace_days = compacted.replace_days

    def write_corrupt_rows(rows, days, check):
        original_replace_days(rows.withColumn("body", lit(b"2")), days, check=check)

    monkeypatch.setattr(compacted, "replace_days", write_corrupt_rows)
    with pytest.raises(archive.CompactionError, match="2025-03-03"):
        compacted.pack(objects_df)
    assert_rows_equal(compacted.read().select("body"), [(b"1",)])
