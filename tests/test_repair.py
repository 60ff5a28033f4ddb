"""Tests for bucket repair, using synthetic pages and simulated corruption."""

from __future__ import annotations

import pytest

from broadsheet.plans.landing.repair import bucket_repair
from broadsheet.sources.bucket import Bucket
from tests.by_hand import sha256
from tests.odd_rows import make_article_row, make_fetch_row, make_response_json
from tests.support import assert_rows_equal, parse_timestamp, read_files, write_files


def unprocessed_key(page):
    return f"unprocessed/{sha256(page)}.html"


def processed_key(page):
    return f"processed/{sha256(page)}.html"


# (initial key, initial content, expected outcome, final key, final content)
REPAIR_CASES = [
    (processed_key("stored"), "sto", "restored", processed_key("stored"), "stored"),
    (unprocessed_key("fine"), "fine", "intact", unprocessed_key("fine"), "fine"),
    (unprocessed_key(""), "", "intact", unprocessed_key(""), ""),
    (processed_key("lost é"), "", "restored", unprocessed_key("lost é"), "lost é"),
    (
        processed_key("gone"),
        "go",
        "quarantined",
        f"quarantine/{processed_key('gone')}",
        "go",
    ),
    (
        unprocessed_key("twin"),
        "tw",
        "quarantined",
        f"quarantine/{unprocessed_key('twin')}",
        "tw",
    ),
    (processed_key("twin"), "twin", "intact", unprocessed_key("twin"), "twin"),
    (unprocessed_key("both"), "both", "intact", unprocessed_key("both"), "both"),
    (processed_key("both"), "bo", "restored", unprocessed_key("both"), "both"),
]
UNRELATED_FILES = {
    "processed/copy.html": b"x",
    f"processed/deep/{sha256('a')}.html": b"x",
    f"processed/{sha256('a').upper()}.html": b"x",
}
REPAIRED_FILES = {
    key: text.encode() for *_, key, text in REPAIR_CASES
} | UNRELATED_FILES


@pytest.fixture
def bucket(spark, inputs, out):
    write_files(
        out, {key: text.encode() for key, text, *_ in REPAIR_CASES} | UNRELATED_FILES
    )
    fetches = [
        make_fetch_row("/about", html, status=404)
        for html in ("stored", "lost é", "both", None)
    ]
    call = {
        "call_id": 1,
        "file_name": f"{sha256('stored')}.html",
        "called_at": parse_timestamp("2025-03-03"),
    }
    inputs.deliver("page_fetches", 2 * fetches).deliver(
        "news", [make_article_row("T", None)]
    )
    inputs.deliver("model_calls", [call])
    inputs.deliver(
        "reply_chunks",
        [{"call_id": 1, "chunk_no": 0, "chunk_text": make_response_json()}],
    )
    return Bucket(spark, out)


def test_repair_restores_quarantines_or_requeues_files_idempotently(
    spark, inputs, bucket
):
    expected = [
        (key, outcome, final_key, len(text.encode()), sha256(text))
        for key, _, outcome, final_key, text in REPAIR_CASES
    ]
    assert_rows_equal(bucket_repair(spark, inputs.dir, bucket), expected)
    assert read_files(bucket.root) == REPAIRED_FILES
    rerun_df = bucket_repair(spark, inputs.dir, bucket)
    assert rerun_df.filter("outcome <> 'intact' OR final_key <> object_key").isEmpty()
    assert read_files(bucket.root) == REPAIRED_FILES


def test_rerun_completes_interrupted_repair(spark, inputs, bucket, monkeypatch):
    def move_then_fail(moves_df):
        Bucket.move(bucket, moves_df)
        raise RuntimeError("power cut")

    monkeypatch.setattr(bucket, "move", move_then_fail)
    with pytest.raises(RuntimeError, match="power cut"):
        bucket_repair(spark, inputs.dir, bucket)
    assert read_files(bucket.root) != REPAIRED_FILES
    bucket_repair(spark, inputs.dir, Bucket(spark, bucket.root))
    assert read_files(bucket.root) == REPAIRED_FILES
