"""Tests for polling a recorded topic and reading the monitor's live view, using synthetic records."""

from __future__ import annotations

import pytest

from broadsheet.streaming import topic
from tests.odd_rows import record
from tests.support import assert_rows_equal, read_files


def test_each_poll_consumes_next_batch_and_updates_view(spark, inputs):
    metric = '{"files_read":1,"lines_read":2}'
    records = [
        record(3, "2025-03-03 08:00:01", b"\xff", partition=0),
        record(2, "2025-03-03 08:00:03", b"", partition=1),
        record(2, "2025-03-03 08:00:02", metric.encode(), partition=0),
        record(1, "2025-03-03", None, partition=1),
        record(1, "2025-03-03", b"", partition=0),
    ]
    inputs.deliver("topic_messages", 2 * records)
    assert_rows_equal(
        topic.monitor_live_view(spark, inputs.dir, records_per_poll=2),
        [
            (1, 2, 0, 0, 0, 0, None, None, None, None),
            (2, 2, 1, 1, 2, 1, 0, 2, "08:00:02", metric),
            (3, 1, 2, 1, 2, 2, 0, 2, "08:00:02", metric),
            (3, 1, 2, 1, 2, 1, 0, 3, "08:00:01", None),
        ],
    )


def test_empty_topic_produces_no_polls(spark, inputs):
    assert topic.monitor_live_view(
        spark, inputs.deliver("topic_messages", []).dir
    ).isEmpty()


def test_monitor_resumes_after_failure_and_watcher_sees_updates(spark, inputs, out):
    inputs.deliver("topic_messages", [record(n, "2025-03-03", b"x") for n in range(13)])
    path = f"{inputs.dir}/topic_messages.parquet"
    batch_sizes = []
    views = topic.Monitor(spark, out).watch(refresh_seconds=0)

    def fail_after_poll(record_count):
        batch_sizes.append(record_count)
        assert spark.streams.active and next(views).first().messages_received == 10
        raise RuntimeError("power cut")

    with pytest.raises(RuntimeError, match="power cut"):
        topic.Monitor(spark, out).poll(path, after_poll=fail_after_poll)
    topic.Monitor(spark, out).poll(path, after_poll=batch_sizes.append)
    assert batch_sizes == [10, 3]

    files_before = read_files(out)
    view_df = next(views)
    assert [row.message_no for row in view_df.collect()] == list(range(13, 3, -1))
    assert all("/summary/" in name for name in view_df.inputFiles())
    assert read_files(out) == files_before and not spark.streams.active
