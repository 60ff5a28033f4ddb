"""Test streaming jobs against batch results, with out-of-order input and injected failures."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from broadsheet.plans.extraction.extractors import (
    make_function_extractor,
    by_headings,
    make_cached_replay_extractor,
)
from broadsheet.plans.extraction.replies import read_validated_calls
from broadsheet.plans.monitor.messages import MESSAGE_DECODE_SQL, RECENT_MESSAGES_SQL
from broadsheet.plans.news.load import NewsLoad
from broadsheet.sources.arrivals import FileArrivalLog
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.inputs import stream_input
from broadsheet.sources.tables import Table
from broadsheet.sources.topic import stream_records
from broadsheet.streaming import crawl, follow_ups, ingestion, news, topic
from tests import by_hand
from tests.by_hand import group_by
from tests.odd_rows import record, make_response_json
from tests.support import assert_rows_equal, parse_timestamp, read_files, write_files


@pytest.fixture
def crash(monkeypatch):
    """Run a stream and fail it right after `commits` table commits, before it checkpoints."""

    def run(start_stream, commits=1):
        original_commit = Table._commit
        commit_results = []

        def commit_then_fail(table, new):
            commit_results.append(original_commit(table, new))
            if len(commit_results) == commits:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_stream()

    return run


@pytest.fixture
def feed(spark, data, inputs, crash):
    """Feed a job randomly ordered rows in two batches, with a crash and restart in the second."""

    def run(job_factory, *table_names):
        def process_available():
            job = job_factory()
            job.run(
                *(
                    stream_input(spark, inputs.dir, name, files_per_batch=1)
                    for name in table_names
                )
            )
            return job

        shuffled = {
            name: random.Random(5).sample(data[name], len(data[name]))
            for name in table_names
        }
        for name in table_names:
            inputs.deliver(name, shuffled[name][::2])
        process_available()
        for name in table_names:
            inputs.deliver(name, shuffled[name][1::2])
        crash(process_available)
        return process_available()

    return run


def test_ingestion_totals(spark, data):
    files = by_hand.visible_files(data["bucket_objects"], "unprocessed")
    line_counts = [len(file["body"].splitlines()) for file in files]
    [message] = ingestion.ingestion_stats_stream(spark, data.dir).collect()
    key, value, files_read, lines_read = message
    assert (files_read, lines_read) == (sum(map(bool, line_counts)), sum(line_counts))
    assert (key, value) == (
        None,
        f'{{"files_read":{files_read},"lines_read":{lines_read}}}',
    )


def test_totals_persist_across_restarts_and_count_each_path_once(spark, out, crash):
    def run_and_get_totals():
        job = ingestion.IngestionStats(spark, f"{out}/job")
        job.follow(Bucket(spark, out))
        return job.destination.last_totals().first()[2:]

    assert run_and_get_totals() == (0, 0)
    write_files(out, {"unprocessed/a": b"1\n2", "unprocessed/empty": b""})
    crash(run_and_get_totals)
    assert run_and_get_totals() == (1, 2)
    write_files(out, {"unprocessed/a": b"rewritten", "unprocessed/b": b"\r\r\n\n"})
    assert run_and_get_totals() == (2, 5)
    write_files(out, {"unprocessed/x._COPYING_": b"1\n2", "unprocessed/a:b.html": b"1"})
    assert run_and_get_totals() == (4, 8)


def test_two_streams_can_publish_to_one_log(spark, out):
    log = ingestion.MessageLog(spark, f"{out}/log")
    for name, body in (("first", b"1"), ("second", b"1\n2")):
        write_files(f"{out}/{name}", {"unprocessed/a": body})
        job = ingestion.IngestionStats(spark, f"{out}/{name}/job", log)
        job.follow(Bucket(spark, f"{out}/{name}"))
    assert log.read().count() == 2 and log.last_totals().first()[2:] == (1, 2)


def test_running_stream_picks_up_new_files(spark, out):
    job = ingestion.IngestionStats(spark, f"{out}/job")
    arrivals = FileArrivalLog(Bucket(spark, out), f"{out}/log")
    deadline = time.monotonic() + 120

    def poll_then_write_file():
        if job.destination.exists() or time.monotonic() > deadline:
            raise InterruptedError
        arrivals.poll()
        arrivals.bucket.put(
            spark.sql("SELECT 'unprocessed/a' AS object_key, 'line' AS body")
        )

    with pytest.raises(InterruptedError):
        job.run(arrivals.files(), every="1 second", feed=poll_then_write_file)
    assert job.destination.last_totals().first()[2:] == (1, 1)


def test_hourly_ingestion(spark, data, out, feed):
    job = feed(lambda: ingestion.HourlyIngestion(spark, out), "bucket_objects")
    assert_rows_equal(job.hours.read(), data.sql(ingestion.HOURLY_INGESTION_SQL))


def test_landing(spark, data, inputs, out, feed):
    feed(
        lambda: crawl.LandingJob(spark, out, Bucket(spark, f"{out}/bucket")),
        "page_fetches",
    )
    bodies = {
        fetch["fetch_id"]: fetch["html"]
        for fetch in by_hand.articles(data["page_fetches"])
    }
    expected_files = {
        by_hand.landing_key(html): html.encode() for html in bodies.values()
    }
    assert read_files(f"{out}/bucket") == expected_files
    rows = crawl.stream_landing(spark, inputs.dir, out).collect()
    expected_sizes = [(key, len(body)) for key, body in expected_files.items()]
    assert sorted(row[:2] for row in rows) == sorted(expected_sizes)
    assert all(
        by_hand.landing_key(bodies[row.fetch_id]) == row.object_key for row in rows
    )


def test_link_discovery(spark, data, out, feed):
    job = feed(lambda: crawl.LinkDiscovery(spark, out), "page_fetches")
    pages = by_hand.get_latest_pages(data["page_fetches"])
    links_by_target = group_by(
        by_hand.extract_all_links(data["page_fetches"]), lambda link: link["target"]
    )
    expected = [
        (
            target,
            links[0]["fetched_at"],
            links[0]["url"],
            links[-1]["fetched_at"],
            target in pages,
        )
        for target, links in links_by_target.items()
        if "noticia" in target
    ]
    assert_rows_equal(job.known_urls(), expected)


def test_streaming_load(spark, data, out):
    records = by_hand.get_latest_valid_records(
        data["model_calls"], data["reply_chunks"]
    )
    expected = []
    for page in by_hand.page_files(data["bucket_objects"], "unprocessed"):
        name = page["name"]
        sizes = (len(page["body"].splitlines()), len(by_hand.page_text(page["html"])))
        expected.append((name, name in records, *sizes, *records.get(name, [None] * 4)))
    assert_rows_equal(news.stream_news_load(spark, data.dir, out), expected)
    totals = ingestion.MessageLog(spark, f"{out}/info-news").last_totals().first()[2:]
    assert totals == (
        sum(row[2] > 0 for row in expected),
        sum(row[2] for row in expected),
    )


@pytest.mark.parametrize(("commits", "appended"), [(1, 0), (2, 0), (3, 1), (4, 1)])
def test_streaming_load_is_exactly_once_after_crash_at_any_commit(
    spark, out, crash, commits, appended
):
    root = f"{out}/bucket"
    job = news.StreamingNewsLoader(
        spark, out, NewsLoad.into(out, Bucket(spark, root), by_headings)
    )
    write_files(
        root,
        {"unprocessed/a b.html": b"<h1>T</h1>\n<p>r", "unprocessed/bad.html": b"?"},
    )
    crash(job.follow, commits)
    assert job.load.news.read().count() == appended
    job.follow()
    outcomes_df = job.files().select("file_name", "stored")
    assert_rows_equal(outcomes_df, [("a b.html", True), ("bad.html", False)])
    assert job.destination.last_totals().first()[2:] == (2, 3)
    assert set(read_files(root)) == {"processed/a b.html", "unprocessed/bad.html"}


def test_streaming_load_recovers_when_batch_files_are_already_archived(
    spark, out, monkeypatch
):
    def archive_then_fail(*args):
        original_archive(*args)
        raise RuntimeError("power cut")

    root = f"{out}/bucket"
    original_archive = NewsLoad.archive
    job = news.StreamingNewsLoader(
        spark, out, NewsLoad.into(out, Bucket(spark, root), by_headings)
    )
    write_files(root, {"unprocessed/a.html": b"<h1>T</h1>\n<p>r"})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(NewsLoad, "archive", archive_then_fail)
        job.follow()
    write_files(root, {"unprocessed/b.html": b"<h1>T</h1><p>r"})
    job.follow()
    assert_rows_equal(
        job.files().select("file_name", "stored"), [("a.html", True), ("b.html", True)]
    )
    assert job.destination.last_totals().first()[2:] == (2, 3)


def test_streaming_load_handles_empty_and_redelivered_files(spark, out):
    root = f"{out}/bucket"
    page = {"unprocessed/a.html": b"<h1>T</h1>\n<p>r"}
    job = news.StreamingNewsLoader(
        spark, out, NewsLoad.into(out, Bucket(spark, root), by_headings)
    )
    for files in (page | {"unprocessed/empty.html": b""}, page):
        write_files(root, files)
        job.follow()
    outcomes_df = job.files().select("file_name", "stored")
    assert_rows_equal(outcomes_df, [("a.html", True), ("empty.html", False)])
    assert job.destination.last_totals().first()[2:] == (1, 2)
    assert set(read_files(root)) == {"processed/a.html", "unprocessed/empty.html"}


def test_rejected_file_is_loaded_after_model_recovers(spark, out):
    root = f"{out}/bucket"
    keys = ["title", "news_origin", "resume", "transcription"]
    write_files(root, {"unprocessed/a.html": b"<p>text"})
    for model, expected_unresolved in (
        (lambda text: 1 / 0, 1),
        (lambda text: dict.fromkeys(keys, text), 0),
    ):
        loader = NewsLoad.into(out, Bucket(spark, root), make_function_extractor(model))
        job = news.StreamingNewsLoader(spark, out, loader)
        job.follow()
        assert loader.rejected.unresolved().count() == expected_unresolved
    assert set(read_files(root)) == {"processed/a.html"}
    assert job.destination.last_totals().first()[2:] == (1, 1)


def test_recorded_replies_are_validated_once_across_batches(spark, inputs, out):
    for n in range(3):
        inputs.deliver("model_calls", [{"call_id": n, "file_name": f"{n}.html"}])
        inputs.deliver(
            "reply_chunks",
            [{"call_id": n, "chunk_no": 0, "chunk_text": make_response_json()}],
        )
        inputs.deliver("bucket_objects", [{"object_key": f"unprocessed/{n}.html"}])
        write_files(f"{out}/bucket", {f"unprocessed/{n}.html": b"<p>"})
    validation_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda verdict: validation_count.add(1) or verdict
    ).asNondeterministic()
    validated_df = read_validated_calls(spark, inputs.dir).withColumn(
        "verdict", counting_udf("verdict")
    )
    extractor = make_cached_replay_extractor(validated_df, f"{out}/answers")
    loader = NewsLoad.into(out, Bucket(spark, f"{out}/bucket"), extractor)
    job = news.StreamingNewsLoader(spark, out, loader)
    job.run(stream_input(spark, inputs.dir, "bucket_objects", files_per_batch=1))
    assert_rows_equal(loader.news.read().select("id"), [(1,), (2,), (3,)])
    assert job.destination.read().count() == validation_count.value == 3


def test_daily_top_articles(spark, data, out, feed):
    job = feed(lambda: news.DailyTopArticles(spark, out), "news")
    top_articles_df = job.lists.read().drop("collected_at", "resume_length")
    assert_rows_equal(top_articles_df, data.sql(news.DAILY_TOP_ARTICLES_SQL))


def test_reply_assembly(spark, data, out, feed):
    job = feed(
        lambda: follow_ups.ReplyAssembly(spark, out), "model_calls", "reply_chunks"
    )
    assert_rows_equal(job.results.read(), data.sql(follow_ups.TIMELY_REPLIES_SQL))


def test_extraction_lag(spark, data, out, feed):
    job = feed(
        lambda: follow_ups.ExtractionLag(spark, out), "bucket_objects", "model_calls"
    )
    assert_rows_equal(job.results.read(), data.sql(follow_ups.EXTRACTION_LAG_SQL))


def test_chunks_join_to_calls_across_midnight_in_either_arrival_order(
    spark, inputs, out
):
    def make_call_row(call_id, day):
        return {
            "call_id": call_id,
            "file_name": "f",
            "called_at": parse_timestamp(f"2025-03-{day} 23:59:50"),
        }

    def make_chunk_row(call_id, day):
        received = {"received_at": parse_timestamp(f"2025-03-{day} 00:00:10")}
        return {"call_id": call_id, "chunk_no": 0, "chunk_text": "x", **received}

    for calls, chunks in [
        ([make_call_row(1, 10)], [make_chunk_row(2, 21)]),
        ([make_call_row(2, 20)], [make_chunk_row(1, 11)]),
    ]:
        inputs.deliver("model_calls", calls).deliver("reply_chunks", chunks)
        replies_df = follow_ups.stream_reply_assembly(spark, inputs.dir, out)
    assert_rows_equal(replies_df.select("call_id", "reply"), [(1, "x"), (2, "x")])


def test_feed_sessions(spark, data, out, feed):
    job = feed(lambda: topic.FeedSessions(spark, out), "topic_messages")
    assert_rows_equal(job.sessions(), data.sql(topic.FEED_SESSIONS_SQL))


def test_monitor_status_and_message_history(spark, data, out, feed):
    monitor = feed(lambda: topic.Monitor(spark, out), "topic_messages")
    assert_rows_equal(monitor.status(), data.sql(topic.MONITOR_STATUS_SQL))
    assert_rows_equal(monitor.recent(), data.sql(RECENT_MESSAGES_SQL))
    history_sql = f"SELECT partition_no, msg_offset, sent_at, raw_text FROM ({MESSAGE_DECODE_SQL})"
    assert_rows_equal(monitor.read().drop("value_bytes"), data.sql(history_sql))


def test_cleared_messages_are_ignored_on_redelivery(spark, inputs, out):
    metric = record(1, "2025-03-03", b'{"files_read":1,"lines_read":2}')
    inputs.deliver("topic_messages", [metric])
    assert topic.realtime_monitor(spark, inputs.dir, out).first()[:3] == (1, 1, 2)
    topic.Monitor(spark, out).clear()
    inputs.deliver("topic_messages", [metric])
    inputs.deliver("topic_messages", [record(2, "2025-03-02", b"?")])
    assert topic.realtime_monitor(spark, inputs.dir, out).first() == (1, 0, 0, None)


def test_concurrent_clear_during_batch_is_applied_without_failing_stream(
    spark, inputs, out, monkeypatch
):
    original_commit = Table._commit
    other_monitor = topic.Monitor(spark, out)
    observed_counts = []

    def clear_then_commit(table, new):
        if table.path.endswith("history"):
            observed_counts.append(other_monitor.status().first().messages_received)
            other_monitor.clear()
        original_commit(table, new)

    inputs.deliver("topic_messages", [record(1, "2025-03-03", b"before")])
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_commit", clear_then_commit)
        assert topic.realtime_monitor(spark, inputs.dir, out).first()[
            0
        ] == 0 and observed_counts == [1]
    inputs.deliver("topic_messages", [record(2, "2025-03-02", b"after")])
    assert topic.realtime_monitor(spark, inputs.dir, out).first()[0] == 1
    assert_rows_equal(
        other_monitor.recent().select("message_no", "raw_text"), [(1, "after")]
    )


def test_batch_size_does_not_exceed_record_limit(spark, inputs, out, monkeypatch):
    for start_offset in range(0, 15, 3):
        inputs.deliver(
            "topic_messages",
            [record(start_offset + n, "2025-03-03", b"x") for n in range(3)],
        )
    archive = topic.MessageArchive(spark, out)
    batch_sizes = []
    monkeypatch.setattr(
        archive, "consume", lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    archive.run(stream_records(spark, f"{inputs.dir}/topic_messages.parquet", 7))
    assert batch_sizes == [6, 6, 3]
