"""Test reports on small synthetic inputs against manually calculated results."""

from __future__ import annotations

from datetime import date

from broadsheet.plans.crawl import health, schedule
from broadsheet.plans.extraction import quality
from broadsheet.plans.landing import inventory
from broadsheet.plans.monitor import funnel, messages, offsets
from broadsheet.plans.news import provenance, reading, rebuild
from broadsheet.plans.newsletter import proofreading, selection
from tests.by_hand import sha256
from tests.odd_rows import (
    BASE_URL,
    make_article_row,
    make_fetch_row,
    record,
    make_response_json,
    make_request_row,
    make_object_row,
)
from tests.support import assert_rows_equal, parse_timestamp

HOST = "odd.example"
MON = "2025-03-03"
TUE = "2025-03-04"
WED = "2025-03-05"
day = date.fromisoformat


def make_metrics_json(files_read, lines_read):
    return b'{"files_read":%d,"lines_read":%d}' % (files_read, lines_read)


def write_calls(inputs, *calls):
    """Write model calls and their reply chunks, with call IDs starting at 1.

    Each call is a tuple of (file name, date, reply or None, reply delay in seconds).
    """
    call_rows, chunk_rows = [], []
    for call_id, (file_name, call_date, reply, delay_seconds) in enumerate(calls, 1):
        call_rows.append(
            {
                "call_id": call_id,
                "file_name": file_name,
                "called_at": parse_timestamp(call_date),
            }
        )
        chunk = {
            "chunk_no": 0,
            "chunk_text": reply,
            "received_at": parse_timestamp(f"{call_date} 00:00:0{delay_seconds}"),
        }
        chunk_rows += [{"call_id": call_id, **chunk}] * (2 if reply else 0)
    inputs.deliver("model_calls", call_rows).deliver("reply_chunks", chunk_rows)


def write_issues(inputs, *markdown_texts):
    issues = [
        {"issue_id": n, "request_id": n, "markdown": text}
        for n, text in enumerate(markdown_texts, 1)
    ]
    inputs.deliver("newsletter_issues", issues)


def test_url_filter_coverage(spark, inputs):
    paths = ["/noticia/1", "/noticia/1", "/?q=noticia", "/NOTICIA/2", "/not%69cia/3"]
    inputs.deliver("page_fetches", [make_fetch_row(path, None) for path in paths])
    assert_rows_equal(
        health.url_filter_coverage(spark, inputs.dir), [(HOST, 4, 2, 1, 1)]
    )


def test_fetch_health(spark, inputs):
    error_page = make_fetch_row("/noticia/1", "é", MON, status=404)
    failures = [
        make_fetch_row("/down", None, MON, error=error) for error in ("tls", "dns")
    ]
    other_fetches = [
        make_fetch_row("/list", "abc", MON, status=500),
        make_fetch_row("/list", "", TUE, status=None),
    ]
    inputs.deliver("page_fetches", [error_page, error_page, *failures, *other_fetches])
    assert_rows_equal(
        health.fetch_health_daily(spark, inputs.dir),
        [
            (HOST, day(MON), 4, 3, 2, 2, 1, 5, "dns"),
            (HOST, day(TUE), 1, 1, 0, 0, 0, 0, None),
        ],
    )


def test_retry_runs(spark, inputs):
    outcomes = [(None, MON), (None, TUE), ("", TUE), (None, WED)]
    fetches = [
        make_fetch_row("/", html, fetched_at) | {"fetch_id": n}
        for n, (html, fetched_at) in enumerate(outcomes)
    ]
    inputs.deliver("page_fetches", [*fetches, fetches[0]])
    assert_rows_equal(
        health.fetch_retry_runs(spark, inputs.dir),
        [
            (
                0,
                f"{BASE_URL}/",
                2,
                parse_timestamp(MON),
                parse_timestamp(TUE),
                parse_timestamp(TUE),
            ),
            (3, f"{BASE_URL}/", 1, parse_timestamp(WED), parse_timestamp(WED), None),
        ],
    )


def test_recrawl_schedule(spark, inputs):
    bodies = {"/once": "a", "/still": "aa", "/busy": "aba"}
    fetches = [
        make_fetch_row(path, *body_and_date)
        for path in bodies
        for body_and_date in zip(bodies[path], (MON, TUE, WED))
    ]
    inputs.deliver(
        "page_fetches", [*fetches, make_fetch_row("/once", "gone", WED, status=404)]
    )
    assert_rows_equal(
        schedule.recrawl_schedule(spark, inputs.dir),
        [
            (f"{BASE_URL}/once", 1, 0, parse_timestamp(MON), 24, parse_timestamp(TUE)),
            (
                f"{BASE_URL}/still",
                2,
                0,
                parse_timestamp(TUE),
                48,
                parse_timestamp("2025-03-06"),
            ),
            (
                f"{BASE_URL}/busy",
                3,
                2,
                parse_timestamp(WED),
                19,
                parse_timestamp(f"{WED} 19:00"),
            ),
        ],
    )


def test_landing_integrity(spark, inputs):
    content_hash_key = f"unprocessed/{sha256('x')}.html"
    files = {
        content_hash_key: b"x",
        "processed/a/.copy.html": b"x",
        "processed/empty.html": b"",
    }
    files |= {
        "processed/latin.html": b"\xe9",
        "processed/x.HTML": b"x",
        "other/x.html": b"x",
    }
    inputs.deliver("bucket_objects", [make_object_row(*file) for file in files.items()])
    assert_rows_equal(
        inventory.landing_integrity_audit(spark, inputs.dir).drop("body_sha256"),
        [
            (content_hash_key, True, True, False, 2),
            ("processed/a/.copy.html", False, True, False, 2),
            ("processed/empty.html", False, True, True, 1),
            ("processed/latin.html", False, False, False, 1),
        ],
    )


def test_model_call_report(spark, inputs):
    calls = [
        ("a", MON, "no", 3),
        ("a", MON, "né", 1),
        ("b", MON, "n", 2),
        ("a", TUE, None, 0),
    ]
    write_calls(inputs, *calls)
    assert_rows_equal(
        quality.model_call_report(spark, inputs.dir),
        [
            (day(MON), "not_json", 3, 1, 5, 2_000_000, 3_000_000),
            (day(TUE), "incomplete", 1, 1, 0, None, None),
        ],
    )


def test_archive_reconciliation(spark, inputs):
    keys = ["processed/lost", "processed/done", "unprocessed/again", "unprocessed/new"]
    inputs.deliver(
        "bucket_objects", [make_object_row(f"{key}.html", b"") for key in keys]
    )
    titles = [
        ("lost.html", "T"),
        ("lost.html", "other"),
        ("done.html", "T"),
        ("again.html", "T"),
    ]
    write_calls(
        inputs, *((name, MON, make_response_json(title), 0) for name, title in titles)
    )
    inputs.deliver("news", [make_article_row("T", None), make_article_row("T", MON)])
    assert_rows_equal(
        rebuild.archive_reconciliation(spark, inputs.dir),
        [
            ("lost.html", False, True, 2, 0, "lost"),
            ("done.html", False, True, 3, 2, "done"),
            ("again.html", True, False, 4, 2, "would_repeat"),
            ("new.html", True, False, None, 0, "waiting"),
        ],
    )


def test_news_provenance(spark, inputs):
    name = f"{sha256('page')}.html"
    later_fetch = make_fetch_row("/noticia/b", "page", TUE)
    first_fetch = make_fetch_row("/noticia/a", "page", MON)
    inputs.deliver("page_fetches", [later_fetch, first_fetch])
    calls = [
        (name, WED, make_response_json(), 0),
        (name, TUE, make_response_json(), 0),
        ("x", MON, make_response_json("U"), 0),
    ]
    write_calls(inputs, *calls)
    inputs.deliver(
        "news",
        [make_article_row(title, None, id=n) for n, title in enumerate("TUV", 1)],
    )
    assert_rows_equal(
        provenance.news_provenance(spark, inputs.dir),
        [
            (
                1,
                2,
                name,
                first_fetch["fetch_id"],
                first_fetch["url"],
                parse_timestamp(MON),
            ),
            (2, 3, "x", None, None, None),
            (3, None, None, None, None, None),
        ],
    )


def test_daily_articles_by_origin(spark, inputs):
    rows = [
        (MON, " ÉCO "),
        (MON, "éco"),
        (MON, ""),
        ("2025-03-10", "Éco"),
        ("2025-03-11", "éco"),
    ]
    inputs.deliver(
        "news", [make_article_row("same", *row) for row in [*rows, (None, "éco")]]
    )
    assert_rows_equal(
        reading.news_daily_by_origin(spark, inputs.dir),
        [
            (day(MON), "éco", 2, 1, 2 / 3, 2),
            (day(MON), "", 1, 1, 1 / 3, 1),
            (day("2025-03-10"), "éco", 1, 1, 1.0, 3),
            (day("2025-03-11"), "éco", 1, 1, 1.0, 2),
        ],
    )


def test_lead_images(spark, inputs):
    inputs.deliver("news", [make_article_row("T", None, id=n) for n in (1, 2, 3)])
    image_refs = enumerate(
        [("logo", 1), ("own", 1), ("own", 1), ("logo", 2), ("own", 9)]
    )
    images = [
        {"id": n, "url": url, "news_id": news_id} for n, (url, news_id) in image_refs
    ]
    inputs.deliver("news_images", images)
    assert_rows_equal(
        reading.news_with_images(spark, inputs.dir),
        [(1, "T", 2, "own", 1), (2, "T", 1, "logo", 2), (3, "T", 0, None, None)],
    )


def test_top_stories(spark, inputs):
    rows = [
        ("big news", TUE, "A"),
        ("Big\n News", MON, "B"),
        *[("Small", MON, "a")] * 3,
    ]
    rows += [("big news", "2025-03-10", " "), (" ", MON, "A"), ("Small", None, "C")]
    inputs.deliver(
        "news", [make_article_row(*row, id=n) for n, row in enumerate(rows, 1)]
    )
    assert_rows_equal(
        selection.newsletter_top_stories(spark, inputs.dir),
        [
            (day(MON), 1, 2, "Big\n News", 2, 2),
            (day(MON), 2, 3, "Small", 1, 3),
            (day("2025-03-10"), 1, 6, "big news", 0, 1),
        ],
    )


def test_issue_layout(spark, inputs):
    valid_markdown = "\r\n## H\r\n### A\nText\nsource\n ---\n### B\nsource"
    write_issues(
        inputs, valid_markdown, "Sure!\n### A\n- RESUMO: x\nSource\n### B", None
    )
    assert_rows_equal(
        proofreading.issue_layout_check(spark, inputs.dir),
        [
            (1, True, 2, 1, 0, 0, 0, True),
            (2, False, 2, 0, 1, 1, 2, False),
            (3, False, 0, 0, 0, 0, 0, False),
        ],
    )


def test_issue_item_grounding(spark, inputs):
    write_issues(inputs, "## H\n### BIG  news\n### Old\n### Invented", "### big news")
    inputs.deliver("newsletter_requests", [make_request_row(TUE, TUE, 1)])
    rows = [
        ("Big news", MON),
        ("big news", f"{TUE} 23:59:59"),
        ("Old", f"{TUE} 23:59:59.5"),
    ]
    inputs.deliver(
        "news", [make_article_row(*row, id=n) for n, row in enumerate(rows, 1)]
    )
    assert_rows_equal(
        proofreading.issue_item_grounding(spark, inputs.dir),
        [
            (1, 1, "BIG  news", "in_range", 2),
            (1, 2, "Old", "out_of_range", 3),
            (1, 3, "Invented", "unknown", None),
            (2, 1, "big news", "out_of_range", 1),
        ],
    )


def test_message_decode_classifies_json_edge_cases(spark, inputs):
    json_prefix = make_metrics_json(1, 2)[:-1]
    payloads = [
        json_prefix + b',"files_read":{"a":1,"a":2}}',
        json_prefix + b',"x":' + b"9" * 1_200 + b"}",
    ]
    payloads += [b"[" * 1_100 + b"]" * 1_100, b"[" * 1_100]
    inputs.deliver(
        "topic_messages",
        [record(n, MON, payload) for n, payload in enumerate(payloads)],
    )
    kinds_df = messages.message_decode(spark, inputs.dir).select("msg_offset", "kind")
    assert_rows_equal(
        kinds_df, enumerate(["other_json", "metric", "other_json", "text"])
    )


def test_latest_metrics_throughput_and_offsets(spark, inputs):
    rows = [
        (5, f"{MON} 01:00", make_metrics_json(4, 10)),
        (6, f"{MON} 02:30", make_metrics_json(3, 15)),
    ]
    rows += [
        (9, f"{MON} 02:00", make_metrics_json(1, 2)),
        (10, f"{MON} 03:00", b"?"),
        (11, TUE, b"?"),
    ]
    inputs.deliver(
        "topic_messages", [record(*row) for row in [*rows, rows[0], (13, WED, b"")]]
    )
    assert_rows_equal(
        messages.latest_metric(spark, inputs.dir),
        [(77, day(MON), 4, 3, 6, 3, 15), (77, day(TUE), 1, 0, None, None, None)],
    )
    assert_rows_equal(
        offsets.ingestion_throughput(spark, inputs.dir),
        [
            (77, parse_timestamp(f"{MON} 01:00"), 1, 0, 4, 10),
            (77, parse_timestamp(f"{MON} 02:00"), 2, 1, 0, 7),
        ],
    )
    assert_rows_equal(
        offsets.topic_offset_audit(spark, inputs.dir), [(77, 6, 1, 5, 13, 2, 3, 1, 1)]
    )


def test_daily_funnel(spark, inputs):
    article_fetch = make_fetch_row("/noticia/1", "", MON)
    other_fetches = [
        make_fetch_row("/", "", MON),
        make_fetch_row("/noticia/2", None, MON),
    ]
    inputs.deliver("page_fetches", [article_fetch, article_fetch, *other_fetches])
    keys = [
        "unprocessed/a.html",
        "processed/a.html",
        "unprocessed/_a.html",
        "unprocessed/a.txt",
    ]
    inputs.deliver("bucket_objects", [make_object_row(key, b"", TUE) for key in keys])
    write_calls(inputs, ("a.html", TUE, None, 0), ("a.html", TUE, None, 0))
    inputs.deliver(
        "news",
        [
            make_article_row("T", WED),
            make_article_row("T", WED),
            make_article_row("T", None),
        ],
    )
    assert_rows_equal(
        funnel.daily_funnel(spark, inputs.dir),
        [
            (day(MON), 1, 0, 0, 0, 0),
            (day(TUE), 0, 2, 1, 0, 1),
            (day(WED), 0, 0, 0, 2, 1),
        ],
    )
