"""Edge-case rows for the input tables. All data is synthetic, including the corrupt records."""

from __future__ import annotations

import json
from datetime import UTC, date
from itertools import count

from tests.by_hand import landing_key
from tests.support import parse_timestamp

FIRST_ID = 9_000_000
BASE_URL = "https://odd.example"
_ids = count(FIRST_ID + 1_000)


def make_fetch_row(path, html, fetched_at="2025-03-09 02:30", status=200, error=None):
    return {
        "fetch_id": next(_ids),
        "url": BASE_URL + path,
        "host": "odd.example",
        "fetched_at": parse_timestamp(fetched_at),
        "http_status": None if html is None else status,
        "fetch_error": error,
        "html": html,
    }


def make_anchor_tags(*hrefs):
    return "".join(f'<a href="{href}">x</a>' for href in hrefs)


def make_object_row(key, body, modified_at="2025-03-09 02:30"):
    return {
        "object_key": key,
        "modified_at": parse_timestamp(modified_at),
        "body": body,
    }


def make_article_row(
    title, collected_at, origin="Odd", resume="r", transcription="t", id=None
):
    text_fields = {
        "title": title,
        "origin": origin,
        "resume": resume,
        "transcription": transcription,
    }
    return {
        "id": id or next(_ids),
        **text_fields,
        "collected_at": collected_at and parse_timestamp(collected_at),
    }


def make_request_row(start_date, end_date, request_id=None):
    date_range = {"start_date": start_date, "end_date": end_date}
    date_range = {
        name: day and date.fromisoformat(day) for name, day in date_range.items()
    }
    metadata = {
        "request_id": request_id or next(_ids),
        "requested_at": parse_timestamp("2025-05-02 08:00"),
    }
    return metadata | date_range


def record(offset, timestamp, value, partition=77):
    timestamp_ms = int(
        parse_timestamp(timestamp).replace(tzinfo=UTC).timestamp() * 1_000 + 0.5
    )
    metadata = {
        "msg_offset": offset,
        "partition_no": partition,
        "timestamp_ms": timestamp_ms,
    }
    return {**metadata, "msg_value": value}


def make_response_json(title="T", origin="Odd", resume="r", transcription="t"):
    fields = {"title": title, "news_origin": origin, "resume": resume}
    return json.dumps({**fields, "transcription": transcription})


_calls, _chunks = [], []


def _call(file_name, called_at, chunks, error=None):
    """Add a model call and two copies of each chunk, given as {chunk_no: (text, received_at)}."""
    call_id = next(_ids)
    call = {
        "call_id": call_id,
        "file_name": file_name,
        "called_at": parse_timestamp(called_at),
        "call_error": error,
    }
    _calls.append(call)
    for chunk_no, (text, received_at) in chunks.items():
        chunk = {"call_id": call_id, "chunk_no": chunk_no, "chunk_text": text}
        _chunks.extend(
            2 * [{**chunk, "received_at": parse_timestamp(received_at or called_at)}]
        )


_call("both.html", "2025-03-09 02:30", {0: (make_response_json("old"), None)})
_call(
    "both.html",
    "2025-03-09 02:30",
    {0: (make_response_json(" Head ", transcription="a\n\nno\n a"), None)},
)
_call("both.html", "2025-03-09 08:30:00.000001", {0: ("```json\n{}\n```", None)})
_call(
    "a b+c%20.html",
    "2025-03-10 05:00",
    {1: (make_response_json()[9:], None), 0: (make_response_json()[:9], None)},
)
_call(
    "empty.html",
    "2025-03-09 02:29:59",
    {0: (make_response_json("", "", "", ""), "2025-03-09 02:29:58")},
)
_call(
    "latin.html", "2025-03-09 08:30", {0: (make_response_json(), None), 2: ("", None)}
)
_call(
    "latin.html",
    "2025-03-20 23:59:30",
    {0: ("[1", "2025-03-21 00:00:30"), 1: ("]", None)},
)
_call("latin.html", "2025-03-22 10:00", {0: (None, "2025-03-22 10:01:00.000001")})
_call("latin.html", "2025-04-22 10:00", {0: (make_response_json(title=5), None)})
_call("deep/nested.html", "2025-03-09 03:00", {}, error="timeout")
_call(
    "deep/nested.html",
    "2025-04-19 03:00",
    {0: (make_response_json("n", transcription="n"), None)},
)
_chunks.append(
    {
        "call_id": -1,
        "chunk_no": 0,
        "chunk_text": "x",
        "received_at": parse_timestamp("2025-03-09"),
    }
)

_front_page = make_fetch_row(
    "/",
    make_anchor_tags("noticia/0", "noticia/a#top", "", "#x", "?q")
    + make_anchor_tags("//ODD.example:8080/noticia/z", "mailto:a")
    + make_anchor_tags(
        "HTTP://odd.example/noticia/up", "httpx:noticia", "noticia/failing", "noticia/0"
    )
    + "<a href><a name=x><A data-href=no title='>' HREF = noticia/a?x=1&amp;copy=2&copy=3>",
)
_images = f"<img src=''><img src=a.png><IMG SRC='./a.png'/><img src='/{'é' * 238}'><img src=data:,>"

EDGE_CASE_ROWS = {
    "crawl_starts": [
        {"start_id": FIRST_ID + n, "url": BASE_URL + path, "max_depth": depth}
        for n, (path, depth) in enumerate(
            [
                ("/", 4),
                ("/", 4),
                ("/", None),
                ("/noticia/1", 2),
                ("/noticia/2", 3),
                ("/never", 9),
            ]
            + [("/noticia/b", 0), ("/noticia/b", -3)]
        )
    ],
    "page_fetches": [
        _front_page,
        _front_page,
        *(
            make_fetch_row(
                f"/noticia/{n}", f"<h1>{n}</h1><p>r" + make_anchor_tags(n + 1, "/")
            )
            for n in range(6)
        ),
        make_fetch_row("/noticia/0", None, "2025-04-30", error="dns"),
        make_fetch_row("/noticia/a#top", ""),
        make_fetch_row(
            "/noticia/a",
            "<h1> </h1><h1>One</h1>" + _images + f"<img src='/{'é' * 239}'>",
        ),
        make_fetch_row("/noticia/a", "<h1><b>One</b></h1>"),
        make_fetch_row("/noticia/a", "<p>no headline", "2025-03-10"),
        make_fetch_row("/noticia/a", "<h1>Two</h1>", "2025-04-20"),
        make_fetch_row("/noticia/a", "<h1><b>One</b></h1>", "2025-04-21"),
        make_fetch_row("/noticia/a", "<h1>Gone</h1>", "2025-04-22", status=404),
        make_fetch_row("/noticia/b#1", "<h1>Two</h1>"),
        make_fetch_row("/noticia/b", "<h1>Three</h1>"),
        make_fetch_row("/noticia/😀", "<h1>Three</h1>"),
        make_fetch_row(
            "/NOTICIA/x", "<template><p>hidden</p></template><p/>a < b<p>&amp;lt;&nbsp;"
        ),
        *(
            make_fetch_row("/noticia/failing", None, error=error)
            for error in ("tls", "dns", "tls", "dns")
        ),
    ],
    "pages": [
        {"page_id": FIRST_ID, "html": None},
        {
            "page_id": FIRST_ID + 1,
            "html": "<P a='>'>a&<b>amp;<template><p>x</template>b</DIV>c<h2>",
        },
    ],
    "bucket_objects": [
        make_object_row("unprocessed/both.html", b"<h1>Head</h1>\r\n<p>a\r\r\n\n b"),
        make_object_row(
            "processed/both.html", b"<h1>old</h1><p>t</p>", "2025-03-09 02:30:00.000001"
        ),
        make_object_row(
            "unprocessed/a b+c%20.html", b"\xef\xbb\xbf", "2025-03-09 23:00"
        ),
        make_object_row("unprocessed/[a]{b,c}*é.html", b"\n"),
        make_object_row("unprocessed/empty.html", b""),
        make_object_row(
            "unprocessed/latin.html", b"<p>ol\xe1 \xed\xa0\x80 \xf0\x9f\x98"
        ),
        make_object_row("unprocessed/not-zipped.gz", b"a\nb\\x0A"),
        make_object_row("unprocessed/.html", b"hidden"),
        make_object_row("unprocessed/_a=b.html", b"hidden"),
        make_object_row("unprocessed/deep/nested.html", b"<p>n"),
        make_object_row("unprocessed/x/unprocessed/same", b"greater key"),
        make_object_row("unprocessed/x/processed/same", b"lesser key"),
        make_object_row("unprocessed-not/a.html", b"elsewhere"),
        make_object_row("_drafts/keep", b"not half-written"),
        make_object_row(landing_key("<h1>Two</h1>"), b"<h1>Tw"),
        make_object_row(
            landing_key("<h1>Three</h1>").removeprefix("un"), b"<h1>Three</h1>"
        ),
    ],
    "model_calls": _calls,
    "reply_chunks": _chunks,
    "news": [
        make_article_row("T", None, id=FIRST_ID),
        make_article_row("T", "2025-03-10 05:00", id=FIRST_ID + 1),
        make_article_row("TO", "2025-03-10", origin="dd"),
        make_article_row("Edge", "2025-03-23 23:59:59"),
        make_article_row("Edge", "2025-03-23 23:59:59.5"),
        make_article_row(
            "Line\r\nfeed  </News>", "2025-05-01 23:59:59.000001", " ÉCO ", resume='"\\'
        ),
        make_article_row(" \t", "2025-05-02 23:59:59", origin="", resume="😀"),
        make_article_row("", "2025-05-02 23:59:59", resume="ab", transcription=""),
        make_article_row("Latest", "2025-05-02 23:59:59.9"),
    ],
    "news_images": [
        {"id": FIRST_ID + n, "url": url, "news_id": news_id}
        for n, (url, news_id) in enumerate(
            [("logo", FIRST_ID), ("logo", FIRST_ID + 1)]
            + [("own", FIRST_ID + 1), ("own", FIRST_ID + 1)]
            + [("own", None), ("own", -5), ("own", -6)]
        )
    ],
    "news_labels": [
        {
            "news_id": news_id,
            "picked": picked,
            "labeled_at": parse_timestamp(labeled_at),
        }
        for news_id, picked, labeled_at in [
            (FIRST_ID, 1, "2025-04-01"),
            (FIRST_ID, 0, "2025-04-01"),
            (FIRST_ID, 7, "2025-04-02"),
            (FIRST_ID + 1, None, "2025-04-02"),
            (-5, 1, "2025-04-02"),
        ]
    ],
    "newsletter_requests": [
        make_request_row("2025-03-23", "2025-03-23", FIRST_ID),
        make_request_row(None, None),
        make_request_row("2025-05-01", "2025-05-01"),
        make_request_row("2025-05-02", "2025-05-01"),
        make_request_row("0001-01-01", "9999-12-31"),
    ],
    "newsletter_issues": [
        dict(
            issue_id=next(_ids),
            request_id=request_id,
            written_at=parse_timestamp("2025-05-02"),
            markdown=text,
        )
        for request_id, text in [
            (
                FIRST_ID,
                "\r\n ## H\r\n###  EDGE \r\nr\r\nodd\r\n---\r\nLoose\n### t\n### x\n----\n###",
            ),
            (-1, "## H\n### Edge\n- Resumo: r\nOdd\n### line feed </news>\n---"),
            (FIRST_ID, None),
            (FIRST_ID, ""),
        ]
    ],
    "topic_messages": [
        *(2 * [record(4_094, "2025-03-09 02:30", b'{"files_read":5,"lines_read":50}')]),
        record(
            4_095, "2025-03-09 03:30", b'{"lines_read":60,"files_read":4,"x":[{}]} '
        ),
        record(4_096, "2025-03-09 04:30:00.001", b'{"files_read":1,"lines_read":2}'),
        record(
            9_000,
            "2025-03-09 02:30",
            b'{"files_read":9223372036854775808,"lines_read":3}',
        ),
        record(2**40 - 1, "2025-05-03 00:00", b"\xff"),
        record(2**40, "2025-05-03 00:00", b'{"files_read":1.0,"lines_read":3}'),
        record(0, "2025-05-04 00:00", None, partition=78),
        record(1, "2025-05-04 00:00", b"", partition=78),
    ],
}
