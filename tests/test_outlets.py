"""Tests for outlet name normalization, using synthetic articles with hand-computed results."""

from __future__ import annotations

from broadsheet.plans.news.outlets import OutletDirectory, outlet_directory
from tests.by_hand import sha256
from tests.odd_rows import make_article_row, make_fetch_row, make_response_json
from tests.support import assert_rows_equal, parse_timestamp

# (article origin, fetch host, expected basis, expected outlet)
ARTICLES = [
    (" DIÁRIO ", "a.example", "name", "diário"),
    ("Diário", "a.example", "name", "diário"),
    ("Correio", "a.example", "name", "correio"),
    ("Diario  Sul\t", None, "name", "diario  sul\t"),
    ("", "a.example", "site", "diário"),
    ("A.example ", "b.example", "host", "diário"),
    ("Época", "b.example", "name", "época"),
    ("Zero", "b.example", "name", "zero"),
    ("  ", "b.example", "site", "zero"),
    ("c.example", None, "host", "c.example"),
    ("", "c.example", "site", "c.example"),
    ("", None, "unknown", None),
]


def test_resolves_outlets_using_most_frequent_name_per_host(spark, inputs, out):
    news, fetches, calls, chunks = [], [], [], []
    for n, (origin, host, *_) in enumerate(ARTICLES, 1):
        page = f"page {n}"
        news.append(make_article_row(page, None, origin, id=n))
        file_name = f"{sha256(page)}.html"
        calls.append(
            {
                "call_id": n,
                "file_name": file_name,
                "called_at": parse_timestamp("2025-03-03"),
            }
        )
        chunks += 2 * [
            {
                "call_id": n,
                "chunk_no": 0,
                "chunk_text": make_response_json(page, origin),
            }
        ]
        fetches += (
            2 * [make_fetch_row("/noticia", page) | {"host": host}] if host else []
        )
    inputs.deliver("news", news).deliver("page_fetches", fetches)
    inputs.deliver("model_calls", calls).deliver("reply_chunks", chunks)

    expected = [
        (n, origin, *result) for n, (origin, _, *result) in enumerate(ARTICLES, 1)
    ]
    assert_rows_equal(outlet_directory(spark, inputs.dir, out), expected)
    expected_hosts = [
        ("a.example", "diário"),
        ("b.example", "zero"),
        ("c.example", "c.example"),
    ]
    assert_rows_equal(OutletDirectory(spark, out).hosts.read(), expected_hosts)
