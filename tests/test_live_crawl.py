"""Tests for the live crawler. Sites and responses are mocked; no requests are sent."""

from __future__ import annotations

import io
import socket
import urllib.request
import uuid
from email import message_from_string
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import spark_partition_id

from broadsheet.plans.crawl import live
from broadsheet.sources import web
from broadsheet.sources.bucket import Bucket
from tests import by_hand
from tests.odd_rows import BASE_URL, make_anchor_tags
from tests.support import assert_rows_equal, create_input_df, read_files


def test_dry_run_requests_urls_reachable_from_seeds(spark, data):
    pages = by_hand.get_latest_pages(data["page_fetches"])
    frontier = by_hand.compute_frontier(
        data["crawl_starts"], by_hand.build_link_graph(data["page_fetches"])
    )
    expected = []
    for budget, urls in by_hand.group_by(
        frontier, lambda url: frontier[url][0]
    ).items():
        fetched_pages = [pages[url] for url in urls if url in pages]
        hosts = {by_hand.host_of(url) for url in urls}
        total_bytes = sum(len(page["html"].encode()) for page in fetched_pages)
        article_count = len(by_hand.articles(fetched_pages))
        expected.append(
            (
                budget,
                len(urls),
                len(hosts),
                len(urls) - len(fetched_pages),
                article_count,
                total_bytes,
            )
        )
    assert_rows_equal(live.crawl_rehearsal(spark, data.dir), expected)


def test_each_url_is_requested_once_across_restarts(spark, out, tmp_path):
    site = {
        "front": make_anchor_tags("noticia-1", "noticia-1", "down", "front"),
        "noticia-1": make_anchor_tags("noticia-2", "front"),
        "noticia-2": make_anchor_tags("too-deep"),
        "lonely": "",
    }

    def fake_get(url):
        name = url.rpartition("/")[2]
        (tmp_path / f"request {name} {uuid.uuid4()}").touch()
        if name not in site:
            raise TimeoutError
        return {"http_status": 200, "html": site[name]}

    def fail_before_last_level(urls_df):
        if (f"{BASE_URL}/noticia-2",) in urls_df.collect():
            raise RuntimeError("power cut")
        return web.make_http_fetcher(fake_get)(urls_df)

    depths = {"front": 3, "noticia-1": 1, "lonely": 2**31 - 1}
    rows = [
        {"url": f"{BASE_URL}/{name}", "max_depth": depth}
        for name, depth in depths.items()
    ]
    seeds_df = create_input_df(spark, "crawl_starts", rows)
    with pytest.raises(RuntimeError, match="power cut"):
        live.LiveCrawl(spark, out, fail_before_last_level).run(seeds_df)
    crawl = live.LiveCrawl(spark, out, web.make_http_fetcher(fake_get))
    crawl.run(seeds_df)

    requested_pages = [path.name.split()[1] for path in tmp_path.glob("request *")]
    assert sorted(requested_pages) == sorted([*site, "down"])
    fetches_df = crawl.fetches.read()
    assert_rows_equal(fetches_df.select("fetch_id"), [(n,) for n in range(1, 6)])
    assert_rows_equal(
        fetches_df.filter("html IS NULL").select("fetch_error", "budget"),
        [("TimeoutError", 2)],
    )
    crawl.land(Bucket(spark, f"{out}/bucket"))
    expected_keys = {
        by_hand.landing_key(site[name]) for name in ("noticia-1", "noticia-2")
    }
    assert set(read_files(f"{out}/bucket")) == expected_keys


def test_url_fragments_can_be_dropped(spark, out):
    page = {"html": make_anchor_tags("#top", "other#a", "other#b")}
    crawl = live.LiveCrawl(spark, out, web.make_http_fetcher(lambda url: page))
    seeds_df = create_input_df(
        spark, "crawl_starts", [{"url": f"{BASE_URL}/", "max_depth": 2}]
    )
    crawl.run(seeds_df, drop_fragments=True)
    assert_rows_equal(
        crawl.fetches.read().select("url"), [(f"{BASE_URL}/",), (f"{BASE_URL}/other",)]
    )


def test_fetcher_respects_per_host_connection_limit(spark):
    urls_df = spark.range(200).selectExpr(f"'{BASE_URL}/' || id AS url")
    fetches_df = web.make_http_fetcher(
        lambda url: {"html": ""}, connections_per_host=2
    )(urls_df)
    assert fetches_df.select(spark_partition_id()).distinct().count() <= 2


@pytest.fixture
def serve(monkeypatch):
    """Resolve the test host to a public IP and return a helper that stubs a fixed HTTP response."""

    def fake_getaddrinfo(host, port):
        return [
            (None, None, None, "", ("1.2.3.4" if host == "odd.example" else host, 0))
        ]

    def stub_response(status, headers):
        def fake_open(_, request):
            requested_urls.append(request.full_url)
            body = io.BytesIO(b"ol\xe1")
            response = addinfourl(
                body, message_from_string(headers), request.full_url, status
            )
            response.msg = ""
            return response

        requested_urls = []
        monkeypatch.setattr(urllib.request.HTTPHandler, "http_open", fake_open)
        monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_open)
        return requested_urls

    monkeypatch.setattr(socket, "getaddrinfo", fake_getaddrinfo)
    return stub_response


@pytest.mark.parametrize(
    ("status", "charset", "html"),
    [(200, "latin-1", "olá"), (404, "nonsense", "ol\ufffd")],
)
def test_success_and_error_responses_are_decoded_by_charset(
    serve, status, charset, html
):
    requested_urls = serve(status, f"Content-Type: text/html; charset={charset}")
    response = web.http_get(f"{BASE_URL}/é %2F?a=b")
    assert (response["http_status"], response["html"]) == (status, html)
    assert requested_urls == [f"{BASE_URL}/%C3%A9%20%2F?a=b"]


def test_file_urls_are_rejected():
    with pytest.raises(ValueError, match="web addresses"):
        web.http_get("file:///etc/hostname")


def test_redirect_to_private_network_is_blocked(serve):
    requested_urls = serve(302, "Location: http://10.0.0.1/")
    with pytest.raises(PermissionError, match="public addresses"):
        web.http_get(f"{BASE_URL}/")
    assert requested_urls == [f"{BASE_URL}/"]
