"""Fetch web pages from Spark tasks."""

from __future__ import annotations

import socket
import string
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from ipaddress import ip_address
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from broadsheet.functions.urls import extract_host
from broadsheet.operators.joins import hide_size_estimate
from broadsheet.session import get_shuffle_partitions

USER_AGENT = "broadsheet"
TIMEOUT_SECONDS = 30
PAGES_IN_MEMORY = 64

# Takes distinct `url`s and returns one fetch log row per URL, without `fetch_id`.
Fetcher = Callable[[DataFrame], DataFrame]

_RESPONSE_SCHEMA = (
    "url string, fetched_at timestamp_ntz, http_status int, fetch_error string,"
    " content_type string, html string"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "fetch_error": pa.string(),
        "content_type": pa.string(),
        "html": pa.string(),
    }
)


class _SsrfGuard(urllib.request.BaseHandler):
    """Blocks untrusted links and redirects from reaching the cluster's network or local files."""

    def default_open(self, request: urllib.request.Request) -> None:
        if request.type not in ("http", "https"):
            raise ValueError("Only web addresses can be fetched.")
        resolved = socket.getaddrinfo(urlsplit(request.full_url).hostname, None)
        if not all(ip_address(address[0]).is_global for *_, address in resolved):
            raise PermissionError("Only public addresses can be fetched.")


def http_get(url: str) -> dict:
    """Fetch `url` and return its `http_status`, `content_type` and `html`, even for HTTP errors."""
    encoded_url = quote(url, safe=string.punctuation)
    request = urllib.request.Request(encoded_url, headers={"User-Agent": USER_AGENT})
    opener = urllib.request.build_opener(_SsrfGuard)
    try:
        response = opener.open(request, timeout=TIMEOUT_SECONDS)
    except HTTPError as error_response:
        response = error_response
    with response:
        body, headers = response.read(), response.headers
    try:
        html = body.decode(headers.get_content_charset("utf-8"), errors="replace")
    except LookupError:
        html = body.decode(errors="replace")
    return {
        "http_status": response.status,
        "content_type": headers["Content-Type"],
        "html": html,
    }


def make_http_fetcher(
    get_page: Callable[[str], dict] = http_get, connections_per_host: int = 4
) -> Fetcher:
    """Build an HTTP fetcher that records a failed request's exception type and continues.

    Each host's URLs are split across `connections_per_host` tasks that send requests sequentially,
    which caps per-host concurrency regardless of cluster size.
    """

    def fetch_url(url: str) -> dict:
        try:
            response = get_page(url)
        except (OSError, HTTPException, ValueError) as exc:
            response = {"fetch_error": type(exc).__name__}
        return {"url": url, "fetched_at": datetime.now(UTC), **response}

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        urls = (url for batch in batches for url in batch["url"].to_pylist())
        for responses in batched(map(fetch_url, urls), PAGES_IN_MEMORY):
            yield pa.RecordBatch.from_pylist(list(responses), _RESPONSE_ARROW_SCHEMA)

    def fetch(urls_df: DataFrame) -> DataFrame:
        connection_slot = pmod(xxhash64("url"), lit(connections_per_host))
        partitioned_df = urls_df.repartition(
            get_shuffle_partitions(urls_df.sparkSession),
            extract_host("url"),
            connection_slot,
        )
        responses_df = hide_size_estimate(
            partitioned_df.mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
        )
        return responses_df.withColumn("host", extract_host("url"))

    return fetch
