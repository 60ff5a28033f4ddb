"""Resolve and parse URLs, applying only the normalization that RFC 3986 requires."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    contains,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    rlike,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from broadsheet.functions.binding import let

# Regular expression that identifies article URLs, matched anywhere in the URL.
ARTICLE_PATTERN = "noticia"

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
# Scheme and authority: everything before the path.
_SCHEME_AND_AUTHORITY = rf"\A(?:{_SCHEME})?+(?://[^/?#]*+)?+"


def is_article(url: Column | str, pattern: str = ARTICLE_PATTERN) -> Column:
    """Check whether `pattern` occurs in `url`. Alphanumeric patterns allow predicate pushdown."""
    if pattern.isalnum():
        return contains(url, lit(pattern))
    return rlike(url, lit(pattern))


def is_web_address(url: Column) -> Column:
    """Check whether the crawler would follow the resolved `url`."""
    return url.startswith("http")


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased text between the first '://' and the path, including any port."""
    return lower(regexp_extract(url, r"://([^/?#]*)", 1))


def strip_fragment(url: Column | str) -> Column:
    """Return the part of `url` before its first '#'."""
    return substring_index(url, "#", 1)


def resolve(base: Column, hrefs: Column) -> Column:
    """Resolve a page's `hrefs` against `base` into absolute URLs.

    An href with a scheme is returned unchanged, and an empty href resolves to `base`.
    """
    base_without_query = _strip_query(base)
    origin = regexp_extract(base, _SCHEME_AND_AUTHORITY, 0)
    directory = regexp_extract(base, rf"{_SCHEME_AND_AUTHORITY}(?:([^?#]*)/)?", 1)
    base_parts = struct(
        regexp_extract(base, rf"\A{_SCHEME}", 0).alias("scheme"),
        origin.alias("site"),
        concat(directory, lit("/")).alias("folder"),
    )

    def resolve_href(href: Column, parts: Column) -> Column:
        merged = (
            when(href.startswith("//"), concat(parts["scheme"], href))
            .when(href.startswith("/"), concat(parts["site"], href))
            .otherwise(concat(parts["site"], parts["folder"], href))
        )
        return (
            when(href.contains(":") & href.rlike(rf"\A{_SCHEME}"), href)
            .when(href == "", base)
            .when(href.startswith("#"), concat(strip_fragment(base), href))
            .when(href.startswith("?"), concat(base_without_query, href))
            .otherwise(let(merged, _remove_dot_segments))
        )

    return let(
        base_parts,
        lambda parts: transform(hrefs, lambda href: resolve_href(href, parts)),
    )


def _strip_query(url: Column) -> Column:
    return substring_index(strip_fragment(url), "?", 1)


def _remove_dot_segments(url: Column) -> Column:
    """Resolve '.' and '..' segments in the path of `url`. A '..' at the root has no effect."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(1))))
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    def normalize_path(path: Column) -> Column:
        segments = aggregate(
            split(path, "/"), array().cast("array<string>"), apply_segment
        )
        trailing_slash = when(path.endswith("/.") | path.endswith("/.."), "")
        return concat_ws("/", segments, trailing_slash)

    def rebuild_url(origin: Column) -> Column:
        path = substr(_strip_query(url), length(origin) + 1)
        return concat(
            origin, let(path, normalize_path), regexp_extract(url, r"(?s)[?#].*", 0)
        )

    normalized = let(regexp_extract(url, _SCHEME_AND_AUTHORITY, 0), rebuild_url)
    return when(url.contains("/."), normalized).otherwise(url)
