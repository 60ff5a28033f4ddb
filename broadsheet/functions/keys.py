"""Bucket layout: pages are named by content hash and move from a pending to an archive prefix."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, substring_index

from broadsheet.functions.text import sha256

PENDING_PREFIX = "unprocessed/"
ARCHIVE_PREFIX = "processed/"
QUARANTINE_PREFIX = "quarantine/"
PAGE_SUFFIX = ".html"
PAGE_GLOB = "*" + PAGE_SUFFIX


def content_hash_name(page: Column | str) -> Column:
    """Return the content-hash file name for a page given as text or bytes."""
    return concat(sha256(page), lit(PAGE_SUFFIX))


def landing_key(html: Column | str) -> Column:
    """Return a page's landing key. Identical bodies share a key, so they overwrite each other."""
    return build_object_key(PENDING_PREFIX, content_hash_name(html))


def file_name(object_key: Column | str = "object_key") -> Column:
    """Return the part of an object key after its last slash."""
    return substring_index(object_key, "/", -1)


def build_object_key(prefix: str, name: Column | str = "file_name") -> Column:
    """Return the object key for the file `name` directly under `prefix`."""
    return concat(lit(prefix), name)


def has_prefix(prefix: str) -> Column:
    """Check whether `object_key` is under `prefix`, at any depth."""
    return col("object_key").startswith(prefix)


def is_named_by_hash() -> Column:
    """Check whether the file name in `object_key` matches the `content_hash_name` format."""
    return file_name().rlike(rf"\A[0-9a-f]{{64}}{re.escape(PAGE_SUFFIX)}\z")


def is_visible_file(*prefixes: str, name_glob: str = "*") -> Column:
    """Check whether `object_key` is directly under a prefix, matches `name_glob` and isn't hidden.

    Hidden names start with '.' or '_'. In the glob, `*` matches any text and `?` one character.
    """
    prefix_pattern = "|".join(map(re.escape, prefixes))
    name_pattern = re.escape(name_glob).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
    return col("object_key").rlike(rf"\A(?:{prefix_pattern})(?=[^._]){name_pattern}\z")


def is_page_file(*prefixes: str) -> Column:
    """Check whether `object_key` is a file the news load would read under one of `prefixes`."""
    return is_visible_file(*prefixes, name_glob=PAGE_GLOB)
