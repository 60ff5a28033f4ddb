"""Executor-side access to bucket files: list a key range, read, write and move.

All operations are idempotent, so they are safe under Spark task retries.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote, unquote

from pyarrow import fs

# Staging keys hold partially written files and are not part of the bucket's contents.
STAGING_PREFIX = "_drafts/"
STAGING_KEY_PATTERN = rf"\A{STAGING_PREFIX}([0-9a-f])/\1[0-9a-f]{{31}}\z"

# A file's key, size in bytes and modification time.
Entry = tuple[str, int, datetime]


@dataclass(frozen=True)
class KeyRange:
    """A key range from `after` (exclusive) to `last` (inclusive, or unbounded if None)."""

    after: str = ""
    last: str | None = None

    def __contains__(self, key: str) -> bool:
        return self.after < key and (self.last is None or key <= self.last)

    def reaches_into(self, prefix: str) -> bool:
        """Return whether the range may contain a key under `prefix`."""
        return prefix in self or self.after.startswith(prefix)


class Store:
    """A file store at `root` on an Arrow filesystem, such as HDFS, GCS or Azure."""

    # Maximum tasks per directory listing, and concurrent requests per task.
    listing_tasks = 1
    requests_per_task = 16

    def __init__(self, filesystem: fs.FileSystem, root: str):
        self._system = filesystem
        self._root = root.rstrip("/")
        self._has_folders = filesystem.type_name in ("local", "hdfs")
        self._made_folders: set[str] = set()

    def entries(self, prefix: str, key_range: KeyRange, deep: bool) -> Iterator[Entry]:
        """List the files under `prefix` within `key_range`, recursively if `deep` is set."""
        path = f"{self._root}/{prefix}".rstrip("/")
        selector = fs.FileSelector(path, allow_not_found=True, recursive=deep)
        for info in self._system.get_file_info(selector):
            key = info.path.removeprefix(f"{self._root}/")
            if info.is_file and key in key_range:
                yield key, info.size, info.mtime

    def read(self, key: str) -> bytes | None:
        """Return the file's contents, or None if it does not exist."""
        try:
            with self._system.open_input_file(self._path(key)) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, key: str, body: bytes) -> None:
        """Write a file atomically. Uploads are already atomic; local and HDFS writes are staged."""
        staging_name = uuid.uuid4().hex
        write_key = (
            f"{STAGING_PREFIX}{staging_name[0]}/{staging_name}"
            if self._has_folders
            else key
        )
        target = self._prepared(key)
        with self._system.open_output_stream(
            self._prepared(write_key), compression=None
        ) as stream:
            stream.write(body)
        if write_key != key:
            self._system.move(self._path(write_key), target)

    def move(self, key: str, source_keys: list[str]) -> None:
        """Move each source to `key` in order. A missing source counts as moved if `key` exists."""
        target = self._prepared(key)
        for source in map(self._path, source_keys):
            try:
                self._system.move(source, target)
            except OSError:
                source_info, target_info = self._system.get_file_info([source, target])
                if source_info.is_file or not target_info.is_file:
                    raise

    def _prepared(self, key: str) -> str:
        path = self._path(key)
        parent_dir = posixpath.dirname(path)
        if self._has_folders and parent_dir not in self._made_folders:
            self._system.create_dir(parent_dir)
            self._made_folders.add(parent_dir)
        return path

    def _path(self, key: str) -> str:
        if {"", ".", ".."}.intersection(key.split("/")):
            raise ValueError(f"{key!r} does not name a file inside the bucket.")
        return f"{self._root}/{key}"


class MountedStore(Store):
    """A store backed by a directory mounted on every executor.

    Listing names is cheap. The per-file stat calls are expensive, so they are split across tasks.
    """

    listing_tasks = 32
    requests_per_task = 1

    def entries(self, prefix: str, key_range: KeyRange, deep: bool) -> Iterator[Entry]:
        if not os.path.isdir(f"{self._root}/{prefix}"):
            return
        for entry in os.scandir(f"{self._root}/{prefix}"):
            key = prefix + entry.name
            if entry.is_dir():
                if deep and key_range.reaches_into(f"{key}/"):
                    yield from self.entries(f"{key}/", key_range, deep)
            elif key in key_range:
                with suppress(FileNotFoundError):
                    stat = entry.stat()
                    yield key, stat.st_size, datetime.fromtimestamp(stat.st_mtime, UTC)


class S3Store(Store):
    """An S3 store that can start listing at any key. `client_factory` returns a boto3 client."""

    listing_tasks = 4_096

    def __init__(self, filesystem: fs.FileSystem, root: str, client_factory: Callable):
        super().__init__(filesystem, root)
        self._connect = client_factory

    def entries(self, prefix: str, key_range: KeyRange, deep: bool) -> Iterator[Entry]:
        bucket, _, base = f"{self._root}/".partition("/")
        paginator = self._connect().get_paginator("list_objects_v2")
        pages = paginator.paginate(
            Bucket=bucket, Prefix=base + prefix, StartAfter=base + key_range.after
        )
        for item in (item for page in pages for item in page.get("Contents", ())):
            key = item["Key"].removeprefix(base)
            if key not in key_range:
                return
            if not key.endswith("/") and (deep or "/" not in key.removeprefix(prefix)):
                yield key, item["Size"], item["LastModified"]


def open_store(uri: str, get_hadoop_conf: Callable[[str], str | None]) -> Store:
    """Open the store at `uri`. S3 requires `boto3` and uses the session's `fs.s3a` settings."""
    scheme, _, root = uri.partition("://")
    if scheme in ("s3", "s3a"):
        return _open_s3(
            unquote(root), lambda name: get_hadoop_conf(f"fs.s3a.{name}") or None
        )
    filesystem, root = fs.FileSystem.from_uri(uri)
    return (
        MountedStore(filesystem, root)
        if filesystem.type_name == "local"
        else Store(filesystem, root)
    )


def _open_s3(root: str, get_conf: Callable[[str], str | None]) -> Store:
    from boto3 import client
    from botocore.config import Config

    endpoint = get_conf("endpoint")
    proxy = _proxy_url(get_conf)
    if endpoint and "://" not in endpoint:
        scheme = "http" if get_conf("connection.ssl.enabled") == "false" else "https"
        endpoint = f"{scheme}://{endpoint}"
    use_path_style = get_conf("path.style.access") == "true"
    filesystem = fs.S3FileSystem(
        access_key=get_conf("access.key"),
        secret_key=get_conf("secret.key"),
        session_token=get_conf("session.token"),
        region=get_conf("endpoint.region"),
        endpoint_override=endpoint,
        proxy_options=proxy,
        force_virtual_addressing=not use_path_style,
    )
    client_factory = partial(
        client,
        "s3",
        aws_access_key_id=get_conf("access.key"),
        aws_secret_access_key=get_conf("secret.key"),
        aws_session_token=get_conf("session.token"),
        region_name=get_conf("endpoint.region"),
        endpoint_url=endpoint,
        config=Config(
            proxies=proxy and {"http": proxy, "https": proxy},
            s3={"addressing_style": "path" if use_path_style else "virtual"},
        ),
    )
    return S3Store(filesystem, root, client_factory)


def _proxy_url(get_conf: Callable[[str], str | None]) -> str | None:
    if not (host := get_conf("proxy.host")):
        return None
    scheme, default_port = (
        ("https", 443) if get_conf("proxy.ssl.enabled") == "true" else ("http", 80)
    )
    user = get_conf("proxy.username")
    password = get_conf("proxy.password") or ""
    userinfo = f"{quote(user, safe='')}:{quote(password, safe='')}@" if user else ""
    return f"{scheme}://{userinfo}{host}:{get_conf('proxy.port') or default_port}"
