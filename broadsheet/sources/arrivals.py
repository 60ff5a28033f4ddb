"""Stream new files as they arrive under a bucket prefix.

Spark's file stream source lists directories on a single thread, keeps every path in memory, and
skips or fails on empty files and unusual names. This module lists files on the executors, finds
new keys with an anti join, and appends them to a Parquet log. Spark streams that log, so it only
has to track a small number of log files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from broadsheet.functions.keys import PENDING_PREFIX, is_visible_file
from broadsheet.operators.joins import semi_join
from broadsheet.session import materialize
from broadsheet.sources.bucket import LISTING_SCHEMA, Bucket
from broadsheet.sources.folders import HadoopFolder

# Limits each micro-batch to the log entries for about a million files.
LOG_BYTES_PER_BATCH = 64 << 20


class FileArrivalLog:
    """Append-only log, stored at `path`, of the visible files directly under `prefix`.

    Each key is logged once. With `rewrites`, it is logged again whenever the file's size or
    modification time changes.
    """

    def __init__(
        self,
        bucket: Bucket,
        path: str,
        prefix: str = PENDING_PREFIX,
        rewrites: bool = False,
    ):
        self.bucket = bucket
        self.path = path
        self.prefix = prefix
        self._identity = [
            "object_key",
            *(["size_bytes", "modified_at"] if rewrites else []),
        ]
        HadoopFolder(bucket.spark, path).create()

    def poll(self) -> None:
        """List the prefix and log new files. Files missed by a failed poll are logged by the next."""
        listing = self.bucket.list(self.prefix, recursive=False).filter(
            is_visible_file(self.prefix)
        )
        new_files = materialize(listing)
        log_df = self.bucket.spark.read.schema(LISTING_SCHEMA).parquet(self.path)
        if log_df.inputFiles():
            logged_files = semi_join(log_df, new_files.select("object_key"))
            new_files = materialize(
                new_files.join(logged_files, self._identity, "anti").hint("rebalance")
            )
        if not new_files.isEmpty():
            new_files.write.mode("append").parquet(self.path)

    def keys(self) -> DataFrame:
        """Stream the `object_key`, `size_bytes` and `modified_at` of each logged file."""
        reader = self.bucket.spark.readStream.option(
            "maxBytesPerTrigger", LOG_BYTES_PER_BATCH
        )
        return reader.schema(LISTING_SCHEMA).parquet(self.path)

    def files(self) -> DataFrame:
        """Stream `keys` with each file's `body`, which is null if the file no longer exists."""
        return self.bucket.read(self.keys())
