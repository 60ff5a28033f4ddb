"""Distributed access to the object store, which holds one file per page.

The bucket must be listed completely and written under exact keys, but Spark's file sources skip
empty and hidden files and list directories on a single thread, and its writers generate their own
file names. Instead, tasks list, read, write and move files directly, driven by DataFrames of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array

from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PAGE_GLOB,
    PENDING_PREFIX,
    is_visible_file,
)
from broadsheet.functions.text import decode_utf8_lenient
from broadsheet.operators.joins import hide_size_estimate
from broadsheet.session import (
    parallelism,
    get_shuffle_partitions,
    limit_python_batch_size,
    clamp_task_count,
)
from broadsheet.sources.folders import HadoopFolder, get_hadoop_conf
from broadsheet.sources.stores import STAGING_KEY_PATTERN, KeyRange, Store, open_store

LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp_ntz"
FILES_PER_TASK = 10_000
ENTRIES_IN_MEMORY = 10_000
FILES_IN_MEMORY = 256

_LISTING_ARROW_SCHEMA = pa.schema(
    {"object_key": "str", "size_bytes": "int64", "modified_at": "timestamp[us]"}
)


class Bucket:
    """A directory or bucket at `root`, whose files are addressed by `object_key`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._store = open_store(
            HadoopFolder(spark, f"{self.root}/").uri, get_hadoop_conf(spark).get
        )

    def list(self, prefix: str = "", recursive: bool = True) -> DataFrame:
        """List the key, size and modification time of every file under `prefix`.

        A non-empty prefix must end with a slash. Each task lists one key range without opening files.
        """
        if prefix and not prefix.endswith("/"):
            raise ValueError(f"The prefix {prefix!r} must end with a slash.")
        store = self._store
        key_ranges = _split_key_ranges(
            prefix, min(parallelism(self.spark), store.listing_tasks)
        )

        def list_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for range_id in (
                range_id for batch in batches for range_id in batch["id"].to_pylist()
            ):
                entries = store.entries(prefix, key_ranges[range_id], recursive)
                for chunk in batched(entries, ENTRIES_IN_MEMORY):
                    yield pa.record_batch([*zip(*chunk)], schema=_LISTING_ARROW_SCHEMA)

        range_ids = self.spark.range(len(key_ranges), numPartitions=len(key_ranges))
        listing = range_ids.mapInArrow(list_ranges, LISTING_SCHEMA)
        return hide_size_estimate(
            listing.filter(~col("object_key").rlike(STAGING_KEY_PATTERN))
        )

    def read(self, manifest: DataFrame) -> DataFrame:
        """Add each file's bytes as `body`, or null if it is missing. Supports streaming input."""
        store = self._store

        def read_bodies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), FILES_IN_MEMORY):
                    chunk = batch.slice(start, FILES_IN_MEMORY)
                    bodies = _for_each_row(
                        store, Store.read, chunk.select(["object_key"])
                    )
                    yield chunk.append_column("body", pa.array(bodies, pa.binary()))

        schema = f"{manifest.schema.toDDL()}, body binary"
        files = self._deal(manifest).mapInArrow(read_bodies, schema)
        return files if files.isStreaming else hide_size_estimate(files)

    def read_pages(
        self, prefix: str = PENDING_PREFIX, name_glob: str = PAGE_GLOB
    ) -> DataFrame:
        """Read the visible files directly under `prefix` that match `name_glob`, decoded as `html`."""
        listing = self.list(prefix, recursive=False)
        return decode_pages(
            self.read(listing.filter(is_visible_file(prefix, name_glob=name_glob)))
        )

    def put(self, objects: DataFrame) -> int:
        """Write each `body` to its `object_key`, overwriting existing files, and return the count.

        Each task writes the files for its own partition, so there is no shuffle.
        """
        return self._apply(
            Store.write, objects.select("object_key", col("body").cast("binary"))
        )

    def move(self, moves: DataFrame) -> int:
        """Move each `source_key` to its `object_key` and return the number of targets.

        A source is deleted only after its target is fully written, and a missing source counts as
        already moved. Sources that share a target are moved in key order, so the highest key wins.
        """
        by_target = self._deal(moves.select("object_key", "source_key")).groupBy(
            "object_key"
        )
        return self._apply(
            Store.move, by_target.agg(sort_array(collect_set("source_key")))
        )

    def _deal(self, keys: DataFrame) -> DataFrame:
        # Repartition explicitly: Spark sizes tasks by bytes, which underestimates the I/O per key.
        num_tasks = parallelism(self.spark)
        if num_tasks < get_shuffle_partitions(self.spark) and not keys.isStreaming:
            num_tasks = clamp_task_count(self.spark, keys.count() // FILES_PER_TASK)
        return keys.repartition(num_tasks, "object_key")

    def _apply(self, operation: Callable[..., None], df: DataFrame) -> int:
        store = self._store

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_processed = sum(
                len(_for_each_row(store, operation, batch)) for batch in batches
            )
            yield pa.record_batch({"done": [num_processed]})

        with limit_python_batch_size(df.sparkSession):
            return sum(
                row.done
                for row in df.mapInArrow(process_partition, "done bigint").collect()
            )


def decode_pages(objects: DataFrame) -> DataFrame:
    """Replace `body` with decoded `html`, dropping null bodies and tolerating invalid UTF-8."""
    existing_objects = objects.filter("body IS NOT NULL")
    return existing_objects.withColumn("html", decode_utf8_lenient(col("body"))).drop(
        "body"
    )


def _split_key_ranges(prefix: str, ranges_per_prefix: int) -> list[KeyRange]:
    """Split the full key space into ranges. Page names are hashes, so even splits are balanced."""
    prefixes = [prefix] if prefix else sorted([PENDING_PREFIX, ARCHIVE_PREFIX])
    hex_bounds = [
        f"{16**4 * i // ranges_per_prefix:04x}" for i in range(1, ranges_per_prefix)
    ]
    split_points = [
        key_prefix + bound for key_prefix in prefixes for bound in hex_bounds
    ]
    return [
        KeyRange(lower, upper) for lower, upper in pairwise(["", *split_points, None])
    ]


def _for_each_row(store: Store, operation: Callable, batch: pa.RecordBatch) -> list:
    arguments = [[store] * len(batch), *batch.to_pydict().values()]
    if store.requests_per_task == 1:
        return list(map(operation, *arguments))
    with ThreadPoolExecutor(store.requests_per_task) as pool:
        return list(pool.map(operation, *arguments))
