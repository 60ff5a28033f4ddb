"""Move files to the archive and compact the archive into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    length,
    lit,
    replace,
    struct,
    xxhash64,
)

from broadsheet.functions.keys import ARCHIVE_PREFIX, PENDING_PREFIX, has_prefix
from broadsheet.functions.text import sha256
from broadsheet.functions.times import day
from broadsheet.plans.landing.inventory import create_bucket_from_snapshot
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.inputs import SCHEMAS, read_input
from broadsheet.sources.tables import Table


class CompactionError(RuntimeError):
    """Raised when data read back from the compacted archive does not match its source."""


def archive_pending_files(
    bucket: Bucket, manifest: DataFrame | None = None
) -> DataFrame:
    """Move the pending files in `manifest` (default: all pending files) to the archive.

    Returns each destination `object_key` with the `source_key` of the file now stored there. An
    interrupted run is completed by the next run.
    """
    pending = (
        bucket.list(PENDING_PREFIX)
        if manifest is None
        else manifest.filter(has_prefix(PENDING_PREFIX))
    )
    target_key = replace("object_key", lit(PENDING_PREFIX), lit(ARCHIVE_PREFIX))
    moves = pending.select(
        col("object_key").alias("source_key"), target_key.alias("object_key")
    )
    moves = materialize(moves)
    bucket.move(moves)
    return moves.groupBy("object_key").agg(F.max("source_key").alias("source_key"))


class CompactedArchive(Table):
    """A day-partitioned table with one row per archived file, avoiding the small files problem."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{SCHEMAS['bucket_objects']}, landed_day date", "landed_day"
        )

    def pack(self, objects: DataFrame) -> None:
        """Overwrite the day partitions covered by `objects` if written counts and checksums match."""
        dated_objects = objects.withColumn("landed_day", day("modified_at"))
        expected = _compute_daily_checksums(dated_objects)

        def verify(written: DataFrame) -> None:
            actual = _compute_daily_checksums(written)
            if mismatched_days := sorted(
                str(date) for date in expected if actual.get(date) != expected[date]
            ):
                raise CompactionError(
                    f"What was packed differs from its source: {', '.join(mismatched_days)}."
                )

        self.replace_days(dated_objects, expected, check=verify)


def _compute_daily_checksums(objects: DataFrame) -> dict:
    checksum = bit_xor(xxhash64("object_key", "modified_at", "body"))
    daily_checksums = objects.groupBy("landed_day").agg(struct(count("*"), checksum))
    return dict(daily_checksums.collect())


def _select_body_metadata(objects: DataFrame, *columns: str) -> DataFrame:
    size = length("body").cast("bigint")
    return objects.select(
        *columns, size.alias("size_bytes"), sha256("body").alias("body_sha256")
    )


def archive_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pending files in a copy of the bucket and list its resulting contents."""
    bucket = create_bucket_from_snapshot(spark, data_dir)
    existing_keys = materialize(bucket.list().select("object_key"))
    overwrite_flags = existing_keys.withColumn("replaced", lit(True))
    moved = archive_pending_files(bucket, existing_keys).join(
        overwrite_flags, "object_key", "left"
    )
    metadata = _select_body_metadata(bucket.read(bucket.list()), "object_key")
    inventory = metadata.join(moved, "object_key", "left")
    return inventory.fillna({"replaced": False}).select(
        "object_key", "source_key", "replaced", "size_bytes", "body_sha256"
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact archived files into a day-partitioned table and return their metadata."""
    archive = CompactedArchive(spark, out or new_work_dir(spark, "packed-archive"))
    archive.pack(
        read_input(spark, data_dir, "bucket_objects").filter(has_prefix(ARCHIVE_PREFIX))
    )
    return _select_body_metadata(
        archive.read(), "object_key", "landed_day", "modified_at"
    )


ARCHIVE_MOVE_SQL = """
WITH placed AS (
    SELECT body, CASE WHEN object_key LIKE 'unprocessed/%' THEN object_key END AS source_key,
           coalesce(replace(source_key, 'unprocessed/', 'processed/'), object_key) AS final_key
    FROM bucket_objects
)
SELECT final_key AS object_key, source_key,
       source_key IS NOT NULL AND final_key IN (SELECT b.object_key FROM bucket_objects b)
       AS replaced,
       octet_length(body) AS size_bytes, sha256(body) AS body_sha256
FROM placed
QUALIFY row_number() OVER (PARTITION BY final_key ORDER BY source_key DESC NULLS LAST) = 1
"""

ARCHIVE_COMPACTION_SQL = """
SELECT object_key, CAST(modified_at AS DATE) AS landed_day, modified_at,
       octet_length(body) AS size_bytes, sha256(body) AS body_sha256
FROM bucket_objects WHERE object_key LIKE 'processed/%'
"""
