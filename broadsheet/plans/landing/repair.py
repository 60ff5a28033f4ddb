"""Repair the bucket. Page files are content-addressed, so each name gives the expected checksum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from broadsheet.functions import keys
from broadsheet.functions.keys import ARCHIVE_PREFIX, QUARANTINE_PREFIX, PENDING_PREFIX
from broadsheet.functions.text import sha256
from broadsheet.operators.joins import semi_join
from broadsheet.plans.extraction.replies import read_validated_calls
from broadsheet.plans.landing.inventory import create_bucket_from_snapshot
from broadsheet.plans.news.rebuild import ARCHIVE_RECONCILIATION_SQL, reconcile_archive
from broadsheet.session import materialize
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.inputs import read_input


def repair_bucket(
    bucket: Bucket, fetches: DataFrame, validated_calls: DataFrame, news: DataFrame
) -> DataFrame:
    """Restore or quarantine corrupt page files, and requeue archived files that were never loaded.

    Returns each hash-named pending or archived `object_key` with its `outcome` ('intact',
    'restored' from `fetches`, or 'quarantined'), its `final_key`, and the size and hash of the
    object now at that key. Other files are left untouched. Every step is planned from the current
    bucket state, so the repair is idempotent and an interrupted run is completed by the next run.
    """
    files = _verify_checksums(bucket)
    corrupt_files = files.filter("NOT intact")
    originals = _find_original_bodies(fetches, corrupt_files.select("file_name"))
    lost_files = reconcile_archive(files, validated_calls, news).filter(
        "verdict = 'lost'"
    )
    plan = materialize(_plan(files, originals, lost_files))
    moves = plan.selectExpr(
        "object_key AS source_key", "outcome", "final_key AS object_key"
    )

    bucket.put(corrupt_files.join(originals, "file_name"))
    # Quarantine first: a corrupt pending file must be moved before its archived copy is requeued.
    bucket.move(moves.filter(keys.has_prefix(QUARANTINE_PREFIX)))
    bucket.move(
        moves.filter(keys.has_prefix(PENDING_PREFIX)).filter("source_key <> object_key")
    )

    report = bucket.read(moves).select(
        col("source_key").alias("object_key"),
        "outcome",
        col("object_key").alias("final_key"),
        length("body").cast("bigint").alias("size_bytes"),
        sha256("body").alias("body_sha256"),
    )
    return materialize(report)


def _verify_checksums(bucket: Bucket) -> DataFrame:
    """Return each page file's key, name and `intact` flag, without shuffling file bodies."""
    listing = bucket.list(PENDING_PREFIX, recursive=False).union(
        bucket.list(ARCHIVE_PREFIX, recursive=False)
    )
    pages = bucket.read(listing.filter(keys.is_named_by_hash()).select("object_key"))
    is_intact = keys.file_name() == keys.content_hash_name("body")
    columns = (
        "object_key",
        keys.file_name().alias("file_name"),
        is_intact.alias("intact"),
    )
    return materialize(pages.filter("body IS NOT NULL").select(*columns))


def _find_original_bodies(fetches: DataFrame, file_names: DataFrame) -> DataFrame:
    """Return one fetched `body` per file name, if available. Only matching pages are shuffled."""
    pages = fetches.select(
        keys.content_hash_name("html").alias("file_name"), expr("html AS body")
    )
    return materialize(
        semi_join(pages, file_names, lambda df: df.dropDuplicates(["file_name"]))
    )


def _plan(files: DataFrame, originals: DataFrame, lost_files: DataFrame) -> DataFrame:
    outcome = "CASE WHEN intact THEN 'intact' WHEN fetched THEN 'restored' ELSE 'quarantined' END"
    final_key = (
        when(
            col("outcome") == "quarantined",
            keys.build_object_key(QUARANTINE_PREFIX, "object_key"),
        )
        .when(col("lost"), keys.build_object_key(PENDING_PREFIX))
        .otherwise(col("object_key"))
    )
    return (
        files.join(
            originals.selectExpr("file_name", "true AS fetched"), "file_name", "left"
        )
        .join(lost_files.selectExpr("file_name", "true AS lost"), "file_name", "left")
        .withColumn("outcome", expr(outcome))
        .select("object_key", "outcome", final_key.alias("final_key"))
    )


def bucket_repair(
    spark: SparkSession, data_dir: str, bucket: Bucket | None = None
) -> DataFrame:
    """Repair `bucket` (default: a copy of the snapshot) using the fetch log and the news table."""
    fetches, news = (
        read_input(spark, data_dir, name) for name in ("page_fetches", "news")
    )
    bucket = bucket or create_bucket_from_snapshot(spark, data_dir)
    return repair_bucket(bucket, fetches, read_validated_calls(spark, data_dir), news)


BUCKET_REPAIR_SQL = rf"""
WITH files AS (
    SELECT object_key, body, split_part(object_key, '/', 2) AS file_name,
           left(file_name, 64) AS digest
    FROM bucket_objects WHERE regexp_full_match(object_key, '(un)?processed/[0-9a-f]{{64}}\.html')
), mended AS (
    SELECT object_key, file_name, coalesce(original, body) AS content,
           CASE WHEN sha256(body) = digest THEN 'intact' WHEN original IS NOT NULL THEN 'restored'
                ELSE 'quarantined' END AS outcome
    FROM files LEFT JOIN (
        SELECT DISTINCT sha256(html) AS digest, encode(html) AS original FROM page_fetches
    ) USING (digest)
)
SELECT object_key, outcome,
       CASE WHEN outcome = 'quarantined' THEN 'quarantine/' || object_key
            WHEN verdict = 'lost' THEN 'unprocessed/' || file_name ELSE object_key END AS final_key,
       octet_length(content) AS size_bytes, sha256(content) AS body_sha256
FROM mended JOIN ({ARCHIVE_RECONCILIATION_SQL}) USING (file_name)
"""
