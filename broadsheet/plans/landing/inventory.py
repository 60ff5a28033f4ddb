"""Bucket inventory and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit

from broadsheet.functions import keys
from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PAGE_GLOB,
    PAGE_SUFFIX,
    PENDING_PREFIX,
)
from broadsheet.functions.text import split_lines, sha256, decode_utf8_strict
from broadsheet.operators.skew import with_group_totals
from broadsheet.plans.monitor.messages import totals_json
from broadsheet.session import new_work_dir
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.inputs import read_for_parsing, read_input
from broadsheet.sources.tables import Table

MANIFEST_SCHEMA = (
    "object_key string, file_name string, size_bytes bigint, stream_reads boolean,"
    " batch_reads boolean"
)


def create_bucket_from_snapshot(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> Bucket:
    """Create a bucket from the files under `prefix` in the `bucket_objects` snapshot."""
    bucket = Bucket(spark, new_work_dir(spark, "bucket"))
    bucket.put(
        read_for_parsing(spark, data_dir, "bucket_objects").filter(
            keys.has_prefix(prefix)
        )
    )
    return bucket


def build_landing_manifest(bucket: Bucket) -> DataFrame:
    """List all pending files, flagging those read by the streaming count and batch load jobs."""
    return bucket.list(PENDING_PREFIX).select(
        "object_key",
        keys.file_name().alias("file_name"),
        "size_bytes",
        keys.is_visible_file(PENDING_PREFIX).alias("stream_reads"),
        keys.is_page_file(PENDING_PREFIX).alias("batch_reads"),
    )


def count_lines(objects: DataFrame) -> DataFrame:
    """Count total and empty lines in each visible, non-empty pending or archived file."""
    return (
        objects.filter(
            keys.is_visible_file(PENDING_PREFIX, ARCHIVE_PREFIX) & (length("body") > 0)
        )
        .select("object_key", split_lines(col("body")).alias("lines"))
        .selectExpr(
            "object_key",
            "substring_index(object_key, '/', 1) AS folder",
            "bigint(size(lines)) AS line_count",
            "bigint(size(lines) - size(array_remove(lines, ''))) AS empty_lines",
        )
    )


def compute_folder_totals(objects: DataFrame) -> DataFrame:
    """Count files and lines per folder, with a grand total row whose `folder` is null.

    Each row also includes its totals serialized as a topic message.
    """
    return (
        count_lines(objects)
        .rollup("folder")
        .agg(count("*").alias("files_read"), F.sum("line_count").alias("lines_read"))
        .withColumn("msg_value", totals_json())
    )


def audit_pages(objects: DataFrame) -> DataFrame:
    """Check that each page file is named by its hash and is UTF-8, and count identical copies."""
    is_landed = keys.has_prefix(PENDING_PREFIX) | keys.has_prefix(ARCHIVE_PREFIX)
    audit_results = (
        objects.filter(is_landed & col("object_key").endswith(PAGE_SUFFIX))
        .withColumn("body_sha256", sha256("body"))
        .select(
            "object_key",
            "body_sha256",
            (keys.file_name() == concat("body_sha256", lit(PAGE_SUFFIX))).alias(
                "name_matches"
            ),
            decode_utf8_strict(col("body")).isNotNull().alias("valid_utf8"),
            (length("body") == 0).alias("is_empty"),
        )
    )
    return with_group_totals(
        audit_results, ["body_sha256"], ["object_key"], copies=(F.sum, lit(1))
    )


def whole_file_scan(
    spark: SparkSession,
    data_dir: str,
    prefix: str = PENDING_PREFIX,
    name_glob: str = PAGE_GLOB,
) -> DataFrame:
    """Read a folder's HTML files (by default, the pending ones) as one text row per file."""
    pages = create_bucket_from_snapshot(spark, data_dir, prefix).read_pages(
        prefix, name_glob
    )
    return pages.select("object_key", "size_bytes", "html")


def file_manifest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a manifest of the landing prefix for downstream load and archive runs."""
    manifest = Table(spark, out or new_work_dir(spark, "manifest"), MANIFEST_SCHEMA)
    manifest.replace(
        build_landing_manifest(
            create_bucket_from_snapshot(spark, data_dir, PENDING_PREFIX)
        )
    )
    return manifest.read()


def lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact line counts per landed file as a batch check on the streaming totals."""
    return count_lines(read_input(spark, data_dir, "bucket_objects"))


def ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals a counting job is expected to publish for each bucket folder."""
    return compute_folder_totals(read_input(spark, data_dir, "bucket_objects"))


def landing_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed files for corruption and duplicates."""
    return audit_pages(read_input(spark, data_dir, "bucket_objects"))


# Casting a blob to text escapes backslashes and all bytes outside printable ASCII as \xHH.
VISIBLE_FILES_SQL = r"""
SELECT *, split_part(object_key, '/', 1) AS folder, split_part(object_key, '/', 2) AS file_name,
       string_split_regex(CAST(body AS VARCHAR), '\\x0D\\x0A|\\x0D|\\x0A') AS pieces,
       len(pieces) - CAST(pieces[-1] = '' AS INT) AS line_count
FROM bucket_objects WHERE regexp_full_match(object_key, '(un)?processed/[^._/][^/]*')
"""

LINES_PER_FILE_SQL = f"""
SELECT object_key, folder, line_count,
       line_count - len([piece FOR piece IN pieces IF piece <> '']) AS empty_lines
FROM ({VISIBLE_FILES_SQL}) WHERE octet_length(body) > 0
"""

INGESTION_STATS_SQL = f"""
SELECT folder, count(*) AS files_read, CAST(sum(line_count) AS BIGINT) AS lines_read,
       CAST(json_object('files_read', files_read, 'lines_read', lines_read) AS VARCHAR) AS msg_value
FROM ({LINES_PER_FILE_SQL}) GROUP BY ROLLUP (folder) HAVING files_read > 0
"""

FILE_MANIFEST_SQL = """
SELECT object_key, split_part(object_key, '/', -1) AS file_name, octet_length(body) AS size_bytes,
       regexp_full_match(object_key, 'unprocessed/[^._/][^/]*') AS stream_reads,
       stream_reads AND object_key LIKE '%.html' AS batch_reads
FROM bucket_objects WHERE object_key LIKE 'unprocessed/%'
"""

LANDING_INTEGRITY_AUDIT_SQL = """
SELECT object_key, sha256(body) AS body_sha256,
       split_part(object_key, '/', -1) = sha256(body) || '.html' AS name_matches,
       try(decode(body)) IS NOT NULL AS valid_utf8, octet_length(body) = 0 AS is_empty,
       count(*) OVER (PARTITION BY body) AS copies
FROM bucket_objects WHERE object_key LIKE 'unprocessed/%.html' OR object_key LIKE 'processed/%.html'
"""
