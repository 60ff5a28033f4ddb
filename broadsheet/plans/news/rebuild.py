"""Reconciliation and backfill of the news table from the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PENDING_PREFIX,
    file_name,
    is_page_file,
    has_prefix,
)
from broadsheet.functions.text import fingerprint
from broadsheet.functions.times import day
from broadsheet.operators.ranking import latest_per_key
from broadsheet.operators.skew import salted_join
from broadsheet.plans.extraction.extractors import Extractor, by_headings
from broadsheet.plans.extraction.replies import (
    CALL_ORDER,
    FILE_RECORDS_SQL,
    read_validated_calls,
)
from broadsheet.plans.landing.inventory import VISIBLE_FILES_SQL
from broadsheet.plans.news.load import extract_files
from broadsheet.plans.news.store import RejectedFiles
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.inputs import (
    TEXT_FIELDS_SCHEMA,
    TEXT_FIELDS,
    read_for_parsing,
    read_input,
)
from broadsheet.sources.tables import Table


class Backfill:
    """Backfills a day-partitioned news table under `path` from archived pages."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"file_name string, {TEXT_FIELDS_SCHEMA}, collected_at timestamp_ntz, collected_day date"
        self.news = Table(spark, f"{path}/news", schema, divided_by="collected_day")
        self.rejected = RejectedFiles(spark, f"{path}/rejected")

    def rebuild(
        self,
        objects: DataFrame,
        extractor: Extractor = by_headings,
        first_day: date = date.min,
        last_day: date = date.max,
    ) -> None:
        """Re-extract the archived pages in the date range and overwrite only those partitions.

        `collected_at` is the file's modification time, so rebuilding a day is idempotent.
        """
        files = (
            objects.filter(is_page_file(ARCHIVE_PREFIX))
            .withColumnRenamed("modified_at", "collected_at")
            .withColumn("collected_day", day("collected_at"))
            .filter(
                col("collected_day").between(
                    first_day.isoformat(), last_day.isoformat()
                )
            )
        )
        records = materialize(extract_files(files, extractor))
        days_to_replace = [
            stored_day
            for stored_day in self.news.days()
            if first_day <= stored_day <= last_day
        ]
        self.news.replace_days(records.filter("accepted"), days_to_replace)
        self.rejected.resolve(records.filter("accepted"))
        self.rejected.record(records.filter("NOT accepted"))


def reconcile_archive(
    objects: DataFrame, validated_calls: DataFrame, news: DataFrame
) -> DataFrame:
    """Count the news rows matching each page file's record and assign a `verdict` per file name.

    'lost' means archived but never stored, and 'would_repeat' means pending but already stored.
    Other files are 'waiting' or 'done'. Records are joined to news rows on their text fingerprint.
    """
    file_status = (
        objects.filter(is_page_file(PENDING_PREFIX, ARCHIVE_PREFIX))
        .groupBy(file_name().alias("file_name"))
        .agg(
            F.max(has_prefix(PENDING_PREFIX)).alias("pending"),
            F.max(has_prefix(ARCHIVE_PREFIX)).alias("archived"),
        )
    )
    text_hash = fingerprint(*TEXT_FIELDS).alias("texts")
    valid_calls = validated_calls.filter("verdict = 'valid'").select(
        "file_name", *CALL_ORDER, text_hash
    )
    latest_records = materialize(latest_per_key(valid_calls, ["file_name"], CALL_ORDER))
    counts_by_hash = news.groupBy(text_hash).agg(count("*").alias("stored_rows"))
    counts_by_file = salted_join(
        latest_records, counts_by_hash, ["texts"], ["file_name"], "left"
    )
    verdict = (
        when(expr("archived AND stored_rows = 0"), "lost")
        .when(expr("pending AND stored_rows > 0"), "would_repeat")
        .when(col("pending"), "waiting")
        .otherwise("done")
    )
    return (
        file_status.join(counts_by_file, "file_name", "left")
        .fillna({"stored_rows": 0})
        .select("file_name", "pending", "archived", "call_id", "stored_rows")
        .withColumn("verdict", verdict)
    )


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    extractor: Extractor = by_headings,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Rebuild the news table from the archived pages, for example after an extractor change."""
    backfill = Backfill(spark, out or new_work_dir(spark, "backfill"))
    objects = read_for_parsing(spark, data_dir, "bucket_objects")
    backfill.rebuild(objects, extractor, first_day, last_day)
    return backfill.news.read().drop("collected_day")


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archived files that were never stored and pending files that would create duplicates."""
    objects, news = (
        read_input(spark, data_dir, name) for name in ("bucket_objects", "news")
    )
    return reconcile_archive(objects, read_validated_calls(spark, data_dir), news)


ARCHIVE_RECONCILIATION_SQL = f"""
WITH files AS (
    SELECT file_name, bool_or(folder = 'unprocessed') AS pending,
           bool_or(folder = 'processed') AS archived
    FROM ({VISIBLE_FILES_SQL}) WHERE file_name LIKE '%.html' GROUP BY file_name
)
SELECT file_name, pending, archived, call_id, count(id) AS stored_rows,
       CASE WHEN archived AND count(id) = 0 THEN 'lost'
            WHEN pending AND count(id) > 0 THEN 'would_repeat'
            WHEN pending THEN 'waiting' ELSE 'done' END AS verdict
FROM files LEFT JOIN ({FILE_RECORDS_SQL}) USING (file_name)
LEFT JOIN news USING (title, origin, resume, transcription)
GROUP BY file_name, pending, archived, call_id
"""
