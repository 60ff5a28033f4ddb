"""Batch job that loads pending page files into the news table and archives them."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, desc, lit, size, when

from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PENDING_PREFIX,
    file_name,
    is_page_file,
    has_prefix,
    build_object_key,
)
from broadsheet.functions.text import split_lines
from broadsheet.plans.extraction.extractors import (
    NO_CALL,
    Extractor,
    make_replay_extractor,
    extract,
)
from broadsheet.plans.extraction.replies import read_validated_calls
from broadsheet.plans.landing.inventory import create_bucket_from_snapshot
from broadsheet.plans.news.store import NewsTable, RejectedFiles
from broadsheet.session import materialize, limit_python_batch_size, new_work_dir
from broadsheet.sources.bucket import Bucket, decode_pages
from broadsheet.sources.database import NewsDatabase
from broadsheet.sources.inputs import TEXT_FIELDS

PREVIEW_ROWS = 20

log = logging.getLogger(__name__)


def extract_files(files: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract a validated record, with file name and size, from each (`object_key`, `body`) row."""
    metadata_cols = {
        "file_name": file_name(),
        "line_count": size(split_lines(col("body"))),
    }
    return extract(decode_pages(files.withColumns(metadata_cols)), extractor)


@dataclass(frozen=True)
class NewsLoad:
    """Loads pending pages from `bucket` into `news` using `extractor`. Errors propagate.

    Every step uses the same file listing, taken at the start, so files that arrive mid-run are
    neither loaded nor archived. Each step is idempotent, so an interrupted job can be rerun.
    If `database` is set, new articles are synced to it before their files are archived.
    """

    bucket: Bucket
    news: NewsTable
    rejected: RejectedFiles
    extractor: Extractor
    database: NewsDatabase | None = None

    @classmethod
    def into(
        cls,
        out: str,
        bucket: Bucket,
        extractor: Extractor,
        database: NewsDatabase | None = None,
    ) -> NewsLoad:
        """Create a loader that writes to the tables `<out>/news` and `<out>/rejected`."""
        news = NewsTable(bucket.spark, f"{out}/news")
        rejected = RejectedFiles(bucket.spark, f"{out}/rejected")
        return cls(bucket, news, rejected, extractor, database)

    def run(self, manifest: DataFrame | None = None) -> DataFrame:
        """Scan, extract, store and archive. Return the records of the files that were read."""
        pending = self.scan(manifest)
        records = self.extract(pending)
        if not pending.isEmpty():
            self.store(records.filter(~col("reason").eqNullSafe(NO_CALL)))
            self.archive(pending, records)
        return records

    def scan(self, manifest: DataFrame | None = None) -> DataFrame:
        """Snapshot the pending page files from `manifest`, or from the bucket if none is given."""
        listing = (
            self.bucket.list(PENDING_PREFIX, recursive=False)
            if manifest is None
            else manifest
        )
        files = listing.filter(is_page_file(PENDING_PREFIX)).withColumn(
            "file_name", file_name()
        )
        pending = self.mark_loaded(materialize(files))
        return materialize(pending) if self.news.exists() else pending

    def mark_loaded(self, files: DataFrame) -> DataFrame:
        """Flag materialized `files` as `loaded` if their `file_name` is in the news table."""
        existing = self.news.matching(files.select("file_name"))
        loaded_flags = existing.select(
            "file_name", lit(True).alias("loaded")
        ).distinct()
        return files.join(loaded_flags, "file_name", "left").fillna({"loaded": False})

    def extract(self, pending: DataFrame) -> DataFrame:
        """Read and extract, exactly once, the pending files that are not `loaded`."""
        new_files = pending.filter("NOT loaded").drop("loaded")
        with limit_python_batch_size(new_files.sparkSession):
            return materialize(
                extract_files(self.bucket.read(new_files), self.extractor)
            )

    def store(self, records: DataFrame) -> None:
        """Append the accepted records to the news table and dead-letter the others."""
        counts = dict(records.groupBy("accepted").count().collect())
        log.info(
            "%d files accepted, %d rejected", counts.get(True, 0), counts.get(False, 0)
        )
        if True in counts:
            self.news.add(records.filter("accepted"))
        if False in counts:
            self.rejected.record(records.filter("NOT accepted"))
        if self.database:
            self.database.catch_up(self.news.read())

    def archive(self, pending: DataFrame, records: DataFrame | None = None) -> None:
        """Archive files already `loaded` or accepted in `records`; resolve their dead letters."""
        file_names = pending.filter("loaded").select("file_name")
        if records is not None:
            file_names = file_names.union(
                records.filter("accepted").select("file_name")
            )
        self.rejected.resolve(file_names)
        moves = file_names.select(
            build_object_key(PENDING_PREFIX).alias("source_key"),
            build_object_key(ARCHIVE_PREFIX).alias("object_key"),
        )
        log.info("%d files archived", self.bucket.move(moves))

    def preview(self, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return the most recently stored articles from the table, without calling the model."""
        return self.news.read().orderBy(desc("id")).limit(num_rows)

    def loaded(self) -> DataFrame:
        """Return the articles loaded from files, with an `archived` flag for each source file."""
        archive_status = (
            self.bucket.list()
            .filter(is_page_file(PENDING_PREFIX, ARCHIVE_PREFIX))
            .groupBy(file_name().alias("file_name"))
            .agg(bool_and(has_prefix(ARCHIVE_PREFIX)).alias("archived"))
        )
        articles = self.news.loaded_files().join(archive_status, "file_name", "left")
        return articles.fillna({"archived": False})

    def report(self, records: DataFrame) -> DataFrame:
        """Return the outcome, stored text fields and final object key of each file in a run."""
        stored = self.news.loaded_files().select("file_name", *TEXT_FIELDS)
        still_pending = self.bucket.list(PENDING_PREFIX, recursive=False).selectExpr(
            "object_key", "true AS left"
        )
        outcome = (
            when(col("accepted"), "loaded")
            .when(col("reason") == NO_CALL, "waiting")
            .otherwise("rejected")
        )
        final_key = when(col("left"), col("object_key")).otherwise(
            build_object_key(ARCHIVE_PREFIX)
        )
        return (
            records.select(
                "object_key", "file_name", "input_chars", outcome.alias("outcome")
            )
            .join(still_pending, "object_key", "left")
            .join(stored, "file_name", "left")
            .select(
                "file_name",
                "input_chars",
                "outcome",
                *TEXT_FIELDS,
                final_key.alias("final_key"),
            )
        )


def batch_news_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load a copy of the landing folder, replaying recorded replies instead of calling the model."""
    bucket = create_bucket_from_snapshot(spark, data_dir, PENDING_PREFIX)
    extractor = make_replay_extractor(read_validated_calls(spark, data_dir))
    loader = NewsLoad.into(out or new_work_dir(spark, "load"), bucket, extractor)
    return loader.report(loader.run())
