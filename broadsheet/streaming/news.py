"""Streaming jobs that load articles as their pages arrive and maintain the daily top articles."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, length
from pyspark.sql.streaming import StreamingQuery

from broadsheet.functions.keys import PENDING_PREFIX, is_page_file, build_object_key
from broadsheet.functions.times import day
from broadsheet.operators.ranking import top_k
from broadsheet.plans.extraction.extractors import make_cached_replay_extractor
from broadsheet.plans.extraction.replies import read_validated_calls
from broadsheet.plans.landing.inventory import create_bucket_from_snapshot
from broadsheet.plans.news.load import NewsLoad
from broadsheet.plans.newsletter.selection import ITEMS_PER_ISSUE
from broadsheet.session import new_work_dir
from broadsheet.sources.arrivals import FileArrivalLog
from broadsheet.sources.inputs import TEXT_FIELDS, stream_input
from broadsheet.sources.tables import BatchId, Table
from broadsheet.sources.topic import Topic
from broadsheet.streaming.ingestion import CountingJob, MessageLog
from broadsheet.streaming.job import StreamJob


class StreamingNewsLoader(CountingJob):
    """Runs `load` on each micro-batch of new files and publishes counts for those files.

    The source provides only each file's `object_key`, from object store notifications or `follow`.
    Counting and archiving share one stream, so no file is moved before it is counted. Files whose
    model call failed are retried on every start and periodically at the end of a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        load: NewsLoad,
        destination: Topic | MessageLog | None = None,
        retry_interval: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, path, destination)
        self.load = load
        self.retry_every = retry_interval
        self._last_retry = time.monotonic()

    def follow(self, every: str | None = None) -> None:
        """Run the job on new or rewritten files in the loader's bucket."""
        arrival_log = FileArrivalLog(
            self.load.bucket, f"{self.path}/arrivals", rewrites=True
        )
        self.run(arrival_log.keys(), every=every, feed=arrival_log.poll)

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        self.retry()
        return super().start(*sources, every=every)

    def retry(self) -> None:
        """Reload files whose model call failed. They have already been counted."""
        self._last_retry = time.monotonic()
        if self.load.rejected.exists():
            failed_df = self.load.rejected.unresolved().filter("reason = 'call_failed'")
            self.load.run(
                failed_df.select(build_object_key(PENDING_PREFIX).alias("object_key"))
            )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("object_key").filter(is_page_file(PENDING_PREFIX))

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        pending_df = self.load.scan(batch_df.distinct())
        rejected_df = self.load.rejected.matching(pending_df.select("file_name"))
        records_df = self.load.extract(
            pending_df.join(rejected_df, "file_name", "anti")
        )
        # Update the totals first: a replayed batch skips files that are already stored.
        self.count(records_df, batch_id)
        self.load.store(records_df)
        self.load.archive(pending_df, records_df)
        if time.monotonic() - self._last_retry >= self.retry_every.total_seconds():
            self.retry()

    def files(self) -> DataFrame:
        """Return loaded files with their text fields and dead-letter files, flagged by `stored`."""
        size_cols = ("line_count", "input_chars")
        articles_df = self.load.news.loaded_files()
        stored_df = articles_df.selectExpr(
            "file_name", "true AS stored", *size_cols, *TEXT_FIELDS
        )
        rejected_df = self.load.rejected.read().join(stored_df, "file_name", "anti")
        rejected_df = rejected_df.selectExpr("file_name", "false AS stored", *size_cols)
        return stored_df.unionByName(rejected_df, allowMissingColumns=True)


class DailyTopArticles(StreamJob):
    """Maintains the top articles per day. A batch rewrites only the day partitions it touches."""

    def __init__(self, spark: SparkSession, path: str, size: int = ITEMS_PER_ISSUE):
        super().__init__(spark, path)
        self.size = size
        self.lists = Table(
            spark,
            f"{path}/lists",
            "collected_day date, place int, news_id bigint, title string, day_articles bigint,"
            " collected_at timestamp_ntz, resume_length int",
            divided_by="collected_day",
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        # Map each article to a single-row ranking, which `_combine` merges with the others.
        return source_df.filter("collected_at IS NOT NULL").select(
            day("collected_at").alias("collected_day"),
            *map(expr, ("1 AS place", "id AS news_id", "title", "1L AS day_articles")),
            "collected_at",
            length("resume").alias("resume_length"),
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.lists.merge_days(batch_df, self._combine, batch_id)

    def _combine(self, rankings_df: DataFrame) -> DataFrame:
        first_rows_by_day = rankings_df.filter("place = 1").groupBy("collected_day")
        daily_counts_df = first_rows_by_day.agg(
            F.sum("day_articles").alias("day_articles")
        )
        sort_order = [desc("collected_at"), desc("resume_length"), "news_id"]
        top_df = top_k(
            rankings_df.drop("day_articles"), ["collected_day"], sort_order, self.size
        )
        return top_df.join(daily_counts_df, "collected_day")


def stream_news_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load a copy of the landing folder from file notifications, using recorded model responses."""
    out = out or new_work_dir(spark, "continuous-load")
    extractor = make_cached_replay_extractor(
        read_validated_calls(spark, data_dir), f"{out}/answers"
    )
    loader = NewsLoad.into(
        out, create_bucket_from_snapshot(spark, data_dir, PENDING_PREFIX), extractor
    )
    job = StreamingNewsLoader(spark, out, loader)
    job.run(stream_input(spark, data_dir, "bucket_objects"))
    return job.files()


def stream_daily_top7(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process all available articles and return the top seven for each day."""
    job = DailyTopArticles(spark, out or new_work_dir(spark, "daily-leaders"))
    job.run(stream_input(spark, data_dir, "news"))
    return job.lists.read().drop("collected_at", "resume_length")


DAILY_TOP_ARTICLES_SQL = """
SELECT CAST(collected_at AS DATE) AS collected_day,
       CAST(row_number() OVER (
           PARTITION BY collected_day ORDER BY collected_at DESC, length(resume) DESC, id) AS INT)
       AS place, id AS news_id, title, count(*) OVER (PARTITION BY collected_day) AS day_articles
FROM news WHERE collected_at IS NOT NULL QUALIFY place <= 7
"""
