"""End-to-end pipeline: crawl, land, extract, store, archive and generate newsletters."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, inline, length, substring_index

from broadsheet.functions.keys import file_name
from broadsheet.functions.times import timestamp_literal, week_start
from broadsheet.functions.urls import ARTICLE_PATTERN
from broadsheet.plans.extraction.extractors import Extractor, by_headings
from broadsheet.plans.landing.land import UNFETCHED_SCHEMA, crawl
from broadsheet.plans.news.load import NewsLoad
from broadsheet.plans.newsletter.selection import collect_items, make_top_n_selector
from broadsheet.plans.newsletter.writing import Writer, by_template
from broadsheet.session import new_work_dir
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.folders import HadoopFolder
from broadsheet.sources.inputs import (
    TEXT_FIELDS_SCHEMA,
    TEXT_FIELDS,
    read_for_parsing,
    read_input,
)
from broadsheet.sources.tables import KeyedTable, Table

WEEKLY_SCHEMA = (
    "week_start date, week_articles bigint, markdown string, items array<struct<place int,"
    f" id bigint, content_key string, {TEXT_FIELDS_SCHEMA}, collected_at timestamp_ntz>>"
)

log = logging.getLogger(__name__)


class NewsPipeline:
    """The full pipeline, with `path` as its working directory.

    Each completed stage writes a success marker for the `edition`. A run stops at the first
    failure, and rerunning the same edition resumes after the last completed stage. A new edition
    starts a fresh crawl, appends to the same news table, and regenerates the newsletters of the
    weeks for which it landed pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        edition: str = "first",
        extractor: Extractor = by_headings,
        write: Writer = by_template,
    ):
        edition_dir = f"{path}/editions/{edition}"
        self.load = NewsLoad.into(path, Bucket(spark, f"{path}/bucket"), extractor)
        self.newsletters = KeyedTable(
            spark, f"{path}/newsletters", WEEKLY_SCHEMA, ["week_start"]
        )
        self.unfetched = Table(spark, f"{edition_dir}/unfetched", UNFETCHED_SCHEMA)
        self._landed = Table(
            spark,
            f"{edition_dir}/landed",
            "object_key string, file_name string, host string, collected_at timestamp_ntz",
        )
        self._finished = HadoopFolder(spark, f"{edition_dir}/finished")
        self._write = write

    def run(
        self,
        crawl_starts: DataFrame,
        fetches: DataFrame,
        pattern: str = ARTICLE_PATTERN,
    ) -> None:
        """Run the stages that this edition has not finished."""
        stages = {
            "crawl": lambda: self._crawl(crawl_starts, fetches, pattern),
            "load": lambda: self.load.store(self.load.extract(self._pending())),
            "archive": lambda: self.load.archive(self._pending()),
            "newsletters": self._write_weekly_newsletters,
        }
        for name, stage in stages.items():
            if not self._finished.has(name):
                log.info("Starting stage %s", name)
                stage()
                self._finished.publish(name, "")

    def _pending(self) -> DataFrame:
        return self.load.mark_loaded(self._landed.read())

    def _crawl(self, crawl_starts: DataFrame, fetches: DataFrame, pattern: str) -> None:
        landed = crawl(crawl_starts, fetches, self.load.bucket, self.unfetched, pattern)
        metadata_cols = {"file_name": file_name(), "collected_at": col("fetched_at")}
        self._landed.replace(landed.withColumns(metadata_cols))

    def _write_weekly_newsletters(self) -> None:
        week = week_start("collected_at")
        affected_weeks = [
            row[0] for row in self._landed.read().select(week).distinct().collect()
        ]
        min_date_filter = col("collected_at") >= timestamp_literal(
            min(affected_weeks, default=date.max)
        )
        affected_articles = self.load.news.loaded_files().filter(
            min_date_filter & week.isin(affected_weeks)
        )
        news = affected_articles.select(
            week.alias("week_start"),
            "id",
            substring_index("file_name", ".", 1).alias("content_key"),
            *TEXT_FIELDS,
            "collected_at",
        )
        # Break ties by content key: it is stable across runs, while ids depend on load partitioning.
        select_top_n = make_top_n_selector(
            [desc("collected_at"), length("resume").desc(), "content_key"]
        )
        newsletters = self._write(
            collect_items(select_top_n(news, ["week_start"]), ["week_start"])
        )
        article_counts = news.groupBy("week_start").agg(
            count("*").alias("week_articles")
        )
        self.newsletters.upsert(newsletters.join(article_counts, "week_start"))


def crawl_to_newsletter(
    spark: SparkSession, data_dir: str, out: str | None = None, edition: str = "first"
) -> DataFrame:
    """Run all stages without a hosted model, and list the articles of each week's newsletter."""
    pipeline = NewsPipeline(spark, out or new_work_dir(spark, "desk"), edition)
    crawl_starts = read_input(spark, data_dir, "crawl_starts")
    pipeline.run(crawl_starts, read_for_parsing(spark, data_dir, "page_fetches"))
    items = pipeline.newsletters.read().select(
        "week_start", inline("items"), "week_articles"
    )
    return items.drop("id", "transcription")
