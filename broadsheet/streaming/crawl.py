"""Streaming jobs that consume the crawler's fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, bool_or, col, posexplode

from broadsheet.functions.keys import PENDING_PREFIX
from broadsheet.functions.urls import ARTICLE_PATTERN, is_article
from broadsheet.plans.crawl.links import (
    addresses,
    filter_fetches_with_body,
    filter_article_fetches,
    filter_web_urls,
)
from broadsheet.plans.landing.land import deduplicate_bodies
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.inputs import repartition_if_skewed, stream_input
from broadsheet.sources.tables import BatchId, KeyedTable, Table
from broadsheet.streaming.job import StreamJob


class LandingJob(StreamJob):
    """Writes each distinct article body to `bucket` once, even if refetched after archiving."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket: Bucket,
        pattern: str = ARTICLE_PATTERN,
    ):
        super().__init__(spark, path)
        self.bucket = bucket
        self.pattern = pattern
        self.landed = Table(
            spark, f"{path}/landed", "object_key string, fetch_id bigint"
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return filter_article_fetches(source_df, self.pattern).select(
            "fetch_id", "html"
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        bodies_df = materialize(deduplicate_bodies(batch_df))
        new_df = bodies_df.join(
            self.landed.matching(bodies_df.select("object_key")), "object_key", "anti"
        )
        self.bucket.put(new_df)
        self.landed.append(new_df, batch_id)


class LinkDiscovery(StreamJob):
    """Tracks article URLs with their first-seen time, first referrer and fetch status."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = ARTICLE_PATTERN):
        super().__init__(spark, path)
        self.pattern = pattern
        self._urls = KeyedTable(
            spark,
            f"{path}/urls",
            "target string, first struct<fetched_at timestamp_ntz, fetch_id bigint, url string>,"
            " last_seen_at timestamp_ntz, fetched boolean",
            key=["target"],
            combine=self._combine,
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return filter_fetches_with_body(source_df).select(
            "fetch_id", "url", "fetched_at", "html"
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # Position 0 is the page's own URL; the remaining positions are its outgoing links.
        exploded_urls = posexplode(
            array_prepend(filter_web_urls(addresses()), col("url"))
        )
        url_events_df = (
            repartition_if_skewed(batch_df)
            .select(
                "fetch_id", "url", "fetched_at", exploded_urls.alias("pos", "target")
            )
            .filter(is_article("target", self.pattern))
            .selectExpr(
                "target",
                "if(pos > 0, struct(fetched_at, fetch_id, url), NULL) AS first",
                "if(pos > 0, fetched_at, NULL) AS last_seen_at",
                "pos = 0 AS fetched",
            )
        )
        self._urls.upsert(self._combine(url_events_df), batch_id)

    def known_urls(self) -> DataFrame:
        """Return the article URLs that have at least one inbound link."""
        return (
            self._urls.read()
            .filter("first IS NOT NULL")
            .selectExpr(
                "target",
                "first.fetched_at AS first_seen_at",
                "first.url AS first_referrer",
                "last_seen_at",
                "fetched",
            )
        )

    @staticmethod
    def _combine(url_events_df: DataFrame) -> DataFrame:
        aggs = {"first": F.min, "last_seen_at": F.max, "fetched": bool_or}
        return url_events_df.groupBy("target").agg(
            *(f(name).alias(name) for name, f in aggs.items())
        )


def stream_landing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the fetch log's article pages to `<out>/bucket` and return the pending file listing."""
    out = out or new_work_dir(spark, "landing")
    job = LandingJob(spark, out, Bucket(spark, f"{out}/bucket"))
    job.run(stream_input(spark, data_dir, "page_fetches"))
    files_df = job.bucket.list(PENDING_PREFIX, recursive=False)
    return files_df.join(job.landed.read(), "object_key").drop("modified_at")


def stream_link_discovery(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process all available fetches and return the known article URLs."""
    job = LinkDiscovery(spark, out or new_work_dir(spark, "link-discovery"))
    job.run(stream_input(spark, data_dir, "page_fetches"))
    return job.known_urls()
