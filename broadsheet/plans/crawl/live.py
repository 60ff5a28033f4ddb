"""Live crawler that fetches pages and writes the fetch log used by downstream jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    zeroifnull,
)

from broadsheet.functions.urls import (
    ARTICLE_PATTERN,
    extract_host,
    is_article,
    strip_fragment,
)
from broadsheet.operators.ranking import number_rows
from broadsheet.plans.crawl.frontier import reached_urls, with_budget
from broadsheet.plans.crawl.links import (
    filter_article_fetches,
    extract_links,
    materialize_link_graph,
)
from broadsheet.plans.landing.land import deduplicate_bodies
from broadsheet.session import materialize
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.inputs import SCHEMAS, read_for_parsing, read_input
from broadsheet.sources.tables import BatchId, Table
from broadsheet.sources.web import Fetcher

log = logging.getLogger(__name__)


class LiveCrawl:
    """A single crawl that requests pages with `fetcher` and stores its `fetches` table at `path`.

    URLs are fetched level by level in descending order of remaining depth, so each is fetched
    once, with the maximum remaining depth over all paths to it. Each level is persisted before
    the next begins, so rerunning an interrupted crawl fetches only the missing URLs.
    """

    def __init__(self, spark: SparkSession, path: str, fetcher: Fetcher):
        self.fetches = Table(spark, path, f"{SCHEMAS['page_fetches']}, budget int")
        self._fetch = fetcher

    def run(self, crawl_starts: DataFrame, drop_fragments: bool = False) -> None:
        """Fetch every URL within the depth limit of any seed in `crawl_starts`.

        Links that differ only by fragment count as distinct URLs unless `drop_fragments` is set.
        """
        seeds = with_budget(crawl_starts).filter("budget >= 1")
        target = strip_fragment("target") if drop_fragments else col("target")
        budget = seeds.agg(F.max("budget")).first()[0]
        while budget:
            seed_urls = seeds.filter(col("budget") == budget).select("url")
            linked_urls = extract_links(self._level(budget + 1)).select(target)
            self._request(seed_urls.union(linked_urls), budget)
            if self._level(budget).isEmpty():
                budget = (
                    seeds.filter(col("budget") < budget).agg(F.max("budget")).first()[0]
                )
            else:
                budget -= 1

    def land(self, bucket: Bucket, pattern: str = ARTICLE_PATTERN) -> int:
        """Write each distinct article body to `bucket` and return the count."""
        return bucket.put(
            deduplicate_bodies(filter_article_fetches(self.fetches.read(), pattern))
        )

    def add_to(self, history: Table) -> None:
        """Idempotently append this finished crawl to the `history` fetch log with new fetch ids."""
        batch_id = BatchId(self.fetches.path, 0)
        if not history.has_batch(batch_id):
            new_fetch_id = col("fetch_id") + history.read().count()
            history.append(
                self.fetches.read().withColumn("fetch_id", new_fetch_id), batch_id
            )

    def levels(self, pattern: str = ARTICLE_PATTERN) -> DataFrame:
        """Return request, host, failure, article and byte counts for each crawl level."""
        fetches_with_size = self.fetches.read().withColumn(
            "html_bytes", octet_length("html")
        )
        return _summarize_by_level(fetches_with_size, pattern)

    def _level(self, budget: int) -> DataFrame:
        return self.fetches.read().filter(col("budget") == budget)

    def _request(self, urls: DataFrame, budget: int) -> None:
        existing_fetches = self.fetches.read()
        responses = materialize(
            self._fetch(urls.distinct().join(existing_fetches, "url", "anti"))
        )
        new_fetches = number_rows(
            responses, "fetch_id", first=existing_fetches.count() + 1
        )
        self.fetches.append(new_fetches.withColumn("budget", lit(budget)))
        log.info("Fetched the level with budget %d", budget)


def _summarize_by_level(requests: DataFrame, pattern: str) -> DataFrame:
    has_body = col("html_bytes").isNotNull()
    return requests.groupBy("budget").agg(
        count("*").alias("requests"),
        count_distinct("host").alias("hosts"),
        count_if(~has_body).alias("failed"),
        count_if(has_body & is_article("url", pattern)).alias("article_pages"),
        F.sum(zeroifnull("html_bytes")).alias("html_bytes"),
    )


def crawl_rehearsal(
    spark: SparkSession, data_dir: str, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Dry-run a crawl from the seed list against recorded pages to estimate the cost per level."""
    fetches = read_for_parsing(spark, data_dir, "page_fetches")
    graph = materialize_link_graph(fetches, octet_length("html").alias("html_bytes"))
    reachable_urls = reached_urls(read_input(spark, data_dir, "crawl_starts"), graph)
    return _summarize_by_level(
        reachable_urls.withColumn("host", extract_host("url")), pattern
    )
