"""Track changes to each URL's content across crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from broadsheet.functions.blocks import headline_and_lead, with_nested_blocks
from broadsheet.functions.text import sha256
from broadsheet.functions.urls import ARTICLE_PATTERN
from broadsheet.operators.sequences import consecutive_runs, with_previous
from broadsheet.operators.skew import salted_join
from broadsheet.plans.crawl.links import (
    FETCH_ORDER,
    filter_fetches_with_body,
    filter_article_fetches,
)
from broadsheet.session import new_work_dir
from broadsheet.sources.inputs import split_by_date_range, read_for_parsing, read_input
from broadsheet.sources.tables import KeyedTable, Table


class PageHistory:
    """Incrementally maintained SCD Type 2 history of each URL's content, stored under `path`.

    A late-arriving fetch can split a version in two, so every fetch's content hash is also stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._sightings = Table(
            spark,
            f"{path}/sightings",
            "url string, fetched_at timestamp_ntz, fetch_id bigint, content_key string",
        )
        self.versions = KeyedTable(
            spark,
            f"{path}/versions",
            "url string, version_no int, content_key string, valid_from timestamp_ntz,"
            " valid_to timestamp_ntz, fetches bigint",
            key=["url", "version_no"],
        )

    def merge(self, fetches: DataFrame) -> None:
        """Merge new, late-arriving or duplicate fetches, recomputing only the affected URLs.

        Adding fetches never reduces a URL's version count, so an upsert replaces all its old rows.
        """
        successful = filter_fetches_with_body(fetches).filter("http_status = 200")
        content_hashes = successful.select(
            "url", *FETCH_ORDER, sha256("html").alias("content_key")
        )
        appended = self._sightings.append(content_hashes.distinct())
        urls = appended.select("url").distinct()
        affected = salted_join(
            self._sightings.read(), urls, ["url"], ["fetch_id"], "semi"
        ).distinct()
        versions = consecutive_runs(affected, ["url"], FETCH_ORDER, "content_key")
        self.versions.upsert(
            versions.selectExpr(
                "url",
                "run_no AS version_no",
                "content_key",
                "first.fetched_at AS valid_from",
                "next.fetched_at AS valid_to",
                "length AS fetches",
            )
        )


def detect_headline_changes(
    fetches: DataFrame, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Return the article fetches whose first non-empty h1 differs from the URL's previous one."""
    successful = filter_article_fetches(fetches, pattern).filter("http_status = 200")
    headlines = (
        with_nested_blocks(successful.select("url", *FETCH_ORDER, "html"), tags=["h1"])
        .select(
            "url", *FETCH_ORDER, headline_and_lead(col("blocks"))[0].alias("headline")
        )
        .filter("headline IS NOT NULL")
        .distinct()
    )
    lagged = with_previous(headlines, ["url"], FETCH_ORDER, ["headline"])
    return lagged.filter("headline <> previous.headline").selectExpr(
        "fetch_id",
        "url",
        "fetched_at AS changed_at",
        "previous.headline AS old_headline",
        "headline AS new_headline",
    )


def page_version_history(
    spark: SparkSession, data_dir: str, out: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Merge the fetch log into the stored page version history in `num_batches` batches."""
    history = PageHistory(spark, out or new_work_dir(spark, "page-history"))
    for batch in split_by_date_range(
        read_input(spark, data_dir, "page_fetches"), "fetched_at", num_batches
    ):
        history.merge(batch)
    return history.versions.read()


def headline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report articles whose headline changed between crawls, so their titles can be refreshed."""
    return detect_headline_changes(read_for_parsing(spark, data_dir, "page_fetches"))


PAGE_VERSION_HISTORY_SQL = """
WITH marked AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)
              AS is_new
    FROM (SELECT DISTINCT * FROM page_fetches WHERE http_status = 200 AND html IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS n
    FROM marked
)
SELECT url, CAST(n AS INT) AS version_no, sha256(html) AS content_key,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY n) AS valid_to, count(*) AS fetches
FROM numbered GROUP BY url, n, html
"""
