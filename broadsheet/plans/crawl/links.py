"""Extract links from fetched pages and build reports on their targets.

The fetch log may contain duplicate rows. Deduplication runs after link extraction, so the HTML is
never shuffled.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from broadsheet.functions.markup import attribute_values
from broadsheet.functions.urls import (
    ARTICLE_PATTERN,
    extract_host,
    is_article,
    is_web_address,
    resolve,
)
from broadsheet.operators.joins import split_by_keys
from broadsheet.operators.ranking import latest_per_key
from broadsheet.operators.skew import salted_join
from broadsheet.session import fixed_partitioning, materialize
from broadsheet.sources.inputs import read_for_parsing

FETCH_ORDER = ("fetched_at", "fetch_id")


def filter_fetches_with_body(fetches: DataFrame) -> DataFrame:
    """Return the fetches that have a response body, regardless of HTTP status."""
    return fetches.filter("html IS NOT NULL")


def filter_article_fetches(
    fetches: DataFrame, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Return the fetches that have a response body and a URL matching the article `pattern`."""
    return filter_fetches_with_body(fetches).filter(is_article("url", pattern))


def deduplicate_fetches(pages: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Remove duplicate rows from `pages`, which must be derived from `fetch_log`.

    Duplicate ids are detected from the log's id column alone, and only their pages are shuffled.
    """
    duplicate_ids = (
        fetch_log.groupBy("fetch_id").count().filter("count > 1").select("fetch_id")
    )
    duplicate_pages, unique_pages = split_by_keys(pages, duplicate_ids)
    return unique_pages.union(duplicate_pages.distinct())


@cache
def addresses() -> Column:
    """Return the href of each anchor in a row's `html`, resolved against the row's `url`."""
    return resolve(col("url"), attribute_values("html", "a", "href"))


def filter_web_urls(urls: Column) -> Column:
    """Filter the `urls` array to the web URLs that the crawler would follow."""
    return F.filter(urls, is_web_address)


def extract_links(fetches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per link: `fetch_id`, `extra_cols`, the anchor's `pos` and its `target`."""
    pages = (
        filter_fetches_with_body(fetches)
        .select("fetch_id", *extra_cols, addresses().alias("targets"))
        .distinct()
    )
    # With an inner explode, Catalyst would add a filter on the array and parse each page twice.
    return (
        pages.select(
            "fetch_id", *extra_cols, posexplode_outer("targets").alias("pos", "target")
        )
        .withColumn("pos", col("pos") + 1)
        .filter(is_web_address(col("target")))
    )


def build_link_graph(
    fetches: DataFrame, *extra_cols: Column | str, repeats: bool = False
) -> DataFrame:
    """Return each `url` with the `fetch_id`, `fetched_at` and link `targets` of its latest body."""
    targets = (
        filter_web_urls(addresses())
        if repeats
        else array_distinct(filter_web_urls(addresses()))
    )
    pages = filter_fetches_with_body(fetches).select(
        "url", *FETCH_ORDER, *extra_cols, targets.alias("targets")
    )
    return latest_per_key(pages, ["url"], FETCH_ORDER)


def materialize_link_graph(fetches: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Materialize the result of `build_link_graph`, partitioned by `url` for traversal."""
    with fixed_partitioning(fetches):
        return materialize(build_link_graph(fetches, *extra_cols))


def resolve_links(fetches: DataFrame) -> DataFrame:
    """Return each target's inbound link counts and outcome: 'fetched', 'failed' or 'unknown'."""
    link_counts = (
        extract_links(fetches, "url")
        .groupBy("target")
        .agg(count("*").alias("mentions"), count_distinct("url").alias("referrers"))
    )
    recency = when(col("html").isNotNull(), struct(*FETCH_ORDER))
    attempted_urls = (
        fetches.withColumn("recency", recency)
        .groupBy("url")
        .agg(max_by(struct("fetch_id", "http_status"), "recency").alias("page"))
    )
    outcome = (
        when(col("page").isNotNull(), "fetched")
        .when(col("url").isNotNull(), "failed")
        .otherwise("unknown")
    )
    return link_counts.join(attempted_urls, col("target") == col("url"), "left").select(
        "target", "mentions", "referrers", outcome.alias("outcome"), "page.*"
    )


def count_links_between_hosts(
    fetches: DataFrame, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Count links per host pair using each URL's latest body, and flag known target hosts."""
    article_target = when(is_article("target", pattern), col("target"))
    matrix = (
        build_link_graph(fetches, "host", repeats=True)
        .select("url", "host", explode("targets").alias("target"))
        .filter(col("target").contains("://"))
        .groupBy(
            col("host").alias("source_host"),
            extract_host("target").alias("target_host"),
        )
        .agg(
            count("*").alias("links"),
            count_distinct("url").alias("source_pages"),
            count_distinct(article_target).alias("article_targets"),
        )
    )
    known_hosts = fetches.selectExpr(
        "host AS target_host", "true AS known_host"
    ).distinct()
    flagged = salted_join(
        materialize(matrix), known_hosts, ["target_host"], ["source_host"], "left"
    )
    return flagged.select(
        *matrix.columns, col("known_host").isNotNull().alias("known_host")
    )


def compute_front_page_exposure(
    fetches: DataFrame, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Compute each article's time span and best position per front page, and first fetch time."""
    front_pages = fetches.filter("url = concat('https://', host, '/')")
    exposure = (
        extract_links(front_pages, "host", "fetched_at")
        .filter(is_article("target", pattern))
        .groupBy("host", "target")
        .agg(
            count_distinct("fetch_id").alias("appearances"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.min("pos").alias("best_pos"),
        )
    )
    first_fetches = (
        filter_article_fetches(fetches, pattern)
        .groupBy(col("url").alias("target"))
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )
    joined = salted_join(
        materialize(exposure), first_fetches, ["target"], ["host"], "left"
    )
    return joined.select(*exposure.columns, "first_fetched_at")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing web links of every fetched page as absolute URLs."""
    return extract_links(read_for_parsing(spark, data_dir, "page_fetches"))


def link_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every discovered link in the fetch log to find dead and unfetched targets."""
    return resolve_links(read_for_parsing(spark, data_dir, "page_fetches"))


def host_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links between hosts to show where crawls go off-site and discover new outlets."""
    return count_links_between_hosts(read_for_parsing(spark, data_dir, "page_fetches"))


def front_page_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each article's front-page prominence and how soon the crawler fetched it."""
    return compute_front_page_exposure(
        read_for_parsing(spark, data_dir, "page_fetches")
    )
