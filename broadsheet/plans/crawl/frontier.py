"""Link graph traversal from the start URLs, and planning for the next crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
)

from broadsheet.functions.urls import ARTICLE_PATTERN, extract_host, is_article
from broadsheet.operators.graph import propagate_min_labels
from broadsheet.operators.ranking import top_k
from broadsheet.operators.skew import salted_join
from broadsheet.plans.crawl.links import extract_links, materialize_link_graph
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.inputs import read_for_parsing, read_input
from broadsheet.sources.tables import Table

QUEUE_SCHEMA = "target_host string, place int, target string, referrers bigint, failed_attempts bigint"


def with_budget(starts: DataFrame) -> DataFrame:
    """Return each start URL with its depth `budget`: 1 is the page alone, 2 adds its links, etc."""
    return starts.selectExpr("start_id", "url", "coalesce(max_depth, 1) AS budget")


def reached_urls(starts: DataFrame, graph: DataFrame) -> DataFrame:
    """Return each URL reachable within a start's depth limit, with its maximum remaining `budget`.

    `start_id` is the lowest ID among the starts that give that budget. The output also includes
    the columns of `graph`, which are null for URLs that have no page.
    """
    active_starts = with_budget(starts).filter("budget >= 1")
    # Propagation keeps the minimum label, so negate the budget to maximize it.
    seeds = active_starts.selectExpr("url", "-budget AS debt", "start_id")
    label_updates = {"debt": col("debt") + 1, "start_id": col("start_id")}
    reached = propagate_min_labels(graph, seeds, label_updates, goes_on="debt < -1")
    return reached.selectExpr("url", "-debt AS budget", "start_id").join(
        graph, "url", "left"
    )


def hops_from_starts(starts: DataFrame, graph: DataFrame) -> DataFrame:
    """Return each page's distance from the nearest start URL and its parent on a shortest path.

    Ties are broken by the lowest parent URL. Both values are null for unreachable pages.
    """
    seeds = starts.selectExpr("url", "0 AS hops", "CAST(NULL AS string) AS parent_url")
    reached = propagate_min_labels(
        graph, seeds, {"hops": col("hops") + 1, "parent_url": col("url")}
    )
    return graph.select("url").join(reached, "url", "left")


def yield_per_start(
    starts: DataFrame, graph: DataFrame, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Count the pages and articles visited from each start, and the articles exclusive to it.

    Starts with the same URL and depth share one traversal.
    """
    traversal_keys = ["start_url", "depth"]
    starts = with_budget(starts).selectExpr(
        "start_id", "url AS start_url", "budget AS depth"
    )
    seeds = (
        starts.filter("depth >= 1")
        .groupBy(*traversal_keys)
        .agg(count("*").alias("walkers"))
        .withColumns({"url": col("start_url"), "spent": lit(1)})
    )
    reached = propagate_min_labels(
        graph, seeds, {"spent": col("spent") + 1}, goes_on="spent < depth"
    )
    visits = materialize(
        salted_join(reached, graph.select("url"), ["url"], traversal_keys, "semi")
    )
    is_article_url = is_article("url", pattern)
    totals = visits.groupBy(*traversal_keys).agg(
        count("*").alias("visited_pages"),
        count_if(is_article_url).alias("article_pages"),
    )
    exclusive_counts = (
        visits.filter(is_article_url)
        .groupBy("url")
        .agg(
            F.sum("walkers").alias("visitors"),
            F.min(struct(*traversal_keys)).alias("walk"),
        )
        .filter("visitors = 1")
        .groupBy("walk.start_url", "walk.depth")
        .agg(count("*").alias("exclusive_articles"))
    )
    stats = totals.join(exclusive_counts, traversal_keys, "left")
    return (
        salted_join(starts, stats, traversal_keys, ["start_id"], "left")
        .drop(*traversal_keys)
        .fillna(0)
    )


def build_next_queue(
    fetches: DataFrame, max_per_host: int = 20, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Return each host's `max_per_host` most linked article URLs that have no fetched body yet."""
    referrer_counts = (
        extract_links(fetches, "url")
        .filter(is_article("target", pattern) & col("target").contains("://"))
        .groupBy("target")
        .agg(count_distinct("url").alias("referrers"))
    )
    fetch_stats = (
        fetches.filter(is_article("url", pattern))
        .groupBy(col("url").alias("target"))
        .agg(
            count_distinct("fetch_id").alias("failed_attempts"),
            count("html").alias("bodies"),
        )
    )
    pending = (
        referrer_counts.join(fetch_stats, "target", "left")
        .fillna(0)
        .filter("bodies = 0")
        .drop("bodies")
    )
    order_by = [desc("referrers"), "failed_attempts", "target"]
    candidates = pending.withColumn("target_host", extract_host("target"))
    return top_k(candidates, ["target_host"], order_by, max_per_host)


def _read_starts_and_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    graph = materialize_link_graph(read_for_parsing(spark, data_dir, "page_fetches"))
    return read_input(spark, data_dir, "crawl_starts"), graph


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every URL that the depth-limited crawl reaches, and whether it could be visited."""
    reached = reached_urls(*_read_starts_and_graph(spark, data_dir))
    return reached.selectExpr(
        "url", "budget", "start_id", "targets IS NOT NULL AS visited"
    )


def crawl_full_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the crawl depth needed to reach each page, and which pages are unreachable."""
    return hops_from_starts(*_read_starts_and_graph(spark, data_dir))


def crawl_start_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each start URL contributes, so that redundant ones can be dropped."""
    return yield_per_start(*_read_starts_and_graph(spark, data_dir))


def crawl_next_queue(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the fetch queue for the next crawl, overwriting the previous one."""
    queue = Table(spark, out or new_work_dir(spark, "queue"), QUEUE_SCHEMA)
    queue.replace(build_next_queue(read_for_parsing(spark, data_dir, "page_fetches")))
    return queue.read()
