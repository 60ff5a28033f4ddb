"""Graph analysis of crawled pages: PageRank and clustering of duplicate article URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from broadsheet.functions.text import sha256
from broadsheet.functions.urls import ARTICLE_PATTERN, strip_fragment
from broadsheet.operators.graph import connected_components, page_rank
from broadsheet.operators.skew import salted_join, with_group_totals
from broadsheet.plans.crawl.links import filter_article_fetches, build_link_graph
from broadsheet.session import fixed_partitioning, materialize
from broadsheet.sources.inputs import read_for_parsing, read_input


def compute_pagerank(
    fetches: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each page's link counts and PageRank `score`, normalized to a mean of 1.

    Only links between two different fetched pages count. URLs are mapped to numeric ids first, so
    the iterations shuffle 16 bytes per link.
    """
    pages = build_link_graph(fetches).select("url", "targets")
    pages = materialize(pages.withColumn("node", monotonically_increasing_id()))
    node_ids = pages.selectExpr("url", "node AS target")
    edges = salted_join(
        pages.selectExpr("node", "explode(targets) AS url"), node_ids, ["url"], ["node"]
    )
    endpoints = edges.filter("node <> target").selectExpr(
        "stack(2, node, target, 0, target, CAST(NULL AS bigint), 1) AS (node, target, arriving)"
    )
    nodes = (
        endpoints.unionByName(
            pages.selectExpr("node", "url", "0 AS arriving"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.max("url").alias("url"),
            F.sum("arriving").alias("in_links"),
            count("target").alias("out_links"),
            collect_list("target").alias("targets"),
        )
    )
    with fixed_partitioning(pages):
        nodes = materialize(nodes)
    scores = page_rank(nodes, iterations, damping)
    return nodes.join(scores, "node").select("url", "in_links", "out_links", "score")


def cluster_article_urls(
    fetches: DataFrame, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Return each article URL with its cluster's canonical (shortest) URL and size.

    URLs match if they differ only by fragment or ever served the same body, and matching is
    transitive. URLs that share a match key are linked to the shortest one rather than pairwise.
    """
    successful_fetches = filter_article_fetches(fetches, pattern).filter(
        "http_status = 200 AND html <> ''"
    )
    # A URL without its fragment never contains '#', so URL keys and hash keys cannot collide.
    match_keys = array(strip_fragment("url"), concat(lit("#"), sha256("html")))
    url_sort_key = struct(length("url").alias("length"), "url")
    node_keys = materialize(
        successful_fetches.select(
            url_sort_key.alias("node"), explode(match_keys).alias("tie")
        ).distinct()
    )
    roots = connected_components(
        with_group_totals(node_keys, ["tie"], ["node"], root=(F.min, "node"))
    )
    members = node_keys.select("node").distinct().join(roots, "node", "left")
    members = members.selectExpr(
        "node.url", "coalesce(root, node).url AS canonical_url"
    )
    return with_group_totals(
        members, ["canonical_url"], ["url"], group_size=(F.sum, lit(1))
    )


def link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages with PageRank to prioritize recrawls and prominent articles."""
    return compute_pagerank(read_for_parsing(spark, data_dir, "page_fetches"))


def article_url_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the URLs that serve the same article, so that the crawler fetches it only once."""
    return cluster_article_urls(read_input(spark, data_dir, "page_fetches"))
