"""Land article pages in the bucket, keyed by content hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    min_by,
    octet_length,
    struct,
)

from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PENDING_PREFIX,
    file_name,
    has_prefix,
    build_object_key,
    landing_key,
)
from broadsheet.functions.urls import ARTICLE_PATTERN, is_article
from broadsheet.operators.joins import semi_join
from broadsheet.plans.crawl.frontier import reached_urls
from broadsheet.plans.crawl.links import (
    FETCH_ORDER,
    filter_article_fetches,
    materialize_link_graph,
)
from broadsheet.plans.landing.inventory import create_bucket_from_snapshot
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.inputs import read_for_parsing, read_input
from broadsheet.sources.tables import Table

UNFETCHED_SCHEMA = "url string, budget int, start_id bigint"


def landed_object_columns() -> list[Column]:
    """Return the landed object's `object_key` and `size_bytes` columns, derived from `html`."""
    size = octet_length("html").cast("bigint")
    return [landing_key("html").alias("object_key"), size.alias("size_bytes")]


def deduplicate_bodies(fetches: DataFrame) -> DataFrame:
    """Return one row per distinct HTML `body`, with its `object_key` and minimum `fetch_id`.

    This is the only shuffle needed to land a page, and each task sends at most one copy of it.
    """
    by_content = fetches.withColumn("object_key", landing_key("html")).groupBy(
        "object_key"
    )
    return by_content.agg(
        first("html").alias("body"), F.min("fetch_id").alias("fetch_id")
    )


def crawl(
    seeds: DataFrame,
    fetches: DataFrame,
    bucket: Bucket,
    unfetched_table: Table,
    pattern: str = ARTICLE_PATTERN,
) -> DataFrame:
    """Crawl from `seeds` to their depth limit and land each distinct body whose URL has `pattern`.

    Reached URLs with no fetched page are written to `unfetched_table`. Returns one row per landed
    body, with its URL count (`urls`), its minimum URL, and that URL's `host` and `fetched_at`.
    """
    graph = materialize_link_graph(fetches, "host", *landed_object_columns())
    reached = materialize(reached_urls(seeds, graph).drop("targets"))
    unfetched_table.replace(reached.filter("fetch_id IS NULL"))
    first_by_url = F.min(struct(col("url").alias("first_url"), "host", *FETCH_ORDER))
    landed = materialize(
        reached.filter(col("fetch_id").isNotNull() & is_article("url", pattern))
        .groupBy("object_key", "size_bytes")
        .agg(count("*").alias("urls"), first_by_url.alias("first"))
        .select("object_key", "size_bytes", "urls", "first.*")
    )
    pages = filter_article_fetches(fetches, pattern).select("fetch_id", "html")
    pages_to_land = semi_join(
        pages, landed.select("fetch_id"), lambda df: df.dropDuplicates(["fetch_id"])
    )
    bucket.put(
        pages_to_land.select(*landed_object_columns(), col("html").alias("body"))
    )
    return landed


def merge_into_bucket(
    bucket: Bucket, fetches: DataFrame, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Upsert each fetched article body and report whether it was already pending or archived."""
    articles = filter_article_fetches(fetches, pattern)
    existing_objects = materialize(
        bucket.list(PENDING_PREFIX, recursive=False)
        .union(bucket.list(ARCHIVE_PREFIX, recursive=False))
        .groupBy(build_object_key(PENDING_PREFIX, file_name()).alias("object_key"))
        .agg(
            F.max(has_prefix(PENDING_PREFIX)).alias("waiting"),
            F.max(has_prefix(ARCHIVE_PREFIX)).alias("archived"),
        )
    )
    bucket.put(deduplicate_bodies(articles))
    fetch_stats = articles.groupBy(landing_key("html").alias("object_key")).agg(
        count_distinct("fetch_id").alias("fetches"),
        min_by("fetch_id", struct(*FETCH_ORDER)).alias("first_fetch_id"),
    )
    return (
        fetch_stats.join(bucket.list(PENDING_PREFIX, recursive=False), "object_key")
        .join(existing_objects, "object_key", "left")
        .selectExpr(
            "object_key",
            "size_bytes",
            "fetches",
            "first_fetch_id",
            "if(waiting, 'overwritten', 'created') AS outcome",
            "archived IS TRUE AS already_archived",
        )
    )


def crawl_and_land(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pattern: str = ARTICLE_PATTERN,
) -> DataFrame:
    """Crawl from the seed URLs and land the article pages in the bucket at `<out>/bucket`."""
    out = out or new_work_dir(spark, "crawl")
    landed = crawl(
        read_input(spark, data_dir, "crawl_starts"),
        read_for_parsing(spark, data_dir, "page_fetches"),
        Bucket(spark, f"{out}/bucket"),
        Table(spark, f"{out}/unfetched", UNFETCHED_SCHEMA),
        pattern,
    )
    return landed.select("object_key", "size_bytes", "urls", "first_url")


def landing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetched article pages into a copy of the bucket, overwriting corrupt versions."""
    fetches = read_input(spark, data_dir, "page_fetches")
    return merge_into_bucket(create_bucket_from_snapshot(spark, data_dir), fetches)


LANDING_MERGE_SQL = """
WITH bodies AS (
    SELECT 'processed/' || sha256(html) || '.html' AS archive_key, strlen(html) AS size_bytes,
           count(DISTINCT fetch_id) AS fetches,
           first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id
    FROM page_fetches WHERE html IS NOT NULL AND url LIKE '%noticia%' GROUP BY html
)
SELECT 'un' || archive_key AS object_key, size_bytes, fetches, first_fetch_id,
       CASE WHEN 'un' || archive_key IN (SELECT b.object_key FROM bucket_objects b)
            THEN 'overwritten' ELSE 'created' END AS outcome,
       archive_key IN (SELECT b.object_key FROM bucket_objects b) AS already_archived
FROM bodies
"""
