"""Approximate aggregations over the fetch log, using mergeable sketches of bounded size.

Distinct counts use Theta sketches, which are exact up to 4,096 values and have a standard error of
1.6% beyond that. Values are hashed map-side, so page bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from broadsheet.functions.times import day
from broadsheet.functions.urls import ARTICLE_PATTERN
from broadsheet.operators.day_ranges import DEFAULT_DAYS_BACK
from broadsheet.plans.crawl.links import (
    filter_fetches_with_body,
    filter_article_fetches,
    extract_links,
)
from broadsheet.session import new_work_dir
from broadsheet.sources.inputs import read_for_parsing, read_input
from broadsheet.sources.tables import KeyedTable

QUANTILE_ACCURACY = 1_000


def _hash_column(name: str) -> Column:
    # Hash because sketches skip empty strings. Preserve nulls, since the hash of null is not null.
    return when(col(name).isNotNull(), xxhash64(name)).alias(name)


def _estimate_distinct_count(sketch: Column | str) -> Column:
    # A union keeps exactly the smallest hashes, so the estimate doesn't depend on row order.
    return theta_sketch_estimate(theta_union(sketch, sketch))


def estimate_distinct_counts_by_host(fetches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct URLs and bodies per host, plus a null-host grand total."""
    per_host = (
        fetches.select("host", _hash_column("url"), _hash_column("html"))
        .groupBy("host")
        .agg(
            count("*").alias("delivered_rows"),
            theta_sketch_agg("url").alias("urls"),
            theta_sketch_agg("html").alias("bodies"),
        )
    )
    grand_total = per_host.agg(
        zeroifnull(F.sum("delivered_rows")).alias("delivered_rows"),
        theta_union_agg("urls").alias("urls"),
        theta_union_agg("bodies").alias("bodies"),
    )
    combined = per_host.unionByName(grand_total, allowMissingColumns=True)
    return combined.withColumns(
        {name: _estimate_distinct_count(name) for name in ("urls", "bodies")}
    )


class DailySketchTable:
    """A table at `path` with one sketch of distinct article bodies per fetch day."""

    def __init__(self, spark: SparkSession, path: str):
        def merge_sketches(df: DataFrame) -> DataFrame:
            return df.groupBy("fetch_day").agg(
                theta_union_agg("sketch").alias("sketch")
            )

        self.days = KeyedTable(
            spark, path, "fetch_day date, sketch binary", ["fetch_day"], merge_sketches
        )

    def add(self, fetches: DataFrame, pattern: str = ARTICLE_PATTERN) -> None:
        """Merge `fetches` into the daily sketches. Adding the same fetches again has no effect."""
        articles = filter_article_fetches(fetches, pattern).withColumn(
            "fetch_day", day("fetched_at")
        )
        by_day = articles.select("fetch_day", _hash_column("html")).groupBy("fetch_day")
        self.days.upsert(by_day.agg(theta_sketch_agg("html").alias("sketch")))

    def rolling_counts(self, days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
        """Estimate daily, rolling and cumulative distinct body counts from the daily sketches."""
        day_window = Window.orderBy(unix_date("fetch_day"))
        merged_sketch = theta_union_agg("sketch")
        return self.days.read().select(
            "fetch_day",
            _estimate_distinct_count("sketch").alias("day_files"),
            _estimate_distinct_count(
                merged_sketch.over(day_window.rangeBetween(-days_back, 0))
            ).alias("range_files"),
            _estimate_distinct_count(merged_sketch.over(day_window)).alias(
                "total_files"
            ),
        )


def estimate_page_size_quantiles(fetches: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum page size in bytes per host."""
    sizes = filter_fetches_with_body(fetches).selectExpr(
        "fetch_id", "host", "bigint(octet_length(html)) AS size"
    )
    by_host = sizes.distinct().groupBy("host")
    summary = by_host.agg(
        count("*").alias("page_count"),
        percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        F.max("size").alias("max_bytes"),
    )
    return summary.selectExpr(
        "host",
        "page_count",
        "q[0] AS p50_bytes",
        "q[1] AS p90_bytes",
        "q[2] AS p99_bytes",
        "max_bytes",
    )


def find_frequent_targets(fetches: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every target with at least `min_share` of all links, and none below half that share.

    A frequent-items sketch avoids shuffling all distinct targets. It is sized so that its error,
    at most 3.5 / max_items_tracked of all links, stays below a quarter of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    return (
        extract_links(fetches)
        .selectExpr(
            f"approx_top_k(target, {top_k}, {max_items_tracked}) AS leaders",
            "count(*) AS total_links",
        )
        .selectExpr("inline(leaders) AS (target, mentions)", "total_links")
        .filter(col("mentions") >= threshold * col("total_links"))
    )


def approx_host_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much crawling is redundant, per host and overall."""
    return estimate_distinct_counts_by_host(read_input(spark, data_dir, "page_fetches"))


def approx_rolling_landed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the number of distinct article files per day and per default newsletter range."""
    sketches = DailySketchTable(spark, out or new_work_dir(spark, "landed-sketches"))
    sketches.add(read_input(spark, data_dir, "page_fetches"))
    return sketches.rolling_counts()


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page size quantiles per host, for sizing storage and extraction batches."""
    return estimate_page_size_quantiles(read_input(spark, data_dir, "page_fetches"))


def approx_hub_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs that receive a large share of all links, as candidate crawl seeds."""
    return find_frequent_targets(read_for_parsing(spark, data_dir, "page_fetches"))
