"""Fetch health and article filter coverage metrics, computed from the fetch log alone."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    octet_length,
    translate,
    zeroifnull,
)

from broadsheet.functions.times import day
from broadsheet.functions.urls import ARTICLE_PATTERN, is_article
from broadsheet.operators.sequences import consecutive_runs
from broadsheet.plans.crawl.links import FETCH_ORDER
from broadsheet.sources.inputs import read_input


def filter_coverage(fetches: DataFrame, pattern: str = ARTICLE_PATTERN) -> DataFrame:
    """Count distinct URLs per host: `pattern` matches, false positives and misses due to case.

    A match counts as a false positive if the pattern is not a whole path segment of the URL.
    """
    matches_pattern = is_article("url", pattern)
    matches_segment = is_article("url", f"/(?:{pattern})/")
    lowercase_url = translate("url", string.ascii_uppercase, string.ascii_lowercase)
    return (
        fetches.select("host", "url")
        .distinct()
        .groupBy("host")
        .agg(
            count("*").alias("urls"),
            count_if(matches_pattern).alias("matched"),
            count_if(matches_pattern & ~matches_segment).alias("matched_off_segment"),
            count_if(~matches_pattern & is_article(lowercase_url, pattern)).alias(
                "missed_by_case"
            ),
        )
    )


def daily_health(fetches: DataFrame, pattern: str = ARTICLE_PATTERN) -> DataFrame:
    """Compute volume, network failures, error pages and the most common error per host and day."""
    group_cols = ["host", "fetch_day"]
    dated_fetches = fetches.withColumn("fetch_day", day("fetched_at"))
    is_error_page = expr("size IS NOT NULL AND http_status >= 400")
    daily_stats = (
        dated_fetches.select(
            "fetch_id",
            *group_cols,
            "url",
            "http_status",
            octet_length("html").alias("size"),
        )
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("fetches"),
            count_distinct("url").alias("urls"),
            count_if(col("size").isNull()).alias("failed"),
            count_if(is_error_page).alias("error_pages"),
            count_if(is_error_page & is_article("url", pattern)).alias("landed_errors"),
            F.sum(zeroifnull("size")).alias("html_bytes"),
        )
    )
    top_errors = (
        dated_fetches.filter("fetch_error IS NOT NULL")
        .groupBy(*group_cols, "fetch_error")
        .agg(count_distinct("fetch_id").alias("times"))
        .groupBy(*group_cols)
        .agg(expr("min_by(fetch_error, struct(-times, fetch_error)) AS top_error"))
    )
    return daily_stats.join(top_errors, group_cols, "left")


def failure_streaks(fetches: DataFrame) -> DataFrame:
    """Return each run of consecutive failed fetches of a URL, with its recovery time."""
    attempts = fetches.select("url", *FETCH_ORDER, col("html").isNull().alias("failed"))
    streaks = consecutive_runs(attempts.distinct(), ["url"], FETCH_ORDER, "failed")
    return streaks.filter("failed").selectExpr(
        "first.fetch_id AS first_fetch_id",
        "url",
        "length AS attempts",
        "first.fetched_at AS first_failed_at",
        "last.fetched_at AS last_failed_at",
        "next.fetched_at AS recovered_at",
    )


def url_filter_coverage(
    spark: SparkSession, data_dir: str, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Report the article pattern's URL matches, misses and false positives per host."""
    return filter_coverage(read_input(spark, data_dir, "page_fetches"), pattern)


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl volume and failures per host and day."""
    return daily_health(read_input(spark, data_dir, "page_fetches"))


def fetch_retry_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the streaks of failed fetch attempts for each URL."""
    return failure_streaks(read_input(spark, data_dir, "page_fetches"))


URL_FILTER_COVERAGE_SQL = """
SELECT host, count(*) AS urls,
       count(*) FILTER (url LIKE '%noticia%') AS matched,
       count(*) FILTER (url LIKE '%noticia%' AND url NOT LIKE '%/noticia/%') AS matched_off_segment,
       count(*) FILTER (url NOT LIKE '%noticia%'
                        AND regexp_matches(url, '[nN][oO][tT][iI][cC][iI][aA]')) AS missed_by_case
FROM (SELECT DISTINCT host, url FROM page_fetches)
GROUP BY host
"""

FETCH_HEALTH_DAILY_SQL = """
WITH once AS (SELECT DISTINCT *, CAST(fetched_at AS DATE) AS fetch_day FROM page_fetches),
errors AS (
    SELECT host, fetch_day, fetch_error AS top_error FROM once WHERE fetch_error IS NOT NULL
    GROUP BY host, fetch_day, fetch_error
    QUALIFY row_number() OVER (PARTITION BY host, fetch_day ORDER BY count(*) DESC, fetch_error) = 1
)
SELECT host, fetch_day, count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) - count(html) AS failed,
       count(html) FILTER (http_status >= 400) AS error_pages,
       count(html) FILTER (http_status >= 400 AND url LIKE '%noticia%') AS landed_errors,
       CAST(coalesce(sum(strlen(html)), 0) AS BIGINT) AS html_bytes, top_error
FROM once LEFT JOIN errors USING (host, fetch_day)
GROUP BY host, fetch_day, top_error
"""

FETCH_RETRY_RUNS_SQL = """
WITH numbered AS (
    SELECT *, count(html) OVER in_order AS streak, lead(fetched_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT * FROM page_fetches)
    WINDOW in_order AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, url, count(*) AS attempts,
       min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
       last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM numbered WHERE html IS NULL
GROUP BY url, streak
"""
