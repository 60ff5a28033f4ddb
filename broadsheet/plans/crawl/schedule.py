"""Schedule recrawls of known pages based on how often they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    timestamp_add,
    when,
)

from broadsheet.functions.text import fingerprint
from broadsheet.functions.times import micros_between
from broadsheet.operators.sequences import with_previous
from broadsheet.plans.crawl.links import FETCH_ORDER, filter_fetches_with_body
from broadsheet.sources.inputs import read_input

# Bounds on the recrawl interval, and the initial interval for a page fetched only once.
MIN_RECRAWL_INTERVAL_HOURS = 1
MAX_RECRAWL_INTERVAL_HOURS = 30 * 24
INITIAL_RECRAWL_INTERVAL_HOURS = 24

_HOUR_US = 3_600_000_000


def compute_recrawl_times(fetches: DataFrame) -> DataFrame:
    """Count each URL's successful `visits` and content `changes`, and compute its next fetch time.

    The recrawl interval is the observation period divided by the change count. The count is
    smoothed by adding 0.5, so the interval of an unchanged page is twice its observation period.
    """
    successful_fetches = filter_fetches_with_body(fetches).filter("http_status = 200")
    visits = successful_fetches.select(
        "url", *FETCH_ORDER, fingerprint("html").alias("content")
    ).distinct()
    visits_with_previous = with_previous(visits, ["url"], FETCH_ORDER, ["content"])
    history = visits_with_previous.groupBy("url").agg(
        count("*").alias("visits"),
        count_if(col("content") != col("previous.content")).alias("changes"),
        F.max("fetched_at").alias("last_visit_at"),
        micros_between(F.min("fetched_at"), F.max("fetched_at")).alias("watched_us"),
    )
    hours_per_change = expr(f"2 * watched_us DIV (2 * changes + 1) DIV {_HOUR_US}")
    clamped_hours = least(
        greatest(hours_per_change, lit(MIN_RECRAWL_INTERVAL_HOURS)),
        lit(MAX_RECRAWL_INTERVAL_HOURS),
    )
    interval_hours = when(col("visits") == 1, INITIAL_RECRAWL_INTERVAL_HOURS).otherwise(
        clamped_hours
    )
    return (
        history.withColumn("pause_hours", interval_hours.cast("int"))
        .withColumn("due_at", timestamp_add("HOUR", "pause_hours", "last_visit_at"))
        .drop("watched_us")
    )


def recrawl_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's next fetch time, scheduling frequently changing pages sooner."""
    return compute_recrawl_times(read_input(spark, data_dir, "page_fetches"))


RECRAWL_SCHEDULE_SQL = """
WITH visits AS (
    SELECT *, html <> lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS changed
    FROM (SELECT DISTINCT * FROM page_fetches WHERE http_status = 200 AND html IS NOT NULL)
), history AS (
    SELECT url, count(*) AS visits, count(*) FILTER (changed) AS changes,
           max(fetched_at) AS last_visit_at,
           epoch(max(fetched_at) - min(fetched_at)) / 3600 AS watched_hours
    FROM visits GROUP BY url
)
SELECT url, visits, changes, last_visit_at,
       CAST(if(visits = 1, 24, least(greatest(floor(watched_hours / (changes + 0.5)), 1), 720))
            AS INT) AS pause_hours,
       last_visit_at + to_hours(pause_hours) AS due_at
FROM history
"""
