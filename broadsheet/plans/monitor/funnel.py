"""Daily volume at each stage of the pipeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PENDING_PREFIX,
    is_page_file,
    has_prefix,
)
from broadsheet.functions.times import day
from broadsheet.plans.crawl.links import filter_article_fetches
from broadsheet.plans.landing.inventory import VISIBLE_FILES_SQL
from broadsheet.sources.inputs import read_input


def build_daily_funnel(
    fetches: DataFrame, objects: DataFrame, calls: DataFrame, news: DataFrame
) -> DataFrame:
    """Count articles fetched, landed, sent to the model and stored per day, plus the file backlog.

    Each of the four tables is aggregated to one row per day before the join.
    """

    def aggregate_by_day(
        df: DataFrame, timestamp_col: str, **aggregations
    ) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
        return df.groupBy(day(timestamp_col).alias("report_day")).agg(*agg_exprs)

    fetched = filter_article_fetches(fetches)
    landed = objects.filter(is_page_file(PENDING_PREFIX, ARCHIVE_PREFIX))
    pending_count = count_if(has_prefix(PENDING_PREFIX))
    stages = [
        aggregate_by_day(
            fetched, "fetched_at", article_fetches=count_distinct("fetch_id")
        ),
        aggregate_by_day(
            landed, "modified_at", files_landed=count("*"), left=pending_count
        ),
        aggregate_by_day(calls, "called_at", files_called=count_distinct("file_name")),
        aggregate_by_day(
            news.filter("collected_at IS NOT NULL"),
            "collected_at",
            news_stored=count("*"),
        ),
    ]
    daily_counts = reduce(
        lambda left, right: left.join(right, "report_day", "full"), stages
    ).fillna(0)
    return daily_counts.withColumn(
        "backlog", F.sum("left").over(Window.orderBy("report_day"))
    ).drop("left")


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume from fetch to storage, with the backlog of pending files."""
    table_names = ("page_fetches", "bucket_objects", "model_calls", "news")
    return build_daily_funnel(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


DAILY_FUNNEL_SQL = f"""
WITH marks(stage, report_day, item) AS (
    SELECT 'fetch', CAST(fetched_at AS DATE), CAST(fetch_id AS VARCHAR) FROM page_fetches
    WHERE html IS NOT NULL AND url LIKE '%noticia%'
    UNION SELECT folder, CAST(modified_at AS DATE), file_name FROM ({VISIBLE_FILES_SQL})
    WHERE file_name LIKE '%.html'
    UNION SELECT 'call', CAST(called_at AS DATE), file_name FROM model_calls
    UNION SELECT 'news', CAST(collected_at AS DATE), CAST(id AS VARCHAR) FROM news
    WHERE collected_at IS NOT NULL
)
SELECT report_day, count(*) FILTER (stage = 'fetch') AS article_fetches,
       count(*) FILTER (stage LIKE '%processed') AS files_landed,
       count(*) FILTER (stage = 'call') AS files_called,
       count(*) FILTER (stage = 'news') AS news_stored,
       CAST(sum(count(*) FILTER (stage = 'unprocessed')) OVER (ORDER BY report_day) AS BIGINT)
       AS backlog
FROM marks GROUP BY report_day
"""
