"""Reader-facing and editorial queries over stored articles."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, lit, unix_date

from broadsheet.functions.text import outlet
from broadsheet.functions.times import day, timestamp_literal
from broadsheet.operators.day_ranges import DEFAULT_DAYS_BACK
from broadsheet.operators.ranking import number_in_order
from broadsheet.operators.skew import salted_join, with_group_totals
from broadsheet.sources.inputs import read_input


def filter_articles_by_date(
    news: DataFrame, first_day: date, last_day: date, until_midnight: bool = False
) -> DataFrame:
    """Return articles from 00:00:00 on `first_day` to 23:59:59 on `last_day`, aliased for display.

    Set `until_midnight` to also include the fractional second after 23:59:59.
    """
    end_time = time.max if until_midnight else time(23, 59, 59)
    bounds = timestamp_literal(first_day), timestamp_literal(
        datetime.combine(last_day, end_time)
    )
    filtered = news.filter(col("collected_at").between(*bounds))
    return filtered.selectExpr(
        "id",
        "title",
        "origin",
        "resume AS description",
        "transcription",
        "collected_at AS date",
    )


def aggregate_daily_by_outlet(
    news: DataFrame, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Count articles and distinct titles per day and outlet, with daily share and rolling total."""
    counts = (
        news.filter("collected_at IS NOT NULL")
        .groupBy(
            day("collected_at").alias("collected_day"), outlet("origin").alias("outlet")
        )
        .agg(count("*").alias("articles"), count_distinct("title").alias("titles"))
    )
    outlet_window = Window.partitionBy("outlet").orderBy(unix_date("collected_day"))
    with_totals = with_group_totals(
        counts, ["collected_day"], ["outlet"], of_day=(F.sum, "articles")
    )
    return with_totals.select(
        *counts.columns,
        (col("articles") / col("of_day")).alias("day_share"),
        F.sum("articles")
        .over(outlet_window.rangeBetween(-days_back, 0))
        .alias("trailing_articles"),
    )


def with_lead_image(news: DataFrame, images: DataFrame) -> DataFrame:
    """Add each article's image count and lead image, choosing the least reused to avoid logos."""
    image_refs = images.selectExpr("news_id AS id", "url", "id AS image_id")
    distinct_images = (
        salted_join(image_refs, news.select("id"), ["id"], ["image_id"], "semi")
        .groupBy("id", "url")
        .agg(F.min("image_id").alias("image_id"))
    )
    lead_images = (
        with_group_totals(distinct_images, ["url"], ["id"], uses=(F.sum, lit(1)))
        .groupBy("id")
        .agg(
            count("*").alias("image_count"),
            expr("min(struct(uses, image_id, url)) AS lead"),
        )
        .selectExpr(
            "id", "image_count", "lead.url AS lead_url", "lead.uses AS lead_uses"
        )
    )
    return news.join(lead_images, "id", "left").fillna({"image_count": 0})


def news_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 23),
) -> DataFrame:
    """Return the stored articles in a date range, ranked newest first in the `place` column."""
    articles = filter_articles_by_date(
        read_input(spark, data_dir, "news"), first_day, last_day
    )
    return number_in_order(articles, "place", [desc("date"), "id"])


def news_last_7_days(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return articles in the default lookback. `today` defaults to the latest article's date."""
    news = read_input(spark, data_dir, "news")
    today = today or news.agg(day(F.max("collected_at"))).first()[0] or date.max
    return filter_articles_by_date(
        news, today - timedelta(days=DEFAULT_DAYS_BACK), today
    )


def news_daily_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's article counts per day and over the default newsletter range."""
    return aggregate_daily_by_outlet(read_input(spark, data_dir, "news"))


def news_with_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored article with its lead image, if any."""
    news = read_input(spark, data_dir, "news").select("id", "title")
    return with_lead_image(news, read_input(spark, data_dir, "news_images"))


NEWS_RANGE_SQL = """
SELECT id, title, origin, resume AS description, transcription, collected_at AS date,
       row_number() OVER (ORDER BY collected_at DESC, id) AS place
FROM news WHERE collected_at BETWEEN '2025-03-10 00:00:00' AND '2025-03-23 23:59:59'
"""

NEWS_LAST_7_DAYS_SQL = """
SELECT id, title, origin, resume AS description, transcription, collected_at AS date
FROM (SELECT *, CAST(max(collected_at) OVER () AS DATE) AS today FROM news)
WHERE collected_at BETWEEN today - 7 AND today + TIME '23:59:59'
"""

NEWS_DAILY_BY_ORIGIN_SQL = """
WITH counts AS (
    SELECT CAST(collected_at AS DATE) AS collected_day, lower(trim(origin, ' ')) AS outlet,
           count(*) AS articles, count(DISTINCT title) AS titles
    FROM news WHERE collected_at IS NOT NULL GROUP BY ALL
)
SELECT *, articles / sum(articles) OVER (PARTITION BY collected_day) AS day_share,
       CAST(sum(articles) OVER (PARTITION BY outlet ORDER BY collected_day
                                RANGE INTERVAL 7 DAYS PRECEDING) AS BIGINT) AS trailing_articles
FROM counts
"""

NEWS_WITH_IMAGES_SQL = """
WITH pictures AS (
    SELECT news_id, url, min(id) AS image_id, count(*) OVER (PARTITION BY url) AS uses
    FROM news_images WHERE news_id IN (SELECT id FROM news) GROUP BY news_id, url
)
SELECT id, title, count(url) AS image_count, first(url ORDER BY uses, image_id) AS lead_url,
       min(uses) AS lead_uses
FROM news LEFT JOIN pictures ON news_id = id GROUP BY id, title
"""
