"""Select articles for the requested date ranges.

Results are computed once per distinct range from calendar-based pre-aggregates (see
`operators.day_ranges`), and the news table is scanned once regardless of the number of requests.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    inline,
    length,
    lit,
    sort_array,
    struct,
)

from broadsheet.functions.text import normalize_for_matching, total_length
from broadsheet.functions.times import day, timestamp_literal, week_start
from broadsheet.operators import day_ranges
from broadsheet.operators.day_ranges import (
    DEFAULT_DAYS_BACK,
    RANGE_COLUMNS,
    RowSelector,
)
from broadsheet.operators.ranking import top_k
from broadsheet.operators.skew import salted_join
from broadsheet.sources.inputs import TEXT_FIELDS, read_input

ITEMS_PER_ISSUE = 7


def make_top_n_selector(
    order_by: Sequence[Column | str] = (), size: int = ITEMS_PER_ISSUE
) -> RowSelector:
    """Return a selector for the top `size` articles in each group.

    The default order is newest first, then longest summary. Ties are broken by the lowest id.
    """
    order_by = order_by or [desc("collected_at"), length("resume").desc()]
    return lambda articles, keys: top_k(articles, keys, [*order_by, "id"], size)


def make_distinct_selector(
    distinct_col: str, size: int = ITEMS_PER_ISSUE
) -> RowSelector:
    """Return a selector like `make_top_n_selector` that first deduplicates on `distinct_col`."""
    deduplicate = make_top_n_selector(size=1)
    select_top_n = make_top_n_selector(size=size)
    return lambda articles, keys: select_top_n(
        deduplicate(articles, [*keys, distinct_col]), keys
    )


def create_single_request(
    spark: SparkSession,
    today: date,
    start: date | None,
    end: date | None,
    request_id: int = 0,
) -> DataFrame:
    """Create a one-row requests DataFrame. Missing bounds are defaulted by `resolve_date_ranges`."""
    bounds = {"start_date": start, "end_date": end}
    return spark.range(request_id, request_id + 1).select(
        col("id").alias("request_id"),
        timestamp_literal(today).alias("requested_at"),
        *(lit(bound).cast("date").alias(name) for name, bound in bounds.items()),
    )


def resolve_date_ranges(requests: DataFrame) -> DataFrame:
    """Return each request's `first_day` and `last_day`.

    They default to one week before the request date and the request date, respectively.
    """
    request_date = day("requested_at")
    return requests.select(
        "request_id",
        coalesce("start_date", date_sub(request_date, DEFAULT_DAYS_BACK)).alias(
            "first_day"
        ),
        coalesce("end_date", request_date).alias("last_day"),
    )


def collect_items(selected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group's articles into an `items` array sorted by `place`. Assumes small groups."""
    fields = [name for name in selected.columns if name not in (*keys, "place")]
    items = sort_array(collect_list(struct("place", *fields)))
    return selected.groupBy(*keys).agg(items.alias("items"))


def build_shortlists(
    ranges: DataFrame, news: DataFrame, choose: RowSelector | None = None
) -> DataFrame:
    """Return the selected `items` for each distinct date range that has news."""
    selected = day_ranges.best_per_range(
        ranges, news, "collected_at", choose or make_top_n_selector()
    )
    return collect_items(selected, RANGE_COLUMNS)


def join_range_results(
    ranges: DataFrame, range_results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-range results to requests. The join is salted because a few ranges dominate."""
    return salted_join(ranges, range_results, RANGE_COLUMNS, ["request_id"], how)


def select_top_articles(
    requests: DataFrame, news: DataFrame, choose: RowSelector | None = None
) -> DataFrame:
    """Return one row per request and selected article, with its `place` and the `news` columns."""
    ranges = resolve_date_ranges(requests)
    shortlists = join_range_results(
        ranges, build_shortlists(ranges, news, choose), "inner"
    )
    return shortlists.select("request_id", inline("items"))


def compute_range_coverage(requests: DataFrame, news: DataFrame) -> DataFrame:
    """Compute article, distinct origin and character counts and the latest timestamp per request."""
    ranges = resolve_date_ranges(requests)
    totals = day_ranges.totals_per_range(
        ranges,
        news,
        "collected_at",
        articles=(F.sum, lit(1)),
        text_chars=(F.sum, total_length(*TEXT_FIELDS)),
        newest_at=(F.max, "collected_at"),
    )
    origin_counts = day_ranges.distinct_per_range(
        ranges, news, "collected_at", "origin", "origins"
    )
    return (
        join_range_results(ranges, totals.join(origin_counts, list(RANGE_COLUMNS)))
        .fillna(0)
        .select(*ranges.columns, "articles", "origins", "text_chars", "newest_at")
    )


def rank_weekly_stories(news: DataFrame, size: int = ITEMS_PER_ISSUE) -> DataFrame:
    """Return each week's top `size` stories by outlet count, grouping articles by normalized title."""
    sort_key = struct("collected_at", "id", "title")
    stories = (
        news.filter("collected_at IS NOT NULL")
        .withColumns(
            {
                "week_start": week_start("collected_at"),
                "story": normalize_for_matching("title"),
            }
        )
        .groupBy(
            "week_start", "story", normalize_for_matching("origin").alias("outlet")
        )
        .agg(count("*").alias("articles"), F.min(sort_key).alias("first"))
        .groupBy("week_start", "story")
        .agg(
            count_if(col("outlet") != "").alias("outlets"),
            F.sum("articles").alias("articles"),
            F.min("first").alias("first"),
        )
        .filter("story <> ''")
        .selectExpr(
            "week_start", "first.id AS news_id", "first.title", "outlets", "articles"
        )
    )
    order_by = [desc("outlets"), desc("articles"), "news_id"]
    top_stories = top_k(stories, ["week_start"], order_by, size)
    return top_stories.select(
        "week_start", "place", "news_id", "title", "outlets", "articles"
    )


def newsletter_top7(
    spark: SparkSession, data_dir: str, choose: RowSelector | None = None
) -> DataFrame:
    """Return the top seven articles for each requested date range."""
    news = read_input(spark, data_dir, "news")
    requests = read_input(spark, data_dir, "newsletter_requests")
    selected = select_top_articles(
        requests, news if choose else news.drop("transcription"), choose
    )
    selected = selected.withColumnRenamed("id", "news_id")
    return selected.select(
        "request_id", "place", "news_id", "title", "origin", "collected_at"
    )


def newsletter_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news volume per requested range, which indicates the untruncated prompt size."""
    requests = read_input(spark, data_dir, "newsletter_requests")
    return compute_range_coverage(requests, read_input(spark, data_dir, "news"))


def newsletter_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven stories published by the most outlets each week."""
    return rank_weekly_stories(read_input(spark, data_dir, "news"))


ELIGIBLE_NEWS_SQL = """
SELECT *, row_number() OVER (
           PARTITION BY request_id ORDER BY collected_at DESC, length(resume) DESC, id) AS place
FROM (SELECT request_id, coalesce(start_date, CAST(requested_at AS DATE) - 7) AS first_day,
             coalesce(end_date, CAST(requested_at AS DATE)) AS last_day
      FROM newsletter_requests)
LEFT JOIN news ON collected_at BETWEEN first_day AND last_day + TIME '23:59:59'
"""

NEWSLETTER_TOP7_SQL = f"""
SELECT request_id, CAST(place AS INT) AS place, id AS news_id, title, origin, collected_at
FROM ({ELIGIBLE_NEWS_SQL}) WHERE place <= 7 AND id IS NOT NULL
"""

NEWSLETTER_REQUEST_COVERAGE_SQL = f"""
SELECT request_id, first_day, last_day, count(id) AS articles, count(DISTINCT origin) AS origins,
       CAST(coalesce(sum(length(title || origin || resume || transcription)), 0) AS BIGINT)
       AS text_chars, max(collected_at) AS newest_at
FROM ({ELIGIBLE_NEWS_SQL}) GROUP BY ALL
"""

NEWSLETTER_TOP_STORIES_SQL = r"""
WITH named AS (
    SELECT *, lower(trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' ')) AS story,
           lower(trim(regexp_replace(origin, '[ \t\r\n]+', ' ', 'g'), ' ')) AS outlet
    FROM news WHERE collected_at IS NOT NULL
), stories AS (
    SELECT CAST(date_trunc('week', collected_at) AS DATE) AS week_start,
           first(id ORDER BY collected_at, id) AS news_id,
           first(title ORDER BY collected_at, id) AS title,
           count(DISTINCT nullif(outlet, '')) AS outlets, count(*) AS articles
    FROM named WHERE story <> '' GROUP BY week_start, story
)
SELECT week_start, CAST(row_number() OVER (
           PARTITION BY week_start ORDER BY outlets DESC, articles DESC, news_id) AS INT) AS place,
       news_id, title, outlets, articles
FROM stories QUALIFY place <= 7
"""
