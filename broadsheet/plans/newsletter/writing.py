"""Render selected articles as a markdown newsletter, or build an LLM prompt to generate one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    format_string,
    length,
    lit,
    lower,
    replace,
    to_json,
    transform,
    translate,
)

from broadsheet.functions.text import total_length
from broadsheet.operators.day_ranges import RANGE_COLUMNS, RowSelector, best_per_range
from broadsheet.operators.joins import semi_join
from broadsheet.plans.newsletter.selection import (
    ITEMS_PER_ISSUE,
    collect_items,
    make_top_n_selector,
    join_range_results,
    resolve_date_ranges,
    build_shortlists,
)
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.inputs import TEXT_FIELDS, read_input
from broadsheet.sources.tables import KeyedTable

# Markdown syntax for the issue header, item titles and the separator between items.
HEADER_PREFIX = "## "
ITEM_PREFIX = "### "
SEPARATOR = "---"

# Takes issues with an `items` column and returns the same rows with a `markdown` column added.
Writer = Callable[[DataFrame], DataFrame]


class NewsUnavailable(ValueError):
    """Raised when the news table cannot be read."""


def header() -> Column:
    """Build an issue's header line from the slash-separated titles of its `items`."""
    titles = translate(array_join("items.title", " / "), "\r\n", "  ")
    return concat(lit(HEADER_PREFIX), titles)


def by_template(issues: DataFrame) -> DataFrame:
    """Render `markdown` without a model: each item's title, summary and small-print source line."""

    def render_item(article: Column) -> Column:
        fields = (article["title"], article["resume"], lower(article["origin"]))
        return format_string(f"{ITEM_PREFIX}%s\n\n%s  \n<sub>%s</sub>", *fields)

    body = array_join(transform("items", render_item), f"\n\n{SEPARATOR}\n\n")
    return issues.withColumn("markdown", concat_ws("\n\n", header(), body))


def instructions(size: int = ITEMS_PER_ISSUE) -> str:
    """Return the model instructions that precede the articles in the prompt."""
    return (
        f"Write a newsletter in markdown with the {size} most relevant and striking of the articles"
        " below, in their language, and reply with nothing else.\n"
        f"Open with one short header line: '{HEADER_PREFIX}' and the items' titles joined by ' / '.\n"
        f"Give each item its title after '{ITEM_PREFIX}', then its summary and, one line below, its"
        " source in lower case and small print.\n"
        f"Put a line '{SEPARATOR}' between items. Use no bullet points and no field labels.\n\n"
    )


def payload() -> Column:
    """Serialize `items` as a JSON array, escaping '<' so articles cannot close the prompt's tag."""
    articles = expr(
        "transform(items, a -> struct(a.id AS id, a.title AS title,"
        " a.origin AS origin, a.resume AS description, a.transcription AS transcription,"
        " a.collected_at AS date))"
    )
    articles_json = to_json(
        articles, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return replace(articles_json, lit("<"), lit(r"\u003c"))


def wrap_in_tags(payload_col: Column | str) -> Column:
    """Wrap a payload in `<News>` tags to delimit it from the instructions."""
    return concat(lit("<News>"), payload_col, lit("</News>"))


def build_prompts(
    requests: DataFrame, news: DataFrame, size: int = ITEMS_PER_ISSUE
) -> DataFrame:
    """Build each request's `payload` of its top `size` articles and the `prompt` containing it.

    Articles are ranked without their text columns, and payloads are built once per distinct range.
    """
    ranges = resolve_date_ranges(requests)
    candidates = news.select(
        "id", "collected_at", length("resume").alias("resume_length")
    )
    selector = make_top_n_selector([desc("collected_at"), desc("resume_length")], size)
    selected = best_per_range(ranges, candidates, "collected_at", selector)
    selected_ids = materialize(selected.select(*RANGE_COLUMNS, "place", "id"))
    articles = selected_ids.join(semi_join(news, selected_ids.select("id")), "id")
    payloads = collect_items(articles, RANGE_COLUMNS).select(
        *RANGE_COLUMNS,
        F.size("items").alias("item_count"),
        total_length(*(concat_ws("", f"items.{name}") for name in TEXT_FIELDS)).alias(
            "text_chars"
        ),
        payload().alias("payload"),
    )
    return (
        join_range_results(ranges, payloads)
        .drop(*RANGE_COLUMNS)
        .fillna({"item_count": 0, "text_chars": 0, "payload": "[]"})
        .withColumn("prompt", concat(lit(instructions()), wrap_in_tags("payload")))
    )


def compose_newsletters(
    requests: DataFrame,
    news: DataFrame,
    choose: RowSelector | None = None,
    write: Writer = by_template,
) -> DataFrame:
    """Build one newsletter per request, with `item_count`, `news_ids`, `header` and `markdown`.

    Each distinct range is rendered once and shared by its requests. Ranges without news get null text.
    """
    if choose is None and write is by_template:
        news = news.drop("transcription")
    ranges = resolve_date_ranges(requests)
    summary_cols = {
        "item_count": F.size("items"),
        "news_ids": array_join(col("items.id").cast("array<string>"), ","),
        "header": header(),
    }
    issues = (
        write(build_shortlists(ranges, news, choose))
        .withColumns(summary_cols)
        .drop("items")
    )
    return join_range_results(ranges, issues).fillna({"item_count": 0})


class NewsletterTable(KeyedTable):
    """Table of newsletters keyed by `request_id`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "request_id bigint, item_count int, news_ids string, header string, markdown string"
        super().__init__(spark, path, schema, key=["request_id"])

    def build(
        self,
        requests: DataFrame,
        news: DataFrame,
        choose: RowSelector | None = None,
        write: Writer = by_template,
    ) -> DataFrame:
        """Build, upsert and return a newsletter for each request."""
        return self.upsert(compose_newsletters(requests, news, choose, write))


def read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `news` input table, raising `NewsUnavailable` if it is missing."""
    try:
        return read_input(spark, data_dir, "news")
    except AnalysisException as error:
        raise NewsUnavailable(f"Cannot read the news table in {data_dir}.") from error


def newsletter_build(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    choose: RowSelector | None = None,
    write: Writer = by_template,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Build and store a newsletter for each request.

    `requests` defaults to all recorded requests; see `create_single_request` for an ad hoc one.
    """
    news = read_news(spark, data_dir)
    if requests is None:
        requests = read_input(spark, data_dir, "newsletter_requests")
    newsletters = NewsletterTable(
        spark, output_path or new_work_dir(spark, "newsletters")
    )
    return newsletters.build(requests, news, choose, write)


def newsletter_payload(
    spark: SparkSession, data_dir: str, size: int = ITEMS_PER_ISSUE
) -> DataFrame:
    """Build the LLM prompt for each request from its shortlisted articles."""
    requests = read_input(spark, data_dir, "newsletter_requests")
    return build_prompts(requests, read_input(spark, data_dir, "news"), size)
