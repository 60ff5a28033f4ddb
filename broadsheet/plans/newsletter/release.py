"""Publishing of model-generated issues that pass the layout and grounding checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from broadsheet.operators.skew import broadcast_or_salted_join
from broadsheet.plans.newsletter import proofreading
from broadsheet.plans.newsletter.writing import compose_newsletters, read_news
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.inputs import SCHEMAS, read_for_parsing, read_input
from broadsheet.sources.tables import KeyedTable, Table

_ISSUE_SCHEMA = SCHEMAS["newsletter_issues"]
_NEWSLETTER_SCHEMA = (
    "request_id bigint, issues bigint, rejected bigint, outcome string, issue_id bigint,"
    " news_ids string, markdown string"
)


def validate_issues(
    issues: DataFrame, requests: DataFrame, news: DataFrame
) -> DataFrame:
    """Add each issue's rejection `reason` (null if valid) and the `news_ids` of its items.

    The reason is the first layout violation, otherwise 'unknown_item' or 'item_out_of_range'.
    Items are collected only for issues with a valid layout, which bounds the size of each list.
    """
    layout_metrics = proofreading.check_layout(
        issues, "request_id", "written_at", "markdown"
    )
    layout_results = materialize(
        layout_metrics.select(
            *issues.columns, proofreading.first_layout_violation().alias("breach")
        )
    )
    items = proofreading.match_items_to_articles(
        layout_results.filter("breach IS NULL"), requests, news
    )
    ordered_news_ids = sort_array(collect_list(struct("item_no", "news_id")))["news_id"]
    grounding_error = expr(
        "CASE WHEN any(verdict = 'unknown') THEN 'unknown_item'"
        " WHEN any(verdict = 'out_of_range') THEN 'item_out_of_range' END"
    )
    grounding_results = items.groupBy("issue_id").agg(
        array_join(ordered_news_ids.cast("array<string>"), ",").alias("news_ids"),
        grounding_error.alias("untraced"),
    )
    reason = coalesce("breach", "untraced").alias("reason")
    return layout_results.join(grounding_results, "issue_id", "left").select(
        *issues.columns, reason, "news_ids"
    )


class NewsletterPublisher:
    """Maintains one `published` newsletter per request, and its candidate issues, under `path`.

    Each issue is validated once, against the news available at that time, and appended to
    `approved` or, with its rejection reason, to `quarantine`. `published` is derived from these
    two tables, so issues can arrive in one batch, incrementally in any order, or be replayed
    after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.approved = Table(
            spark, f"{path}/approved", f"{_ISSUE_SCHEMA}, news_ids string"
        )
        self.quarantine = Table(
            spark, f"{path}/quarantine", f"{_ISSUE_SCHEMA}, reason string"
        )
        self.published = KeyedTable(
            spark, f"{path}/published", _NEWSLETTER_SCHEMA, ["request_id"]
        )

    def release(self, issues: DataFrame, requests: DataFrame, news: DataFrame) -> None:
        """Validate `issues`, then upsert newsletters for their requests and any unpublished ones.

        The `outcome` is 'model' for the latest valid issue, otherwise 'fallback' for a templated
        newsletter of the range's news, otherwise 'empty'. Issues with no match in `requests` are
        ignored.
        """
        requested_issues = broadcast_or_salted_join(
            issues, requests.select("request_id"), ["request_id"], ["issue_id"]
        )
        validated = materialize(
            validate_issues(self._unjudged(requested_issues), requests, news)
        )
        self.quarantine.append(validated.filter("reason IS NOT NULL"))
        self.approved.append(validated.filter("reason IS NULL"))

        affected_ids = issues.select("request_id").distinct()
        unchanged_ids = (
            self.published.read()
            .select("request_id")
            .join(affected_ids, "request_id", "anti")
        )
        pending_requests = materialize(
            requests.join(unchanged_ids, "request_id", "anti")
        )
        self.published.upsert(self._newsletters(pending_requests, news))

    def _unjudged(self, issues: DataFrame) -> DataFrame:
        issue_ids = issues.select("issue_id")
        approved_ids, quarantined_ids = (
            t.matching(issue_ids).select("issue_id")
            for t in (self.approved, self.quarantine)
        )
        return issues.join(approved_ids.union(quarantined_ids), "issue_id", "anti")

    def _newsletters(self, requests: DataFrame, news: DataFrame) -> DataFrame:
        request_ids = requests.select("request_id")
        latest_issue = F.max(
            struct("written_at", "issue_id", "news_ids", "markdown")
        ).alias("model")
        approved = self.approved.matching(request_ids).groupBy("request_id")
        approved = materialize(approved.agg(count("*").alias("approved"), latest_issue))
        quarantined = self.quarantine.matching(request_ids).groupBy("request_id")
        fallbacks = compose_newsletters(
            requests.join(approved, "request_id", "anti"), news
        )
        return (
            request_ids.join(approved, "request_id", "left")
            .join(quarantined.agg(count("*").alias("rejected")), "request_id", "left")
            .join(fallbacks, "request_id", "left")
            .selectExpr(
                "request_id",
                "zeroifnull(approved) + zeroifnull(rejected) AS issues",
                "zeroifnull(rejected) AS rejected",
                "nvl2(model, 'model', if(item_count > 0, 'fallback', 'empty')) AS outcome",
                "model.issue_id",
                "coalesce(model.news_ids, news_ids) AS news_ids",
                "coalesce(model.markdown, markdown) AS markdown",
            )
        )


def newsletter_release(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the latest valid model-generated issue, or a templated fallback, for each request."""
    publisher = NewsletterPublisher(spark, out or new_work_dir(spark, "release"))
    publisher.release(
        read_for_parsing(spark, data_dir, "newsletter_issues"),
        read_input(spark, data_dir, "newsletter_requests"),
        read_news(spark, data_dir),
    )
    return publisher.published.read()
