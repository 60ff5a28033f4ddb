"""Tests for publishing model-generated newsletters. The issues defined here are synthetic."""

from __future__ import annotations

from broadsheet.plans.newsletter.proofreading import (
    ISSUE_ITEM_GROUNDING_SQL,
    ISSUE_LAYOUT_CHECK_SQL,
)
from broadsheet.plans.newsletter.release import NewsletterPublisher, newsletter_release
from broadsheet.plans.newsletter.writing import newsletter_build
from tests.odd_rows import make_article_row, make_request_row
from tests.support import assert_rows_equal, parse_timestamp, create_input_df

MON, TUE = "2025-03-03", "2025-03-04"


def make_issue_row(issue_id, request_id, written_at, *titles, source="odd"):
    items = "\n---\n".join(f"### {title}\nSummary\n{source}" for title in titles)
    metadata = {
        "issue_id": issue_id,
        "request_id": request_id,
        "written_at": parse_timestamp(written_at),
    }
    return metadata | {"markdown": f"## News\n{items}" if titles else None}


def test_publishes_latest_valid_issue_regardless_of_arrival_order(spark, out):
    articles = [
        make_article_row("A", MON, id=1),
        make_article_row("B", MON, id=2),
        make_article_row("Old", "2025-01-01", id=3),
    ]
    requests = [
        make_request_row(MON, MON, 1),
        make_request_row(MON, MON, 2),
        make_request_row(TUE, MON, 3),
    ]
    news_df = create_input_df(spark, "news", articles)
    requests_df = create_input_df(spark, "newsletter_requests", requests)
    first = make_issue_row(1, 1, MON, "A")
    latest_valid = make_issue_row(3, 1, TUE, "b", "A", "B")
    late = [
        make_issue_row(2, 1, TUE, "A"),
        make_issue_row(4, 1, TUE, "A", "Invented"),
        make_issue_row(5, 99, TUE, "A"),
    ]
    invalid = [
        make_issue_row(6, 2, MON),
        make_issue_row(7, 2, MON, "A", "Old"),
        make_issue_row(8, 2, MON, "A", source="Odd"),
    ]

    publisher = NewsletterPublisher(spark, out)
    for batch, expected_id in (
        ([first, *invalid], 1),
        ([latest_valid], 3),
        ([first, *late, *invalid], 3),
    ):
        publisher.release(
            create_input_df(spark, "newsletter_issues", batch), requests_df, news_df
        )
        published = sorted(publisher.published.read().collect())
        assert published[0].issue_id == expected_id

    assert published[0] == (1, 4, 1, "model", 3, "2,1,2", latest_valid["markdown"])
    assert published[1][:6] == (2, 3, 3, "fallback", None, "1,2")
    assert published[1].markdown.startswith("## A / B\n")
    assert published[2:] == [(3, 0, 0, "empty", None, None, None)]
    expected_reasons = [
        (4, "unknown_item"),
        (6, "no_header"),
        (7, "item_out_of_range"),
        (8, "bad_source"),
    ]
    assert_rows_equal(
        publisher.quarantine.read().select("issue_id", "reason"), expected_reasons
    )


def test_release_matches_layout_and_grounding_checks_on_recorded_issues(spark, data):
    valid_ids = {
        issue_id for issue_id, *_, passed in data.sql(ISSUE_LAYOUT_CHECK_SQL) if passed
    }
    items = sorted(data.sql(ISSUE_ITEM_GROUNDING_SQL))
    valid_ids -= {
        issue_id for issue_id, _, _, status, _ in items if status != "in_range"
    }
    expected = []
    for fallback in newsletter_build(spark, data.dir).collect():
        issues = [
            issue
            for issue in data["newsletter_issues"]
            if issue["request_id"] == fallback.request_id
        ]
        valid_issues = [issue for issue in issues if issue["issue_id"] in valid_ids]
        result = (
            "fallback" if fallback.item_count else "empty",
            None,
            fallback.news_ids,
            fallback.markdown,
        )
        if valid_issues:
            latest = max(
                valid_issues, key=lambda issue: (issue["written_at"], issue["issue_id"])
            )
            news_ids = ",".join(
                str(item[-1]) for item in items if item[0] == latest["issue_id"]
            )
            result = ("model", latest["issue_id"], news_ids, latest["markdown"])
        expected.append(
            (fallback.request_id, len(issues), len(issues) - len(valid_issues), *result)
        )
    assert {row[3] for row in expected} == {"model", "fallback", "empty"}
    assert_rows_equal(newsletter_release(spark, data.dir), expected)
