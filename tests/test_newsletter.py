"""Tests for newsletter generation, standalone and as the final stage of the pipeline."""

from __future__ import annotations

import json
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, raise_error

from broadsheet.plans.end_to_end import NewsPipeline, crawl_to_newsletter
from broadsheet.plans.newsletter import hosted, selection, writing
from broadsheet.sources.hosted_model import HostedModel, RetryPolicy
from broadsheet.sources.inputs import read_input
from tests import by_hand
from tests.by_hand import group_by
from tests.odd_rows import make_article_row, make_fetch_row, make_request_row
from tests.support import (
    assert_rows_equal,
    create_input_df,
    get_physical_plan,
    read_files,
)

TODAY = date(2025, 3, 9)


@pytest.fixture(scope="module")
def shortlists(data):
    news_by_id = {row["id"]: row for row in data["news"]}
    articles_by_request = {row["request_id"]: [] for row in data["newsletter_requests"]}
    for request_id, _, news_id, *_ in sorted(data.sql(selection.NEWSLETTER_TOP7_SQL)):
        articles_by_request[request_id].append(news_by_id[news_id])
    return articles_by_request


def test_newsletters_match_template(spark, data, shortlists):
    expected = []
    for request_id, items in shortlists.items():
        header = "## " + " / ".join(a["title"] for a in items).replace(
            "\r", " "
        ).replace("\n", " ")
        template = "### {title}\n\n{resume}  \n<sub>{source}</sub>"
        sections = (
            template.format(**item, source=item["origin"].lower()) for item in items
        )
        markdown = header + "\n\n" + "\n\n---\n\n".join(sections)
        text_fields = (
            (",".join(str(a["id"]) for a in items), header, markdown)
            if items
            else [None] * 3
        )
        expected.append((request_id, len(items), *text_fields))
    assert_rows_equal(writing.newsletter_build(spark, data.dir), expected)


def test_rerun_overwrites_only_matching_requests(spark, out):
    rows = [
        make_article_row("b", "2025-03-08", id=1),
        make_article_row("a", "2025-03-02", id=2),
    ]
    news_df = create_input_df(spark, "news", rows)
    newsletters = writing.NewsletterTable(spark, out)
    for request_id in (1, 2):
        newsletters.build(
            selection.create_single_request(spark, TODAY, None, None, request_id),
            news_df,
        )
    newsletters.build(
        selection.create_single_request(spark, TODAY, None, None, 2),
        news_df,
        choose=selection.make_top_n_selector(["title"], size=1),
        write=lambda issues_df: issues_df.withColumn("markdown", lit("own")),
    )
    stored_df = newsletters.read().selectExpr(
        "request_id", "news_ids", "markdown = 'own'"
    )
    assert_rows_equal(stored_df, [(1, "1,2", False), (2, "2", True)])


def test_request_date_filter_is_pushed_down(spark, data):
    request_df = selection.create_single_request(spark, TODAY, None, None)
    selected_df = selection.select_top_articles(
        request_df, read_input(spark, data.dir, "news")
    )
    assert "GreaterThanOrEqual(collected_at,2025-03-02" in get_physical_plan(
        selected_df
    )


def test_missing_news_table_raises_clear_error(spark, out):
    with pytest.raises(writing.NewsUnavailable, match="Cannot read the news table"):
        writing.newsletter_build(spark, out)


def test_payload_round_trips_article_text(spark, data, shortlists):
    rows = writing.newsletter_payload(spark, data.dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(shortlists)
    for row in rows:
        items = shortlists[row.request_id]
        assert row.item_count == len(items)
        assert row.text_chars == sum(
            len(item[name]) for item in items for name in by_hand.FIELDS
        )
        assert row.prompt == f"{writing.instructions()}<News>{row.payload}</News>"
        assert row.prompt.count("News>") - row.payload.count("u003c/News>") == 2
        assert json.loads(row.payload) == [
            {
                **{
                    name: item[name]
                    for name in ("id", "title", "origin", "transcription")
                },
                "description": item["resume"],
                "date": item["collected_at"].isoformat(timespec="microseconds"),
            }
            for item in items
        ]


def test_tournament_selection_finds_top_articles_with_bounded_prompts(spark, out):
    def fake_client(prompt, payload):
        if not prompt.reply_schema:
            return ["## ", "written"]
        candidates = sorted(json.loads(payload), key=lambda entry: entry["title"])
        assert len(candidates) <= 40 and all(
            entry["transcription"] == "t" for entry in candidates
        )
        return [json.dumps({"ids": [-1, *(entry["id"] for entry in candidates)]})]

    rows = [
        make_article_row(f"{n * 37 % 61:02}", f"2025-03-0{3 + n // 55}", id=n)
        for n in range(1, 61)
    ]
    model = HostedModel(spark, fake_client, f"{out}/replies", RetryPolicy(1))
    issues_df = writing.NewsletterTable(spark, f"{out}/newsletters").build(
        create_input_df(
            spark, "newsletter_requests", [make_request_row("2025-03-01", "2025-03-09")]
        ),
        create_input_df(spark, "news", rows),
        hosted.make_model_selector(model, size=3, heat_chars=140),
        hosted.make_model_writer(model),
    )
    expected_ids = ",".join(
        str(row["id"]) for row in sorted(rows, key=lambda row: row["title"])[:3]
    )
    assert_rows_equal(
        issues_df.select("news_ids", "markdown"), [(expected_ids, "## written")]
    )


def test_model_selector_raises_on_too_few_valid_ids(spark, out):
    model = HostedModel(
        spark, lambda *_: ['{"ids": [1, 1, 99]}'], out, RetryPolicy(2, 0)
    )
    news_df = create_input_df(
        spark, "news", [make_article_row("a", "2025-03-08", id=n) for n in (1, 2, 3)]
    )
    with pytest.raises(hosted.ModelUnavailableError):
        hosted.make_model_selector(model, size=2)(
            news_df.withColumn("group", lit(0)), ["group"]
        )


def test_template_writer_prunes_transcription_column(spark, out):
    news_df = create_input_df(
        spark, "news", [make_article_row("a", "2025-03-08")]
    ).repartition(2)
    unreadable_df = news_df.withColumn(
        "transcription", raise_error("title").cast("string")
    )
    request_df = selection.create_single_request(spark, TODAY, None, None)
    assert (
        writing.NewsletterTable(spark, out)
        .build(request_df, unreadable_df)
        .first()
        .header
        == "## a"
    )


def test_new_edition_overwrites_only_affected_weeks(spark, out):
    for edition in ("2025-03-03", "2025-03-10"):
        page = make_fetch_row(f"/noticia/{edition}", f"<h1>{edition}</h1><p>r", edition)
        stub_writer = partial(
            DataFrame.withColumn, colName="markdown", col=lit(edition)
        )
        pipeline = NewsPipeline(spark, out, edition, write=stub_writer)
        starts_df = create_input_df(
            spark, "crawl_starts", [{"start_id": 1, "url": page["url"]}]
        )
        pipeline.run(starts_df, create_input_df(spark, "page_fetches", [page]))
    assert (
        pipeline.newsletters.read().filter("markdown = string(week_start)").count() == 2
    )


def test_nothing_is_stored_when_model_writer_refuses(spark, out):
    model = HostedModel(spark, lambda *_: ["No."], f"{out}/replies", RetryPolicy(2, 0))
    newsletters = writing.NewsletterTable(spark, f"{out}/newsletters")
    news_df = create_input_df(spark, "news", [make_article_row("a", "2025-03-08")])
    with pytest.raises(hosted.ModelUnavailableError):
        request_df = selection.create_single_request(spark, TODAY, None, None)
        newsletters.build(request_df, news_df, write=hosted.make_model_writer(model))
    assert not newsletters.exists()


def test_pipeline_resumes_after_last_completed_stage(spark, data, out, monkeypatch):
    def failing_stage(*_):
        raise RuntimeError("out of order")

    starts_df = read_input(spark, data.dir, "crawl_starts")
    fetches_df = read_input(spark, data.dir, "page_fetches")
    pipeline = NewsPipeline(spark, out, extractor=failing_stage)
    with pytest.raises(RuntimeError, match="out of order"):
        pipeline.run(starts_df, fetches_df)
    assert not pipeline.newsletters.exists()

    bodies, articles = (
        by_hand.crawled_bodies(data["crawl_starts"], data["page_fetches"]),
        [],
    )
    for html, (page, *_) in bodies.items():
        title, summary = by_hand.headline_and_lead(html)
        if summary:
            articles.append(
                (by_hand.sha256(html), title, page["host"], summary, page["fetched_at"])
            )
    articles = sorted(sorted(articles), key=lambda a: (a[4], len(a[3])), reverse=True)
    articles_by_week = group_by(
        articles, lambda a: a[4].date() - timedelta(days=a[4].weekday())
    )
    expected = [
        (week, rank, *article, len(group))
        for week, group in articles_by_week.items()
        for rank, article in enumerate(group[:7], 1)
    ]

    monkeypatch.setattr(NewsPipeline, "_crawl", failing_stage)
    assert_rows_equal(crawl_to_newsletter(spark, data.dir, out), expected)
    archived_keys = {
        key for key in read_files(f"{out}/bucket") if key.startswith("processed/")
    }
    assert archived_keys == {f"processed/{article[0]}.html" for article in articles}
    assert pipeline.load.rejected.read().count() == len(bodies) - len(articles)
    assert pipeline.newsletters.read().filter("markdown LIKE '## %'").count() == len(
        articles_by_week
    )
