"""Tests for loading, rebuilding and cleaning the news table."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, lit, raise_error, when

from broadsheet.plans.extraction.extractors import by_headings
from broadsheet.plans.extraction.replies import read_validated_calls
from broadsheet.plans.news import reading, rebuild
from broadsheet.plans.news.load import NewsLoad, batch_news_load
from broadsheet.plans.news.store import NewsTable, RejectedFiles
from broadsheet.sources.bucket import Bucket
from tests import by_hand
from tests.odd_rows import make_article_row, make_object_row
from tests.support import assert_rows_equal, create_input_df, read_files, write_files

PAGE = b"<h1>Title</h1><p>Lead"


def test_batch_load(spark, data, out):
    records = by_hand.get_latest_valid_records(
        data["model_calls"], data["reply_chunks"]
    )
    attempted_files = {call["file_name"] for call in data["model_calls"]}
    expected = []
    for page in by_hand.page_files(data["bucket_objects"], "unprocessed"):
        name = page["name"]
        text_length = len(by_hand.page_text(page["html"]))
        if name in records:
            expected.append(
                (name, text_length, "loaded", *records[name], f"processed/{name}")
            )
        else:
            outcome = "rejected" if name in attempted_files else "waiting"
            expected.append(
                (name, text_length, outcome, *[None] * 4, page["object_key"])
            )
    assert_rows_equal(batch_news_load(spark, data.dir, out), expected)
    rejected_df = RejectedFiles(spark, f"{out}/rejected").read().select("file_name")
    assert_rows_equal(
        rejected_df, [row[:1] for row in expected if row[2] == "rejected"]
    )


def test_load_interrupted_before_archiving_resumes_without_loss_or_duplicates(
    spark, out
):
    root = f"{out}/bucket"
    write_files(root, {"unprocessed/a.html": PAGE, "unprocessed/bad.html": b""})
    interrupted = NewsLoad.into(out, Bucket(spark, root), by_headings)
    interrupted.news.adopt(
        create_input_df(spark, "news", [make_article_row("Earlier", None, id=40)])
    )
    interrupted.store(interrupted.extract(interrupted.scan()))

    def extract_with_late_file(pages_df):
        write_files(root, {"unprocessed/late.html": PAGE})
        return by_headings(pages_df)

    write_files(root, {"unprocessed/b.html": PAGE})
    restarted = NewsLoad.into(out, Bucket(spark, root), extract_with_late_file)
    restarted.run()
    assert restarted.preview().select("id", "file_name").collect() == [
        (42, "b.html"),
        (41, "a.html"),
        (40, None),
    ]
    pending_keys = {"unprocessed/bad.html", "unprocessed/late.html"}
    assert set(read_files(root)) == pending_keys | {
        "processed/a.html",
        "processed/b.html",
    }


def test_load_limits_arrow_batch_size(spark, out):
    @arrow_udf("bigint")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    def extract_in_one_task(pages_df):
        return (
            by_headings(pages_df)
            .coalesce(1)
            .withColumn("batch_rows", count_batch_rows("model_input"))
        )

    root = f"{out}/bucket"
    write_files(
        root, {f"unprocessed/{n}.html": PAGE + b"x" * 100_000 for n in range(60)}
    )
    loader = NewsLoad.into(out, Bucket(spark, root), extract_in_one_task)
    accepted_df = loader.extract(loader.scan()).filter("accepted")
    assert_rows_equal(
        accepted_df.selectExpr("count(*)", "max(batch_rows) <= 10"), [(60, True)]
    )


def test_failed_load_raises_and_archives_nothing(spark, out):
    write_files(out, {"unprocessed/a.html": PAGE})

    def failing_extractor(pages_df):
        return by_headings(pages_df).withColumn("title", raise_error("out of order"))

    with pytest.raises(Exception, match="out of order"):
        NewsLoad.into(out, Bucket(spark, out), failing_extractor).run()
    assert read_files(out) == {"unprocessed/a.html": PAGE}


def test_oversized_character_reference_does_not_fail_load(spark, out):
    # The page is synthetic.
    malformed_page = b"<p>&#" + b"9" * 5_000 + b";"
    write_files(
        f"{out}/bucket",
        {"unprocessed/a.html": PAGE, "unprocessed/bad.html": malformed_page},
    )
    NewsLoad.into(out, Bucket(spark, f"{out}/bucket"), by_headings).run()
    assert set(read_files(f"{out}/bucket")) == {
        "processed/a.html",
        "unprocessed/bad.html",
    }


def test_loading_empty_folder_is_noop(spark, out):
    assert NewsLoad.into(out, Bucket(spark, out), by_headings).run().isEmpty()
    assert read_files(out) == {}


def test_overlapping_batches_insert_each_article_once(spark, out):
    news = NewsTable(spark, out)
    news.adopt(
        create_input_df(
            spark,
            "news",
            [make_article_row("old", None), make_article_row("old", None)],
        )
    )
    for titles in (["old", "new", "new", "New"], ["new", "newer"], ["newer"]):
        batch_df = create_input_df(
            spark, "news", [make_article_row(title, None) for title in titles]
        )
        news.add_missing(
            batch_df.drop("id", "collected_at").withColumn("file_name", lit("f"))
        )
    expected = [
        ("old", 2, False),
        ("new", 1, True),
        ("New", 1, True),
        ("newer", 1, True),
    ]
    assert_rows_equal(
        news.distinct_articles().select("title", "stored_rows", "added"), expected
    )
    assert news.read().selectExpr(
        "count(DISTINCT id)", "count(collected_at)"
    ).first() == (5, 3)


@pytest.mark.parametrize(("until_midnight", "count"), [(False, 2), (True, 3)])
def test_date_range_ends_at_last_second_or_midnight(spark, until_midnight, count):
    times = [
        "02 23:59:59.9",
        "03 00:00:00",
        "03 23:59:59",
        "03 23:59:59.999999",
        "04 00:00:00",
    ]
    news_df = create_input_df(
        spark, "news", [make_article_row("t", f"2025-03-{time}") for time in times]
    )
    monday = date(2025, 3, 3)
    assert (
        reading.filter_articles_by_date(news_df, monday, monday, until_midnight).count()
        == count
    )


def test_backfill(spark, data):
    expected = []
    for page in by_hand.page_files(data["bucket_objects"], "processed"):
        title, resume = by_hand.headline_and_lead(page["html"])
        if resume:
            fields = (title, "unknown", resume, by_hand.page_text(page["html"]))
            expected.append((page["name"], *fields, page["modified_at"]))
    assert_rows_equal(rebuild.archive_backfill(spark, data.dir), expected)


def test_backfill_overwrites_partitions_even_when_result_is_empty(spark, out):
    pages = [
        make_object_row(f"processed/{n}.html", PAGE, f"2025-03-0{n}") for n in (3, 4, 5)
    ]
    objects_df = create_input_df(spark, "bucket_objects", pages)
    backfill = rebuild.Backfill(spark, out)

    def strict_extractor(pages_df):
        return by_headings(pages_df).withColumn(
            "title", when(col("file_name") == "4.html", "New")
        )

    backfill.rebuild(objects_df)
    backfill.rebuild(objects_df, strict_extractor, first_day=date(2025, 3, 4))
    titles_df = backfill.news.read().select("file_name", "title")
    assert_rows_equal(titles_df, [("3.html", "Title"), ("4.html", "New")])
    assert_rows_equal(
        backfill.rejected.read().select("file_name", "reason"), [("5.html", "no_title")]
    )
    backfill.rebuild(objects_df)
    assert backfill.rejected.unresolved().isEmpty()
