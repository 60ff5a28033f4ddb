"""Tests for block parsing, extractors and grounding against reference implementations."""

from __future__ import annotations

import io
import json
import urllib.request
import uuid

import pytest

from broadsheet.functions import blocks
from broadsheet.plans.extraction import (
    dead_letter,
    extractors,
    page_text,
    quality,
    replies,
)
from broadsheet.session import parallelism
from broadsheet.sources import hosted_model
from broadsheet.sources.hosted_model import (
    ChatEndpoint,
    HostedModel,
    PromptSpec,
    RetryPolicy,
)
from broadsheet.sources.tables import Table
from tests import by_hand
from tests.by_hand import group_by
from tests.support import assert_rows_equal


def test_html_blocks(spark, data):
    expected = [
        (fetch["fetch_id"], pos, *block)
        for fetch in by_hand.filter_fetches_with_body(data["page_fetches"])
        for pos, block in enumerate(by_hand.nested_blocks(fetch["html"]), 1)
    ]
    assert_rows_equal(page_text.html_blocks(spark, data.dir), expected)


def test_html_blocks_flat(spark, data):
    expected = [
        (page["page_id"], pos, *block)
        for page in data["pages"]
        for pos, block in enumerate(by_hand.flat_blocks(page["html"] or ""), 1)
    ]
    assert_rows_equal(page_text.html_blocks_flat(spark, data.dir), expected)


def test_article_text(spark, data):
    expected = []
    for fetch in by_hand.filter_fetches_with_body(data["page_fetches"]):
        page_blocks = by_hand.nested_blocks(fetch["html"])
        text = by_hand.page_text(fetch["html"])
        expected.append((fetch["fetch_id"], len(page_blocks), len(text), text))
    assert_rows_equal(page_text.article_text(spark, data.dir), expected)


def test_shared_model_inputs(spark, data):
    pages = by_hand.page_files(data["bucket_objects"], "unprocessed", "processed")
    expected = []
    for text, group in group_by(
        pages, lambda page: by_hand.page_text(page["html"])
    ).items():
        if pending_keys := [
            page["object_key"] for page in group if page["folder"] == "unprocessed"
        ]:
            archived_count = len(group) - len(pending_keys)
            counts = (len(text), len(pending_keys), archived_count)
            needs_call = bool(text) and not archived_count
            expected.append(
                (by_hand.sha256(text), *counts, min(pending_keys), needs_call)
            )
    assert_rows_equal(page_text.shared_model_inputs(spark, data.dir), expected)


def test_offline_extraction_stores_accepted_and_rejected_separately(spark, data, out):
    expected = []
    for fetch in by_hand.articles(data["page_fetches"]):
        title, resume = by_hand.headline_and_lead(fetch["html"])
        fields = (title, fetch["host"], resume, by_hand.page_text(fetch["html"]))
        expected.append((fetch["fetch_id"], resume is not None, *fields))
    assert_rows_equal(
        extractors.article_extract_offline(spark, data.dir, out), expected
    )
    reasons = [
        (row[0], "no_resume" if row[2] else "no_title")
        for row in expected
        if not row[1]
    ]
    assert_rows_equal(
        Table(spark, f"{out}/rejected", "fetch_id bigint, reason string").read(),
        reasons,
    )


@pytest.mark.parametrize(
    ("reply", "verdict", "title"),
    [
        ('\r\n\t {"title":" \\u00e9\\n",REST,"more":[1]} ', "valid", " é\n"),
        ('{"title":1,"title":"",REST}', "valid", ""),
        ('{"title":{"a":1,"a":2},"title":"last",REST}', "valid", "last"),
        ('{"title":"T",REST,"more":1e999,"end":5}', "valid", "T"),
        ('{"title":"T","title":null,REST}', "bad_field", None),
        ('{"title":"T",REST,"title":{"a":1,"a":2}}', "bad_field", None),
        pytest.param(
            '{"title":"T",REST,"more":' + "9" * 1_200 + "}", "valid", "T", id="long"
        ),
        ('{"Title":"T",REST}', "bad_field", None),
        ('{"inner":{"title":"T"},REST}', "bad_field", None),
        ('[{"title":"T",REST}]', "not_object", None),
        ("null", "not_object", None),
        ('{"title":"T",REST,}', "not_json", None),
        ('{"title":"T",REST}{}', "not_json", None),
        ('{"title":"raw\nline",REST}', "not_json", None),
        ("", "not_json", None),
    ],
)
def test_replies_are_strictly_validated(spark, reply, verdict, title):
    # All replies are synthetic, including the malformed ones.
    text = reply.replace("REST", '"news_origin":"O","resume":"R","transcription":"X"')
    calls_df = spark.sql(
        "SELECT ? AS reply, string(NULL) AS call_error, true AS complete", [text]
    )
    assert replies.judge(calls_df).select("verdict", "title").first() == (
        verdict,
        title,
    )


def test_page_is_rejected_when_extractor_raises(spark):
    def extract_article(text):
        title = {"good\n": "T", "numeric\n": 5}[text]
        return {"title": title, "news_origin": "O", "resume": "", "transcription": text}

    pages_df = spark.createDataFrame(
        [("<p>good",), ("<p>numeric",), ("<p>raises",)], "html string"
    )
    assert_rows_equal(
        extractors.extract(
            pages_df, extractors.make_function_extractor(extract_article)
        ).select("title", "reason"),
        [("T", None), (None, "bad_field"), (None, "call_failed")],
    )


def test_hosted_model_retries_failures_and_caches_replies_by_text(spark, out, tmp_path):
    def fake_client(prompt, text):
        (tmp_path / f"call {text.strip()} {uuid.uuid4()}").touch()
        is_first_attempt = len(list(tmp_path.glob(f"call {text.strip()} *"))) == 1
        if text == "down\n" or (text == "flaky\n" and is_first_attempt):
            raise TimeoutError
        record = json.dumps(
            dict.fromkeys(prompt.reply_schema["required"], text.strip())
        )
        return ["Sorry."] if text == "prose\n" else [record[:7], record[7:]]

    names = ["good", "good", "flaky", "down", "prose"]
    pages_df = spark.createDataFrame([(f"<p>{name}",) for name in names], "html string")
    extractor = extractors.make_model_extractor(
        HostedModel(spark, fake_client, out, RetryPolicy(2, 0))
    )
    expected = [(name, None, None) for name in names[:3]]
    expected += [(None, "call_failed", ""), (None, "not_json", "Sorry.")]
    for _ in range(2):
        records_df = extractors.extract(pages_df, extractor)
        assert_rows_equal(records_df.select("title", "reason", "raw_reply"), expected)
    call_counts = {name: len(list(tmp_path.glob(f"call {name} *"))) for name in names}
    assert call_counts == {"good": 1, "flaky": 2, "down": 4, "prose": 4}


def test_chat_client_requests_json_and_streams_reply_chunks(monkeypatch):
    # The API key, URL and reply are fake; no request is sent.
    events = [
        {"choices": [{"delta": delta}]}
        for delta in ({}, {"content": "{"}, {"content": "}"})
    ]
    events.append({"choices": [{"delta": {}, "finish_reason": "stop"}]})
    stream = (
        "".join(f"data: {json.dumps(event)}\n\n" for event in events) + "data: [DONE]\n"
    )
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(stream.encode())

    monkeypatch.setenv("MODEL_API_KEY", "made-up")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = ChatEndpoint("https://model.example/chat", "small")
    assert "".join(endpoint(extractors.EXTRACTION_PROMPT, "page")) == "{}"
    body = json.loads(sent_requests[0].data)
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"
    assert body["messages"][-1]["content"] == "page"
    assert (
        body["response_format"]["json_schema"]["schema"]
        == extractors.EXTRACTION_PROMPT.reply_schema
    )


@pytest.mark.parametrize("ending", ["length", None])
def test_truncated_reply_is_retried_and_marked_unusable(monkeypatch, ending):
    # The URL and reply are fake; no request is sent.
    event = {
        "choices": [{"delta": {"content": "## Half an iss"}, "finish_reason": ending}]
    }
    streams = [io.BytesIO(f"data: {json.dumps(event)}\n".encode()) for _ in range(2)]
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda request, timeout: streams.pop()
    )
    result = RetryPolicy(2, 0).ask(
        ChatEndpoint("https://model.example", "m"), PromptSpec("Write."), ""
    )
    assert (result["usable"], result["call_error"], streams) == (
        False,
        "ReplyCutOff",
        [],
    )


def test_saved_replies_persist_after_mid_job_failure(spark, out, monkeypatch):
    def fail_on_second_upsert(table, rows):
        assert not table.exists(), "power cut"
        return table.append(rows)

    monkeypatch.setattr(hosted_model, "QUESTIONS_PER_TASK", 10)
    monkeypatch.setattr(hosted_model.KeyedTable, "upsert", fail_on_second_upsert)
    texts_df = spark.range(20 * parallelism(spark)).selectExpr("string(id) AS text")
    model = HostedModel(spark, lambda _, text: [text], out)
    with pytest.raises(AssertionError, match="power cut"):
        model.ask(texts_df, PromptSpec("Repeat."), "text")
    assert 0 < model.replies.read().filter("usable").count() < texts_df.count()


def test_unparsable_page_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(
        blocks, "parse_blocks", lambda page, _: {"good": [("h1", "T")] * 2}[page]
    )
    pages_df = spark.createDataFrame([("good",), ("bad",)], "html string")
    records_df = extractors.extract(pages_df, extractors.by_headings)
    assert_rows_equal(
        records_df.select("title", "reason"), [("T", None), (None, "unparsable")]
    )


def test_parsing_shuffles_only_duplicate_pages(spark):
    ids_df = spark.range(3_200, numPartitions=4 * parallelism(spark))
    fetches_df = ids_df.selectExpr(
        "greatest(id, 2) AS fetch_id", "'<p>' || greatest(id, 2) AS html"
    )
    parsed_df = page_text.extract_fetch_blocks(fetches_df)
    assert parsed_df.count() == 3_198
    shuffled_df = parsed_df.filter(f"spark_partition_id() >= {4 * parallelism(spark)}")
    assert_rows_equal(shuffled_df.select("fetch_id"), [(2,)])


def test_dead_letter_merge_handles_late_and_duplicate_calls(spark, data, out):
    validated_df = replies.read_validated_calls(spark, data.dir)
    dead_letters = dead_letter.DeadLetterTable(spark, out)
    for batch_filter in (
        "verdict = 'valid' OR hash(call_id) > 0",
        "verdict <> 'valid'",
    ):
        dead_letters.merge(validated_df.filter(batch_filter))
    assert_rows_equal(
        dead_letters.entries.read(), data.sql(dead_letter.ARTICLE_DEAD_LETTER_SQL)
    )


def test_reply_grounding(spark, data):
    bodies = {item["object_key"]: item["body"] for item in data["bucket_objects"]}
    from_clause = f"FROM ({replies.VALIDATED_CALLS_SQL}) WHERE verdict = 'valid'"
    expected = []
    valid_calls = data.sql(
        f"SELECT call_id, file_name, title, transcription {from_clause}"
    )
    for call_id, name, title, text in valid_calls:
        body = bodies.get(f"unprocessed/{name}", bodies.get(f"processed/{name}"))
        if body is not None:
            source_text = by_hand.page_text(body.decode(errors="replace"))
            line_matches = [
                line.strip() in source_text for line in text.split("\n") if line.strip()
            ]
            title_found = bool(title.strip()) and title.strip() in source_text
            grounded = title_found and bool(line_matches) and all(line_matches)
            expected.append(
                (
                    call_id,
                    name,
                    title_found,
                    len(line_matches),
                    sum(line_matches),
                    grounded,
                )
            )
    assert_rows_equal(quality.reply_grounding(spark, data.dir), expected)
