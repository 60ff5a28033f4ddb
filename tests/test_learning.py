"""Tests for the ML models: held-out accuracy, label leakage and determinism."""

from __future__ import annotations

import random
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from broadsheet.learning import origins, relevance, summaries, topics, transcription
from broadsheet.learning.classifier import TermClassifier
from broadsheet.operators import joins
from broadsheet.plans.newsletter.selection import ELIGIBLE_NEWS_SQL
from broadsheet.sources.inputs import read_input
from broadsheet.sources.tables import Table
from tests import by_hand
from tests.by_hand import group_by
from tests.odd_rows import FIRST_ID, make_article_row
from tests.support import assert_rows_equal, create_input_df


@pytest.fixture(scope="module")
def large(test_data):
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(test_data / "sf0.1")


def mean_recall(rows):
    rows_by_label = group_by(
        (row for row in rows if row.label is not None), lambda row: row.label
    )
    return mean(
        mean(row.predicted == label for row in group)
        for label, group in rows_by_label.items()
    )


@pytest.mark.parametrize("examples", [[], [(1, ["a"])], [(0, []), (1, [])]])
def test_classifier_predicts_with_degenerate_training_data(spark, out, examples):
    model = TermClassifier(spark, out)
    model.fit(spark.createDataFrame(examples, "label int, terms array<string>"))
    [(_, probabilities)] = model.predict(
        spark.sql("SELECT 1 AS id, array('new') AS terms")
    ).collect()
    assert sum(probabilities) == pytest.approx(1) and 0.5 <= probabilities[1] < 1


def test_classifier_is_independent_of_partitioning(spark, out):
    terms_expr = "transform(sequence(1, 30), n -> string(hash(id, n) % (40 + 9 * (id % 5)))) AS terms"
    examples_df = spark.range(20_000).selectExpr("id", "id % 5 AS label", terms_expr)
    results = []
    for num_partitions in (1, 7):
        model = TermClassifier(spark, out, classes=5)
        model.fit(examples_df.repartition(num_partitions))
        results.append(sorted(model.predict(examples_df).collect()))
    assert results[0] == results[1]
    assert np.mean([np.argmax(row.chances) == row.label for row in results[0]]) > 0.7


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_classifier_uses_all_predictive_terms(spark, out, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    columns = ("id", "id % 2 AS label", "array(string(id % 3000)) AS terms")
    model = TermClassifier(spark, out)
    model.fit(spark.range(60_000).selectExpr(*columns))
    predictions_df = model.predict(spark.range(6_000).selectExpr(*columns))
    assert predictions_df.filter("chances[int(label)] > 0.9").count() == 6_000


def test_relevance_model_is_accurate_without_label_leakage(spark, large, out):
    rows = relevance.relevance_model(spark, large, out).collect()
    positive_scores, negative_scores = (
        np.array([r.score for r in rows if r.held_out and r.label == n]) for n in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8
    reported = Table(spark, f"{out}/quality", "auc double").read().first()
    assert reported.auc == pytest.approx(auc, abs=1e-3)

    held_out_ids = {row.id for row in rows if row.held_out}
    labels = pq.read_table(f"{large}/news_labels.parquet").to_pylist()
    modified_labels = [
        {**row, "picked": 1} if row["news_id"] in held_out_ids else row
        for row in reversed(labels)
    ]
    news_df = read_input(spark, large, "news").repartition(3)
    rescored_df = relevance.score_relevance(
        news_df, create_input_df(spark, "news_labels", modified_labels), out
    )
    assert dict(rescored_df.select("id", "score").collect()) == {
        row.id: row.score for row in rows
    }


def test_learned_top7_selects_highest_scoring_eligible_articles(spark, data, out):
    actual_df = relevance.newsletter_learned_top7(spark, data.dir, out)
    scored = (
        Table(spark, f"{out}/scores", "id bigint, label int, score double")
        .read()
        .collect()
    )
    scores = {row.id: row.score for row in scored}
    labels = {row.id: row.label for row in scored}
    assert (labels[FIRST_ID], labels[FIRST_ID + 1]) == (1, None)
    eligible = data.sql(
        f"SELECT request_id, id FROM ({ELIGIBLE_NEWS_SQL}) WHERE id IS NOT NULL"
    )
    eligible.sort(key=lambda pair: (-scores[pair[1]], pair[1]))
    expected = [
        (request_id, rank, len(group), news_id, scores[news_id])
        for request_id, group in group_by(eligible, lambda pair: pair[0]).items()
        for rank, (_, news_id) in enumerate(group[:7], 1)
    ]
    assert_rows_equal(actual_df, expected)


def test_origin_classifier_is_accurate_without_label_leakage(spark, large, out):
    rows = origins.origin_classifier(spark, large).collect()
    assert {row.predicted for row in rows} <= {row.label for row in rows} - {None}
    assert len({row.label for row in rows}) == 12
    assert mean_recall(row for row in rows if row.held_out) >= 0.6

    masked_origin = expr(
        "if(collected_at < TIMESTAMP_NTZ '2025-04-14', origin, 'changed')"
    )
    news_df = (
        read_input(spark, large, "news")
        .withColumn("origin", masked_origin)
        .repartition(3)
    )
    reclassified_df = origins.classify_origins(news_df, out).select("id", "predicted")
    assert_rows_equal(reclassified_df, [(row.id, row.predicted) for row in rows])


def test_transcription_model_learns_from_archived_pages(spark, data, out):
    rows = transcription.learned_transcription(spark, data.dir, out).collect()
    assert mean_recall(rows) >= 0.85

    records = by_hand.get_latest_valid_records(
        data["model_calls"], data["reply_chunks"]
    )
    selected_blocks = {row[:2] for row in rows if row.predicted}
    labels = []
    texts = []
    for page in by_hand.page_files(data["bucket_objects"], "unprocessed"):
        name, blocks = page["name"], list(
            enumerate(by_hand.nested_blocks(page["html"]), 1)
        )
        lines = (
            [line.strip() for line in records[name][3].split("\n")]
            if name in records
            else None
        )
        labels += [
            (name, pos, lines and text in lines) for pos, (_, text) in blocks if text
        ]
        texts.append(
            (
                name,
                "\n".join(
                    text for pos, (_, text) in blocks if (name, pos) in selected_blocks
                ),
            )
        )
    assert Counter(row[:3] for row in rows) == Counter(labels)
    output_table = Table(
        spark, f"{out}/transcriptions", "file_name string, transcription string"
    )
    assert_rows_equal(output_table.read(), texts)


def test_topics_are_coherent_and_independent_of_partitioning(spark, large, out):
    rows = topics.news_topics(spark, large, out).collect()
    sizes = Counter(row.topic for row in rows if row.topic is not None)
    assert all(row.topic_size == sizes.get(row.topic) for row in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < len(rows) / 2

    topic_by_id = {row.id: row.topic for row in rows}
    news = pq.read_table(f"{large}/news.parquet").to_pylist()
    assert all(
        (topic_by_id[a["id"]] is None) == (a["title"] + a["transcription"] == "")
        for a in news
    )
    titles = [
        (topic_by_id[a["id"]], {w for w in a["title"].lower().split() if len(w) > 4})
        for a in news
    ]
    rng = random.Random(2)
    pairs = [rng.sample(titles, 2) for _ in range(100_000)]
    within_topic_overlap = mean(bool(a[1] & b[1]) for a, b in pairs if a[0] == b[0])
    assert within_topic_overlap >= 3 * mean(bool(a[1] & b[1]) for a, b in pairs)

    assert_rows_equal(
        topics.find_topics(read_input(spark, large, "news").repartition(3), out), rows
    )
    assert (
        Table(spark, f"{out}/words", "topic int").read().count()
        == 8 * topics.KEYWORDS_PER_TOPIC
    )


def test_subjects_with_rare_words_form_separate_topics(spark, out):
    word_expr = "concat('s', id % 8, 'w', pmod(hash(id, n), if(id % 8 < 4, 600, 1500)))"
    text_expr = f"array_join(transform(sequence(1, 30), n -> {word_expr}), ' ') AS transcription"
    topics_df = topics.find_topics(
        spark.range(3_200).selectExpr("id", "'' AS title", text_expr), out
    )
    dominant_topics_df = (
        topics_df.groupBy("topic", col("id") % 8).count().filter("count > 360")
    )
    assert sorted(row.topic for row in dominant_topics_df.collect()) == list(range(8))


def test_topic_mix_selects_top_article_per_topic(spark, data, out):
    actual_df = topics.newsletter_topic_mix(spark, data.dir, out)
    topic_by_id = dict(
        Table(spark, f"{out}/topics", "id bigint, topic int").read().collect()
    )
    ranked_articles = data.sql(
        f"SELECT request_id, id, title FROM ({ELIGIBLE_NEWS_SQL}) ORDER BY place"
    )
    expected = []
    for request_id, eligible in group_by(ranked_articles, lambda row: row[0]).items():
        by_topic = group_by(eligible, lambda row: topic_by_id.get(row[1]))
        top_articles = [
            rows[0] for topic, rows in by_topic.items() if topic is not None
        ]
        for rank, (_, news_id, title) in enumerate(top_articles[:7], 1):
            expected.append((request_id, rank, news_id, topic_by_id[news_id], title))
    assert_rows_equal(actual_df, expected)


def test_summariser_learns_sentence_selection_from_stored_summaries(spark, out):
    rng = random.Random(4)
    rows = [make_article_row("empty", None, resume="", transcription="")]
    for n in range(200):
        sentences = rng.sample([f"Filler {n}.", f"More w{n}!", f"In short, x{n}."], 3)
        fields = {"resume": f"In short, x{n}.", "transcription": " ".join(sentences)}
        rows.append(
            make_article_row(
                "title", "2025-03-03" if n < 150 else "2025-04-20", **fields
            )
        )
    summaries_df = summaries.summarise(create_input_df(spark, "news", rows), out)
    assert_rows_equal(
        summaries_df.select("id", "summary"),
        [(row["id"], row["resume"]) for row in rows],
    )
