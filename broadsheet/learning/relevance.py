"""Score articles for newsletter relevance with a model trained on editors' labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, desc, inline, lit

from broadsheet.functions.text import outlet, extract_words
from broadsheet.learning.classifier import (
    TermClassifier,
    length_bucket,
    prefix_terms,
    categorical_terms,
)
from broadsheet.learning.evaluation import (
    HOLD_OUT_FROM,
    area_under_roc,
    is_held_out,
    save,
)
from broadsheet.operators.day_ranges import RANGE_COLUMNS, totals_per_range
from broadsheet.operators.ranking import latest_per_key
from broadsheet.plans.newsletter.selection import (
    make_top_n_selector,
    join_range_results,
    resolve_date_ranges,
    build_shortlists,
)
from broadsheet.session import new_work_dir
from broadsheet.sources.inputs import read_for_parsing, read_input


def get_latest_labels(raw_labels: DataFrame) -> DataFrame:
    """Return the latest valid `label` for each article `id`, preferring the positive on ties."""
    valid_labels = raw_labels.filter("picked IN (0, 1)")
    latest_labels = latest_per_key(valid_labels, ["news_id"], ["labeled_at", "picked"])
    return latest_labels.selectExpr("news_id AS id", "picked AS label")


def score_relevance(
    news: DataFrame, raw_labels: DataFrame, path: str, cutoff_date: date = HOLD_OUT_FROM
) -> DataFrame:
    """Train on labelled articles before the cutoff and predict every article's pick probability.

    Features come from text fields only. The model, scores and holdout metrics are saved under
    `path`.
    """
    terms = concat(
        prefix_terms("title", extract_words("title")),
        extract_words(concat_ws(" ", "resume", "transcription")),
        categorical_terms(
            outlet=outlet("origin"),
            title=length_bucket("title"),
            text=length_bucket("transcription"),
        ),
    )
    articles = news.select(
        "id", is_held_out(cutoff_date).alias("held_out"), terms.alias("terms")
    )
    labels = get_latest_labels(raw_labels)
    model = TermClassifier(news.sparkSession, f"{path}/model")
    model.fit(articles.filter("NOT held_out").join(labels, "id"))
    scored = model.predict(articles).join(labels, "id", "left")
    scored = scored.selectExpr("id", "held_out", "label", "chances[1] AS score")
    scores = save(scored, f"{path}/scores")
    save(area_under_roc(scores.filter("held_out")), f"{path}/quality")
    return scores


def relevance_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict each stored article's probability of being picked for a newsletter."""
    news = read_for_parsing(spark, data_dir, "news")
    raw_labels = read_input(spark, data_dir, "news_labels")
    return score_relevance(news, raw_labels, out or new_work_dir(spark, "relevance"))


def newsletter_learned_top7(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each request's top seven articles by relevance score, with its candidate count."""
    timestamps = read_input(spark, data_dir, "news").select("id", "collected_at")
    scored = timestamps.join(
        relevance_model(spark, data_dir, out).select("id", "score"), "id"
    )
    ranges = resolve_date_ranges(read_input(spark, data_dir, "newsletter_requests"))
    counts = totals_per_range(
        ranges, timestamps, "collected_at", candidates=(F.sum, lit(1))
    )
    shortlists = build_shortlists(
        ranges, scored, make_top_n_selector([desc("score")])
    ).join(counts, list(RANGE_COLUMNS))
    selected = join_range_results(ranges, shortlists, "inner").select(
        "*", inline("items")
    )
    return selected.selectExpr(
        "request_id", "place", "candidates", "id AS news_id", "score"
    )
