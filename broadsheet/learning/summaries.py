"""Single-sentence extractive summarisation, trained on stored summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    avg,
    col,
    concat,
    count,
    expr,
    least,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    try_divide,
    zeroifnull,
)

from broadsheet.functions.text import non_empty_lines, extract_words
from broadsheet.learning.classifier import (
    TermClassifier,
    length_bucket,
    categorical_terms,
)
from broadsheet.learning.evaluation import HOLD_OUT_FROM, is_held_out, save
from broadsheet.session import new_work_dir
from broadsheet.sources.inputs import read_for_parsing

# Cap on the sentence position and title overlap features.
_FEW = 5


def vocabulary_f1(left_words: Column, right_words: Column) -> Column:
    """Return the F1 score between two texts' distinct words, from 0 to 1."""
    intersection_size = size(array_intersect(left_words, right_words))
    union_size = size(array_union(left_words, right_words))
    return zeroifnull(try_divide(2 * intersection_size, intersection_size + union_size))


def _candidate_sentences(articles: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode articles into one row per sentence, with its `position` and `terms`."""
    sentences = articles.withColumn("title_words", extract_words("title")).select(
        *passthrough_cols,
        "title_words",
        posexplode_outer("sentences").alias("position", "sentence"),
    )
    title_overlap = size(array_intersect("words", "title_words"))
    features = categorical_terms(
        position=least("position", lit(_FEW)),
        size=length_bucket("sentence"),
        in_title=least(title_overlap, lit(_FEW)),
    )
    tokenized = sentences.filter("position IS NOT NULL").withColumn(
        "words", extract_words("sentence")
    )
    return tokenized.select(
        *passthrough_cols, "position", concat("words", features).alias("terms")
    )


def summarise(
    news: DataFrame, path: str, cutoff_date: date = HOLD_OUT_FROM
) -> DataFrame:
    """Extract a `summary` from each article and compute its `overlap` with the stored summary.

    The model is trained on articles before the cutoff to identify the sentence most similar to
    the stored summary. It is saved under `path` with the summaries and holdout metrics, which
    include a first-sentence baseline.
    """
    sentences = non_empty_lines(regexp_replace("transcription", r"(?<=[.!?…]) +", "\n"))
    articles = news.withColumns(
        {
            "held_out": is_held_out(cutoff_date),
            "sentences": sentences,
            "wanted": extract_words("resume"),
        }
    )
    f1_scores = transform(
        "sentences",
        lambda sentence: vocabulary_f1(extract_words(sentence), col("wanted")),
    )
    training = (
        articles.filter("NOT held_out AND resume <> ''")
        .withColumn("closeness", f1_scores)
        .withColumn("best", expr("array_position(closeness, array_max(closeness)) - 1"))
    )
    model = TermClassifier(news.sparkSession, f"{path}/model")
    model.fit(
        _candidate_sentences(training, "best").withColumn(
            "label", expr("position = best")
        )
    )

    best_positions = (
        model.predict(_candidate_sentences(articles, "id"))
        .groupBy("id")
        .agg(expr("max_by(position, struct(chances[1], -position)) AS chosen"))
    )
    summaries = save(
        articles.join(best_positions, "id", "left")
        .selectExpr(
            "*",
            "nvl(get(sentences, chosen), '') AS summary",
            "nvl(get(sentences, 0), '') AS lead",
        )
        .select(
            "id",
            "held_out",
            "summary",
            vocabulary_f1(extract_words("summary"), col("wanted")).alias("overlap"),
            vocabulary_f1(extract_words("lead"), col("wanted")).alias(
                "first_sentence_overlap"
            ),
        ),
        f"{path}/summaries",
    )
    means = (avg(name).alias(name) for name in ("overlap", "first_sentence_overlap"))
    save(
        summaries.filter("held_out").agg(count("*").alias("articles"), *means),
        f"{path}/quality",
    )
    return summaries.drop("first_sentence_overlap")


def learned_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarise each article from its full text without calling the hosted model."""
    news = read_for_parsing(spark, data_dir, "news")
    return summarise(news, out or new_work_dir(spark, "summaries"))
