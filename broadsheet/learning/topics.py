"""Cluster articles into topics using their full vocabulary.

The model is a mixture of word distributions, fitted by hard expectation maximisation: count words
per topic, reassign each text to the topic with the highest leave-one-out likelihood, and repeat.
Counts are held in a table with one row per word, to which the texts are joined. All sums are over
integers, so the result doesn't depend on how the data is partitioned.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    size,
    upper,
    xxhash64,
)

from broadsheet.functions.text import extract_words
from broadsheet.learning.evaluation import save
from broadsheet.operators.ranking import top_k
from broadsheet.operators.skew import broadcast_or_salted_join, salted_join
from broadsheet.plans.newsletter.selection import (
    select_top_articles,
    make_distinct_selector,
)
from broadsheet.session import materialize, new_work_dir, materialize_as_parquet
from broadsheet.sources.inputs import read_for_parsing, read_input

# The fit has converged once at most this fraction of texts would change topic.
CONVERGENCE_THRESHOLD = 0.01
# Minimum log-likelihood gain for a reassignment. It grows each iteration to force fast convergence.
INERTIA = 0.01
INERTIA_GROWTH = 3
KEYWORDS_PER_TOPIC = 15
# Fixed-point precision: log likelihoods are summed as integer multiples of this value.
_UNIT = 1e-4


def find_topics(news: DataFrame, path: str, num_topics: int = 8) -> DataFrame:
    """Return each article's `topic` and `topic_size`, or nulls if it has neither title nor text.

    Texts are deduplicated before fitting, so a heavily duplicated article cannot dominate a
    topic's vocabulary. A text that shares no word with another is assigned a topic by hash. Each
    topic's keywords are saved under `path`.
    """
    # Lowercasing and then uppercasing also normalises spellings like 'ß' and 'SS'.
    text = upper(lower(concat_ws("\n", "title", "transcription")))
    articles = materialize(
        news.select(
            "id",
            expr("title <> '' OR transcription <> '' AS has_text"),
            array_distinct(extract_words(text)).alias("words"),
        ).withColumn("text", xxhash64("words"))
    )
    fitted = _fit(articles.select("text", "words").dropDuplicates(["text"]), num_topics)
    save(_topic_keywords(fitted, num_topics), f"{path}/words")

    joined = salted_join(articles, fitted.select("text", "topic"), ["text"], ["id"])
    assignments = save(
        joined.selectExpr("id", "if(has_text, topic, NULL) AS topic"), f"{path}/topics"
    )
    sizes = dict(assignments.groupBy("topic").count().collect())
    topic_size = get(lit([sizes.get(topic, 0) for topic in range(num_topics)]), "topic")
    return assignments.withColumn("topic_size", topic_size.cast("bigint"))


def _fit(texts: DataFrame, num_topics: int) -> DataFrame:
    """Add each text's `topic`. Split the largest topic to fill empty ones until progress stops."""
    initial_topic = pmod("text", lit(num_topics)).cast("int")
    fitted = _iterate_until_converged(
        texts.withColumn("topic", initial_topic), num_topics
    )
    num_used = 0
    while num_used < len(sizes := _word_totals(fitted)) < num_topics:
        num_used = len(sizes)
        largest_topic = max(sorted(sizes), key=sizes.get)
        empty_topic = min(set(range(num_topics)) - sizes.keys())
        split = expr(
            f"if(topic = {largest_topic} AND xxhash64(text) > 0, {empty_topic}, topic)"
        )
        fitted = _iterate_until_converged(fitted.withColumn("topic", split), num_topics)
    return fitted


def _iterate_until_converged(texts: DataFrame, num_topics: int) -> DataFrame:
    texts = materialize(texts)
    for iteration in count():
        scored = materialize_as_parquet(
            texts.join(
                _most_likely_topics(texts, num_topics, iteration), "text", "left"
            )
        )
        change_rate = scored.selectExpr("avg(int(likeliest <> topic))").first()[0] or 0
        if change_rate <= CONVERGENCE_THRESHOLD:
            return scored.selectExpr(
                "text", "words", "coalesce(likeliest, topic) AS topic"
            )
        # Skip a quarter of the texts each iteration to stop two groups oscillating between topics.
        new_topic = f"if(pmod(xxhash64(text, {iteration}), 4) > 0, likeliest, NULL)"
        texts = scored.selectExpr(
            "text", "words", f"coalesce({new_topic}, topic) AS topic"
        )


def _word_totals(texts: DataFrame) -> dict[int, int]:
    return dict(texts.groupBy("topic").agg(F.sum(size("words"))).collect())


def _explode_words(texts: DataFrame) -> DataFrame:
    return texts.select("text", "topic", explode("words").alias("word"))


def _word_counts(texts: DataFrame, num_topics: int) -> DataFrame:
    """Return each word's document frequency, overall (`texts`) and per topic (`in_0`, ...)."""
    per_topic = (
        expr(f"count_if(topic = {topic}) AS in_{topic}") for topic in range(num_topics)
    )
    return (
        _explode_words(texts)
        .groupBy("word")
        .agg(F.count("*").alias("texts"), *per_topic)
    )


def _most_likely_topics(texts: DataFrame, num_topics: int, iteration: int) -> DataFrame:
    """Return the topic with the highest leave-one-out likelihood for each text that has words.

    Words are down-weighted by their document frequency.
    """
    size_exprs = (
        f"1 + sum(if(topic = {topic}, size(words), 0))" for topic in range(num_topics)
    )
    text_count, *totals = (
        value or 1 for value in texts.selectExpr("count(*)", *size_exprs).first()
    )
    inertia = 1 + round(INERTIA * INERTIA_GROWTH**iteration / _UNIT)

    def build_score_expr(topic: int) -> str:
        lift = f"(in_{topic} - int(topic = {topic})) * {sum(totals) / totals[topic]:e} + {num_topics}"
        word_score = f"bigint((1 - texts / {text_count}) * ln({lift}) / {_UNIT:e})"
        return f"sum({word_score}) + if(topic = {topic}, {inertia}, 0)"

    return (
        broadcast_or_salted_join(
            _explode_words(texts),
            materialize(_word_counts(texts, num_topics)),
            ["word"],
            ["text"],
        )
        .groupBy("text", "topic")
        .agg(
            expr(
                f"array({', '.join(map(build_score_expr, range(num_topics)))}) AS fits"
            )
        )
        .selectExpr(
            "text", "int(array_position(fits, array_max(fits)) - 1) AS likeliest"
        )
    )


def _topic_keywords(texts: DataFrame, num_topics: int) -> DataFrame:
    """Return the words that contribute most to each topic's KL divergence from the corpus."""
    totals = _word_totals(texts)
    counts = posexplode(array(*(f"in_{topic}" for topic in range(num_topics))))
    word_prob = col("uses") / get(
        lit([totals.get(n, 0) for n in range(num_topics)]), "topic"
    )
    weighted = (
        _word_counts(texts, num_topics)
        .select("word", "texts", counts.alias("topic", "uses"))
        .filter("uses > 0")
        .withColumn(
            "weight", word_prob * log(word_prob * sum(totals.values()) / col("texts"))
        )
    )
    keywords = top_k(weighted, ["topic"], [desc("weight"), "word"], KEYWORDS_PER_TOPIC)
    return keywords.select("topic", "place", "word", "weight")


def news_topics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster the stored articles into eight topics so newsletters can cover varied subjects."""
    news = read_for_parsing(spark, data_dir, "news")
    return find_topics(news, out or new_work_dir(spark, "topics"))


def newsletter_topic_mix(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each request's top seven articles, with at most one per topic."""
    topics = (
        news_topics(spark, data_dir, out)
        .filter("topic IS NOT NULL")
        .select("id", "topic")
    )
    news = read_input(spark, data_dir, "news").select(
        "id", "title", "resume", "collected_at"
    )
    requests = read_input(spark, data_dir, "newsletter_requests")
    selected = select_top_articles(
        requests, news.join(topics, "id"), make_distinct_selector("topic")
    )
    return selected.selectExpr("request_id", "place", "id AS news_id", "topic", "title")
