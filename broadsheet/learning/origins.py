"""Classify articles by outlet from their text, to impute missing origins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    expr,
    lit,
    substring_index,
    when,
)

from broadsheet.functions.text import outlet, extract_words
from broadsheet.learning.classifier import TermClassifier, prefix_terms
from broadsheet.learning.evaluation import (
    HOLD_OUT_FROM,
    is_held_out,
    recall_per_class,
    save,
)
from broadsheet.session import new_work_dir
from broadsheet.sources.inputs import read_for_parsing

OTHER = "other"


def classify_origins(
    news: DataFrame, path: str, num_outlets: int = 10, cutoff_date: date = HOLD_OUT_FROM
) -> DataFrame:
    """Classify each article as one of the `num_outlets` largest outlets, or 'other'.

    The holdout set contains recent articles and those without an origin. The model, predictions
    and holdout recall are saved under `path`.
    """
    articles = news.withColumn("outlet", outlet("origin")).withColumn(
        "held_out", is_held_out(cutoff_date) | (col("outlet") == "")
    )
    outlet_counts = articles.filter("NOT held_out").groupBy("outlet").count()
    top_outlets = [
        row.outlet
        for row in outlet_counts.orderBy(desc("count"), "outlet").take(num_outlets)
    ]
    class_names = list(dict.fromkeys([OTHER, *top_outlets]))
    classes = lit(class_names)

    # The first word is often a dateline, so it is more informative there than elsewhere.
    dateline = extract_words(substring_index("transcription", " ", 1))
    words = extract_words(concat_ws(" ", "title", "resume", "transcription"))
    terms = concat(words, prefix_terms("first", dateline))
    label = when(col("outlet").isin(class_names), col("outlet")).when(
        col("outlet") != "", OTHER
    )
    examples = articles.select(
        "id", "held_out", label.alias("label"), terms.alias("terms")
    )

    model = TermClassifier(news.sparkSession, f"{path}/model", len(class_names))
    class_index = array_position(classes, col("label")) - 1
    model.fit(
        examples.filter("NOT held_out").withColumn("label", class_index), balanced=True
    )
    predicted_class = element_at(
        classes, expr("int(array_position(chances, array_max(chances)))")
    )
    predicted = (
        model.predict(examples).withColumn("predicted", predicted_class).drop("chances")
    )
    predictions = save(predicted, f"{path}/predictions")
    save(recall_per_class(predictions.filter("held_out")), f"{path}/quality")
    return predictions


def origin_classifier(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict each stored article's origin using only its title, summary and text."""
    news = read_for_parsing(spark, data_dir, "news")
    return classify_origins(news, out or new_work_dir(spark, "origins"))
