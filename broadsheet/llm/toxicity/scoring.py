"""Toxicity model that maps learned lexicon evidence to a probability with logistic regression."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    crc32,
    exp,
    lit,
    log1p,
    size,
    split,
    transform,
    xxhash64,
)

from broadsheet.functions.binding import let
from broadsheet.llm.corpus import (
    pack_rows,
    read_documents,
    read_labels,
    unpack_rows,
    sanitize_text,
)
from broadsheet.llm.toxicity.hits import analyze_text
from broadsheet.llm.toxicity.lexicon import Lexicon, learn_lexicon
from broadsheet.operators.ranking import earliest_per_key
from broadsheet.session import materialize
from broadsheet.sources.inputs import repartition_if_skewed

THRESHOLD = 0.7
# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 20_000
# Intercept and coefficients for log(1 + peak) and log(1 + density). Training starts from these and
# regularizes toward them, so they are also the fallback when there is no training signal.
PRIOR_COEFFICIENTS = (-4.0, 1.5, 1.5)
PRIOR_STRENGTH = 1.0
# MinHashes per example. Examples sharing any are deduplicated so they don't bias the lexicon.
_MIN_HASHES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier based on text alone. Null, empty and unmatched texts score lowest."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        custom_terms: Collection[str] = (),
        max_examples: int = MAX_EXAMPLES,
    ) -> ToxicityModel:
        """Train on up to `max_examples` documents, sampled by a hash of their ids.

        `labels` must have `doc_id` and `toxic` columns. Null labels are ignored, and the maximum is
        used when a document has multiple labels.
        """
        examples = _sample_examples(documents, labels, max_examples)
        lexicon = learn_lexicon(examples, custom_terms)
        analyzed_df = examples.withColumn(
            "reading", analyze_text(examples.sparkSession, sanitize_text(), lexicon)
        )
        rows = sorted(
            analyzed_df.select(col("toxic").cast("double"), *_features()).collect()
        )
        training_data = np.array(rows, float).reshape(-1, 1 + len(PRIOR_COEFFICIENTS))
        return cls(
            lexicon, _fit_logistic_regression(training_data[:, 1:], training_data[:, 0])
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and the contributing `hits`, without a shuffle."""
        return unpack_rows(
            self._scored(documents), score=col("score"), hits=col("reading.hits")
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return unpack_rows(self._scored(documents).filter(col("score") < threshold))

    def _scored(self, documents: DataFrame) -> DataFrame:
        analysis = analyze_text(
            documents.sparkSession, sanitize_text(), self.lexicon
        ).alias("reading")
        log_odds = sum(
            coef * feature for coef, feature in zip(self.coefficients, _features())
        )
        return pack_rows(documents, analysis).withColumn(
            "score", 1 / (1 + exp(-log_odds))
        )


def _features() -> list[Column]:
    return [lit(1.0), log1p("reading.peak"), log1p("reading.density")]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize up to `max_examples` labelled texts and drop most exact and near duplicates."""
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts_df = documents.select("doc_id", sanitize_text().alias("text"))
    labelled_df = earliest_per_key(
        texts_df.join(broadcast(sampled_labels_df), "doc_id"),
        ["doc_id"],
        [xxhash64("text")],
    )
    examples = materialize(
        labelled_df.withColumn("signature", _min_hashes(col("text")))
    )
    deduped_df = examples.drop("text")
    for i in range(_MIN_HASHES):
        keyed_df = deduped_df.withColumn("min_hash", col("signature")[i])
        deduped_df = earliest_per_key(keyed_df, ["toxic", "min_hash"], ["doc_id"])
    return examples.join(broadcast(materialize(deduped_df.select("doc_id"))), "doc_id")


def _min_hashes(text: Column) -> Column:
    """Compute the MinHash signature of a text's three-word shingles."""

    def hash_shingles(words: Column) -> Column:
        return transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, 3)))

    def min_hash(hashes: Column, seed: Column) -> Column:
        return array_min(transform(hashes, lambda value: xxhash64(value, seed)))

    return let(
        let(split(text, r"\s+"), hash_shingles),
        lambda hashes: transform(
            lit(list(range(_MIN_HASHES))), lambda seed: min_hash(hashes, seed)
        ),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with a Gaussian prior, using Newton's method with step halving."""
    prior = np.array(PRIOR_COEFFICIENTS)

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ candidate)).sum()
        return log_loss + PRIOR_STRENGTH * np.square(candidate - prior).sum() / 2

    coefficients = prior
    while True:
        probabilities = 0.5 + np.tanh(features @ coefficients / 2) / 2
        gradient = features.T @ (probabilities - labels) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        while loss(coefficients - step) >= loss(coefficients):
            if np.abs(step := step / 2).max() < 1e-9:
                return tuple(coefficients.round(6).tolist())
        coefficients = coefficients - step


def is_held_out() -> Column:
    """Return whether a row is in the holdout set (a third of ids). Null ids are never held out."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def fit_on_stored_labels(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on the labels in `data_dir`, excluding the holdout set."""
    labels = read_labels(documents.sparkSession, data_dir)
    return ToxicityModel.fit(documents, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, predicted label and hit count."""
    documents = read_documents(spark, data_dir)
    return (
        fit_on_stored_labels(documents, data_dir)
        .score(repartition_if_skewed(documents))
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            (col("score") >= THRESHOLD).cast("int").alias("predicted"),
            size("hits").alias("n_hits"),
        )
    )
