"""A naive Bayes classifier over sets of terms, saved as a table and applied with a join.

Weights are computed from per-term counts in one pass, so the vocabulary size is unbounded. Only
integers are summed, so predictions don't depend on partitioning or task order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    transform,
    xxhash64,
)

from broadsheet.operators.skew import broadcast_or_salted_join
from broadsheet.session import materialize
from broadsheet.sources.tables import Table

# Feature selection threshold: the minimum z-score for a term's association with the class.
SIGNIFICANCE = 3.5
# Smoothing: pseudo-examples added to each class, containing each term at its overall frequency.
PRIOR_EXAMPLES = 20
# Weights are stored as integer multiples of this, so their sum is exact in any order.
WEIGHT_UNIT = 1e-9

# The term added to every row, whose weights are the intercepts.
_BIAS_TERM = ""
# The intercept for a class with no training examples, so that it is never predicted.
_UNSEEN_CLASS_SCORE = -1e9


def prefix_terms(prefix: str, terms: Column) -> Column:
    """Prefix `terms` with their source, so that each source gets its own weights."""
    return transform(terms, lambda term: concat(lit(f"{prefix}:"), term))


def categorical_terms(**values: Column) -> Column:
    """Encode categorical features as `name=value` terms."""
    return array(
        *(concat_ws("=", lit(name), v.cast("string")) for name, v in values.items())
    )


def length_bucket(text: Column | str) -> Column:
    """Bucket the length of `text` on a logarithmic scale."""
    return floor(2 * log2(length(text) + 1))


class TermClassifier:
    """Classifies rows into `classes` classes, numbered from 0, using their significant `terms`."""

    def __init__(self, spark: SparkSession, path: str, classes: int = 2):
        self.classes = classes
        self._weights = Table(spark, path, "term bigint, weights array<bigint>")

    def fit(self, train_df: DataFrame, balanced: bool = False) -> None:
        """Train on the `label` and `terms` columns, and save the model.

        With `balanced`, class priors are uniform. If no term is significant, the model falls
        back to predicting the class frequencies.
        """
        labels = range(self.classes)
        per_class = (
            expr(f"count_if(label = {label}) AS in_{label}") for label in labels
        )
        terms_df = _explode_terms(train_df, col("label").cast("int"))
        counts_df = materialize(
            terms_df.groupBy("term").agg(count("*").alias("uses"), *per_class)
        )
        bias_hash = xxhash64(lit(_BIAS_TERM))
        totals = counts_df.filter(col("term") == bias_hash).first()
        class_sizes = list(totals[2:]) if totals else [0] * self.classes

        weights_df = materialize(_significant_term_weights(counts_df, class_sizes))
        absent_sums = (expr(f"sum(if_absent[{label}])") for label in labels)
        absent_scores = weights_df.agg(*absent_sums).first()
        if absent_scores[0] is None:
            intercepts = [math.log(n + 1) / WEIGHT_UNIT for n in class_sizes]
        else:
            priors = (
                math.log(1 if balanced else n) if n else _UNSEEN_CLASS_SCORE
                for n in class_sizes
            )
            intercepts = [
                prior / WEIGHT_UNIT + score
                for prior, score in zip(priors, absent_scores)
            ]
        bias_df = train_df.sparkSession.range(1).select(
            bias_hash, lit([*map(round, intercepts)])
        )
        self._weights.replace(weights_df.select("term", "weights").union(bias_df))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace `terms` with `chances`, the per-class probabilities from the saved model.

        The remaining columns must uniquely identify each row.
        """
        keys = [name for name in df.columns if name != "terms"]
        sums = ", ".join(f"sum(weights[{label}])" for label in range(self.classes))
        odds = f"transform(sums, s -> exp((s - array_max(sums)) * {WEIGHT_UNIT:e}))"
        return (
            broadcast_or_salted_join(
                _explode_terms(df, *keys), self._weights.read(), ["term"], keys
            )
            .groupBy(*keys)
            .agg(expr(f"array({sums}) AS sums"))
            .selectExpr(*keys, f"{odds} AS odds")
            .selectExpr(
                *keys, "odds", "reduce(odds, 0D, (sum, one) -> sum + one) AS total"
            )
            .selectExpr(*keys, "transform(odds, one -> one / total) AS chances")
        )


def _explode_terms(df: DataFrame, *passthrough: Column | str) -> DataFrame:
    term = explode(array_union("terms", array(lit(_BIAS_TERM))))
    return df.select(*passthrough, term.alias("term")).withColumn(
        "term", xxhash64("term")
    )


def _significant_term_weights(
    counts_df: DataFrame, class_sizes: list[int]
) -> DataFrame:
    """Compute weights for terms significantly associated with the class, using the G-test.

    Per class, `if_absent` is the log probability that a row lacks the term, and `weights` is the
    log-odds added to it when the term is present.
    """
    total = max(1, sum(class_sizes))
    dof = max(1, sum(map(bool, class_sizes)) - 1)
    # Wilson-Hilferty approximation of the chi-square quantile.
    threshold = dof * (1 - 2 / (9 * dof) + SIGNIFICANCE * math.sqrt(2 / (9 * dof))) ** 3
    cells = [
        f"if({observed} > 0, ({observed}) * ln(({observed}) / (({marginal}) * {n / total:e})), 0)"
        for label, n in enumerate(class_sizes)
        for observed, marginal in (
            (f"in_{label}", "uses"),
            (f"{n} - in_{label}", f"{total} - uses"),
        )
    ]
    probabilities = (
        f"(in_{label} + {PRIOR_EXAMPLES} * uses / {total}) / {n + PRIOR_EXAMPLES}"
        for label, n in enumerate(class_sizes)
    )
    return (
        counts_df.filter(
            f"uses < {total} AND 2 * ({' + '.join(cells)}) >= {threshold:e}"
        )
        .selectExpr("term", f"array({', '.join(probabilities)}) AS chances")
        .selectExpr(
            "term",
            f"transform(chances, p -> bigint(rint(ln(p / (1 - p)) / {WEIGHT_UNIT:e}))) AS weights",
            f"transform(chances, p -> bigint(rint(log1p(-p) / {WEIGHT_UNIT:e}))) AS if_absent",
        )
    )
