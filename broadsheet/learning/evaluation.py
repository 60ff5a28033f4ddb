"""Time-based train/test split and model evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lit

from broadsheet.functions.times import timestamp_literal
from broadsheet.sources.tables import Table

# Default cutoff date: models are trained on articles collected before it.
HOLD_OUT_FROM = date(2025, 4, 14)
SCORE_STEPS = 10_000


def is_held_out(cutoff_date: date) -> Column:
    """Return whether `collected_at` is on or after `cutoff_date`, or is null."""
    return coalesce(col("collected_at") >= timestamp_literal(cutoff_date), lit(True))


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Return one row with the `labelled` count and ROC `auc`, using `SCORE_STEPS` score bins."""
    bins = (
        scored.filter("label IS NOT NULL")
        .groupBy(floor(col("score") * SCORE_STEPS).alias("step"))
        .agg(
            expr("double(count_if(label = 1)) AS ones"),
            expr("count_if(label = 0) AS zeros"),
        )
    )
    negatives_below = F.sum("zeros").over(Window.orderBy("step")) - col("zeros") / 2
    return bins.withColumn("beaten", negatives_below).selectExpr(
        "bigint(zeroifnull(sum(ones + zeros))) AS labelled",
        "try_divide(sum(ones * beaten), sum(ones) * sum(zeros)) AS auc",
    )


def recall_per_class(predictions: DataFrame) -> DataFrame:
    """Return the `labelled` row count and `recall` for each `label`."""
    return (
        predictions.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            count("*").alias("labelled"), expr("avg(int(predicted = label)) AS recall")
        )
    )


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    table = Table(df.sparkSession, path, schema)
    table.replace(df)
    return table.read()
