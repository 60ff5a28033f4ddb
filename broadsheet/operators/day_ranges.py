"""Query many date ranges at once without joining each range to every row it contains.

A range runs from `first_day` 00:00:00 to `last_day` 23:59:59, so each day has two slots: one up to
23:59:59 and one for the remaining fraction of a second. Slots are the leaves of a segment tree
over the calendar. Rows are pre-aggregated per tree node (a span), and any range is the disjoint
union of at most a few dozen spans. This turns the range join into an equi-join on `span` between
two tables whose sizes depend on the calendar, not on the number of rows or requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lag,
    lit,
    timestamp_add,
    unix_date,
)

from broadsheet.functions.times import day

RANGE_COLUMNS = ("first_day", "last_day")
# Default lookback from the reader's current date, used when a range has no start date.
DEFAULT_DAYS_BACK = 7

# Nodes use binary heap indexing. With 24 levels the leaves cover the years 1 to 9999.
_LEVELS = 24
_EPOCH_LEAF = 2 ** (_LEVELS - 1) + 2**21

# Selects the top rows per group of the given columns and adds their rank as `place`.
RowSelector = Callable[[DataFrame, Sequence[str]], DataFrame]


def last_second(last_day: Column) -> Column:
    """Return 23:59:59 on `last_day`, the inclusive upper bound of a range."""
    return timestamp_add("SECOND", lit(86_399), last_day.cast("timestamp_ntz"))


def in_range(timestamp: Column, first_day: Column, last_day: Column) -> Column:
    """Check whether `timestamp` is in the range. Literal dates allow predicate pushdown."""
    return timestamp.between(first_day.cast("timestamp_ntz"), last_second(last_day))


def slot(timestamp: Column) -> Column:
    """Return the slot index of a timestamp, treating a date as midnight.

    A range covers `slot(first_day)..slot(last_day)`.
    """
    is_after_last_second = timestamp.cast("timestamp_ntz") > last_second(day(timestamp))
    return (
        _EPOCH_LEAF + 2 * unix_date(day(timestamp)) + is_after_last_second.cast("int")
    )


def with_spans(per_slot: DataFrame) -> DataFrame:
    """Explode each row into one row per `span` that contains its `slot`."""
    spans = expr(
        f"transform(sequence(0, {_LEVELS - 1}), level -> shiftright(slot, level))"
    )
    return per_slot.withColumn("span", explode(spans))


def with_covering_spans(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per covering `span`. Reversed ranges produce no rows."""
    start = slot(col("first_day"))
    stop = slot(col("last_day")) + 1
    return (
        ranges.withColumns({"_start": start, "_stop": stop})
        .withColumn("_level", explode(expr(f"sequence(0, {_LEVELS - 1})")))
        # Keep each level's first and last in-range node, unless its parent is also in range.
        .withColumn("_low", expr("shiftright(_start - 1, _level) + 1"))
        .withColumn("_high", expr("shiftright(_stop, _level) - 1"))
        .filter("_low <= _high")
        .selectExpr(
            *ranges.columns,
            "explode(array(if(_low % 2 = 1, _low, null), if(_high % 2 = 0, _high, null))) AS span",
        )
        .filter("span IS NOT NULL")
    )


def filter_to_range_bounds(
    ranges: DataFrame, df: DataFrame, time_col: str
) -> DataFrame:
    """Filter `df` to the overall date bounds of `ranges`, using literals for predicate pushdown."""
    bounds = ranges.agg(unix_date(F.min("first_day")), unix_date(F.max("last_day")))
    min_day, max_day = (
        date_from_unix_date(lit(epoch_day)) for epoch_day in bounds.first()
    )
    return df.filter(in_range(col(time_col), min_day, max_day))


def best_per_range(
    ranges: DataFrame, df: DataFrame, time_col: str, selector: RowSelector
) -> DataFrame:
    """Return the top rows of each distinct range by applying `selector` per slot, span and range."""
    slotted = filter_to_range_bounds(ranges, df, time_col).withColumn(
        "slot", slot(col(time_col))
    )
    per_span = selector(with_spans(selector(slotted, ["slot"])), ["span"])
    candidates = with_covering_spans(ranges.select(*RANGE_COLUMNS).distinct()).join(
        per_span, "span"
    )
    return selector(candidates, RANGE_COLUMNS).drop("slot", "span")


def totals_per_range(
    ranges: DataFrame,
    df: DataFrame,
    time_col: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Aggregate each distinct non-empty range, given `name=(F.sum | F.min | F.max, value)`."""
    merge_exprs = [
        agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items()
    ]
    per_slot = (
        df.filter(col(time_col).isNotNull())
        .groupBy(slot(col(time_col)).alias("slot"))
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            )
        )
    )
    per_span = with_spans(per_slot).groupBy("span").agg(*merge_exprs)
    partials = with_covering_spans(ranges.select(*RANGE_COLUMNS).distinct()).join(
        per_span, "span"
    )
    return partials.groupBy(*RANGE_COLUMNS).agg(*merge_exprs)


def distinct_per_range(
    ranges: DataFrame, df: DataFrame, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the exact distinct count of `value_col`, as `output_col`, per distinct non-empty range.

    A value is counted only at its first slot in the range, where its previous slot precedes the
    range. This turns the distinct count into a sum, so the values need not be retained.
    """
    prev_slot = lag("slot", default=0).over(
        Window.partitionBy(value_col).orderBy("slot")
    )
    slot_counts = (
        df.filter(col(time_col).isNotNull())
        .select(value_col, slot(col(time_col)).alias("slot"))
        .distinct()
        .select("slot", prev_slot.alias("_before"))
        .groupBy("slot", "_before")
        .count()
    )
    per_span = (
        with_spans(slot_counts)
        .groupBy("span", "_before")
        .agg(F.sum("count").alias(output_col))
    )
    return (
        with_covering_spans(ranges.select(*RANGE_COLUMNS).distinct())
        .join(per_span, "span")
        .filter(col("_before") < slot(col("first_day")))
        .groupBy(*RANGE_COLUMNS)
        .agg(F.sum(output_col).alias(output_col))
    )
