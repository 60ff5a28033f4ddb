"""Order-dependent operations on logs with skewed keys.

A regular window sorts all of a key's rows in one task. These operators sort the log globally,
split it into equal-sized slices, process the slices in parallel and reconcile the boundaries using
one row per slice. `order_by` must be unique within each key. The sorted rows are materialized, so
select only the required columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    struct,
)

from broadsheet.operators.ranking import number_in_order

ROWS_PER_SLICE = 4_096


def _slice_id(row_number: str) -> Column:
    return expr(f"({row_number}) DIV {ROWS_PER_SLICE}")


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row (null on its first row)."""
    # Copy each slice's last row into the next slice so that lag() works across the boundary.
    slice_ids = sequence(_slice_id("_row"), _slice_id("_row + 1"))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_row")
    return (
        number_in_order(df, "_row", [*keys, *order_by])
        .withColumn("_slice", explode(slice_ids))
        .withColumn("previous", lag(struct(*columns)).over(slice_window))
        .filter(col("_slice") == _slice_id("_row"))
        .drop("_row", "_slice")
    )


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null `state_col`.

    The output has the keys, a 1-based `run_no`, the state, the run's `length`, and the `order_by`
    columns as structs `first`, `last` and `next`. `next` is the start of the next run, or null.
    """
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_row")
    state_changed = ~col(state_col).eqNullSafe(lag(state_col).over(slice_window))
    local_runs = (
        number_in_order(df, "_row", [*keys, *order_by])
        .withColumn("_slice", _slice_id("_row"))
        .withColumns(
            {
                "_changes": state_changed.cast("int"),
                "_next": lead(sort_key).over(slice_window),
            }
        )
        .withColumn("_piece", F.sum("_changes").over(slice_window))
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    continues_run = col("_opening").eqNullSafe(lag("_closing").over(key_window))
    slice_offsets = (
        local_runs.groupBy(*keys, "_slice")
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min(sort_key).alias("_start"),
            min_by(state_col, sort_key).alias("_opening"),
            max_by(state_col, sort_key).alias("_closing"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_run.cast("int"))
        .select(
            *keys,
            "_slice",
            (F.sum("_new_runs").over(key_window) - col("_pieces")).alias("_shift"),
            lead("_start").over(key_window).alias("_next_slice"),
        )
    )
    run_no = (col("_shift") + col("_piece")).alias("run_no")
    return (
        local_runs.join(slice_offsets, [*keys, "_slice"])
        .groupBy(*keys, run_no, state_col)
        .agg(
            count("*").alias("length"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            max_by(coalesce("_next", "_next_slice"), sort_key).alias("next"),
        )
    )
