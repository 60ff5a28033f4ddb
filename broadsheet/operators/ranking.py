"""Row selection and ranking that avoid sorting a whole group in a single task."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    from_json,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
    struct,
    when,
)

from broadsheet.session import materialize

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order_by`, with nulls sorting first. Reduces map-side."""
    return _one_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`; the counterpart of `latest_per_key`."""
    return _one_per_key(df, keys, order_by, min_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_row.*")


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with their 1-based rank in `place`.

    Spark applies the limit in every map task before the shuffle (WindowGroupLimit, for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key shuffles only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def number_rows(
    materialized_df: DataFrame, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at `first`.

    The input must be materialized so that row positions are stable. Rows are numbered within each
    partition and offset by the preceding partition sizes, collecting only one count per partition.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed = materialized_df.withColumns(
        {"_part": spark_partition_id(), output_col: position}
    )
    counts = dict(indexed.groupBy("_part").count().collect())
    sizes = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    # Serialize as JSON so a long list reaches the JVM in one call instead of one per item.
    offsets = from_json(
        lit(json.dumps([*accumulate(sizes, initial=first)])), "array<bigint>"
    )
    return indexed.withColumn(output_col, offsets[col("_part")] + col(output_col)).drop(
        "_part"
    )


def number_in_order(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number rows from 1 by `order_by`, using a distributed sort, not a single-partition window."""
    return number_rows(materialize(df.orderBy(*order_by)), output_col)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` per key.

    Each `name=p` yields the ceil(p * n / 100)-th smallest of the key's n non-null values.
    Values are counted in logarithmic bins (a few thousand for a 64-bit range). A rank is the total
    count of the lower bins plus a running count within the bin, so no task sorts a whole group.
    """
    magnitude = log2(F.abs(col(value_col).cast("double")) + 1)
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(
            *keys, floor(32 * signum(value_col) * magnitude).alias("_bin"), value_col
        )
        .agg(count("*").alias("_count"))
    )
    key_window = Window.partitionBy(*keys)
    bins = (
        counts.groupBy(*keys, "_bin")
        .agg(F.sum("_count").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_bin")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(key_window))
    )
    rank_in_bin = F.sum("_count").over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    ranked = counts.join(bins, [*keys, "_bin"]).withColumn(
        "_rank", col("_below") + rank_in_bin
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(100 * col("_rank") >= p * col("_total"), col(value_col))).alias(
                name
            )
            for name, p in percentiles.items()
        )
    )
