"""Joins and group aggregates for skewed keys."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from broadsheet.operators.joins import is_broadcastable
from broadsheet.session import materialize, parallelism, get_shuffle_partitions

# A key is hot if it reaches both this row count and this fraction of an average shuffle partition.
HOT_ROWS = 5_000
HOT_SHARE_OF_PARTITION = 0.25
# Target size of each salt bucket, as a fraction of an average shuffle partition.
PART_SHARE_OF_PARTITION = 0.05
# Maximum number of items that Spark's frequent-items sketch can track.
_SKETCH_CAPACITY = 1_000_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup_df` that has few rows per key, salting the hot keys of `df`.

    Adaptive query execution splits a skewed join only if neither side was just aggregated on the
    join key, and a lookup table usually was. Instead, a single-pass sketch detects the hot keys.
    Their rows are salted by a hash of `salt_cols`, and only their `lookup_df` rows are replicated.
    """
    key_hash = xxhash64(*on)
    salt_counts = _hot_key_salt_counts(df.select(key_hash.alias("key")))
    if not salt_counts:
        return df.join(lookup_df, list(on), how)
    salt_map = from_json(lit(json.dumps(salt_counts)), "map<string, int>")
    num_salts = when(
        key_hash.isin(list(salt_counts)), salt_map[key_hash.cast("string")]
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_cols), num_salts).cast("int"))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast a small `lookup_df` to avoid shuffling `df`, or fall back to `salted_join`.

    `lookup_df` should be materialized, since it is also read to measure its size.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, salt_cols, how)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add aggregates of each row's group, given as `name=(F.sum | F.min | F.max, value)`.

    Equivalent to a window over `keys`, but never sorts a group in one task: totals use partial
    aggregation, and the rows are shuffled once to join them back. `id_cols` must identify rows
    uniquely within a group. The input is eagerly materialized, so it is computed only once.
    """
    # Join on a struct so that null keys match like any other value.
    materialized_df = materialize(df).withColumn("_group", struct(*keys))
    agg_exprs = (
        agg_func(value).alias(name) for name, (agg_func, value) in aggregations.items()
    )
    group_totals = materialized_df.groupBy("_group").agg(*agg_exprs)
    return salted_join(materialized_df, group_totals, ["_group"], id_cols).drop(
        "_group"
    )


def _hot_key_salt_counts(keys: DataFrame) -> dict[int, int]:
    """Return the number of salt buckets for each hot key."""
    num_partitions = get_shuffle_partitions(keys.sparkSession)
    max_hot_keys = min(int(num_partitions / HOT_SHARE_OF_PARTITION), _SKETCH_CAPACITY)
    sketch_size = min(max(8 * max_hot_keys, 4_000), _SKETCH_CAPACITY)
    # A single task merges all the sketches, so build one per core rather than one per split.
    keys = keys.coalesce(parallelism(keys.sparkSession))
    total, top_keys = keys.selectExpr(
        "count(*)", f"approx_top_k(key, {max_hot_keys}, {sketch_size})"
    ).first()
    rows_per_partition = total / num_partitions
    return {
        key: int(count / (PART_SHARE_OF_PARTITION * rows_per_partition))
        for key, count in top_keys
        if count >= max(HOT_ROWS, HOT_SHARE_OF_PARTITION * rows_per_partition)
    }
