"""Broadcast joins based on measured size, so a small key set never shuffles a large table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    to_json,
    xxhash64,
    zeroifnull,
)

BROADCAST_BYTES = 16 << 20
BITMAP_WORDS = 1 << 20


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df`, sizing nested values as JSON. Triggers a Spark job."""
    row_bytes = lit(16 * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            row_bytes += zeroifnull(
                octet_length(to_json(name) if "<" in dtype else name)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the measured size of `df` is within the broadcast threshold."""
    return size_in_bytes(df) <= BROADCAST_BYTES


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys` and definite non-matches, without shuffling it.

    Broadcasts a Bloom filter of the keys with at most `BITMAP_WORDS` words. The false positive
    rate is low up to a few million keys and rises beyond that. There are no false negatives.
    """
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(key_hash, lit(BITMAP_WORDS))
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bitmap = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bitmap, might_contain, "semi"), df.join(
        bitmap, might_contain, "anti"
    )


def semi_join(
    table: DataFrame,
    keys: DataFrame,
    reducer: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the rows of `table` that match a row of `keys`. `keys` should be cheap to read.

    A small key set is broadcast and filters the table map-side. For a large one, a broadcast Bloom
    filter prefilters the table before a shuffle join. `reducer` reduces the rows of each key. It
    runs after the broadcast join, or before the shuffle join so that hot keys cannot skew it.
    """
    if is_broadcastable(keys):
        return reducer(table.join(broadcast(keys), keys.columns, "semi"))
    candidates, _ = split_by_keys(table, keys)
    return reducer(candidates).join(keys, keys.columns, "semi")


def hide_size_estimate(df: DataFrame) -> DataFrame:
    """Hide the size estimate of `df` so Spark cannot broadcast it without runtime statistics.

    Catalyst assumes a Python operator's output is as small as its input, even if it expands one
    row into millions. An RDD has no size estimate, so neither does a union with an empty one.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))
