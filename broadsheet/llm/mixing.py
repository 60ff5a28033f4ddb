"""Mix sources to target weights using capped water-filling.

Each source contributes words in proportion to its weight, capped at `max_epochs` times its size;
the excess is redistributed to the other sources. Every document is included once per full epoch,
and the fractional epoch is sampled in a seeded order. Supports any number of sources, including
skewed data where one source holds most of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from broadsheet.llm.corpus import (
    SPACES,
    pack_rows,
    row_identity,
    read_documents,
    unpack_rows,
    sanitize_text,
)
from broadsheet.operators.ranking import number_in_order
from broadsheet.operators.skew import broadcast_or_salted_join
from broadsheet.session import materialize

# Each source is pre-aggregated into 2^12 hash-range buckets, so only one bucket needs sorting.
_STRETCH_BITS = 12

# Adds a `weight` column to a DataFrame with one row per `source`.
Weigher = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> Weigher:
    """Assign `weights` round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_in_order(sources, "weight", [asc_nulls_last("source")])
        weight_index = pmod(col("weight") - 1, len(weights)).cast("int")
        return numbered.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        )

    return add_weights


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weigher:
    """Assign `weights` by source name, using `default` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit(list(map(float, weights.values())))
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(default))
        )

    return add_weights


def allocate_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a `target` column to materialized `sources` that have a `source_size` and a `weight`.

    Targets sum to `volume` times the total size, unless every weighted source is capped. Each
    iteration caps the sources that have reached their limit and raises the water-filling level to
    redistribute their excess.
    """
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        next_level = (
            (volume * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration: source weights and output size as a multiple of the corpus word count.

    A document's size is its word count, or 0 for null text. Documents are never split, so a source
    misses its target by at most half a document. The null source is treated like any other, and a
    source with no words or zero weight contributes nothing. Rows in a source with the same id and
    text are sampled together. The result is independent of partitioning and row order.
    """

    weigh: Weigher = round_robin_weights((5, 2, 1))
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def decide(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `size`, `source`, `source_size`, `target` and `copies` for each row."""
        doc_sizes = self._sized(documents)
        return self._with_copies(doc_sizes, doc_sizes).select(
            "doc_id", "size", "group.source", "source_size", "target", "copies"
        )

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of `documents` emitted once per sampled copy."""
        with_copies = self._with_copies(
            pack_rows(documents, *self._lot()), self._sized(documents)
        )
        return unpack_rows(
            with_copies.select("row", explode(array_repeat(lit(0), "copies")))
        )

    def _lot(self) -> list[Column]:
        """Return the source, wrapped in a struct for null-safe joins, and a seeded sampling hash."""
        source_key = struct(col("source").cast("string").alias("source"))
        return [
            source_key.alias("group"),
            xxhash64(lit(self.seed), row_identity()).alias("draw"),
        ]

    def _sized(self, documents: DataFrame) -> DataFrame:
        word_count = regexp_count(sanitize_text(), lit(f"[^{SPACES}]+")).cast("bigint")
        return materialize(
            documents.select("doc_id", word_count.alias("size"), *self._lot())
        )

    def _with_copies(self, df: DataFrame, doc_sizes: DataFrame) -> DataFrame:
        extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        with_plan = broadcast_or_salted_join(
            df, self._plan(doc_sizes), ["group"], ["draw"]
        )
        return with_plan.withColumn("copies", col("epochs") + extra_copy)

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Return each source's full `epochs` and `last_draw` cutoff for an extra copy, if any."""
        doc_sizes = doc_sizes.withColumn(
            "stretch", shiftright("draw", 64 - _STRETCH_BITS)
        )
        buckets = materialize(
            doc_sizes.groupBy("group", "stretch").agg(
                F.sum("size").alias("size"), F.max("draw").alias("draw")
            )
        )
        sources = buckets.groupBy("group").agg(F.sum("size").alias("source_size"))
        weighted = materialize(
            self.weigh(sources.withColumn("source", col("group.source")))
        )
        epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
        targets = allocate_targets(weighted, self.volume, self.max_epochs).select(
            "group", "source_size", "target", epochs.alias("epochs")
        )
        remainders = targets.selectExpr(
            "group", "target - epochs * source_size AS wanted"
        )
        return materialize(
            targets.join(
                _sampling_cutoffs(doc_sizes, buckets, remainders), "group", "left"
            )
        )


def _sampling_cutoffs(
    doc_sizes: DataFrame, buckets: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Return each source's `last_draw` cutoff, whose cumulative word count is nearest `wanted`."""
    window = Window.partitionBy("group").orderBy("draw")
    preceding_size = F.sum("size").over(window) - col("size")
    cutoff_buckets = (
        buckets.join(remainders, "group")
        .withColumns(
            {"wanted": col("wanted") - preceding_size, "sure": lag("draw").over(window)}
        )
        .filter("wanted > 0 AND wanted <= size")
        .select("group", "stretch", "wanted", "sure")
    )
    candidates = (
        broadcast_or_salted_join(
            doc_sizes, materialize(cutoff_buckets), ["group", "stretch"], ["draw"]
        )
        .groupBy("group", "wanted", "sure", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "taken",
            when(preceding_size + col("size") / 2 <= col("wanted"), col("draw")),
        )
    )
    return candidates.groupBy("group").agg(
        F.max(coalesce("taken", "sure")).alias("last_draw")
    )


def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = Mixture()
) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return mixture.decide(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
