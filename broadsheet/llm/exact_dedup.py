"""Incremental exact deduplication using a minimal perfect hash index.

Texts are duplicates if their full 32-byte SHA-256 digests match after removing ASCII whitespace.
The longest original text is kept, with ties broken by the smallest id. The index has one slot per
distinct digest, holding the digest, the locator of the retained row and the row count. It is split
into shards of bounded size, one table row each, and never stores text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    struct,
    unhex,
    xxhash64,
)

from broadsheet.functions.text import sha256
from broadsheet.llm.batches import arrow_schema
from broadsheet.llm.corpus import (
    IDENTITY_TYPE,
    row_identity,
    read_documents,
    filter_kept_documents,
    sanitize_text,
)
from broadsheet.llm.perfect_hash import (
    build_levels,
    digest_words,
    find_slots,
    compute_slots,
)
from broadsheet.operators.skew import broadcast_or_salted_join
from broadsheet.session import materialize, get_shuffle_partitions

SLOTS_PER_SHARD = 1 << 14

# The smallest locator is kept. `row_no` breaks ties between rows with the same id and text.
_LOCATOR_TYPE = f"struct<shortness: bigint, identity: {IDENTITY_TYPE}, row_no: bigint>"
_SLOT_SCHEMA = f"digest binary, winner {_LOCATOR_TYPE}, group_size bigint"
_SHARD_SCHEMA = (
    f"shard bigint, levels array<binary>, slots array<struct<{_SLOT_SCHEMA}>>"
)
_LOOKUP_RESULT_SCHEMA = (
    f"digest binary, locator {_LOCATOR_TYPE}, winner {_LOCATOR_TYPE}, group_size bigint"
)


def digest_rows(documents: DataFrame) -> DataFrame:
    """Materialize each row's `digest` and `locator`. This is the only pass over the texts."""
    normalized = sanitize_text()
    for space in " \t\n\v\f\r":
        normalized = replace(normalized, lit(space))
    locator = struct(
        -length(sanitize_text()), row_identity(), monotonically_increasing_id()
    )
    digest = unhex(sha256(normalized)).alias("digest")
    return materialize(
        documents.select(digest, locator.cast(_LOCATOR_TYPE).alias("locator"))
    )


def _as_slots(digests: DataFrame) -> DataFrame:
    return _merge_slots(
        digests.selectExpr("digest", "locator AS winner", "1 AS group_size")
    )


def _merge_slots(slots: DataFrame) -> DataFrame:
    aggregates = F.min("winner").alias("winner"), F.sum("group_size").alias(
        "group_size"
    )
    return slots.groupBy("digest").agg(*aggregates)


def _shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("digest"), lit(shard_count))


def _look_up(probes: pa.Table, shard: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the shard's slots (empty for a missing shard) and each probe's slot index or -1."""
    slots = pa.Table.from_struct_array(shard["slots"].combine_chunks().flatten())
    levels = shard["levels"].combine_chunks().flatten().to_pylist()
    return slots, find_slots(
        digest_words(probes["digest"]), levels, digest_words(slots["digest"])
    )


@dataclass(frozen=True)
class DigestIndex:
    """A sharded index mapping each distinct digest to its retained row and row count."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def of(cls, digests: DataFrame) -> DigestIndex:
        """Build an index from the output of `digest_rows`."""
        return cls._indexing(_as_slots(digests))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load the index that `save` wrote to `path`."""
        stored = spark.read.schema(f"{_SHARD_SCHEMA}, shard_count bigint").parquet(path)
        return cls(
            stored.drop("shard_count"), stored.agg(F.max("shard_count")).first()[0] or 1
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.withColumn(
            "shard_count", expr(f"{self.shard_count}L")
        ).write.parquet(path)

    def extended(self, new_digests: DataFrame) -> DigestIndex:
        """Return a new index with `new_digests` merged in.

        Rows whose digest is already indexed are duplicates and may replace the slot's retained
        row. The remaining rows are grouped by digest and get new slots.
        """
        schema = arrow_schema(f"{_SLOT_SCHEMA}, repeated boolean")

        def flag_matches(groups: pa.Table, shard: pa.Table) -> pa.Table:
            slots, indices = _look_up(groups, shard)
            sides = (slots, np.isin(np.arange(len(slots)), indices)), (
                groups,
                indices >= 0,
            )
            flagged = (
                side.append_column("repeated", pa.array(flags)) for side, flags in sides
            )
            return pa.concat_tables(
                side.select(schema.names).cast(schema) for side in flagged
            )

        groups = _as_slots(new_digests).withColumn("shard", _shard_id(self.shard_count))
        all_slots = materialize(
            _cogroup_by_shard(
                groups, self.shards, flag_matches, f"{_SLOT_SCHEMA}, repeated boolean"
            )
        )
        unmatched = all_slots.filter("NOT repeated").drop("repeated")
        return self._indexing(
            _merge_slots(all_slots.filter("repeated")).unionByName(unmatched)
        )

    def judge(self, digests: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `identity` per row.

        Lookup results are null for digests missing from the index. To handle skew, hot shards are
        replicated and their probes are salted across the replicas.
        """
        schema = arrow_schema(_LOOKUP_RESULT_SCHEMA)

        def probe_shard(rows: pa.Table, shard: pa.Table) -> pa.Table:
            slots, indices = _look_up(rows, shard)
            matches = slots.take(pa.array(indices, mask=indices < 0))
            columns = [
                rows["digest"],
                rows["locator"],
                matches["winner"],
                matches["group_size"],
            ]
            return pa.table(columns, schema.names).cast(schema)

        probes = digests.withColumn("shard", _shard_id(self.shard_count))
        probes_per_replica = min(
            2 * SLOTS_PER_SHARD, 2 * digests.count() // self.shard_count + 1
        )
        num_replicas = ceil(count("*") / probes_per_replica).alias("parts")
        replica_counts = materialize(probes.groupBy("shard").agg(num_replicas))
        salted = broadcast_or_salted_join(
            probes, replica_counts, ["shard"], ["locator"]
        ).withColumn("part", pmod(xxhash64("locator"), "parts"))
        replicas = self.shards.join(replica_counts, "shard").withColumn(
            "part", explode(expr("sequence(0, parts - 1)"))
        )
        return _cogroup_by_shard(
            salted, replicas, probe_shard, _LOOKUP_RESULT_SCHEMA, "part"
        ).selectExpr(
            "locator.identity.doc_id",
            "winner.identity.doc_id AS keep_id",
            "group_size",
            "locator = winner AS kept",
            "lower(hex(digest)) AS text_sha256",
            "locator.identity",
        )

    @classmethod
    def _indexing(cls, slots: DataFrame) -> DigestIndex:
        schema = arrow_schema(_SHARD_SCHEMA)

        def build_shard(entries: pa.Table) -> pa.Table:
            keys = digest_words(entries["digest"])
            levels = build_levels(keys)
            ordered = entries.drop_columns("shard").take(
                np.argsort(compute_slots(keys, levels))
            )
            structs = ordered.to_struct_array().combine_chunks()
            slots = pa.ListArray.from_arrays([0, len(keys)], structs)
            return pa.table([entries["shard"][:1], [levels], slots], schema.names).cast(
                schema
            )

        slots = materialize(slots)
        shard_count = max(
            get_shuffle_partitions(slots.sparkSession),
            -(-slots.count() // SLOTS_PER_SHARD),
        )
        sharded = slots.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
        return cls(
            materialize(sharded.applyInArrow(build_shard, _SHARD_SCHEMA)), shard_count
        )


def _cogroup_by_shard(
    probes: DataFrame,
    shards: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *extra_keys: str,
) -> DataFrame:
    """Cogroup probes with their shard and apply `func` to each group."""
    keys = ["shard", *extra_keys]
    # Renaming assigns new column ids, which avoids Spark's ambiguous self-join error.
    shards = shards.toDF(*shards.columns)
    return probes.groupBy(keys).cogroup(shards.groupBy(keys)).applyInArrow(func, schema)


def flag_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the results of `DigestIndex.judge` for a table that has no stored index.

    The index is built from the half with the smaller ids and extended with the rest; the split
    point does not affect the result. Null, empty and blank texts form one group. Exactly one row
    of each group is `kept`, even among identical rows.
    """
    digests = digest_rows(documents)
    doc_id = col("locator.identity.doc_id")
    median_id = digests.agg(approx_percentile(doc_id, 0.5, 100)).first()[0]
    in_lower_half = coalesce(doc_id <= lit(median_id), lit(False))
    return (
        DigestIndex.of(digests.filter(in_lower_half))
        .extended(digests.filter(~in_lower_half))
        .judge(digests)
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `flag_exact_duplicates` marks as `kept`, with all their columns."""
    return filter_kept_documents(documents, flag_exact_duplicates(documents))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the retained id and size of its duplicate group."""
    return flag_exact_duplicates(read_documents(spark, data_dir)).drop("identity")


EXACT_COPIES_SQL = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       text_sha256
FROM digested
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""
