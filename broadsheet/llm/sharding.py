"""Shuffle rows uniformly at random into evenly sized shards using a single exchange.

Row counts from each source partition to each target are sampled from the multivariate
hypergeometric distribution, as implied by a uniform permutation. Each partition permutes its rows
and sends the sampled counts, then each target permutes the rows it receives (Gustedt, "Efficient
Sampling of Random Permutations", 2008).

A partition here is a contiguous row range of a stored file, so it is stable regardless of how Spark
splits the scan across the available executors. A shard may be too large for one task, so the
targets are cells: contiguous slot ranges within a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    xxhash64,
)

from broadsheet.llm.corpus import pack_rows, read_documents, unpack_rows, sanitize_text
from broadsheet.session import materialize, get_shuffle_partitions

SHARDS = 8
# Maximum rows per partition or cell. A power of two, so it divides Spark's row id ranges evenly.
PARTITION_ROWS = 1 << 16


def draw_without_replacement(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for `sample_size` items drawn from the counts in `population`.

    Unlike NumPy's sampler, this supports populations over 10^9. It takes a Bernoulli sample, then
    corrects any surplus or shortfall the same way. All items are treated symmetrically, so the
    result is exactly multivariate hypergeometric.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - int(sampled.sum()):
        pool = population - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total into a row of `num_parts` integers that differ by at most one."""
    return (totals[:, None] + np.arange(num_parts)[::-1]) // num_parts


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each partition to each cell. Only the marginal totals are stored."""

    partition_sizes: np.ndarray
    cell_sizes: np.ndarray
    seed: int

    def sent_by(self, partition: int) -> np.ndarray:
        """Compute the matrix row for `partition` by bisecting the partition range.

        Each split is seeded by its range, so every task that computes it gets the same result.
        """
        low = 0
        high = len(self.partition_sizes)
        capacity = self.cell_sizes
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = draw_without_replacement(
                capacity, self.partition_sizes[low:mid].sum(), rng
            )
            if partition < mid:
                high, capacity = mid, left_counts
            else:
                low, capacity = mid, capacity - left_counts
        return capacity

    def cells_of(self, partition: int) -> np.ndarray:
        """Return the randomly permuted target cell ids, one per row of `partition`."""
        counts = self.sent_by(partition)
        rng = np.random.default_rng([self.seed, partition, partition + 1])
        return rng.permutation(
            np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        )


def shuffle_into_shards(
    df: DataFrame, num_shards: int = SHARDS, seed: int = 0, from_files: bool = False
) -> DataFrame:
    """Add `shard` and `slot`, both contiguous from 0. Shard sizes differ by at most one row.

    Assignment ignores column values, so nulls and duplicates are shuffled like any other row. The
    input is checkpointed to keep row positions stable, unless `from_files` indicates that it is an
    unfiltered Parquet scan. In that case, the same files and seed give the same result on any
    cluster. Each output partition is sorted by slot.
    """
    positioned_df = _with_source_positions(df, from_files)
    hashes, sizes = _partitions(positioned_df)
    total = sizes.sum(keepdims=True)
    min_cells = max(
        get_shuffle_partitions(df.sparkSession), -(-total.item() // PARTITION_ROWS)
    )
    cells_per_shard = -(-min_cells // num_shards)
    cell_sizes = _split_evenly(_split_evenly(total, num_shards)[0], cells_per_shard)
    first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()
    matrix = CommunicationMatrix(sizes, cell_sizes.ravel(), seed)
    hash_order = np.argsort(hashes)

    @arrow_udf("cell int, first_slot bigint, origin bigint")
    def assign_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_cells = lru_cache(maxsize=4)(matrix.cells_of)
        for batch_hashes, positions in (map(np.asarray, batch) for batch in batches):
            partitions = hash_order[
                np.searchsorted(hashes, batch_hashes, sorter=hash_order)
            ]
            cell_ids = np.empty(len(positions), np.int32)
            for partition in np.unique(partitions).tolist():
                mask = partitions == partition
                cell_ids[mask] = get_cells(partition)[positions[mask]]
            fields = [
                cell_ids,
                first_slots[cell_ids],
                partitions * PARTITION_ROWS + positions,
            ]
            yield pa.StructArray.from_arrays(fields, ["cell", "first_slot", "origin"])

    shuffled_df = (
        positioned_df.withColumn("target", assign_cells("partition", "position"))
        .select("row", "target.*")
        .repartitionById(cell_sizes.size, "cell")
    )
    cell_window = Window.partitionBy("cell").orderBy(
        xxhash64(lit(seed), "origin"), "origin"
    )
    return unpack_rows(
        shuffled_df,
        shard=expr(f"int(cell DIV {cells_per_shard})"),
        slot=col("first_slot") + row_number().over(cell_window) - 1,
    )


def _with_source_positions(df: DataFrame, from_files: bool) -> DataFrame:
    """Pack each `row` with its `file`, row range (`stretch`), their hash and in-range `position`."""
    if from_files:
        metadata = df.metadataColumn("_metadata")
        file_path = metadata["file_path"]
        row_index = metadata["row_index"]
    else:
        df = materialize(df)
        file_path = lit("")
        row_index = monotonically_increasing_id()
    return (
        pack_rows(df, file_path.alias("file"), row_index.alias("number"))
        .withColumn("stretch", expr(f"number DIV {PARTITION_ROWS}"))
        .withColumn("position", col("number") % PARTITION_ROWS)
        .withColumn("partition", xxhash64("file", "stretch"))
    )


def _partitions(positioned_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the hash and row count of each source partition, in file order."""
    hashes, sizes, expected_sizes = (
        positioned_df.groupBy("file", "stretch", "partition")
        .agg(count("*"), F.max("position") + 1)
        .orderBy("file", "stretch")
        .drop("file", "stretch")
        .toArrow()
        .columns
    )
    if not sizes.equals(expected_sizes):
        raise ValueError("These are not all the rows of their files.")
    return hashes.to_numpy(), sizes.to_numpy()


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shuffle_into_shards` to a new directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot, with its post-shuffle text size and checksum.

    The size includes a one-byte terminator. `law` identifies the sharding strategy, which balances
    row counts. It gives no stable assignment when a shard is added, so `grown_shard` is null.
    """
    sharded_df = shuffle_into_shards(
        read_documents(spark, data_dir), num_shards, seed, from_files=True
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(sanitize_text()).cast("bigint") + 1).alias("size"),
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
