"""Pack tokenised documents into as few training sequences as possible, without splitting any
document that fits in a single sequence.

Pieces are sorted by descending length and assigned round-robin to bounded-size blocks, giving all
blocks similar length distributions. Each block is packed by an island-model grouping genetic
algorithm, with the islands running in Spark tasks. After each epoch, a shuffle migrates each
island's best packing to the next island in its block. The search uses only piece lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    crc32,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from broadsheet.llm.batches import EncodedWords, arrow_schema, iter_slices
from broadsheet.llm.corpus import pack_rows, read_documents, unpack_rows, sanitize_text
from broadsheet.llm.packing_genetics import Island, bin_count_lower_bound
from broadsheet.llm.token_counts import CONTEXT_TOKENS
from broadsheet.llm.tokenizer import WordTokenizer, broadcast_tokenizer
from broadsheet.operators.ranking import earliest_per_key, number_in_order
from broadsheet.session import materialize, clamp_task_count
from broadsheet.sources.inputs import repartition_if_skewed

END_OF_DOCUMENT = 0
_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PACKING_SCHEMA = (
    "block bigint, island int, place int, lengths array<int>, bins array<int>, bin_count int,"
    " is_optimal boolean"
)


def split_into_pieces(
    documents: DataFrame,
    capacity: int = CONTEXT_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise and split documents into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `ids` holds little-endian 32-bit token ids. Each document ends with `END_OF_DOCUMENT`, so null
    or empty text yields one token. Only documents longer than `capacity` tokens are split, and all
    but their last piece are full. Duplicate rows produce duplicate pieces.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    schema = arrow_schema(_PIECE_SCHEMA)
    eod_bytes = END_OF_DOCUMENT.to_bytes(_ID_BYTES, "little")

    def iter_pieces(doc_ids: pa.Array, encoded: pa.Array) -> Iterator[tuple]:
        for doc_id, text_ids in zip(doc_ids.to_pylist(), encoded):
            ids = text_ids.as_py() + eod_bytes
            for piece, start in enumerate(range(0, len(ids) // _ID_BYTES, capacity)):
                piece_bytes = ids[_ID_BYTES * start : _ID_BYTES * (start + capacity)]
                yield doc_id, piece, start, len(piece_bytes) // _ID_BYTES, piece_bytes

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(tokenizer_broadcast.value).encoder()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words = EncodedWords.of(rows["text"])
            encoded = words.joined(encode(words.distinct))
            yield pa.record_batch(
                list(zip(*iter_pieces(rows["doc_id"], encoded))), schema=schema
            )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


@dataclass(frozen=True)
class IslandSearch:
    """Island-model search settings. Results are deterministic for the same settings and pieces."""

    block_size: int = 4_096
    islands: int = 3
    epochs: int = 3
    generations: int = 24
    seed: int = 0

    def pack(self, pieces: DataFrame, capacity: int = CONTEXT_TOKENS) -> DataFrame:
        """Add `sequence_id` and a contiguous `offset` to rows with a `length` of 1 to `capacity`."""
        materialized = materialize(pack_rows(pieces, col("length").cast("int")))
        piece_count, invalid_count = materialized.selectExpr(
            "count(*)",
            f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
        ).first()
        if invalid_count:
            raise ValueError(
                f"{invalid_count} pieces do not have a length from 1 to {capacity}."
            )
        block_count = max(1, -(-piece_count // self.block_size))
        sort_order = [desc("length"), xxhash64(col("row").cast("string"))]
        items = number_in_order(materialized, "item", sort_order)
        blocks = items.groupBy(((col("item") - 1) % block_count).alias("block")).agg(
            sort_array(collect_list("length"), asc=False).alias("lengths")
        )
        best_packings = self._search(blocks, block_count, capacity)
        assignments = best_packings.select(
            "block", posexplode(arrays_zip("lengths", "bins"))
        ).select(
            (col("pos").cast("bigint") * block_count + col("block") + 1).alias("item"),
            (col("block") * self.block_size + col("col.bins")).alias("sequence_id"),
            "col.lengths",
        )
        cumulative_length = F.sum("lengths").over(
            Window.partitionBy("sequence_id").orderBy("item")
        )
        return unpack_rows(
            items.join(assignments.withColumn("filled", cumulative_length), "item"),
            sequence_id=col("sequence_id"),
            offset=col("filled") - col("length"),
        )

    def _search(self, blocks: DataFrame, block_count: int, capacity: int) -> DataFrame:
        """Return each block's best packing. A block stops early once one is provably optimal."""
        num_partitions = clamp_task_count(blocks.sparkSession, block_count // 8)
        initial = blocks.withColumns(
            {"bins": lit(None).cast("array<int>"), "place": lit(0)}
        )
        population = initial.withColumn(
            "island", explode(lit(list(range(self.islands))))
        )
        elites = []
        for epoch in range(self.epochs):
            islands = population.repartition(num_partitions, "block", "island").groupBy(
                "block", "island"
            )
            evolved = materialize(
                islands.applyInArrow(self._breeder(epoch, capacity), _PACKING_SCHEMA)
            )
            elites.append(evolved.filter("place = 0").withColumn("epoch", lit(epoch)))
            unsolved = evolved.join(
                evolved.filter("is_optimal").select("block"), "block", "anti"
            )
            next_island = (col("island") + 1) % self.islands
            migrants = unsolved.filter("place = 0")
            population = unsolved.unionByName(
                migrants.withColumns({"island": next_island, "place": lit(-1)})
            )
        all_elites = reduce(DataFrame.unionByName, elites)
        return earliest_per_key(all_elites, ["block"], ["bin_count", "epoch", "island"])

    def _breeder(self, epoch: int, capacity: int):
        schema = arrow_schema(_PACKING_SCHEMA)

        def evolve_island(individuals: pa.Table) -> pa.Table:
            block_id = individuals["block"][0].as_py()
            island_id = individuals["island"][0].as_py()
            lengths = individuals["lengths"][0].values.to_numpy()
            rng = np.random.default_rng([self.seed, block_id, island_id, epoch])
            packings = individuals.sort_by("place")["bins"].drop_null()
            parents = [bins.values.to_numpy() for bins in packings]
            population = Island(lengths, capacity, rng).evolve(
                parents, self.generations
            )
            lower_bound = bin_count_lower_bound(lengths, capacity)
            rows = [
                (
                    block_id,
                    island_id,
                    rank,
                    lengths,
                    bins,
                    bins.max() + 1,
                    bins.max() < lower_bound,
                )
                for rank, bins in enumerate(population)
            ]
            return pa.table(list(zip(*rows)), schema=schema)

        return evolve_island


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_sequences(
    documents: DataFrame,
    capacity: int = CONTEXT_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Assign each document piece a sequence and offset, replacing its token ids with a checksum."""
    pieces = split_into_pieces(documents, capacity, tokenizer_file)
    return IslandSearch().pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset for each piece of each document."""
    return plan_sequences(repartition_if_skewed(read_documents(spark, data_dir)))
