"""A hierarchical Gray-order index for Hamming-distance self-joins on 64-bit fingerprints.

Neighbours in Gray order share many bits. Each node stores the bits common to all entries below it,
so node pairs that differ in too many of those bits are pruned with their subtrees (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries over MapReduce", 2015).

Each fingerprint is indexed under several permutations (see `gray_blocks`), and every matching pair
shares a prefix key in at least one of them. The key widens as the corpus grows. Sorted entries are
split into fixed-size pages regardless of key skew. Spark traverses the levels above the pages with
joins, and each remaining candidate page pair is searched within a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from broadsheet.llm.gray_blocks import MAX_KEY_BITS, BlockScheme
from broadsheet.llm.gray_pages import PageTree, union_sets
from broadsheet.operators.ranking import number_in_order
from broadsheet.session import materialize

PAGE_SIZE = 1 << 14
FANOUT = 16

_SUMMARY_AGGREGATES = (
    "bit_and(all_ones) AS all_ones",
    "bit_or(any_ones) AS any_ones",
    "min(first_key) AS first_key",
    "max(last_key) AS last_key",
)


def spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (`node`, `root`) edges that span the connected components of the similarity graph.

    `fingerprints` must be materialized, with one row per distinct `fingerprint`. Tasks emit only
    spanning forests, so a dense cluster of similar fingerprints does not produce all its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    num_fingerprints = max(1, fingerprints.count())
    scheme = BlockScheme.cheapest(max_distance, num_fingerprints / PAGE_SIZE)
    pages = _build_pages(
        scheme.turned(fingerprints), num_fingerprints, scheme.key_width
    )
    page_pairs = (
        _candidate_page_pairs(pages.drop("turn", "ranks"), pages.count(), max_distance)
        .join(pages.selectExpr("number AS left", "ranks AS probes"), "left")
        .join(pages.selectExpr("number AS right", "ranks", "turn"), "right")
    )

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, ranks, permutation in zip(*batch.columns):
                pair = probes.values.to_numpy(), ranks.values.to_numpy()
                forest = _spanning_forest(*pair, scheme.key_width, max_distance)
                nodes, roots = scheme.turned_back(forest, permutation.as_py())
                yield pa.record_batch({"node": nodes, "root": roots})

    return page_pairs.select("probes", "ranks", "turn").mapInArrow(
        search_page_pairs, "node bigint, root bigint"
    )


def _build_pages(
    permuted: DataFrame, num_fingerprints: int, key_width: int
) -> DataFrame:
    """Materialize one row per page with its `number`, `turn`, Gray `ranks` and summary columns."""
    entries = permuted.withColumnRenamed("bits", "rank")
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn("rank", expr(f"rank ^ (rank >>> {shift})"))
    # Each permutation has `num_fingerprints` entries and starts on a new page.
    first_page_expr = (
        f"((place - 1) DIV {num_fingerprints}) * {-(-num_fingerprints // PAGE_SIZE)}"
    )
    bits_expr = "rank ^ (rank >>> 1)"
    key_expr = f"(bigint(turn) << {MAX_KEY_BITS}) + (rank >> {64 - key_width})"
    leaves = number_in_order(entries, "place", ["turn", "rank"]).selectExpr(
        f"{first_page_expr} + ((place - 1) % {num_fingerprints}) DIV {PAGE_SIZE} AS number",
        "turn",
        "rank",
        *(f"{bits_expr} AS {name}" for name in ("all_ones", "any_ones")),
        *(f"{key_expr} AS {name}" for name in ("first_key", "last_key")),
    )
    sorted_ranks = sort_array(collect_list("rank")).alias("ranks")
    return materialize(
        leaves.groupBy("number", "turn").agg(
            sorted_ranks, *map(expr, _SUMMARY_AGGREGATES)
        )
    )


def _candidate_page_pairs(
    nodes: DataFrame, num_nodes: int, max_distance: int
) -> DataFrame:
    """Return the node number pairs (`left` <= `right`) at one level that may contain a match."""
    children = nodes.withColumn("parent", expr(f"number DIV {FANOUT}"))
    sibling_groups = children.groupBy("parent").agg(
        collect_list(struct(*nodes.columns)).alias("children"),
        *map(expr, _SUMMARY_AGGREGATES),
    )
    if num_nodes <= FANOUT:
        candidates = sibling_groups.selectExpr(
            "children AS lefts", "children AS rights"
        )
    else:
        sibling_groups = materialize(sibling_groups)
        parents = sibling_groups.drop("children").withColumnRenamed("parent", "number")
        candidates = (
            _candidate_page_pairs(parents, -(-num_nodes // FANOUT), max_distance)
            .join(
                sibling_groups.selectExpr("parent AS left", "children AS lefts"), "left"
            )
            .join(
                sibling_groups.selectExpr("parent AS right", "children AS rights"),
                "right",
            )
        )
    known_diff_bits = "(a.all_ones & ~b.any_ones) | (b.all_ones & ~a.any_ones)"
    is_candidate = (
        "a.number <= b.number AND b.first_key <= a.last_key"
        f" AND bit_count({known_diff_bits}) <= {max_distance}"
    )
    return candidates.selectExpr("explode(lefts) AS a", "rights").selectExpr(
        "a.number AS left",
        f"explode(filter(rights, b -> {is_candidate}).number) AS right",
    )


def _spanning_forest(
    probes: np.ndarray, ranks: np.ndarray, key_width: int, max_distance: int
) -> np.ndarray:
    """Return two rows of bits: the non-root entries of a page pair, and their component roots."""
    unique_ranks, inverse = np.unique(
        np.concatenate([probes, ranks]), return_inverse=True
    )
    keys = unique_ranks >> (64 - key_width)
    unsigned = unique_ranks.view(np.uint64)
    bits = unsigned ^ (unsigned >> 1)
    roots = np.arange(len(unique_ranks))
    probe_ids, entry_ids = np.split(inverse, [len(probes)])
    tree = PageTree(keys[entry_ids], bits[entry_ids])
    for probe, entry in tree.search(keys[probe_ids], bits[probe_ids], max_distance):
        roots = union_sets(roots, probe_ids[probe], entry_ids[entry])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return bits[np.stack([non_roots, roots[non_roots]])]
