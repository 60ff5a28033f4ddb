"""Iterative algorithms on the link graph.

A graph is an adjacency list of `url` and `targets`, its distinct outgoing links. Page size bounds
that array, so joins on the source are never skewed; a hub's many inbound links are only aggregated.
The graph is partitioned once, so each iteration shuffles only the messages sent along the edges.
Each iteration ends in a reliable checkpoint, which limits recomputation after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    size,
    struct,
)

from broadsheet.operators.skew import salted_join
from broadsheet.session import fixed_partitioning, materialize, materialize_as_parquet

# Fan-in for the tiered compaction of per-hop label checkpoints, which keeps query plans small.
HOPS_PER_MERGE = 32


def propagate_min_labels(
    graph: DataFrame,
    seeds: DataFrame,
    label_updates: Mapping[str, Column],
    goes_on: Column | str = "true",
) -> DataFrame:
    """Propagate labels from `seeds` along links until every URL's minimum label converges.

    `label_updates` maps the label columns, in comparison order, to their values after one hop.
    Only rows that satisfy `goes_on` propagate. Any other seed columns are passed through and
    identify independent traversals. Returns the minimum label per URL and traversal.
    Each hop checkpoints only the labels it updated.
    """
    traversal_keys = [
        name for name in seeds.columns if name not in ("url", *label_updates)
    ]

    def min_labels(df: DataFrame) -> DataFrame:
        # Ties go to the existing label, so an equal candidate is not marked `_new`.
        label = F.min(struct(*label_updates, "_new")).alias("_label")
        return (
            df.groupBy("url", *traversal_keys)
            .agg(label)
            .select("url", *traversal_keys, "_label.*")
        )

    def expand_frontier(df: DataFrame) -> DataFrame:
        links = graph.select("url", "targets")
        # A URL can repeat in the frontier, and skew the join, only across separate traversals.
        joined = (
            salted_join(df, links, ["url"], traversal_keys)
            if traversal_keys
            else df.join(links, "url")
        )
        return min_labels(
            joined.withColumns(dict(label_updates)).withColumn(
                "url", explode("targets")
            )
        )

    def union_existing(dfs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, dfs).withColumn("_new", lit(False))

    with fixed_partitioning(graph):
        updated = materialize(min_labels(seeds.withColumn("_new", lit(True))))
        deltas, hops = [updated], 1
        while not (frontier := updated.filter(goes_on)).isEmpty():
            candidates = union_existing(deltas).unionByName(expand_frontier(frontier))
            updated = materialize(min_labels(candidates).filter("_new"))
            deltas.append(updated)
            hops = unmerged = hops + 1
            while unmerged % HOPS_PER_MERGE == 0:
                deltas[-HOPS_PER_MERGE:] = [
                    materialize(min_labels(union_existing(deltas[-HOPS_PER_MERGE:])))
                ]
                unmerged //= HOPS_PER_MERGE
    return min_labels(union_existing(deltas)).drop("_new")


def page_rank(nodes: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank `score` of each `node` after `iterations`, with initial scores of 1.

    `nodes` has one row per node, with its outgoing links in `targets`. The mass redistributed by
    teleportation and dangling nodes is the same for every node, but it is a global sum that would
    need a blocking action after each step. Since the update is linear, this instead propagates the
    all-ones vector step by step and takes a weighted sum of the steps at the end.
    """
    with fixed_partitioning(nodes):
        flows = _propagate_mass(nodes, iterations, damping)
    mass_by_step = dict(flows.groupBy("step").sum("mass").collect())
    weights = [1.0]
    for _ in range(iterations):
        retained_mass = sum(
            weight * mass_by_step.get(step, 0.0)
            for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, 1.0 - retained_mass / mass_by_step.get(0, 1.0))
    score = F.sum(lit(weights)[col("step")] * col("mass"))
    return flows.groupBy("node").agg(score.alias("score"))


def _propagate_mass(nodes: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return the `mass` of each `node` after each `step`, starting from 1 per node at step 0."""
    source_nodes = nodes.filter(size("targets") > 0).select("node", "targets")
    mass_per_edge = col("mass") * damping / size("targets")
    flows = [nodes.select("node", lit(1.0).alias("mass"))]
    for _ in range(steps):
        contributions = (
            source_nodes.join(flows[-1].hint("shuffle_hash"), "node")
            .withColumn("mass", mass_per_edge)
            .select(explode("targets").alias("node"), "mass")
        )
        flows.append(
            materialize(contributions.groupBy("node").agg(F.sum("mass").alias("mass")))
        )
    step_flows = (flow.withColumn("step", lit(step)) for step, flow in enumerate(flows))
    return reduce(DataFrame.unionByName, step_flows)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of (`node`, `root`) edges. IDs may be of any orderable type.

    Returns each node with its component's minimum node as `root`; the roots themselves have no
    row. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), so a chain takes logarithmically many iterations.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")

    def make_edge(source: Column, target: Column) -> Column:
        return struct(source.alias("node"), target.alias("root"))

    def symmetrize(df: DataFrame) -> DataFrame:
        return df.select(inline(array(make_edge(node, root), make_edge(root, node))))

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        min_per_node = df.groupBy("node").agg(F.min(least(node, root)).alias("least"))
        return salted_join(df, min_per_node, ["node"], ["root"])

    def has_converged(df: DataFrame) -> bool:
        is_unconverged = (bool_or(root < node) & (count("*") > 1)).alias("unsettled")
        return (
            symmetrize(df)
            .groupBy("node")
            .agg(is_unconverged)
            .filter("unsettled")
            .isEmpty()
        )

    def apply_large_star(df: DataFrame) -> DataFrame:
        larger_neighbours = with_min_neighbour(symmetrize(df)).filter(root > node)
        return larger_neighbours.select(root.alias("node"), min_neighbour.alias("root"))

    def apply_small_star(df: DataFrame) -> DataFrame:
        edges_to_min = inline(
            array(make_edge(node, min_neighbour), make_edge(root, min_neighbour))
        )
        return with_min_neighbour(df).select(edges_to_min)

    def materialize_edges(df: DataFrame) -> DataFrame:
        return materialize_as_parquet(df.filter(node != root).distinct())

    edges = materialize_edges(
        edges.selectExpr("greatest(node, root) AS node", "least(node, root) AS root")
    )
    while not has_converged(edges):
        edges = materialize_edges(
            apply_small_star(materialize_edges(apply_large_star(edges)))
        )
    return edges
