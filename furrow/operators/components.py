"""Connected components of a graph given as an edge list."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.session import materialize, scratch_tables

# Two steps with the same node ranking fully contract a star or clique of any size.
STEPS_PER_RANKING = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with ``component``, its lowest connected node.

    Applies randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges remain: each
    node merges into the first-ranked node among itself and its neighbours. A random ranking
    removes a constant fraction of the nodes in expectation regardless of topology, and each step
    needs only aggregations and joins.
    """
    with scratch_tables(edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(edges.select("a", "b"))
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                checkpoint(
                    _choose_representatives(
                        edges, seed=len(mappings) // STEPS_PER_RANKING
                    )
                )
            )
            edges = checkpoint(_contract_edges(edges, mappings[-1]))

        roots = mappings.pop()
        for representatives in reversed(mappings):
            joined_df = representatives.join(
                roots.toDF("leader", "root"), "leader", "left"
            )
            roots = joined_df.select(
                "node", F.coalesce("root", "leader").alias("leader")
            )
        component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
        return materialize(
            join_lookup(roots, component_ids, ["leader"], "inner").select(
                "node", "component"
            )
        )


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the lowest connected node for each zero-indexed node. Runs within a single task."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, compressed_labels := labels[labels]):
            labels = compressed_labels
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the first-ranked node among itself and its neighbours.

    Seed 0 ranks by id instead of by hash, because edges often point to the lowest id of a group.
    """

    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)

    preferred_node = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), preferred_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", rank("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(representatives.toDF(endpoint, "leader"), endpoint).drop(
            endpoint
        )
        edges = edges.withColumnRenamed("leader", endpoint)
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
