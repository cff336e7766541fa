"""Approximate nearest neighbour search using forests of random-projection trees.

Each shard of vectors has its own forest. A tree recursively splits its vectors at the median
projection onto a random direction, with one direction per level (Hyvönen et al., 2016). A query
traverses all trees of a forest with a shared priority queue, always visiting the nearest branch
first. The vectors in the visited leaves are then reranked by exact distance.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.vectors import (
    BATCH_QUERIES,
    Arrays,
    Hits,
    ShardedIndex,
    best,
    rank_top_hits,
)

LEAVES = 160


def build_forest(
    vectors: DataFrame,
    trees: int = 48,
    leaf_rows: int = 32,
    shard_rows: int = 8192,
    seed: int = 0,
) -> ShardedIndex:
    """Build a random-projection forest index of the ``embedding`` vectors, keyed by ``vec_id``.

    Rows are excluded, both here and as queries, if their id or vector is null, or if the vector is
    empty, all zeros or has a null or non-finite component. Duplicate ids keep the vector that sorts
    first. Other columns are ignored.
    """
    return ShardedIndex.build(
        _filter_valid_vectors(vectors),
        shard_rows,
        partial(_build_trees, trees, leaf_rows, seed),
    )


def find_nearest_neighbours(
    forest: ShardedIndex,
    queries: DataFrame,
    k: int = 10,
    leaves: int = LEAVES,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance
    in double precision. Ties are broken by lowest id. A query never matches its own id or vectors
    of a different dimension. The result is empty if either input is empty.

    Args:
        queries: A DataFrame with ``vec_id`` and ``embedding``, as for `build_forest`.
        leaves: Number of leaves a query visits per shard. The default gives over 90% recall even
            on random directions in 64 dimensions; clustered data needs fewer leaves.
    """
    hits = forest.search(
        _filter_valid_vectors(queries),
        partial(_search_shard, k, leaves),
        "double",
        batch_queries,
    )
    return rank_top_hits(hits, F.asc("score"), k)


def measure_recall(
    forest: ShardedIndex, queries: DataFrame, k: int = 10, leaves: int = LEAVES
) -> float:
    """Return the forest's recall at ``k``, measured against a brute-force search.

    Run it on a small sample of queries to tune ``leaves`` for your data.
    """
    exact = rank_top_hits(
        forest.search(_filter_valid_vectors(queries), partial(_scan, k), "double"),
        F.asc("score"),
        k,
    )
    approximate = find_nearest_neighbours(forest, queries, k, leaves).withColumn(
        "is_found", F.lit(1)
    )
    joined = exact.join(approximate, ["query_id", "vec_id"], "left").fillna(
        {"is_found": 0}
    )
    return joined.agg(F.coalesce(F.avg("is_found"), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    return df.filter(F.exists("embedding", lambda x: x != 0))


def _build_trees(
    trees: int, leaf_rows: int, seed: int, ids: np.ndarray, vectors: np.ndarray
) -> Arrays:
    """Build complete binary trees in which node ``i`` has children ``2i`` and ``2i + 1``.

    A few vectors are duplicated as padding, so that all leaves have the same size.
    """
    depth = max(round(math.log2(len(ids) / leaf_rows)), 0)
    leaves_per_tree = 1 << depth
    row_indices = np.arange(
        math.ceil(len(ids) / leaves_per_tree) * leaves_per_tree, dtype=np.int32
    ) % len(ids)
    directions = _sample_directions(trees * depth, vectors.shape[1], seed)

    splits = np.zeros((trees, leaves_per_tree))
    leaves = []
    for tree in range(trees):
        node_rows = row_indices[None]
        for level, projections in enumerate(
            directions[tree * depth :][:depth] @ vectors.T
        ):
            node_rows = np.take_along_axis(
                node_rows, np.argsort(projections[node_rows], axis=1), axis=1
            )
            mid = node_rows.shape[1] // 2
            splits[tree, 1 << level : 2 << level] = projections[
                node_rows[:, mid - 1 : mid + 1]
            ].mean(1)
            node_rows = node_rows.reshape(-1, mid)
        leaves.append(node_rows)
    forest = {
        "directions": directions,
        "splits": splits,
        "leaves": np.concatenate(leaves),
    }
    return {"ids": ids, "vectors": vectors} | forest


def _sample_directions(count: int, dims: int, seed: int) -> np.ndarray:
    """Sample random unit vectors that are mutually orthogonal within each block of ``dims``."""
    rng = np.random.default_rng(seed)
    directions = np.empty((count, dims))
    for start in range(0, count, dims):
        block = directions[start : start + dims]
        block[:] = np.linalg.qr(rng.standard_normal((dims, len(block)))).Q.T
    return directions


def _search_shard(
    k: int, leaves: int, forest: Arrays, query_ids: np.ndarray, queries: np.ndarray
) -> Iterator[Hits]:
    ids = forest["ids"]
    splits = forest["splits"].tolist()
    for query_id, query in zip(query_ids, queries):
        projections = np.split(forest["directions"] @ query, len(splits))
        nearest_leaves = _find_nearest_leaves(
            splits, [row.tolist() for row in projections], max(leaves, k)
        )
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[forest["leaves"][nearest_leaves]] = True
        yield _rerank(
            forest, np.flatnonzero(is_candidate & (ids != query_id)), query, k
        )


def _scan(
    k: int, forest: Arrays, query_ids: np.ndarray, queries: np.ndarray
) -> Iterator[Hits]:
    for query_id, query in zip(query_ids, queries):
        yield _rerank(forest, np.flatnonzero(forest["ids"] != query_id), query, k)


def _rerank(forest: Arrays, candidates: np.ndarray, query: np.ndarray, k: int) -> Hits:
    ids = forest["ids"][candidates]
    diffs = forest["vectors"][candidates]
    diffs -= query
    distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
    nearest = best(ids, distances, k)
    return ids[nearest], distances[nearest]


def _find_nearest_leaves(
    splits: list[list[float]], projections: list[list[float]], max_leaves: int
) -> list[int]:
    """Find leaves best-first, ordering branches by the summed squared margins of the splits crossed."""
    leaves_per_tree, leaves = len(splits[0]), []
    queue = [(0.0, tree, 1) for tree in range(len(splits))]
    while queue and len(leaves) < max_leaves:
        distance, tree, node = heapq.heappop(queue)
        for projection in projections[tree][node.bit_length() - 1 :]:
            margin = projection - splits[tree][node]
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
        leaves.append(tree * leaves_per_tree + node - leaves_per_tree)
    return leaves
