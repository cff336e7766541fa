"""Exact top-k inner product search by block-at-a-time pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are split into blocks of consecutive ids, and each dimension is treated as a term. A block
stores each term's maximum and, for negative query weights, its minimum. Their weighted sum over a
query's terms is an upper bound on every score in the block. Blocks are scored from their forward
index in descending order of upper bound, until the next bound falls below the k-th score.

Pruning is more effective when adjacent ids have similar vectors. The result is exact either way.
"""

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
    is_finite,
    rank_top_hits,
)

# Blocks are scored in growing batches. These are the initial batch size and the growth factor.
FIRST_WAVE, WAVE_GROWTH = 16, 4


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize each component x of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if their vector is null or has a null or non-finite component.
    """
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(is_finite(F.col("embedding"))).withColumn(
        "embedding", quantized
    )


def build_block_index(
    vectors: DataFrame, block_rows: int = 16, shard_rows: int = 8192
) -> ShardedIndex:
    """Build a block-max index of the integer ``embedding`` vectors, keyed by ``vec_id``.

    Rows are excluded, both here and as queries, if their id, vector or any component is null, or if
    the vector's squared norm would overflow a bigint. Duplicate ids keep the vector that sorts
    first. Other columns are ignored.
    """
    return ShardedIndex.build(
        _filter_valid_vectors(vectors), shard_rows, partial(cut_blocks, block_rows)
    )


def find_top_inner_products(
    index: ShardedIndex,
    queries: DataFrame,
    k: int = 20,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by lowest id. A query never matches its own id or vectors of a different
    dimension. The result is empty if either input is empty.
    """
    hits = index.search(
        _filter_valid_vectors(queries), partial(_search_shard, k), "long", batch_queries
    )
    return rank_top_hits(hits, F.desc("score"), k)


def cut_blocks(block_rows: int, ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    """Build the block index for one shard, padding the last block with the last vector."""
    num_blocks = math.ceil(len(ids) / block_rows)
    row_indices = np.minimum(np.arange(num_blocks * block_rows), len(ids) - 1)
    forward = vectors[row_indices.reshape(num_blocks, block_rows)]
    return {
        "ids": ids,
        "forward": forward,
        "maxima": np.hstack([forward.max(1), -forward.min(1)]),
    }


class BlockScorer:
    """Searches one shard, for queries whose L1 norm is at most ``max_query_norm``.

    Attributes:
        scored_blocks: Running count of blocks that were scored rather than pruned.
    """

    def __init__(self, shard: Arrays, max_query_norm: float):
        # Floating point is fastest, and exact as long as every sum fits in the mantissa.
        max_abs_score = float(np.abs(shard["maxima"]).max(initial=1)) * max(
            max_query_norm, 1
        )
        self.kind = (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**53 else object
        )
        self.forward = shard["forward"].astype(self.kind)
        self.maxima = shard["maxima"].astype(self.kind)
        num_blocks, block_rows, _ = self.forward.shape
        self.rows = np.arange(num_blocks * block_rows).reshape(num_blocks, block_rows)
        self.ids, self.scored_blocks = shard["ids"], 0

    def top(self, query_id: int, query: np.ndarray, k: int) -> Hits:
        """Return the ids and scores of the shard's top ``k`` vectors."""
        query = query.astype(self.kind)
        upper_bounds = self.maxima @ np.maximum(np.concatenate([query, -query]), 0)
        pending = np.argsort(-upper_bounds)
        batch_size = FIRST_WAVE
        threshold = np.iinfo(np.int64).min
        ids = scores = np.empty(0, np.int64)
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * WAVE_GROWTH
            self.scored_blocks += len(blocks)
            rows = self.rows[blocks].ravel()
            products = (self.forward[blocks].reshape(len(rows), -1) @ query).astype(
                np.int64
            )
            candidates = np.flatnonzero(
                (products >= threshold) & (rows < len(self.ids))
            )
            candidates = candidates[self.ids[rows[candidates]] != query_id]

            ids = np.concatenate([ids, self.ids[rows[candidates]]])
            scores = np.concatenate([scores, products[candidates]])
            top_indices = best(ids, -scores, k)
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                # A block whose bound equals the k-th score may still contain a tie with a lower id.
                threshold = int(scores[-1])
                pending = pending[upper_bounds[pending] >= threshold]
        return ids, scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select("vec_id", F.col("embedding").cast("array<bigint>"))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(squared_norm < 2.0**63)


def _search_shard(
    k: int, shard: Arrays, query_ids: np.ndarray, queries: np.ndarray
) -> Iterator[Hits]:
    scorer = BlockScorer(shard, float(np.abs(queries).sum(axis=1).max()))
    return (
        scorer.top(query_id, query, k) for query_id, query in zip(query_ids, queries)
    )
