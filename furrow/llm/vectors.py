"""Shared vector search utilities: an index with bounded-size shards, queried in batches.

Each (shard, batch) pair is one unit of work, so neither side is broadcast or has to fit in a single
task. Vectors are hash-partitioned by id, so duplicate vectors do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.arrays import flatten_lists
from furrow.llm.corpus import configure_batch_size
from furrow.session import materialize

BATCH_QUERIES = 1024

# Number of consecutive ids assigned to the same shard.
ID_RANGE = 64

Arrays = dict[str, np.ndarray]
Hits = tuple[np.ndarray, np.ndarray]

_ARRAYS_SCHEMA = "dims int, shard bigint, name string, dtype string, shape array<bigint>, data binary"


def is_finite(vector: Column) -> Column:
    """Return true where a vector is non-null and all its components are non-null and finite."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def best(ids: np.ndarray, costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` lowest costs, breaking ties by lowest id."""
    candidates = np.arange(len(ids))
    if len(ids) > k:
        candidates = np.flatnonzero(costs <= np.partition(costs, k - 1)[k - 1])
    return candidates[np.lexsort((ids[candidates], costs[candidates]))[:k]]


@dataclass(frozen=True)
class ShardedIndex:
    """A vector index holding each shard's named arrays in a table that can be saved and reloaded."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int,
        index_fn: Callable[[np.ndarray, np.ndarray], Arrays],
    ) -> "ShardedIndex":
        """Build the index by calling ``index_fn`` on each shard's ascending ids and vector matrix."""
        configure_batch_size(vectors.sparkSession)

        def build_shard(shard: pa.Table) -> pa.Table:
            arrays = index_fn(*_to_matrix(shard))
            keys = shard.select(["dims", "shard"]).take([0] * len(arrays))
            serialized = {
                "name": list(arrays),
                "dtype": [array.dtype.str for array in arrays.values()],
                "shape": [array.shape for array in arrays.values()],
                "data": [array.tobytes() for array in arrays.values()],
            }
            return pa.table({"dims": keys["dims"], "shard": keys["shard"]} | serialized)

        sharded_df, _ = _deal(vectors, "shard", shard_rows)
        return cls(
            materialize(
                sharded_df.groupBy("dims", "shard").applyInArrow(
                    build_shard, _ARRAYS_SCHEMA
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        search_fn: Callable[[Arrays, np.ndarray, np.ndarray], Iterator[Hits]],
        score_type: str,
        batch_queries: int = BATCH_QUERIES,
    ) -> DataFrame:
        """Search all shards and return ``query_id``, ``vec_id`` and ``score`` for each hit.

        ``search_fn`` takes a shard's arrays and a query batch's ids and vectors, and yields the ids
        and scores of each query's hits.
        """

        def search_batch(shard: pa.Table, batch: pa.Table) -> pa.Table:
            if not len(shard) or not len(batch):
                return pa.table({})
            query_ids, matrix = _to_matrix(batch)
            ids, scores = zip(*search_fn(_deserialize_arrays(shard), query_ids, matrix))
            hits = {"vec_id": np.concatenate(ids), "score": np.concatenate(scores)}
            return pa.table(
                {"query_id": np.repeat(query_ids, list(map(len, ids)))} | hits
            )

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

        batched_df, num_batches = _deal(queries, "batch", batch_queries)
        num_shards = (self.table.agg(F.max("shard")).first()[0] or 0) + 1
        keys = ["dims", "shard", "batch"]
        grouped = self.table.withColumn("batch", explode_range(num_batches)).groupBy(
            keys
        )
        grouped = grouped.cogroup(
            batched_df.withColumn("shard", explode_range(num_shards)).groupBy(keys)
        )
        return grouped.applyInArrow(
            search_batch, f"query_id long, vec_id long, score {score_type}"
        )


def rank_top_hits(hits: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deal(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return one finite vector per id with ``dims`` and a partition id, plus the partition count."""
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").dropna(
        subset="vec_id"
    )
    num_partitions = max(math.ceil(df.count() / rows_per_partition), 1)
    partition_id = F.pmod(
        F.xxhash64(F.expr(f"vec_id DIV {ID_RANGE}")), F.lit(num_partitions)
    )
    grouped = df.filter(is_finite(F.col("embedding"))).groupBy(
        "vec_id", partition_id.alias(partition_col)
    )
    deduplicated_df = grouped.agg(F.min("embedding").alias("embedding"))
    return deduplicated_df.withColumn("dims", F.size("embedding")), num_partitions


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values, sizes = flatten_lists(table["embedding"])
    return table["vec_id"].to_numpy(), values.reshape(len(table), sizes[0])


def _deserialize_arrays(shard: pa.Table) -> Arrays:
    rows = shard.to_pylist()
    return {
        r["name"]: np.frombuffer(r["data"], r["dtype"]).reshape(r["shape"])
        for r in rows
    }
