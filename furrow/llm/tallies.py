"""Aggregate fingerprints across the corpus and return the totals to the documents containing them.

In SQL this is a ``GROUP BY`` and a join back with one row per word, which shuffles several times
the corpus size. Instead, documents are hash-partitioned into shards of bounded size. Each shard
pre-aggregates its fingerprints and sends them as compressed key ranges. Totals are returned in the
order the fingerprints were sent, so no document id or position is shuffled with them, and a
fingerprint that occurs in every document costs only one entry per shard.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import (
    FingerprintGroups,
    sizes_to_offsets,
    compress_matrix,
    run_starts,
    unpack,
)

# A task needs roughly 30 times its shard size in memory.
SHARD_BYTES = 4 << 20

_MESSAGE_SCHEMA = "shard bigint, sender bigint, cell binary"


class ShardAggregate(Protocol):
    """The partial aggregates of one shard.

    Attributes:
        keys: The shard's distinct fingerprints in ascending order.
        values: An integer matrix with one row per aggregate and one column per key.
    """

    keys: np.ndarray
    values: np.ndarray

    def conclude(self, totals: np.ndarray) -> pa.Table:
        """Build the shard's result from its ``values`` aggregated across all shards."""


@dataclass(frozen=True)
class Sharding:
    """Settings for hash-partitioning rows into shards by ``doc_id``.

    Attributes:
        bits: There are ``2**bits`` shards.
        shard_bytes: Upper bound on the average shard size.
        fan_bits: Limits each shard's fan-out to ``2**fan_bits``. Larger shard counts use tree
            aggregation, which keeps messages large regardless of the number of shards.
    """

    bits: int
    shard_bytes: int = SHARD_BYTES
    fan_bits: int = 11

    @classmethod
    def of(cls, total_bytes: int, shard_bytes: int = SHARD_BYTES) -> "Sharding":
        """Size the sharding for ``total_bytes``. A two-shard minimum keeps the code path uniform."""
        return cls(math.ceil(math.log2(max(total_bytes / shard_bytes, 2))), shard_bytes)

    def coarse(self, fingerprints: np.ndarray) -> np.ndarray:
        """Truncate fingerprints while keeping the collision rate at or below 1%.

        This is sufficient for a prefilter, which only has to prove that most of them are unique.
        """
        dropped_bits = max(64 - self.bits - self.shard_bytes.bit_length() - 5, 0)
        return fingerprints >> dropped_bits << dropped_bits

    def aggregate(
        self,
        df: DataFrame,
        aggregate_shard: Callable[[pa.Table], ShardAggregate],
        reducers: Sequence[np.ufunc],
        schema: str,
    ) -> DataFrame:
        """Pre-aggregate each shard of ``df``, reduce by key, and return all shards' results."""
        sharded_df = df.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(1 << self.bits))
        )
        return self._aggregate(
            sharded_df, aggregate_shard, reducers, schema, settled_bits=0
        )

    def _aggregate(
        self,
        df: DataFrame,
        aggregate_shard: Callable[[pa.Table], ShardAggregate],
        reducers: Sequence[np.ufunc],
        schema: str,
        settled_bits: int,
    ) -> DataFrame:
        """Aggregate one tree level. A shard's id and keys share their top ``settled_bits`` bits."""
        next_bits = min(settled_bits + self.fan_bits, self.bits)

        def finalize_locally(shard: pa.Table) -> pa.Table:
            local_agg = aggregate_shard(shard)
            return local_agg.conclude(local_agg.values)

        def build_requests(shard: pa.Table) -> pa.Table:
            local_agg = aggregate_shard(shard)
            sender = shard["shard"][0].as_py()
            low_bits = self.bits - next_bits
            key_ranges = (local_agg.keys >> (64 - next_bits)).astype(np.int64)
            starts = run_starts(key_ranges)
            receivers = key_ranges[starts] << low_bits | sender % (1 << low_bits)
            matrix = np.vstack([local_agg.keys.view(np.int64), local_agg.values])
            return _build_messages(
                sender, receivers, matrix, [*starts, len(local_agg.keys)]
            )

        def finalize_with_replies(shard: pa.Table, replies: pa.Table) -> pa.Table:
            local_agg = aggregate_shard(shard)
            payloads = replies.sort_by("sender")["cell"].to_pylist()
            return local_agg.conclude(
                np.hstack([local_agg.values[:, :0], *map(unpack, payloads)])
            )

        shards = df.groupBy("shard")
        if settled_bits == self.bits:
            return shards.applyInArrow(finalize_locally, schema)
        requests = shards.applyInArrow(build_requests, _MESSAGE_SCHEMA)
        replies = self._aggregate(
            requests,
            partial(_ReceivedMessages, reducers),
            reducers,
            _MESSAGE_SCHEMA,
            next_bits,
        )
        return shards.cogroup(replies.groupBy("shard")).applyInArrow(
            finalize_with_replies, schema
        )


class _ReceivedMessages:
    """Merges the partial aggregates received for one key range and builds a reply per sender."""

    def __init__(self, reducers: Sequence[np.ufunc], messages: pa.Table):
        self.shard = messages["shard"][0].as_py()
        self.senders = messages["sender"].to_numpy()
        matrices = [unpack(payload) for payload in messages["cell"].to_pylist()]
        self.offsets = sizes_to_offsets([matrix.shape[1] for matrix in matrices])
        keys, *values = np.hstack(matrices)
        self.groups = FingerprintGroups(keys.view(np.uint64))
        self.keys = self.groups.keys
        self.values = np.stack(
            [self.groups.fold(*pair) for pair in zip(reducers, values)]
        )

    def conclude(self, totals: np.ndarray) -> pa.Table:
        replies = np.stack([self.groups.spread(row) for row in totals])
        return _build_messages(self.shard, self.senders, replies, self.offsets)


def _build_messages(
    sender: int, receivers: np.ndarray, matrix: np.ndarray, offsets: Sequence[int]
) -> pa.Table:
    payloads = [
        compress_matrix(matrix[:, start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    senders = np.full(len(receivers), sender, np.int64)
    return pa.table(
        {"shard": receivers, "sender": senders, "cell": pa.array(payloads, pa.binary())}
    )
