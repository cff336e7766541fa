"""Build each document's set of word n-grams (shingles), in a global order with the rarest first."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import (
    FingerprintGroups,
    to_list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_starts,
)
from furrow.llm.corpus import total
from furrow.llm.tallies import Sharding
from furrow.llm.words import WordBatch, rolling_fingerprints

# An n-gram's sort key is a positive bigint: six bits of frequency followed by its fingerprint.
_FINGERPRINT_BITS = 57


def build_ordered_shingle_sets(
    docs: DataFrame, n: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return each ``doc_id`` with its set size, ``n_shingles``, and potentially shared ``grams``.

    N-grams unique to one document cannot contribute to an overlap and are dropped. If the remaining
    fraction of the set is below ``threshold``, no link is possible and ``grams`` is empty.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text"
    )
    sharding = Sharding.of(total(texts, F.octet_length("text")), shard_bytes)
    schema = "doc_id bigint, n_shingles bigint, grams array<bigint>"
    return sharding.aggregate(
        texts, partial(_ShingleSetAggregate, n, threshold, sharding), [np.add], schema
    )


class _ShingleSetAggregate:
    """Builds a shard's shingle sets and counts the document frequency of each n-gram."""

    def __init__(
        self, n: int, threshold: Fraction, sharding: Sharding, shard: pa.Table
    ):
        shard = shard.sort_by("doc_id")
        ids = shard["doc_id"].to_numpy()
        first_rows = run_starts(ids)
        grams, offsets = _extract_shingles(WordBatch(pc.ascii_lower(shard["text"])), n)
        sets = [
            _sorted_unique(doc_grams)
            for doc_grams in np.split(grams, offsets[first_rows[1:]])
        ]

        self.threshold = threshold
        self.ids = ids[first_rows]
        self.grams = np.concatenate(sets)
        self.sizes = np.array([len(doc_grams) for doc_grams in sets])
        self.groups = FingerprintGroups(sharding.coarse(self.grams))
        self.keys, self.values = self.groups.keys, self.groups.sizes[None]

    def conclude(self, totals: np.ndarray) -> pa.Table:
        doc_freq = self.groups.spread(totals[0])
        doc_idx = sizes_to_run_ids(self.sizes)
        n_shared = np.bincount(doc_idx[doc_freq > 1], minlength=len(self.ids))
        is_candidate = (
            n_shared * self.threshold.denominator
            >= self.sizes * self.threshold.numerator
        )
        keep_mask = (doc_freq > 1) & is_candidate[doc_idx]
        sizes = n_shared * is_candidate

        freq_bucket = np.minimum(2 * np.log2(doc_freq[keep_mask]), 63).astype(np.int64)
        sort_keys = freq_bucket << _FINGERPRINT_BITS | (
            self.grams[keep_mask] >> 64 - _FINGERPRINT_BITS
        ).view(np.int64)
        for doc_keys in np.split(
            sort_keys, sizes_to_offsets(sizes[is_candidate])[1:-1]
        ):
            doc_keys.sort()
        grams = to_list_array(sort_keys, sizes)
        return pa.table({"doc_id": self.ids, "n_shingles": self.sizes, "grams": grams})


def _extract_shingles(words: WordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams and each text's offset into them. Short texts are padded to one n-gram."""
    starts = sizes_to_offsets(np.maximum(words.counts, n))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.fingerprints()
    sizes = np.maximum(words.counts - n + 1, words.counts > 0)
    return rolling_fingerprints(padded, n)[
        concat_ranges(starts[:-1], sizes)
    ], sizes_to_offsets(sizes)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]
