"""Tests for word tokenization, fingerprinting and corpus-wide count aggregation."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.llm.arrays import FingerprintGroups, compress_matrix, unpack
from furrow.llm.tallies import Sharding
from furrow.llm.words import WordBatch, normalise_whitespace, word_count
from tests.comparing import collect_sorted
from tests.llm import plain

TEXTS = st.lists(
    st.none() | st.text("ab\0é \x1c \t\n\r\x0b\x0c", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_fingerprints_match_iff_words_are_equal(texts):
    batch = WordBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in plain.words(text)]
    actual = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(batch.starts, batch.ends)
    ]
    assert actual == expected
    assert batch.counts.tolist() == [len(plain.words(text)) for text in texts]
    fingerprints = batch.fingerprints().tolist()
    assert (
        len(set(fingerprints))
        == len(set(expected))
        == len(set(zip(fingerprints, expected)))
    )


def test_long_word_fingerprint_depends_on_every_byte_and_position():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(WordBatch(pa.array(variants)).fingerprints())) == 100


def test_matrix_compression_round_trips():
    for matrix in (
        np.array([[-(2**63), 0, 2**63 - 1], [1, 2, 3]]),
        np.zeros((2, 0), np.int64),
    ):
        assert np.array_equal(unpack(compress_matrix(matrix)), matrix)


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_grouping_distinguishes_values_differing_only_in_low_bits(values):
    groups = FingerprintGroups(np.array(values, np.uint64))
    keys = sorted(set(values))
    assert (
        groups.keys.tolist() == keys and groups.spread(groups.keys).tolist() == values
    )
    assert groups.ends()[0].tolist() == list(map(values.index, keys))


def test_column_functions_split_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t", "a b \n c\x1cd\x0b", "one\ntwo"]
    docs_df = plain.table(spark, plain.TEXT_SCHEMA, enumerate(texts))
    actual_df = docs_df.select(
        "doc_id", word_count(F.col("text")), normalise_whitespace(F.col("text"))
    )
    tokenized = map(plain.words, texts)
    assert collect_sorted(actual_df) == [
        (n, len(words), " ".join(words)) for n, words in enumerate(tokenized)
    ]


def test_multilevel_tree_aggregation_returns_global_counts(spark, dice):
    class ShardKeyCounter:
        def __init__(self, shard):
            self.shard = shard
            self.groups = FingerprintGroups(shard["key"].to_numpy().view(np.uint64))
            self.keys, self.values = self.groups.keys, self.groups.sizes[None]

        def conclude(self, totals):
            return self.shard.select(["doc_id"]).append_column(
                "n", [self.groups.spread(totals[0])]
            )

    key_pool = [dice.getrandbits(64) - 2**63 for _ in range(100)]
    keys = [key_pool[0]] * 150 + dice.choices(key_pool, k=300)
    keys_df = plain.table(spark, "doc_id bigint, key bigint", enumerate(keys))
    actual_df = Sharding(bits=5, fan_bits=2).aggregate(
        keys_df, ShardKeyCounter, [np.add], "doc_id long, n long"
    )
    assert collect_sorted(actual_df) == list(enumerate(map(Counter(keys).get, keys)))
