"""Whitespace tokenization and 64-bit fingerprints of words and word n-grams."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.llm.arrays import ArrowArray, flatten_bytes, sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Count the words in a text, splitting on ASCII whitespace."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordBatch:
    """A batch of texts split into words.

    Attributes:
        data, byte_offsets: The concatenated UTF-8 texts and the start offset of each.
        starts, ends: The byte range of each word in ``data``.
        offsets, counts: The index of each text's first word, and its word count.
    """

    def __init__(self, texts: ArrowArray):
        self.data, self.byte_offsets = flatten_bytes(texts)
        in_word = ~is_space(self.data)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Compute a fingerprint per word by hashing the entire word in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            blocks = (
                uint64_windows[starts]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return combine_fingerprints(remaining_bytes.view(np.uint64), blocks)

        hashes = hash_blocks(self.starts, self.ends)
        long_word_indices = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_word_indices]
        ends = self.ends[long_word_indices]
        tail_counts = (ends - starts - 1) // 8
        tail_hashes = hash_blocks(
            np.repeat(starts, tail_counts) + 8 * concat_ranges(1, tail_counts),
            np.repeat(ends, tail_counts),
        )
        hashes[long_word_indices] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes


def combine_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each pair of fingerprints into a single fingerprint."""
    mixed = left * _GOLDEN_GAMMA + right
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def rolling_fingerprints(fingerprints: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive fingerprints."""
    num_windows = max(len(fingerprints) - window_size + 1, 0)
    hashes = fingerprints[:num_windows]
    for offset in range(1, window_size):
        hashes = combine_fingerprints(
            hashes, fingerprints[offset : offset + num_windows]
        )
    return hashes
