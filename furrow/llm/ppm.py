"""Compute byte code lengths with prediction by partial matching (PPM), method C (Moffat, 1990).

An n-gram packs a byte and its preceding context into one big-endian integer. ``gram >> 8`` is the
context, and dropping the most significant byte gives the n-gram of the next lower order. Runs on
executors.
"""

from typing import NamedTuple

import numpy as np

from furrow.llm.arrays import ArrowArray, flatten_bytes, run_starts

# Maximum context length in bytes. The context and the predicted byte together fill 32 bits.
MAX_ORDER = 3

# Start-of-text padding byte, which never occurs in valid UTF-8.
START = 0xFF


def extract_ngrams(texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-gram for every byte, and each text's offset into that array."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(MAX_ORDER, np.uint8), data])
    grams = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
    for pos in range(MAX_ORDER):
        pad_idx = offsets[:-1][np.diff(offsets) > pos] + pos
        grams[pad_idx] |= int.from_bytes(
            bytes([START] * (MAX_ORDER - pos) + [0] * (pos + 1))
        )
    return grams, offsets


def suffix_mask(order: int) -> int:
    """Return the bit mask that truncates an n-gram's context to ``order`` bytes."""
    return (1 << 8 * (order + 1)) - 1


class _TreeLevel(NamedTuple):
    """The context tree nodes at one depth.

    Attributes:
        grams, counts: The n-grams and their occurrence counts.
        contexts: The distinct contexts.
        figures: Per-context statistics: the total count, the number of distinct bytes, and the
            total count of those bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    figures: np.ndarray


class ContextTree:
    """A static PPM model for one language. Counts are not updated during scoring."""

    def __init__(self, counts_by_order: list[tuple[np.ndarray, np.ndarray]]):
        """Build the tree from each order's sorted n-grams and counts, starting at order 0."""
        self.levels: list[_TreeLevel] = []
        for order, (grams, counts) in enumerate(counts_by_order):
            parent_counts = np.zeros_like(counts)
            if order:
                parent = self.levels[-1]
                parent_counts = _lookup_values(
                    parent.grams, parent.counts, grams & suffix_mask(order - 1)
                )
            starts = run_starts(grams >> 8)
            stats = np.add.reduceat(
                [counts, np.ones_like(counts), parent_counts], starts, axis=1
            )
            self.levels.append(_TreeLevel(grams, counts, grams[starts] >> 8, stats))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte.

        A byte is encoded in the longest context in which it was observed, after an escape from each
        longer one. The escape count is the number of distinct bytes in the context, and bytes from
        an escaped context are excluded from shorter ones. Unseen bytes fall back to a uniform
        distribution.
        """
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_count = excluded_bytes = np.zeros(len(grams), np.int64)
        for order, level in reversed(list(enumerate(self.levels))):
            suffixes = grams[pending] & suffix_mask(order)
            count = _lookup_values(level.grams, level.counts, suffixes)
            context_count, n_distinct, parent_count = _lookup_values(
                level.contexts, level.figures, suffixes >> 8
            )
            escape_count = n_distinct - excluded_bytes
            weight = np.where(count > 0, count, escape_count)
            total_weight = context_count - excluded_count + escape_count
            bits[pending] += np.log2(
                np.maximum(total_weight, 1) / np.maximum(weight, 1)
            )
            escaped = count == 0
            pending = pending[escaped]
            excluded_count = parent_count[escaped]
            excluded_bytes = n_distinct[escaped]
        bits[pending] += np.log2(256 - excluded_bytes)
        return bits


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` along the last axis of ``values``, returning 0 for missing keys."""
    if not len(keys):
        return np.zeros((*values.shape[:-1], len(query_keys)), np.int64)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[..., indices] * (keys[indices] == query_keys)
