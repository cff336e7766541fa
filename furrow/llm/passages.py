"""Split texts into passages and extract fixed-length feature vectors. Runs on executors."""

import string

import numpy as np

from furrow.llm.arrays import (
    ArrowArray,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)
from furrow.llm.words import WordBatch, rolling_fingerprints

PASSAGE_WORDS = 64
WORD_LENGTHS = 16
WORD_BUCKETS = 32

# Byte classes for frequency features: a few broad classes, then one per punctuation mark.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0xE0)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0xE0, 0x100)),
    b" ",
    b"\n",
    *(mark.encode() for mark in string.punctuation),
]
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ]
)
_REPEAT_NGRAM_SIZES = (1, 3)

NUM_FEATURES = (
    _NUM_BYTE_CLASSES + WORD_LENGTHS + WORD_BUCKETS + len(_REPEAT_NGRAM_SIZES) + 2
)


def extract_passage_features(texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words. A text with no words
    yields one empty passage. The features are the square roots of:

    - the relative frequency of each byte class, word length and word hash bucket;
    - the fractions of words and word trigrams that are repeats within the passage;
    - the fraction of words equal to the previous word;
    - the passage length as a fraction of `PASSAGE_WORDS`.
    """
    words = WordBatch(texts)
    n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx = sizes_to_run_ids(n_passages)
    passage_idx = concat_ranges(0, n_passages)
    first_words = (
        words.offsets[text_idx]
        + passage_idx * words.counts[text_idx] // n_passages[text_idx]
    )
    first_bytes = np.append(words.starts, 0)[first_words]
    first_bytes[sizes_to_offsets(n_passages)[:-1]] = words.byte_offsets[:-1]
    n_words = np.diff(first_words, append=len(words.starts))
    n_bytes = np.diff(first_bytes, append=len(words.data))

    fingerprints = words.fingerprints()
    ratios = [
        _class_frequencies(_BYTE_TO_CLASS[words.data], _NUM_BYTE_CLASSES, n_bytes),
        _class_frequencies(
            np.minimum(words.ends - words.starts, WORD_LENGTHS) - 1,
            WORD_LENGTHS,
            n_words,
        ),
        _class_frequencies(
            (fingerprints % WORD_BUCKETS).view(np.int64), WORD_BUCKETS, n_words
        ),
        *(_repeated_ngram_ratio(fingerprints, n, n_words) for n in _REPEAT_NGRAM_SIZES),
        _adjacent_duplicate_ratio(fingerprints, n_words),
        n_words / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(ratios)).astype(np.float32), n_passages


def _class_frequencies(
    class_ids: np.ndarray, n_classes: int, sizes: np.ndarray
) -> np.ndarray:
    flat_idx = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    flat_idx += class_ids
    counts = np.bincount(flat_idx, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _repeated_ngram_ratio(
    fingerprints: np.ndarray, n: int, n_words: np.ndarray
) -> np.ndarray:
    """Return the fraction of each passage's word n-grams that occurred earlier in that passage."""
    sizes = np.maximum(n_words - n + 1, 0)
    grams = rolling_fingerprints(fingerprints, n)[
        concat_ranges(sizes_to_offsets(n_words)[:-1], sizes)
    ]
    keys = np.sort(sizes_to_run_ids(sizes) << 32 | (grams >> 32).view(np.int64))
    repeat_passage_ids = keys[1:][keys[1:] == keys[:-1]] >> 32
    return np.bincount(repeat_passage_ids, minlength=len(sizes)) / np.maximum(sizes, 1)


def _adjacent_duplicate_ratio(
    fingerprints: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    passage_ids = sizes_to_run_ids(n_words)
    is_duplicate = (fingerprints[1:] == fingerprints[:-1]) & (
        passage_ids[1:] == passage_ids[:-1]
    )
    return np.bincount(
        passage_ids[1:][is_duplicate], minlength=len(n_words)
    ) / np.maximum(n_words, 1)
