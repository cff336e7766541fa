"""Deduplicate substrings across documents using level-wise window doubling.

A window of words can only repeat if both of its halves do (Karp, Miller and Rosenberg, 1972), so
only the shortest windows are counted exhaustively. Those that occur in at least two documents are
paired into windows of twice the length, and so on until no candidates remain. One step uses
overlapping halves so that one level's window length is exactly the removal threshold.

Windows are compared by 64-bit fingerprints. With 10^12 candidates, hash collisions give a false
positive rate of about one in twenty million.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import (
    FingerprintGroups,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sizes_to_run_ids,
    concat_ranges,
)
from furrow.llm.corpus import (
    configure_batch_size,
    make_arrow_udf,
    total,
    transient_shuffles,
    unpack_row,
    pack_row,
)
from furrow.llm.tallies import SHARD_BYTES, Sharding
from furrow.llm.words import WordBatch, combine_fingerprints, rolling_fingerprints
from furrow.operators.rows import union_all
from furrow.session import materialize, scratch_tables

_SPANS_TYPE = "array<struct<start: int, end: int>>"

# One row per text with a shared window at this level, including its candidates for the next level.
_LEVEL_SCHEMA = f"doc_id bigint, version bigint, spans {_SPANS_TYPE}, candidates binary"
_CANDIDATE_DTYPE = np.dtype([("start", "<i4"), ("print", "<u8")])


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    measure: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a lower id.

    Duplicates are detected on the original input, so the document with the lowest id keeps the
    span, and repeats within a single document are preserved. ``text`` is replaced by the remaining
    text, with its original whitespace. Added columns:

    - ``n_words`` and ``n_removed``: the input word count and the number of words removed;
    - ``spans``: the removed word index ranges, from ``start`` (inclusive) to ``end`` (exclusive);
    - ``longest_repeat``: the largest window length (``min_words``, twice that, and so on) shared
      with any other document, or 0. If ``measure`` is false, doubling stops at ``min_words``.

    Null, empty and short texts are returned unchanged, as are rows with a null id, which are
    excluded from matching. Rows with the same id are never deduplicated against each other. Every
    input row produces one output row.
    """
    spark = configure_batch_size(docs.sparkSession)
    duplicates = find_duplicate_spans(docs, min_words, measure, shard_bytes)
    keyed = docs.select(pack_row(), "doc_id", F.xxhash64("text").alias("version"))
    joined = keyed.join(duplicates, ["doc_id", "version"], "left")

    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    cleaned = make_arrow_udf(
        spark, _remove_spans, "text string, n_words bigint, n_removed bigint"
    )("row.text", spans)
    output_cols = {name: cleaned[name] for name in ("text", "n_words", "n_removed")}
    longest_repeat = F.coalesce("longest_repeat", F.lit(0))
    return unpack_row(joined, **output_cols, spans=spans, longest_repeat=longest_repeat)


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    measure: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``spans`` and ``longest_repeat`` for documents that share a ``min_words`` window.

    Results are keyed by ``doc_id`` and ``version`` (the text hash). See `remove_duplicate_spans`.
    """
    if min_words < 1:
        raise ValueError("A window has at least one word.")
    spark = configure_batch_size(docs.sparkSession)
    df = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text"
    )
    n_bytes = total(df, F.octet_length("text"))
    length = -(-min_words // 4)
    results = []

    with transient_shuffles(spark), scratch_tables(spark, "repeats") as checkpoint:
        with scratch_tables(spark, "levels", latest_only=True) as checkpoint_level:
            while not results or (n_bytes and (measure or length <= min_words)):
                level = _WindowLevel(
                    length, min_words, Sharding.of(n_bytes, shard_bytes)
                )
                df = checkpoint_level(level.count(df))
                matches = df.select(
                    "doc_id", "version", "spans", F.lit(length).alias("length")
                )
                results.append(
                    checkpoint(matches) if length >= min_words else matches.limit(0)
                )
                n_bytes, length = (
                    total(df, F.octet_length("candidates")),
                    level.next_length,
                )

        per_text = union_all(results).groupBy("doc_id", "version")
        spans = F.min_by("spans", "length")
        max_length = F.max("length")
        return materialize(
            per_text.agg(spans.alias("spans"), max_length.alias("longest_repeat"))
        )


@dataclass(frozen=True)
class _WindowLevel:
    """One doubling level, which counts all candidate windows of a given length."""

    length: int
    min_words: int
    sharding: Sharding

    @property
    def next_length(self) -> int:
        doubled = 2 * self.length
        return min(doubled, self.min_words) if self.length < self.min_words else doubled

    @property
    def decides(self) -> bool:
        return self.length == self.min_words

    def count(self, df: DataFrame) -> DataFrame:
        reducers = [np.add, np.minimum] if self.decides else [np.add]
        return self.sharding.aggregate(
            df, partial(_WindowAggregate, self), reducers, _LEVEL_SCHEMA
        )


class _WindowAggregate:
    """Computes the document count (capped at 2) and minimum id per candidate window in a shard."""

    def __init__(self, level: _WindowLevel, shard: pa.Table):
        shard = shard.sort_by("doc_id")
        self.level = level
        self.texts = shard.select(["doc_id", "version"])
        if "text" in shard.column_names:
            words = WordBatch(shard["text"])
            sizes = np.maximum(words.counts - level.length + 1, 0)
            fingerprints = rolling_fingerprints(words.fingerprints(), level.length)
            self.starts = concat_ranges(0, sizes)
            self.prints = fingerprints[concat_ranges(words.offsets[:-1], sizes)]
        else:
            data, offsets = flatten_bytes(shard["candidates"])
            candidates = data.view(_CANDIDATE_DTYPE)
            sizes = np.diff(offsets) // _CANDIDATE_DTYPE.itemsize
            self.starts = candidates["start"]
            self.prints = candidates["print"].copy()
        self.rows = sizes_to_run_ids(sizes)
        self.ids = shard["doc_id"].to_numpy()[self.rows]

        is_prefilter = level.length < level.min_words
        self.groups = FingerprintGroups(
            level.sharding.coarse(self.prints) if is_prefilter else self.prints
        )
        min_ids, max_ids = (self.ids[end] for end in self.groups.ends())
        doc_counts = 1 + (min_ids != max_ids)
        self.keys = self.groups.keys
        self.values = np.stack([doc_counts, min_ids] if level.decides else [doc_counts])

    def conclude(self, totals: np.ndarray) -> pa.Table:
        repeated = np.flatnonzero(self.groups.spread(totals[0] > 1))
        to_remove = repeated[:0]
        if self.level.decides:
            to_remove = np.flatnonzero(self.groups.spread(totals[1]) < self.ids)
        texts = self.texts.append_column("spans", self._merge(to_remove))
        texts = texts.append_column("candidates", self._extend(repeated))
        return texts.filter(self._per_text(repeated) > 0)

    def _extend(self, repeated: np.ndarray) -> pa.Array:
        """Build each text's next-level candidates: windows whose subwindows are all repeated."""
        step = self.level.next_length - self.level.length
        left, right = repeated[:-step], repeated[step:]
        is_contiguous = self._places(right) - self._places(left) == step
        left = left[is_contiguous]
        right = right[is_contiguous]
        candidates = np.empty(len(left), _CANDIDATE_DTYPE)
        candidates["start"] = self.starts[left]
        candidates["print"] = combine_fingerprints(
            self.prints[left], self.prints[right]
        )
        return to_binary_array(candidates, self._per_text(left))

    def _merge(self, windows: np.ndarray) -> pa.Array:
        """Merge each text's overlapping or adjacent windows into word spans."""
        is_gap = np.ones(len(windows) + 1, bool)
        is_gap[1:-1] = np.diff(self._places(windows)) > self.level.length
        first = windows[is_gap[:-1]]
        last = windows[is_gap[1:]]
        bounds = np.array(
            [self.starts[first], self.starts[last] + self.level.length], np.int32
        )
        spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
        return to_list_array(spans, self._per_text(first))

    def _places(self, windows: np.ndarray) -> np.ndarray:
        """Return shard-wide word positions, offset so that different texts are never adjacent."""
        return (self.rows[windows] << 32) + self.starts[windows]

    def _per_text(self, windows: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows[windows], minlength=len(self.texts))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove each span's words and their trailing whitespace from the text."""
    words = WordBatch(texts)
    rows = sizes_to_run_ids(spans.value_lengths().to_numpy())
    span_starts, span_ends = (
        words.offsets[rows] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[span_starts]
    n_bytes = (
        np.minimum(word_starts[span_ends], words.byte_offsets[rows + 1]) - byte_starts
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, n_bytes))
    cleaned = to_binary_array(
        remaining_bytes, np.diff(words.byte_offsets) - sum_per_text(n_bytes)
    ).cast(pa.string())
    columns = [
        pc.if_else(texts.is_valid(), cleaned, None),
        words.counts,
        sum_per_text(span_ends - span_starts),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
