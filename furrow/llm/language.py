"""Compression-based language identification: predict the language with the shortest code length.

The model is a table of per-language byte counts for each context of up to three bytes, with no
sampling or pruning. For scoring, it is broadcast in slices of bounded size. Each slice scores the
bytes whose context it contains, so the per-slice code lengths sum to the exact total.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import to_list_array, run_starts
from furrow.llm.corpus import configure_batch_size, make_arrow_udf
from furrow.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams, suffix_mask
from furrow.session import materialize, scratch_tables

UNDETERMINED = "und"

# Target model rows per slice (about 25 MB). A slice can exceed this by one branch plus the two
# lowest orders, which together have at most 131,584 rows per language.
SLICE_COUNTS = 2_000_000

# A context tree branch consists of all contexts that end in the same two bytes.
_NUM_BRANCHES = 1 << 16


def train_language_model(docs: DataFrame) -> DataFrame:
    """Count the byte n-grams in ``text``, returning ``lang``, ``order``, ``gram`` and ``count``.

    Rows with a null ``lang`` or no text are ignored. Duplicate rows are counted each time.
    """
    configure_batch_size(docs.sparkSession)
    labelled = docs.select("lang", "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    suffixes = [
        F.col("gram").bitwiseAND(suffix_mask(order)) for order in range(MAX_ORDER + 1)
    ]
    nodes = counts.select(
        "lang", F.posexplode(F.array(suffixes)).alias("order", "gram"), "count"
    )
    return materialize(
        nodes.groupBy("lang", "order", "gram").agg(F.sum("count").alias("count"))
    )


def identify_languages(
    docs: DataFrame, model: DataFrame, slice_counts: int = SLICE_COUNTS
) -> DataFrame:
    """Score each full ``text`` against every language in a model from `train_language_model`.

    Added columns:

    - ``code_bits``: a map from each language to the text's exact code length;
    - ``lang_pred``: the language with the shortest code length, with ties broken by byte order;
    - ``score``: the posterior probability of that language under a uniform prior.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is empty. Scores depend only on the text, so duplicate rows get the same result.
    """
    spark = docs.sparkSession
    langs = sorted(row.lang for row in model.select("lang").distinct().collect())

    def score_slice(df: DataFrame, branches: range) -> DataFrame:
        scorer = _CodeLengthScorer(
            spark.sparkContext.broadcast(_load_model_slice(model, langs, branches)),
            branches,
        )
        bits = make_arrow_udf(spark, scorer.add_bits, "array<double>")(
            "text", "code_bits"
        )
        return df.withColumn("code_bits", bits)

    *leading_slices, last_slice = _plan_model_slices(model, slice_counts)
    df = docs.withColumn("code_bits", F.array_repeat(F.lit(0.0), len(langs)))
    with scratch_tables(spark, "code-lengths", latest_only=True) as checkpoint:
        for branches in leading_slices:
            df = (materialize if branches is leading_slices[-1] else checkpoint)(
                score_slice(df, branches)
            )
    return _select_best_language(score_slice(df, last_slice), langs)


def _select_best_language(df: DataFrame, langs: list[str]) -> DataFrame:
    lang_names = F.lit(langs).cast("array<string>")
    bits = F.col("code_bits")
    min_bits = F.array_min(bits)
    has_prediction = F.col("text").rlike(r"\p{L}") & min_bits.isNotNull()
    lang = F.get(lang_names, F.array_position(bits, min_bits).cast("int") - 1)
    normaliser = F.aggregate(
        bits, F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    prediction_cols = {
        "lang_pred": F.when(has_prediction, lang).otherwise(UNDETERMINED),
        "score": F.when(has_prediction, 1 / normaliser).otherwise(0.0),
    }
    return df.withColumns(prediction_cols).withColumn(
        "code_bits", F.map_from_arrays(lang_names, bits)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            grams = np.sort(
                extract_ngrams(batch["text"].filter(pc.equal(batch["lang"], lang)))[0]
            )
            starts = run_starts(grams)
            counts = np.diff(starts, append=len(grams))
            columns = [
                pa.repeat(lang, len(starts)),
                grams[starts].astype(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "gram", "count"])


def _branch_id() -> Column:
    return F.shiftright("gram", 8) % _NUM_BRANCHES


def _plan_model_slices(model: DataFrame, slice_counts: int) -> list[range]:
    """Split the branches into contiguous ranges of about ``slice_counts`` model rows each."""
    branches = (
        model.filter(F.col("order") >= 2).groupBy(_branch_id().alias("branch")).count()
    )
    sizes = branches.toArrow().sort_by("branch")
    starts = run_starts(np.cumsum(sizes["count"].to_numpy()) // slice_counts)
    boundaries = [0, *sizes["branch"].to_numpy()[starts[1:]].tolist(), _NUM_BRANCHES]
    return list(map(range, boundaries, boundaries[1:]))


def _load_model_slice(model: DataFrame, langs: list[str], branches: range) -> list:
    """Collect the n-grams and counts needed to score ``branches``, by language and order."""
    in_slice = (F.col("order") < 2) | _branch_id().between(branches[0], branches[-1])
    nodes = model.filter(in_slice).toArrow().sort_by("gram")

    def iter_levels(lang: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tree = nodes.filter(pc.equal(nodes["lang"], lang))
        for order in range(MAX_ORDER + 1):
            level = tree.filter(pc.equal(tree["order"], order))
            yield level["gram"].to_numpy().astype(np.uint32), level["count"].to_numpy()

    return [list(iter_levels(lang)) for lang in langs]


class _CodeLengthScorer:
    """Adds one model slice's contribution to each text's accumulated code lengths."""

    def __init__(self, model_slice: Broadcast, branches: range):
        self.counted = model_slice
        self.branches = branches

    @cached_property
    def trees(self) -> list[ContextTree]:
        return [ContextTree(levels) for levels in self.counted.value]

    def add_bits(self, texts: pa.Array, accumulated_bits: pa.ListArray) -> pa.ListArray:
        grams, offsets = extract_ngrams(texts)
        encoded = pc.dictionary_encode(grams)
        distinct = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        branches = (distinct >> 8) % _NUM_BRANCHES
        slice_idx = np.flatnonzero(
            (branches >= self.branches.start) & (branches < self.branches.stop)
        )
        slice_idx = slice_idx[np.argsort(distinct[slice_idx])]

        bits = (
            accumulated_bits.flatten()
            .to_numpy()
            .reshape(len(texts), len(self.trees))
            .copy()
        )
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        gram_bits = np.zeros(len(distinct))
        for lang_idx, tree in enumerate(self.trees):
            gram_bits[slice_idx] = tree.code_lengths(distinct[slice_idx])
            bits[nonempty_idx, lang_idx] += np.add.reduceat(
                gram_bits[inverse], offsets[nonempty_idx]
            )
        return to_list_array(bits.ravel(), np.full(len(texts), len(self.trees)))
