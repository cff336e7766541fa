"""A document quality classifier that uses attention pooling over all passages.

Labels are document-level. Attention lets a low-quality section determine the score of a long
document, whereas mean pooling would dilute it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm import attention
from furrow.llm.arrays import to_binary_array, to_list_array, flatten_bytes
from furrow.llm.corpus import make_arrow_udf, unpack_row, with_struct_fields, pack_row
from furrow.llm.passages import NUM_FEATURES, extract_passage_features
from furrow.session import scratch_tables

MIN_SCORE = 0.3

_PASSAGE_BYTES = 4 * NUM_FEATURES


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> attention.Weights:
    """Train a classifier for ``labels.quality`` (0 or 1) on the full ``text`` of sampled documents.

    Labelled documents are sampled in ``doc_id`` hash order, up to ``max_documents`` and
    ``max_passages``. Only their features are collected to the driver, at 364 bytes per passage.

    Null ids, labels other than 0 and 1, and labels with no matching document are ignored. Duplicate
    ids use the mean label and the lexicographically smallest text. With no training data, the model
    scores every document 0.5.
    """
    spark = docs.sparkSession
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg("quality").alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    sampled_labels = F.broadcast(doc_labels.orderBy(sort_keys).limit(max_documents))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    texts = texts.agg(F.min("text").alias("text"))
    features = make_arrow_udf(spark, _extract_packed_features, "binary")("text")

    with scratch_tables(spark, "bags") as checkpoint:
        doc_features = checkpoint(
            texts.select("doc_id", "label", features.alias("features"))
        )
        sizes = doc_features.select(
            "doc_id", (F.octet_length("features") / _PASSAGE_BYTES).alias("size")
        )
        running_total = F.sum("size").over(Window.orderBy(sort_keys)).alias("so_far")
        within_budget = sizes.filter(F.col("size") <= max_passages).select(
            "doc_id", running_total
        )
        within_budget = F.broadcast(
            within_budget.filter(F.col("so_far") <= max_passages)
        )
        sample = (
            doc_features.join(within_budget, "doc_id", "semi")
            .toArrow()
            .sort_by("doc_id")
        )

    data, offsets = flatten_bytes(sample["features"])
    matrix = data.view(np.float32).reshape(-1, NUM_FEATURES)
    n_passages = np.diff(offsets) // _PASSAGE_BYTES
    return attention.fit(matrix, n_passages, sample["label"].to_numpy(), seed)


def score_quality(docs: DataFrame, model: attention.Weights) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and the per-passage ``attention`` weights.

    Scoring uses only ``text``, without truncation. Null or blank text counts as one empty passage.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        features, n_passages = extract_passage_features(texts)
        result = attention.ForwardPass(model, features, n_passages)
        weights = to_list_array(result.attention.astype(np.float32), n_passages)
        return pa.StructArray.from_arrays(
            [result.scores, weights], ["score", "attention"]
        )

    prediction = make_arrow_udf(
        docs.sparkSession, score_batch, "score double, attention array<float>"
    )("text")
    return with_struct_fields(docs, prediction, "score", "attention")


def drop_low_quality(
    docs: DataFrame, model: attention.Weights, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input columns."""
    scored = score_quality(docs.select("text", pack_row()), model)
    return unpack_row(scored.filter(F.col("score") >= min_score))


def _extract_packed_features(texts: pa.Array) -> pa.BinaryArray:
    features, n_passages = extract_passage_features(texts)
    return to_binary_array(features.ravel(), n_passages * NUM_FEATURES)
