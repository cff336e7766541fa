"""Corpus preprocessing pipeline: filter, deduplicate documents and spans, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. Every
stage except the last preserves the input columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import jaccard, mixing, quality, substrings
from furrow.llm.corpus import Corpus, transient_shuffles, unpack_row, pack_row
from furrow.llm.queries import (
    train_quality_with_holdout,
    plan_standard_mix,
    load_word_tokenizer,
)
from furrow.llm.words import word_count
from furrow.session import materialize, scratch_tables

MIN_DUPLICATE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on labelled documents and drop low-quality documents.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no usable labels, all documents are kept.
    """
    return quality.drop_low_quality(
        docs, train_quality_with_holdout(docs, Corpus(spark, sf_dir)["labels"])
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicate documents.

    Documents are matched on 5-word shingles with a Jaccard similarity threshold of 0.8. Duplicate
    rows are reduced to one. Rows with no words or a null id are always kept.
    """
    return jaccard.drop_near_duplicates(docs, n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also occur in a document with a lower id.

    Updates ``n_chars`` and drops documents whose words are all removed. Documents with no spans to
    remove, including null or empty texts and duplicate rows, are unchanged.
    """
    texts = docs.select("doc_id", "text", pack_row())
    deduplicated = substrings.remove_duplicate_spans(
        texts, MIN_DUPLICATE_WORDS, measure=False
    )
    # Filter on the spans, because filtering on the counts would process the texts in Python twice.
    first_span = F.get("spans", 0)
    is_fully_removed = (first_span["start"] == 0) & (
        first_span["end"] == word_count(F.col("row.text"))
    )
    n_chars = F.when(first_span.isNull(), F.col("row.n_chars")).otherwise(
        F.length("text")
    )
    return unpack_row(
        deduplicated.filter(first_span.isNull() | ~is_fully_removed),
        text=F.col("text"),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to the standard source mix. Copies keep the original id.

    A null source is treated as a separate source. Sources with no words are excluded.
    """
    plan = plan_standard_mix(mixing.compute_source_sizes(docs))
    return unpack_row(
        mixing.resample_documents(docs.select("doc_id", "source", pack_row()), plan)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and add a checksum of the decoded text for verifying the stored ids.

    Returns ``doc_id``, ``lang``, ``source``, ``ids``, ``n_tokens`` and ``decoded_sha256``.
    Null text is encoded as an empty string.
    """
    encoded = load_word_tokenizer(spark).round_trip(docs)
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "lang", "source", "ids", n_tokens, digest)


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).spread("documents")
    *upstream_stages, (_, final_stage) = STAGES
    with transient_shuffles(spark), scratch_tables(
        spark, "stage", latest_only=True
    ) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
