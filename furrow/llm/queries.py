"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import block_max, forest, language, mixing, quality, warc
from furrow.llm.attention import Weights
from furrow.llm.bpe import BytePairEncoding
from furrow.llm.chat import render_participant_chats
from furrow.llm.corpus import Corpus
from furrow.llm.jaccard import jaccard_join
from furrow.llm.substrings import remove_duplicate_spans
from furrow.llm.words import normalise_whitespace, word_count
from furrow.session import materialize, new_work_path


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and resolve revisit records."""
    captures = warc.pages_to_captures(Corpus(spark, data_dir).spread("pages"))
    archives = warc.write_archives(captures, new_work_path(spark, "archives"))
    return warc.resolve_revisits(warc.read_archives(archives)).drop("record_id", "url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively linked by a word trigram Jaccard similarity of 0.9 or more."""
    return jaccard_join(Corpus(spark, data_dir)["documents"], n=3, threshold=0.9)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for every 100th id."""
    vectors = Corpus(spark, data_dir)["embeddings"]
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return forest.find_nearest_neighbours(forest.build_forest(vectors), queries, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    docs = (
        Corpus(spark, data_dir)
        .spread("documents")
        .withColumn("held_out", _fold_id(4) == 2)
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predicted = language.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training chat per participant."""
    return render_participant_chats(Corpus(spark, data_dir)["conversations"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document and summarise the result."""
    docs = Corpus(spark, data_dir).spread("documents").select("doc_id", "text")
    text_hash = F.sha2(normalise_whitespace(F.col("text")), 256).alias("kept_sha256")
    deduplicated = remove_duplicate_spans(docs, min_words=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash, "longest_repeat"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes of the token ids and decoded text."""
    docs = Corpus(spark, data_dir).spread("documents").select("doc_id", "text")
    tokenized = load_word_tokenizer(spark, tokenizer_dir).round_trip(docs)
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    corpus = Corpus(spark, data_dir)
    model = train_quality_with_holdout(corpus["documents"], corpus["labels"])
    scored = quality.score_quality(
        corpus.spread("documents").select("doc_id", "text"), model
    )
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target in the standard mix."""
    size = word_count(F.col("text")).alias("size")
    docs = materialize(
        Corpus(spark, data_dir).spread("documents").select("doc_id", "source", size)
    )
    plan = plan_standard_mix(mixing.compute_source_sizes(docs, F.col("size")))

    # Wrap the join keys in structs to make the joins null-safe.
    doc_key = F.struct("doc_id", "source").alias("document")
    source_key = F.struct("source").alias("of")
    copies = (
        mixing.resample_documents(docs, plan)
        .groupBy(doc_key)
        .agg(F.max("copy").alias("copies"))
    )
    report = docs.select("doc_id", "size", doc_key, source_key).join(
        copies, "document", "left"
    )
    report = report.join(plan.select(source_key, "source_size", "target"), "of")
    sampled_words = (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "of.source"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches for every 20th id among all embeddings, quantized to 1/64 steps."""
    vectors = block_max.quantize(Corpus(spark, data_dir)["embeddings"], scale=64)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return block_max.find_top_inner_products(
        block_max.build_block_index(vectors), queries, k=20
    )


def train_quality_with_holdout(docs: DataFrame, labels: DataFrame) -> Weights:
    """Train the quality classifier, holding out 20% of the labels."""
    return quality.train_quality_model(docs, labels.filter(_fold_id(5) != 0))


def plan_standard_mix(sources: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, with cyclic weights 3, 1, 2 and at most 2x upsampling."""
    return mixing.plan_mix(
        mixing.assign_cyclic_weights(sources, (3, 1, 2)), scale=1.5, max_rate=2
    )


def load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairEncoding:
    """Load the lowercase BPE tokenizer with end-of-word markers.

    The vocabulary is read from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairEncoding(spark, os.path.join(vocab_dir, "word_bpe_49k.json"))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
