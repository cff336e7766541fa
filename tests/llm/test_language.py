"""Tests for language identification using prediction by partial matching (PPM)."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from furrow.llm.language import identify_languages, train_language_model
from furrow.llm.queries import document_languages
from tests.comparing import collect_sorted
from tests.llm import plain

LABELLED_SCHEMA = "lang string, text string, count string"
TRAINING_TEXTS = {
    "en": ["the cat sat on the mat", "then the other one", "a", "a"],
    "de": ["die Katze saß auf der Matte", "über die andere"],
}


class ReferenceModel:
    """Byte-by-byte reference implementation of PPM escape method C with exclusion."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for context, byte in (step for text in texts for step in self.steps(text)):
            for backoff in range(4):
                self.counts[context[backoff:]][byte] += 1

    @staticmethod
    def steps(text):
        data = b"\xff" * 3 + text.encode()
        return [(data[end - 3 : end], data[end]) for end in range(3, len(data))]

    def probability(self, context, byte):
        prob, excluded = 1.0, set()
        for backoff in range(4):
            byte_counts = {
                b: n
                for b, n in self.counts[context[backoff:]].items()
                if b not in excluded
            }
            if byte_counts:
                prob *= byte_counts.get(byte, len(byte_counts)) / (
                    sum(byte_counts.values()) + len(byte_counts)
                )
            if byte in byte_counts:
                return prob
            excluded |= set(byte_counts)
        return prob / (256 - len(excluded))

    def bits(self, text):
        return -sum(math.log2(self.probability(*step)) for step in self.steps(text))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, text, "x") for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    rows += [(None, "unlabelled", "x"), ("fr", None, "x"), ("es", "", "x")]
    return train_language_model(plain.table(spark, LABELLED_SCHEMA, rows))


def test_reference_model_probabilities_sum_to_one():
    for context in (b"the", b"\xff\xff\xff", b"zzz", b"zat"):
        probabilities = [
            ReferenceModel(TRAINING_TEXTS["en"]).probability(context, byte)
            for byte in range(256)
        ]
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("slice_counts", [40, 10**6])
def test_code_lengths_match_reference_regardless_of_slicing(spark, model, slice_counts):
    texts = ["the cat", "", "t", "die Matte", "日本語 \0", "other " * 3000 + "über"]
    docs_df = plain.table(spark, plain.TEXT_SCHEMA, enumerate(texts))
    for row in identify_languages(docs_df, model, slice_counts).collect():
        expected_bits = {
            lang: ReferenceModel(examples).bits(row.text)
            for lang, examples in TRAINING_TEXTS.items()
        }
        assert row.code_bits == pytest.approx(expected_bits)


def test_handles_edge_case_rows(spark, model):
    long_text = "the cat " * 1000 + "die Katze " * 300_000
    texts = [None, "", "12 + 3!", "the cat", "the cat", long_text]
    docs_df = plain.table(
        spark, "text string, score string", [(text, "x") for text in texts]
    )
    predictions = collect_sorted(
        identify_languages(docs_df, model), "text", "lang_pred", "score"
    )
    assert [row[1] for row in predictions] == ["und", "und", "und", "en", "en", "de"]
    assert [round(row[2]) for row in predictions] == [0, 0, 0, 1, 1, 1]
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_handles_tied_scores_and_empty_model(spark):
    docs_df = plain.table(
        spark, LABELLED_SCHEMA, [("sr", "isto", None), ("hr", "isto", None)]
    )
    for training_df, expected in (
        (docs_df, ("hr", 0.5)),
        (docs_df.limit(0), ("und", 0.0)),
    ):
        predictions_df = identify_languages(docs_df, train_language_model(training_df))
        assert collect_sorted(predictions_df, "lang_pred", "score") == [expected] * 2


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    labels = dict(plain.sample(corpus_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    eval_rows = [
        row
        for row in predictions
        if row.held_out and labels[row.doc_id] and row.lang_pred != "und"
    ]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 200
    )
