"""Per-stage and end-to-end tests for the corpus pipeline."""

import os
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import sort_rows, collect_sorted
from tests.llm import plain

BASE_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ["score", "spans", "copy", "original", "row", "ids"]
DOC_SCHEMA = ", ".join(
    [BASE_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
)


def document(doc_id, text, source="web") -> tuple:
    return (
        doc_id,
        text,
        None,
        source,
        None if text is None else len(text),
        *CONFLICTING_COLUMNS,
    )


@pytest.fixture
def unlabelled(tmp_path) -> str:
    """Return a directory containing an empty labels table."""
    labels = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table()
    pq.write_table(labels, tmp_path / "labels.parquet")
    return str(tmp_path)


def test_output_tokens_reflect_all_stages(spark, tmp_path):
    texts = {n: plain.make_text(80, f"t{n}w") for n in range(20)}
    # Synthetic, deliberately corrupted texts.
    corrupted_texts = {n: "$$$ ### " * n for n in range(20, 30)}
    passage = " ".join(texts[2].split()[10:70])
    duplicates = {30: texts[0], 31: f"{texts[1]} t1w", 32: passage}
    unique_text = plain.make_text(90, "t33w")
    docs = texts | corrupted_texts | duplicates | {33: f"{passage} {unique_text}"}
    docs_df = plain.table(spark, DOC_SCHEMA, [document(*pair) for pair in docs.items()])
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    labels = {"doc_id": range(3, 27), "quality": [int(n < 20) for n in range(3, 27)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = {
        doc_id: reference.encode(text).ids
        for doc_id, text in (texts | {33: unique_text}).items()
    }
    assert {row.doc_id: row.ids for row in actual} == expected
    assert len(expected) < len(actual) < 2 * len(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_edge_case_rows_and_schema(spark, unlabelled, name, stage):
    rows = [document(1, None), document(2, ""), document(None, "no id")]
    rows += [document(3, "twice", None)] * 2 + [document(4, plain.make_text(100_000))]
    docs_df = plain.table(spark, DOC_SCHEMA, rows)
    result_df = stage(spark, docs_df, unlabelled)
    assert result_df.dtypes == docs_df.dtypes
    assert sort_rows(set(collect_sorted(result_df))) == sort_rows(set(rows))


def test_encode_tokens_handles_edge_case_rows(spark, unlabelled):
    rows = [document(None, None), document(2, ""), *[document(3, "The end")] * 2]
    docs_df = plain.table(spark, DOC_SCHEMA, [*rows, document(4, "the " * 100_000)])
    result_df = corpus_pipeline.encode_tokens(spark, docs_df, unlabelled)
    expected_tokens = [[], [], *[["the</w>", "end</w>"]] * 2, ["the</w>"] * 100_000]
    assert collect_sorted(result_df, "n_tokens", "decoded_sha256") == [
        (len(tokens), sha256(" ".join(tokens).encode()).hexdigest())
        for tokens in expected_tokens
    ]


def test_passage_removal_updates_character_count(spark, unlabelled):
    passage = plain.make_text(50)
    docs_df = plain.table(
        spark, DOC_SCHEMA, [document(1, passage), document(2, f"{passage} é")]
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, unlabelled)
    assert collect_sorted(result_df) == [document(1, passage), document(2, "é")]


def test_handles_empty_input(spark, unlabelled):
    pq.write_table(
        plain.table(spark, DOC_SCHEMA, []).toArrow(), f"{unlabelled}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, unlabelled).collect() == []
