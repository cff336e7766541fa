"""Tests for substring deduplication across documents."""

import hashlib

from furrow.llm.queries import repeated_passages
from furrow.llm.substrings import remove_duplicate_spans
from tests.comparing import collect_sorted
from tests.llm import plain


def test_sharded_deduplication_matches_brute_force_on_random_texts(spark, dice):
    def make_random_text() -> str:
        return "".join(
            dice.choice("abc") + dice.choice(" \n\t") for _ in range(dice.randrange(40))
        )

    docs = [
        (doc_id, make_random_text()) for doc_id in dice.sample(range(-100, 100), 80)
    ]
    deduped_df = remove_duplicate_spans(
        plain.table(spark, plain.TEXT_SCHEMA, docs), 7, shard_bytes=1000
    )
    actual = collect_sorted(deduped_df, "doc_id", "n_words", "n_removed", "text")
    expected = plain.remove_repeated_passages(docs, 7)
    assert [(*row[:3], plain.words(row[3])) for row in actual] == expected
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)


def test_deduplication_handles_edge_cases(spark):
    passage = "a b c d"
    long_text = plain.make_text(200_000)
    rows = [
        (None, passage),
        (1, f"{passage} {passage}"),
        (1, f"{passage} {passage}"),
        (1, f"other {passage}"),
        (2, f"keep\n{passage}\t this  too "),
        (3, "a b c"),
        (4, "A b c d"),
        (5, None),
        (6, ""),
        (7, f"{long_text} {passage}"),
    ]
    schema = "doc_id bigint, text string, n_words string, row string, `a.b` string"
    deduped_df = remove_duplicate_spans(
        plain.table(spark, schema, [(*row, "x", "y", "z") for row in rows]), 4
    )
    assert collect_sorted(deduped_df, "doc_id", "text", "n_words", "n_removed") == [
        (None, passage, 4, 0),
        (1, f"{passage} {passage}", 8, 0),
        (1, f"{passage} {passage}", 8, 0),
        (1, f"other {passage}", 5, 0),
        (2, "keep\nthis  too ", 7, 4),
        (3, "a b c", 3, 0),
        (4, "A b c d", 4, 0),
        (5, None, 0, 0),
        (6, "", 0, 0),
        (7, f"{long_text} ", 200_004, 4),
    ]
    assert set(collect_sorted(deduped_df.toArrow(), "row", "a.b")) == {("y", "z")}


def test_span_length_doubles_until_no_candidates_remain(spark):
    docs = [
        (1, plain.make_text(9)),
        (2, plain.make_text(8)),
        (3, f"x {plain.make_text(7)} y"),
        (4, "z w0"),
    ]
    actual = (
        remove_duplicate_spans(plain.table(spark, plain.TEXT_SCHEMA, docs), 2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.longest_repeat for row in actual] == [8, 8, 4, 0]
    assert [list(map(tuple, row.spans)) for row in actual] == [
        [],
        [(0, 8)],
        [(1, 8)],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_spans(plain.table(spark, plain.TEXT_SCHEMA, [])).collect()
        == []
    )


def test_deduplication_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    expected = plain.remove_repeated_passages(
        plain.sample(corpus_dir, "documents", "doc_id", "text"), 13
    )
    actual_df = repeated_passages(spark, corpus_dir).drop("longest_repeat")
    assert collect_sorted(actual_df) == [
        (*row[:3], hashlib.sha256(" ".join(row[3]).encode()).hexdigest())
        for row in expected
    ]
