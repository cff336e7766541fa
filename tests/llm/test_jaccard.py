"""Tests for the n-gram Jaccard similarity join."""

import pytest

from furrow.llm.jaccard import drop_near_duplicates, jaccard_join
from furrow.llm.overlaps import link_tiles
from furrow.llm.queries import near_duplicate_groups
from tests.comparing import get_physical_plan, collect_sorted
from tests.llm import plain


@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_across_shards_tiles_and_fragments_match_brute_force(
    spark, dice, count_links
):
    def add_noise(text: str) -> str:
        return " ".join(
            dice.choice("xyz") if dice.random() < 0.07 else w for w in text.split()
        )

    base_texts = [
        f"{plain.make_text(8)} {plain.make_text(dice.randrange(5, 50), f'{n}-')}"
        for n in range(25)
    ]
    texts = [
        add_noise(dice.choice([base_texts[0], dice.choice(base_texts)]))
        for _ in range(240)
    ]
    docs = list(zip(dice.sample(range(-500, 500), len(texts)), texts))
    docs_df = plain.table(spark, plain.TEXT_SCHEMA, docs)
    size_options = {"fragments": 5, "block_weight": 4000, "shard_bytes": 8000}
    result_df = jaccard_join(docs_df, 2, 0.7, count_links, **size_options)
    expected = plain.jaccard_groups(docs, 2, "0.7")
    assert collect_sorted(result_df) == [
        row if count_links else row[:3] for row in expected
    ]


def test_large_cluster_assigns_each_set_to_only_two_tiles(spark, monkeypatch):
    assignment_counts = []

    def link_tiles_spy(segments, threshold):
        assignment_counts.append(segments.filter("fragment = 0").count())
        return link_tiles(segments, threshold)

    monkeypatch.setattr("furrow.llm.jaccard.link_tiles", link_tiles_spy)
    docs_df = plain.table(
        spark,
        plain.TEXT_SCHEMA,
        [(n, f"{plain.make_text(60)} own{n}") for n in range(600)],
    )
    result_df = jaccard_join(docs_df, count_links=False, block_weight=4000)
    assert collect_sorted(result_df) == [(n, 57, 0) for n in range(600)]
    assert sum(assignment_counts) == 2 * 600


def test_finds_single_links_between_clusters_and_to_outliers(spark):
    shared_text = plain.make_text(70)
    left, right = (f"{shared_text} {plain.make_text(10, prefix)}" for prefix in "lr")
    docs = {n: f"{left if n % 2 else right} own{n}" for n in range(400)}
    # The pair (100, 301) is the only link between the two clusters, and 400 links only to 7.
    docs |= {n: f"{docs[n]} {plain.make_text(18, 'bridge')}" for n in (100, 301)}
    docs[7] += f" {plain.make_text(15, 'tail')}"
    docs[400] = f"{docs[7]} {plain.make_text(20, 'more')}"
    docs[401] = f"{shared_text} {plain.make_text(15, 'apart')}"
    expected = [row[:3] for row in plain.jaccard_groups(docs.items(), 1, "0.8")]
    assert {row[2] for row in expected} == {0, 401}
    docs_df = plain.table(spark, plain.TEXT_SCHEMA, docs.items())
    assert (
        collect_sorted(
            jaccard_join(docs_df, 1, 0.8, count_links=False, block_weight=4000)
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = plain.make_text(100_000, "long")
    rows = [
        (None, "one two"),
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "One\tTWO"),
        (5, "one two"),
    ]
    rows += [
        (5, "one two"),
        (6, "two one"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, f"{long_text} more"),
    ]
    # Sharing 9 of 10 shingles exactly meets the threshold; 8 of 9 falls below it.
    rows += [
        (11, plain.make_text(12)),
        (12, plain.make_text(11)),
        (13, plain.make_text(10)),
    ]
    rows += [(14, "first text"), (14, "second text")]
    schema = "doc_id bigint, text string, shard string, n_shingles string"
    docs_df = plain.table(spark, schema, [(*row, "x", "y") for row in rows])
    assert collect_sorted(jaccard_join(docs_df, 3, 0.9)) == [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
        (8, 1, 8, 0),
        (9, 99_998, 9, 1),
        (10, 99_999, 9, 1),
        (11, 10, 11, 1),
        (12, 9, 11, 1),
        (13, 8, 13, 0),
        (14, 2, 14, 0),
    ]


def test_keeps_one_document_per_cluster(spark):
    rows = [
        (3, "a b", "x"),
        (2, "A b", "y"),
        (2, "A b", "y"),
        (4, None, "z"),
        (5, None, None),
    ]
    rows += [(None, "a b", "x"), (None, "a b", "x")]
    deduplicated_df = drop_near_duplicates(
        plain.table(spark, f"{plain.TEXT_SCHEMA}, place string", rows)
    )
    assert collect_sorted(deduplicated_df) == [*rows[5:], *rows[2:5]]
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_handles_empty_input(spark):
    assert jaccard_join(plain.table(spark, plain.TEXT_SCHEMA, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    docs = plain.sample(corpus_dir, "documents", "doc_id", "text")
    assert collect_sorted(
        near_duplicate_groups(spark, corpus_dir)
    ) == plain.jaccard_groups(docs, 3, "0.9")
