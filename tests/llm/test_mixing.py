"""Tests for resampling sources to target mixture weights."""

from collections import Counter, defaultdict

import pytest

from furrow.llm.mixing import (
    resample_documents,
    plan_mix,
    compute_source_sizes,
    assign_cyclic_weights,
)
from furrow.llm.queries import source_mix, plan_standard_mix
from tests.comparing import assert_rows_equal, collect_sorted
from tests.llm import plain

DOC_SCHEMA = "doc_id bigint, source string, text string, rate string"
SOURCE_SCHEMA = "source string, source_size bigint, weight double"


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "～", "🌱", None]
    sources_df = plain.table(
        spark, "source string", [(name,) for name in reversed(names)]
    )
    assert dict(collect_sorted(assign_cyclic_weights(sources_df, (3, 1, 2)))) == dict(
        zip(names, [3, 1, 2] * 3)
    )


@pytest.mark.parametrize(
    "scale, max_rate, targets",
    [
        (1, 99, [200, 200, 200]),
        (1.5, 2, [20, 380, 500]),
        (9, 2, [20, 380, 800]),
        (0, 2, [0] * 3),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_max_rate(
    spark, scale, max_rate, targets
):
    rows = [
        ("a", 10, 1.0),
        ("b", 190, 1.0),
        ("c", 400, 1.0),
        ("d", 0, 5.0),
        ("e", None, None),
    ]
    plan_df = plan_mix(plain.table(spark, SOURCE_SCHEMA, rows), scale, max_rate)
    expected = [
        (row[0], float(target), target / row[1]) for row, target in zip(rows, targets)
    ]
    expected += [("d", 0.0, 0.0), ("e", 0.0, 0.0)]
    assert_rows_equal(collect_sorted(plan_df, "source", "target", "rate"), expected)


def test_copy_count_uses_seeded_stochastic_rounding_of_rate(spark):
    docs_df = plain.table(
        spark, DOC_SCHEMA, [(n, "abc"[n % 3], "", "x") for n in range(9000)]
    )
    plan_df = plain.table(
        spark, "source string, rate double", [("a", 2.25), ("b", 0.5), ("c", 1.0)]
    )
    resampled = collect_sorted(resample_documents(docs_df, plan_df), "doc_id", "copy")
    copy_counts = Counter(doc_id for doc_id, _ in resampled)
    for first_id, allowed_counts, expected_mean in (
        (0, {2, 3}, 2.25),
        (1, {0, 1}, 0.5),
        (2, {1}, 1),
    ):
        counts = [copy_counts[n] for n in range(first_id, 9000, 3)]
        assert set(counts) == allowed_counts and sum(counts) / 3000 == pytest.approx(
            expected_mean, abs=0.03
        )
    assert (
        collect_sorted(
            resample_documents(docs_df.repartition(5), plan_df), "doc_id", "copy"
        )
        == resampled
    )
    assert (
        collect_sorted(resample_documents(docs_df, plan_df, seed=1), "doc_id", "copy")
        != resampled
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "a b", "x"),
        (1, None, None, "x"),
        (2, "s", "w " * 500_000, None),
    ]
    rows += [(3, "s", "twice", "x"), (3, "s", "twice", "x"), (4, "wordless", "", "x")]
    docs_df = plain.table(spark, DOC_SCHEMA, rows)
    sizes_df = compute_source_sizes(docs_df)
    assert collect_sorted(sizes_df) == [(None, 2), ("s", 500_002), ("wordless", 0)]
    resampled_df = resample_documents(
        docs_df, plan_mix(assign_cyclic_weights(sizes_df, [1]), scale=2, max_rate=2)
    )
    assert_rows_equal(
        collect_sorted(resampled_df),
        [(*row, copy) for row in rows[:5] for copy in (1, 2)],
    )
    assert (
        resample_documents(
            docs_df.limit(0), plan_standard_mix(compute_source_sizes(docs_df.limit(0)))
        ).collect()
        == []
    )


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, corpus_dir):
    docs = plain.sample(corpus_dir, "documents", "doc_id", "text")
    actual = source_mix(spark, corpus_dir).collect()
    rows_by_source = defaultdict(list)
    assert sorted(row[:2] for row in actual) == sorted(
        (doc_id, len(plain.words(text))) for doc_id, text in docs
    )
    for row in actual:
        rows_by_source[row.source].append(row)
    total_target = sum(rows[0].target for rows in rows_by_source.values())
    assert total_target == pytest.approx(1.5 * sum(row.size for row in actual))
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert all(row.taken <= 2 * row.size for row in rows)
        max_stddev = sum(row.size**2 / 4 for row in rows) ** 0.5
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 3 * max_stddev
