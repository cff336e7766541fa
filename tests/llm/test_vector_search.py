"""Tests for the random-projection forest and exact block-max search."""

import math

import numpy as np
import pytest

from furrow.llm import block_max, forest
from furrow.llm.queries import nearest_embeddings, top_inner_products
from tests.comparing import assert_rows_equal, collect_sorted
from tests.llm import plain

FLOAT_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, shard string"
INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>, shard string"
INVALID_VECTORS = [
    (90, None),
    (91, [None, 1.0]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
]


def vectors(spark, schema, rows):
    return plain.table(spark, schema, [(*row, "x") for row in rows])


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({hit[::2] for hit in actual} & {hit[::2] for hit in expected}) / len(
        expected
    )


def test_recall_on_full_shard_of_random_unit_vectors(spark):
    matrix = np.random.default_rng(1).standard_normal((8192, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = vectors(spark, FLOAT_VECTOR_SCHEMA, enumerate(matrix))
    index = forest.build_forest(vectors_df)
    queries_df = vectors_df.filter("vec_id < 60")
    actual_df = forest.find_nearest_neighbours(index, queries_df)
    nearest_ids = np.argsort(-matrix[:60] @ matrix.T)[:, 1:11].tolist()
    expected = [
        (query_id, None, vec_id)
        for query_id, vec_ids in enumerate(nearest_ids)
        for vec_id in vec_ids
    ]
    assert (
        0.9
        <= recall(collect_sorted(actual_df), expected)
        == forest.measure_recall(index, queries_df)
    )


def test_recall_on_clustered_data_when_probing_few_leaves(spark):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(0, 1, (100, 16)), 12, 0) + rng.normal(
        0, 0.02, (1200, 16)
    )
    vectors_df = vectors(spark, FLOAT_VECTOR_SCHEMA, enumerate(matrix))
    index = forest.build_forest(vectors_df, trees=3, leaf_rows=16, shard_rows=600)
    actual_df = forest.find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 100 = 0"), 5, 5, batch_queries=4
    )
    vectors_by_id = dict(enumerate(matrix))
    expected = plain.exhaustive_search(
        vectors_by_id, range(0, 1200, 100), 5, plain.distance, 1
    )
    assert recall(collect_sorted(actual_df), expected) >= 0.9


def test_nearest_neighbours_handle_edge_cases(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [0.0, 1.0],
        4: [0.0, -1.0],
        5: [1.0],
        6: [3.0],
    }
    edge_cases = [
        (1, [1.0, 0.0]),
        (3, [9.0, 9.0]),
        (7, [0.0, 0.0]),
        (8, []),
        (None, [1.0, 0.0]),
    ]
    vectors_df = vectors(
        spark,
        FLOAT_VECTOR_SCHEMA,
        [*valid_vectors.items(), *edge_cases, *INVALID_VECTORS],
    )
    actual_df = forest.find_nearest_neighbours(
        forest.build_forest(vectors_df), vectors_df, k=2
    )
    assert_rows_equal(
        collect_sorted(actual_df),
        plain.exhaustive_search(valid_vectors, valid_vectors, 2, plain.distance, 1),
    )


def test_recall_on_sample_embeddings(spark, data_root):
    vectors_by_id = dict(
        plain.sample(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    query_ids = [vec_id for vec_id in vectors_by_id if vec_id % 100 == 0]
    expected = plain.exhaustive_search(vectors_by_id, query_ids, 10, plain.distance, 1)
    actual = collect_sorted(nearest_embeddings(spark, str(data_root / "sf0.1")))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert_rows_equal(
        actual,
        [
            (q, r, v, plain.distance(vectors_by_id[q], vectors_by_id[v]))
            for q, r, v, _ in actual
        ],
    )


@pytest.mark.parametrize("magnitude", [1, 10**5, 4 * 10**8])
def test_top_inner_products_are_exact_with_many_ties_and_large_sums(
    spark, dice, magnitude
):
    def make_vector() -> list[int]:
        return [dice.randint(-2, 2) * magnitude + dice.randint(0, 1) for _ in range(3)]

    vectors_by_id = {vec_id: make_vector() for vec_id in range(-300, 400)}
    vectors_df = vectors(spark, INTEGER_VECTOR_SCHEMA, vectors_by_id.items())
    index = block_max.build_block_index(vectors_df, block_rows=3, shard_rows=300)
    actual_df = block_max.find_top_inner_products(
        index, vectors_df.filter("vec_id % 20 = 0"), 7, batch_queries=10
    )
    assert collect_sorted(actual_df) == plain.exhaustive_search(
        vectors_by_id, range(-300, 400, 20), 7, plain.product, -1
    )


def test_prunes_most_blocks_on_clustered_data():
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.integers(-20, 20, (256, 32)), 16, 0)
    matrix += rng.integers(0, 2, matrix.shape)
    scorer = block_max.BlockScorer(
        block_max.cut_blocks(16, np.arange(4096), matrix), 32 * 21
    )
    _, scores = scorer.top(0, matrix[0], 20)
    assert scores.tolist() == sorted(matrix[1:] @ matrix[0], reverse=True)[:20]
    assert scorer.scored_blocks <= 256 // 8


def test_top_inner_products_handle_edge_cases(spark):
    valid_vectors = {
        1: [0.5, -0.01],
        2: [0.0, 0.0],
        3: [1.0, 1.0],
        4: [2.0],
        5: [],
        6: [],
    }
    edge_cases = [(1, [0.5, -0.01]), (7, [1e30, 0.0]), (None, [1.0, 0.0])]
    quantized_df = block_max.quantize(
        vectors(
            spark,
            FLOAT_VECTOR_SCHEMA,
            [*valid_vectors.items(), *edge_cases, *INVALID_VECTORS],
        ),
        64,
    )
    vectors_by_id = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    actual_df = block_max.find_top_inner_products(
        block_max.build_block_index(quantized_df), quantized_df
    )
    assert collect_sorted(actual_df) == plain.exhaustive_search(
        vectors_by_id, vectors_by_id, 20, plain.product, -1
    )


def test_top_inner_products_match_brute_force_on_sample_embeddings(spark, corpus_dir):
    rows = plain.sample(corpus_dir, "embeddings", "vec_id", "embedding")
    vectors_by_id = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in rows
        if vector
    }
    query_ids = [vec_id for vec_id in vectors_by_id if vec_id % 20 == 0]
    expected = plain.exhaustive_search(vectors_by_id, query_ids, 20, plain.product, -1)
    assert collect_sorted(top_inner_products(spark, corpus_dir)) == expected


def test_empty_index_returns_no_rows(spark):
    empty_df = vectors(spark, INTEGER_VECTOR_SCHEMA, [])
    query_df = vectors(spark, INTEGER_VECTOR_SCHEMA, [(1, [1])])
    assert (
        forest.find_nearest_neighbours(
            forest.build_forest(empty_df), query_df
        ).collect()
        == []
    )
    assert (
        block_max.find_top_inner_products(
            block_max.build_block_index(empty_df), empty_df
        ).collect()
        == []
    )
