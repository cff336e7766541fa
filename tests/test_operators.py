"""Tests comparing distributed operators with brute-force implementations on edge cases."""

import itertools
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.operators.clusters import cluster_by_distance
from furrow.operators.components import connected_components
from furrow.operators.joins import filter_by_keys
from furrow.operators.medians import compute_exact_medians
from furrow.operators.nearest import find_nearest_sites
from furrow.operators.pairs import find_frequent_pairs
from furrow.operators.series import (
    merge_intervals,
    range_join,
    with_rolling_aggregates,
    with_previous_row,
    explode_range,
)
from tests.building import make_df
from tests.comparing import (
    assert_rows_equal,
    sort_rows,
    get_physical_plan,
    collect_sorted,
)

SERIES_SCHEMA = {"key": "int", "time": "bigint"}


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(7)


@pytest.fixture
def times(random) -> dict[int, list[int]]:
    """Return dense, sparse and single-row series sampled from negative and positive times."""
    sizes = {1: 150, 2: 6, 3: 1}
    return {
        key: sorted((random.choice(200, n, False) - 100).tolist())
        for key, n in sizes.items()
    }


def make_series_df(spark, times):
    return make_df(
        spark,
        SERIES_SCHEMA,
        [(key, time) for key, values in times.items() for time in values],
    )


def group_by_label(assignments) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(edges) -> set[frozenset]:
    """Find connected components by merging the node sets at both ends of each edge."""
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_previous_rows_are_found_across_blocks(spark, times):
    result_df = with_previous_row(
        make_series_df(spark, times), ["key"], "time", block_size=7
    )
    expected = [
        (key, *pair)
        for key, values in times.items()
        for pair in zip(values, [None, *values])
    ]
    assert collect_sorted(result_df, "key", "time", "previous.time") == expected


@pytest.mark.parametrize("block_size", [2, 30])
def test_rolling_aggregates_span_block_boundaries(spark, times, block_size):
    aggregates = {"around": (F.sum("time"), -5, 3)}
    result_df = with_rolling_aggregates(
        make_series_df(spark, times), ["key"], F.col("time"), block_size, aggregates
    )
    assert collect_sorted(result_df) == [
        (key, time, sum(other for other in values if time - 5 <= other <= time + 3))
        for key, values in times.items()
        for time in values
    ]


def test_range_join_matches_points_within_inclusive_bounds(spark, times):
    intervals = [
        (1, -100, 100),
        (1, 10, 20),
        (1, 20, 10),
        (1, None, 5),
        (3, *times[3] * 2),
        (9, 0, 9),
    ]
    intervals_df = make_df(
        spark, {"key": "int", "start": "bigint", "end": "bigint"}, intervals
    )
    result_df = range_join(
        intervals_df,
        make_series_df(spark, times),
        ["key"],
        ("start", "end"),
        "time",
        lambda t: F.floor(t / 8),
    )
    assert collect_sorted(result_df) == sort_rows(
        (key, start, end, time)
        for key, start, end in intervals
        for time in times.get(key, [])
        if start is not None and start <= time <= end
    )


def test_intervals_merge_transitively_and_across_blocks(spark):
    intervals = [
        (1, 0, 50),
        (1, 5, 6),
        (1, 30, 31),
        (1, 51, 52),
        (1, 54, 54),
        (1, 54, 54),
        (2, 53, 53),
    ]
    schema = {"key": "int", "start": "bigint", "end": "bigint", "parts": "bigint"}
    intervals_df = make_df(spark, schema, [(*interval, 1) for interval in intervals])
    block_col = F.floor(F.col("start") / 10)
    aggregates = {"parts": F.sum}
    merged_df = merge_intervals(
        intervals_df, ["key"], ("start", "end"), F.lit(1), block_col, aggregates
    )
    assert collect_sorted(merged_df) == [(1, 0, 52, 4), (1, 54, 54, 2), (2, 53, 53, 1)]


def test_explode_range_emits_every_value_of_large_range(spark):
    result_df = explode_range(spark.range(1), "n", F.lit(-3), F.lit(10_000))
    assert collect_sorted(result_df, "n") == [(n,) for n in range(-3, 10_001)]


def test_medians_are_exact(spark, random):
    groups = [
        random.normal(size=size).round(2).tolist() for size in (1, 2, 3, 4, 101, 1000)
    ]
    groups += [[1.0] * 10, [0.0, 0.0, 50.0, 50.0]]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = make_df(spark, {"key": "int", "value": "double"}, rows)
    assert collect_sorted(
        compute_exact_medians(df, ["key"], "value", F.floor(F.col("value") * 4))
    ) == [
        (key, len(values), statistics.median(values))
        for key, values in enumerate(groups)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark, random):
    edges = list(itertools.pairwise(range(150))) + [
        (-1, leaf) for leaf in range(200, 300)
    ]
    edges += random.integers(1000, 1200, (90, 2)).tolist() + [(5000, 5000)]
    edges_df = make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    result = collect_sorted(connected_components(edges_df))
    assert len(result) == len(dict(result)) and group_by_label(
        result
    ) == find_connected_components(edges)
    assert dict(result) == {
        node: min(component)
        for component in find_connected_components(edges)
        for node in component
    }


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_with_skewed_basket_sizes(spark, random, min_baskets):
    baskets = [
        random.choice(15, random.integers(1, 5), False).tolist() for _ in range(80)
    ]
    baskets += [range(120), range(100), [98, 99], [98, 119]]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    result_df = find_frequent_pairs(
        make_df(spark, {"basket": "int", "item": "bigint"}, rows), min_baskets
    )
    counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    assert collect_sorted(result_df) == sort_rows(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


@pytest.mark.parametrize(
    "wanted, join", [(2, "LeftSemi"), (98, "LeftAnti"), (50, "LeftSemi")]
)
def test_filter_by_keys_chooses_semi_or_anti_join_by_key_count(spark, wanted, join):
    result_df = filter_by_keys(spark.range(100), spark.range(wanted), max_bytes=100)
    assert collect_sorted(result_df) == [
        (n,) for n in range(wanted)
    ] and join in get_physical_plan(result_df)


@pytest.mark.parametrize("wanted", [2, 98, 50])
def test_filter_by_keys_evaluates_keys_once_for_any_join_type(spark, wanted):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    keys_df = spark.range(wanted).mapInArrow(count_rows, "id bigint")
    assert (
        filter_by_keys(spark.range(100), keys_df, max_bytes=100).count()
        == row_counter.value
        == wanted
    )


def pairwise_distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the haversine distance matrix in km for two arrays of (longitude, latitude)."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term).clip(max=1))
    )


def points(spark, coordinates, groups=itertools.repeat(1)):
    schema = {"id": "bigint", "point": "struct<lon double, lat double>", "group": "int"}
    return make_df(
        spark, schema, zip(itertools.count(), map(tuple, coordinates), groups)
    )


def test_nearest_sites_for_global_and_densely_clustered_points(spark, random):
    dense_sites = random.normal([16, 45], 0.001, (300, 2))
    sites = np.array([[179.9, 0], [0, 90], [1, 1], [1, 1], [-1, 1], *dense_sites])
    global_coords = random.uniform([-180, -90], [180, 90], (150, 2))
    queries = np.array(
        [
            [-179.9, 0],
            [120, 89.9],
            [0, 1],
            [1, 1],
            *global_coords,
            *(dense_sites[:80] + 1e-4),
        ]
    )
    result_df = find_nearest_sites(
        *(points(spark, coords).drop("group") for coords in (queries, sites))
    )
    distances = pairwise_distances_km(queries, sites)
    expected = zip(itertools.count(), distances.argmin(axis=1), distances.min(axis=1))
    np.testing.assert_allclose(
        collect_sorted(result_df, "id", "site_id", "distance_km"), list(expected), 1e-7
    )


def test_nearest_sites_with_single_point_or_empty_input(spark):
    single_df, empty_df = (
        points(spark, coords).drop("group") for coords in ([(1.0, 2.0)], [])
    )
    assert_rows_equal(
        collect_sorted(
            find_nearest_sites(single_df, single_df), "id", "site_id", "distance_km"
        ),
        [(0, 0, 0.0)],
    )
    assert (
        find_nearest_sites(single_df, empty_df).isEmpty()
        and find_nearest_sites(empty_df, single_df).isEmpty()
    )


def test_clustering_merges_chains_and_dense_groups_by_single_linkage(spark, random):
    degrees_per_metre = 1 / 111_195
    coords = [
        [179.9995, 0],
        [-179.9995, 0],
        [0, 89.9995],
        [180, 89.9995],
        *[[5, 5]] * 30,
    ]
    coords += [[10, step * 299 * degrees_per_metre] for step in range(40)]
    coords += random.uniform(20, 20.04, (250, 2)).tolist()
    for lon, gap_m in (30, 299.9), (31, 300.1):
        dense_offsets_m = random.uniform([0, -20], [20, -1], (60, 2))
        offsets_m = [
            *dense_offsets_m,
            [0, 0],
            [0, gap_m],
            *(dense_offsets_m * [1, -1] + [0, gap_m]),
        ]
        coords += (np.array(offsets_m) * degrees_per_metre + [lon, 0]).tolist()
    groups = [
        2 if 20 <= lon < 21 and n % 3 == 0 else 1 for n, (lon, _) in enumerate(coords)
    ]

    result = collect_sorted(
        cluster_by_distance(points(spark, coords, groups), 0.3, cell_points=4)
    )
    adjacency = (pairwise_distances_km(coords, coords) <= 0.3) & np.equal.outer(
        groups, groups
    )
    assert len(result) == len(coords) and group_by_label(
        result
    ) == find_connected_components(np.argwhere(adjacency).tolist())
