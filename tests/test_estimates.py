"""Check that approximate aggregates stay within their stated error bounds."""

import weakref
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from furrow.analytics.estimates import (
    dose_quantiles_approx,
    estimate_dose_quantiles,
    estimate_ndvi_quantiles,
    estimate_treated_fields,
    ndvi_quantiles_approx,
    sketch_treated_fields,
    treated_fields_approx,
)
from furrow.analytics.pixels import pixel_indices
from furrow.analytics.vegetation import scene_intervals
from furrow.sources.folder import Folder
from tests.building import make_df, make_ndvi_image, make_sidecar, write_tables
from tests.comparing import collect_sorted, run_sql


def assert_quantiles(values, estimates, probabilities) -> None:
    """Assert that each estimate lies between the exact quantiles at its probability +/- 0.01."""
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low, high = np.quantile(
            values, [probability - 0.01, probability + 0.01], method="inverted_cdf"
        )
        assert low <= estimate <= high


def test_dose_quantiles_are_within_error_bounds(spark, data_root):
    data_dir = data_root / "sf0.1"
    exact = run_sql(
        """SELECT agent_id, measurement_unit_id, list(quantity_ha::DOUBLE) FROM field_tasks
           WHERE quantity_ha > 0 AND agent_id + measurement_unit_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    actual = collect_sorted(dose_quantiles_approx(spark, str(data_dir)))
    for row, (*key, values) in zip(actual, collect_sorted(exact), strict=True):
        assert [*row[:3], float(row[3])] == [*key, len(values), max(values)]
        assert_quantiles(values, row[4:], [0.05, 0.5, 0.95])


def test_dose_quantiles_include_only_positive_doses_with_non_null_agent(spark):
    doses = [(1, 2), (1, 2), (1, 0), (1, -5), (1, None), (None, 3)]
    rows = [
        {"agent_id": agent_id, "measurement_unit_id": 1, "quantity_ha": q}
        for agent_id, q in doses
    ]
    assert collect_sorted(
        estimate_dose_quantiles(make_df(spark, "field_tasks", rows))
    ) == [(1, 1, 2, 2, 2, 2, 2)]


def test_ndvi_quantiles_are_within_error_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    tables = Folder(spark, data_dir)
    ndvi_by_path = defaultdict(list)
    exact = defaultdict(list)
    for path, ndvi in collect_sorted(pixel_indices(spark, data_dir), "path", "ndvi"):
        ndvi_by_path[path] += [ndvi] if np.isfinite(ndvi) else []
    org_by_field = dict(
        collect_sorted(tables["farm_fields"], "field_id", "agro_organization_id")
    )
    path_by_scene = dict(
        collect_sorted(tables["satellite_metadata"], "sat_metadata_id", "image_path")
    )
    for scene_id, field_id, _, end in collect_sorted(scene_intervals(spark, data_dir)):
        if (
            org_by_field.get(field_id) is not None
            and ndvi_by_path[path_by_scene[scene_id]]
        ):
            exact[org_by_field[field_id], end.date().replace(day=1)] += ndvi_by_path[
                path_by_scene[scene_id]
            ]

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(ndvi_quantiles_approx(spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for key, (count, *estimates) in actual.items():
        assert count == len(exact[key])
        assert_quantiles(exact[key], estimates, [0.1, 0.5, 0.9])


def test_images_are_weighted_by_catalogue_entry_count(spark):
    ndvi_by_path = {
        "/a": np.linspace(0, 0.5, 7),
        "/b": np.linspace(0.4, 0.9, 3000),
        "/c": [np.nan, 0.1],
    }
    entry_counts = {"/a": 1000, "/b": 1, "/c": 900}
    files = [(path, make_ndvi_image([values])) for path, values in ndvi_by_path.items()]
    paths = [path for path, count in entry_counts.items() for _ in range(count)]
    actual_df = estimate_ndvi_quantiles(
        make_df(
            spark,
            "satellite_metadata",
            [(n, 1, path, "/meta") for n, path in enumerate(paths)],
        ),
        make_df(spark, "scene_files", [*files, ("/meta", make_sidecar())]),
        make_df(spark, "farm_fields", [(1, 1)]),
    )
    ((_, _, count, *estimates),) = collect_sorted(actual_df)
    values = [
        value for path in paths for value in ndvi_by_path[path] if np.isfinite(value)
    ]
    assert count == len(values)
    assert_quantiles(np.round(values, 5), np.round(estimates, 5), [0.1, 0.5, 0.9])


def test_number_of_decoded_images_in_memory_is_bounded(spark):
    num_images = 40
    side_length = 256
    decoded_refs = []

    def decode_image(content: bytes):
        if content != b"packed":
            return None
        assert (
            sum(ref() is not None for ref in decoded_refs) < 10
        ), "decoded images pile up"
        bands = np.ones((2, side_length, side_length), np.float32)
        decoded_refs.append(weakref.ref(bands))
        return bands

    # Test-only format: a few placeholder bytes decode to a large image.
    files = [(f"/{n}", b"packed") for n in range(num_images)]
    actual_df = estimate_ndvi_quantiles(
        make_df(
            spark,
            "satellite_metadata",
            [(n, 1, f"/{n}", "/meta") for n in range(num_images)],
        ),
        make_df(spark, "scene_files", [*files, ("/meta", make_sidecar())]).coalesce(1),
        make_df(spark, "farm_fields", [(1, 1)]),
        decode_image,
    )
    assert collect_sorted(actual_df, "pixel_count", "ndvi_p50") == [
        (num_images * side_length * side_length, 0)
    ]


def test_small_field_counts_are_exact_and_persisted_sketches_merge(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    sketch_dir = str(tmp_path / "sketches")
    counts_sql = """count(*), count(DISTINCT field_id) FROM field_tasks
                WHERE agent_id + season_id + field_id IS NOT NULL"""
    exact = run_sql(
        f"SELECT agent_id, season_id, {counts_sql} GROUP BY 1, ROLLUP (season_id)",
        data_dir,
    )
    assert collect_sorted(
        treated_fields_approx(spark, str(data_dir), sketch_dir)
    ) == collect_sorted(exact)

    two_seasons_df = spark.read.parquet(sketch_dir).filter("season_id IN (1, 3)")
    exact = run_sql(
        f"SELECT agent_id, {counts_sql} AND season_id IN (1, 3) GROUP BY 1", data_dir
    )
    assert collect_sorted(estimate_treated_fields(two_seasons_df)) == collect_sorted(
        exact
    )


def test_season_rollup_counts_distinct_fields_and_excludes_null_keys(spark, tmp_path):
    task_keys = [
        (1, 1, 7),
        (1, 1, 7),
        (1, 2, 7),
        (1, 2, -7),
        (1, None, 8),
        (1, 1, None),
        (None, 1, 9),
    ]
    tasks = [dict(zip(["agent_id", "season_id", "field_id"], key)) for key in task_keys]
    actual_df = treated_fields_approx(spark, write_tables(tmp_path, field_tasks=tasks))
    assert collect_sorted(actual_df) == [(1, None, 4, 2), (1, 1, 2, 1), (1, 2, 2, 2)]


def test_large_field_counts_are_within_error_bounds_and_ignore_duplicates(spark):
    tasks_df = spark.range(400_000).select(
        F.lit(1).alias("agent_id"),
        (F.col("id") % 3).alias("season_id"),
        (F.col("id") % 250_000).alias("field_id"),
    )
    estimate, estimate_with_duplicates = (
        estimate_treated_fields(sketch_treated_fields(df)).first().field_count
        for df in (tasks_df, tasks_df.union(tasks_df).repartition(5))
    )
    assert estimate == estimate_with_duplicates and abs(estimate / 250_000 - 1) < 0.05
