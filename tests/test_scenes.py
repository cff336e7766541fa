"""Tests for images, sidecars and the satellite job. Corrupt files are synthetic test data."""

import itertools
import json
from datetime import date
from math import inf, nan
from unittest.mock import Mock, patch

import numpy as np
import pytest

from furrow import session
from furrow.analytics.pixels import (
    find_low_vigour_patches,
    low_vigour_patches,
    pixel_indices,
)
from furrow.analytics.vegetation import get_season_scenes
from furrow.operators.rasters import BLOCK_PIXELS, decode_band_blocks, pixels
from furrow.operators.scenes import (
    read_files_by_path,
    join_scene_files,
    compute_file_statistics,
    get_scene_paths,
)
from furrow.plans.satellite import (
    load_vegetation_indices,
    promote_catalogue,
    promote_files,
    read_promoted_files,
    run_satellite,
)
from furrow.plans.scene_download import (
    download_scenes,
    imagery_to_staging,
    run_imagery,
    scene_download,
)
from furrow.schemas import IMAGE_STATISTICS
from furrow.sources import hadoop
from furrow.sources.files import NUM_SHARDS, FileTable, FileTree, ShardedTree
from furrow.sources.folder import Folder
from furrow.sources.http import HttpClient
from furrow.sources.imagery import HttpImageryService, RecordedImageryService
from furrow.sources.tiff import read_bands
from tests.building import (
    parse_ts,
    make_df,
    image,
    make_ndvi_image,
    make_sidecar,
    tiff,
    write_tables,
)
from tests.comparing import assert_rows_equal, get_physical_plan, collect_sorted
from tests.stopping import SimulatedInterrupt, stopping_at

CUBE = np.arange(3 * 5 * 4).reshape(3, 5, 4)
GREEN = image((0.25, 0.75))
BARE = image((0.5, 0.5))

FIELDS = [
    {"field_id": n, "field_polygon_wkt": "POLYGON((0 0,1 0,1 1,0 0))"}
    for n in range(1, 6)
]
WEEKS = [("2025-06-27", "2025-07-03"), ("2025-07-03", "2025-07-09")]


@pytest.mark.parametrize(
    "kind, order, planar, strip_rows",
    list(itertools.product(["f4", "u2"], "<>", [False, True], [1, 2, 16])),
)
def test_decoded_bands_are_independent_of_tiff_layout(kind, order, planar, strip_rows):
    bands = read_bands(tiff(CUBE, kind, order, planar, strip_rows))
    assert bands.dtype == np.float32
    np.testing.assert_array_equal(bands, CUBE[:2])


def test_read_bands_returns_none_for_unsupported_or_truncated_files():
    valid_tiff = tiff(CUBE, strip_rows=2)
    invalid_files = [
        b"",
        make_sidecar(),
        tiff(CUBE[:1]),
        tiff(CUBE, "f8"),
        tiff(CUBE, compression=5),
    ]
    invalid_files += [valid_tiff[:length] for length in range(len(valid_tiff) - 4)]
    assert all(read_bands(content) is None for content in invalid_files)


def test_read_bands_does_not_raise_on_corrupt_bytes():
    rng = np.random.default_rng(1)
    valid_tiff = tiff(CUBE[:, :2, :1], planar=True, strip_rows=1)
    for _ in range(5000):
        corrupt_tiff = bytearray(valid_tiff)
        for position in rng.integers(len(valid_tiff), size=3):
            corrupt_tiff[position] = rng.choice([0, 1, 2, 255])
        bands = read_bands(bytes(corrupt_tiff))
        assert bands is None or len(bands) == 2


def test_large_image_preserves_pixel_coordinates_across_blocks(spark):
    grid = np.indices((BLOCK_PIXELS // 100, 257))
    blocks = decode_band_blocks(
        make_df(spark, "scene_files", [("/large", tiff(grid)), ("/other", b"")])
    )
    result = pixels(blocks)
    assert blocks.count() == 4
    assert (
        result.count()
        == result.filter("b4 = pixel_row AND b8 = pixel_col").count()
        == grid[0].size
    )


def test_statistics_skip_nan_but_not_infinity(spark):
    files = [
        ("/1", image((0.25, 0.75), (0.5, 0.5), (0, 0), (nan, 0.5))),
        ("/2", image((nan, nan))),
        ("/3", image((-0.25, 0.25), (0.25, 0.75))),
        ("/4", image((-0.25, 0.25), (0.25, -0.25))),
    ]
    expected = [
        [
            0,
            0.5,
            0.25,
            0.25,
            0,
            0.5,
            0.16667,
            0.2357,
            -0.81818,
            -0.53846,
            -0.67832,
            0.13986,
            7,
            1,
        ],
        [nan] * 12 + [0, 2],
        [
            0.5,
            inf,
            inf,
            nan,
            0.5,
            1.5,
            1,
            0.5,
            -1.22222,
            -0.53846,
            -0.88034,
            0.34188,
            4,
            0,
        ],
        [-inf, inf, nan, nan, -1.5, 1.5, 0, 1.5, -1.22222, -1.22222, -1.22222, 0, 4, 0],
    ]
    result = collect_sorted(
        compute_file_statistics(make_df(spark, "scene_files", files)),
        "path",
        *IMAGE_STATISTICS,
    )
    np.testing.assert_allclose([row[1:] for row in result], expected, atol=1e-5)


def test_file_statistics_support_custom_decoder(spark):
    def decode_two_bytes(content: bytes):
        return np.frombuffer(content, np.uint8).astype(np.float32).reshape(2, 1, 1)

    stats = compute_file_statistics(
        make_df(spark, "scene_files", [("/a", b"\x01\x03")]), decoder=decode_two_bytes
    )
    assert collect_sorted(stats, "indices_ndvi_mean") == [(0.5,)]


def test_scene_status_reports_missing_and_invalid_files(spark):
    files = {
        "/image": GREEN,
        "/meta": make_sidecar(),
        "/empty": b"",
        "/dateless": make_sidecar(end="2025-03-09"),
        "/not utf-8": make_sidecar()[:-1] + b', "note": "\xff"}',
    }
    expected = {
        ("/image", "/meta"): "ok",
        (None, None): "missing_both",
        ("/IMAGE", "/empty"): "missing_image",
        ("/empty", "/meta "): "missing_sidecar",
        ("/meta", "/image"): "bad_image",
        ("/image", "/image"): "bad_sidecar",
        ("/image", "/empty"): "bad_sidecar",
        ("/image", "/dateless"): "bad_sidecar",
        ("/image", "/not utf-8"): "bad_sidecar",
    }
    catalogue = make_df(
        spark,
        "satellite_metadata",
        [(n, 1, *paths) for n, paths in enumerate(expected)],
    )
    scenes = join_scene_files(
        catalogue, compute_file_statistics(make_df(spark, "scene_files", files.items()))
    )
    assert collect_sorted(scenes, "sat_metadata_id", "status") == list(
        enumerate(expected.values())
    )


def test_reads_only_requested_files_and_pushes_down_timestamp_filter(spark, tmp_path):
    timestamps = ["2025-01-01", "2025-03-01", "2025-03-02", "2025-03-03", None]
    data_dir = write_tables(
        tmp_path, scene_files=[(f"/{n}", b"", ts) for n, ts in enumerate(timestamps)]
    )
    catalogue = make_df(
        spark, "satellite_metadata", [(1, 1, "/1", "/3"), (2, 1, "/4", None)]
    )
    result = read_files_by_path(
        get_scene_paths(catalogue), Folder(spark, data_dir).spread("scene_files")
    )
    assert collect_sorted(result, "path") == [("/1",), ("/3",), ("/4",)]
    assert "GreaterThanOrEqual(modified_on,2025-03-01" in get_physical_plan(result)


def test_decodes_only_images_in_requested_season(spark, tmp_path):
    def decode_green_only(content: bytes):
        assert content == GREEN
        return read_bands(content)

    files = [
        ("/new", GREEN),
        ("/old", BARE),
        ("/stray", BARE),
        ("/2025", make_sidecar()),
    ]
    files.append(("/2024", make_sidecar(end="2024-12-31T23:59:59Z")))
    scenes = [(1, 1, "/new", "/2025"), (2, 1, "/old", "/2024")]
    tables = Folder(
        spark, write_tables(tmp_path, scene_files=files, satellite_metadata=scenes)
    )
    result = get_season_scenes(tables, 2025, decode_green_only)
    assert collect_sorted(result, "sat_metadata_id", "indices_ndvi_mean") == [(1, 0.5)]


def test_landed_file_overwrites_existing_raw_copy(spark, zones):
    stale = ("/raw_zone/a", b"stale", "2025-06-01")
    landed = ("/landing/a", b"landed", "2025-03-01")
    updated = ("/landing/a", b"again", "2025-03-02")
    runs = [[stale], [stale, landed], [stale, landed], [stale], [stale, updated]]
    copied_counts = [
        promote_files(FileTable(make_df(spark, "scene_files", run)), zones)
        for run in runs
    ]
    assert copied_counts == [1, 1, 0, 0, 1]
    promoted = collect_sorted(
        read_promoted_files(zones), "path", "source_path", "content"
    )
    assert promoted == [("/raw_zone/a", "/landing/a", b"again")]


def test_interrupted_catalogue_promotion_resumes_without_duplicates(spark, zones):
    landing = zones.landing["satellite_metadata"]
    first_batch = [(1, 1, "/landing/a"), (2, 1, "/landing/a"), (3, None, "/landing/b")]
    landing.append(make_df(spark, "satellite_metadata", first_batch))
    with stopping_at("landing/satellite_metadata"), pytest.raises(SimulatedInterrupt):
        promote_catalogue(zones)
    second_batch = [(4, 1, "/landing/a"), (5, None, "/landing/b")]
    landing.append(make_df(spark, "satellite_metadata", second_batch))
    assert promote_catalogue(zones) == 1
    promoted = zones.exploration["satellite_metadata"].read()
    assert collect_sorted(promoted, "sat_metadata_id") == [(1,), (2,), (3,), (5,)]
    assert collect_sorted(promoted) == collect_sorted(
        zones.raw["satellite_metadata"].read()
    )
    assert landing.read().isEmpty()


def test_index_load_reads_scenes_after_watermark_and_audits_skipped_scenes(
    spark, zones
):
    files = make_df(
        spark, "scene_files", [("/image", GREEN), ("/meta", make_sidecar())]
    )
    rows = [
        (1, 1, "/image", "/meta", "2025-03-01"),
        (2, 1, "/image", "/meta", "2025-03-02"),
    ]
    rows += [
        (3, 1, "/image", "/meta", "2025-03-03"),
        (4, 1, "/image", None, "2025-03-03"),
    ]
    for available_rows, run_time in (rows[:1], "2025-03-02"), (rows, "2025-03-04"):
        catalogue = make_df(spark, "satellite_metadata", available_rows)
        load_vegetation_indices(catalogue, files, zones, parse_ts(run_time))
    indices = zones.exploration["vegetation_indices"].read()
    assert collect_sorted(indices, "sat_metadata_id", "indices_ndvi_mean") == [
        (1, 0.5),
        (3, 0.5),
    ]
    skipped = zones.audit["skipped_scenes"].read()
    assert collect_sorted(skipped, "sat_metadata_id", "status") == [
        (4, "missing_sidecar")
    ]


def test_satellite_job_recovers_from_interruptions_and_processes_late_files(
    spark, zones, tmp_path
):
    tree = FileTree(spark, str(tmp_path / "files"))
    tree.write(
        make_df(
            spark,
            "scene_files",
            [("/landing/_a", GREEN), ("/landing/meta", make_sidecar())],
        )
    )
    catalogue = [
        (1, 1, "/landing/_a", "/landing/meta"),
        (2, 1, "/landing/b", "/landing/meta"),
    ]
    zones.landing["satellite_metadata"].append(
        make_df(spark, "satellite_metadata", catalogue)
    )
    for table in (
        "scene_files",
        "satellite_metadata",
        "measured_files",
        "vegetation_indices",
    ):
        with stopping_at(table), pytest.raises(SimulatedInterrupt):
            run_satellite(zones, tree.root, parse_ts("2025-03-10"))
    assert run_satellite(zones, tree.root, parse_ts("2025-03-10")) == 1
    pending = zones.audit["waiting_scenes"]
    assert collect_sorted(pending.read(), "sat_metadata_id", "status") == [
        (2, "missing_image")
    ]

    tree.write(make_df(spark, "scene_files", [("/landing/b", BARE)]))
    assert run_satellite(zones, tree.root, parse_ts("2025-03-16")) == 1
    indices = zones.exploration["vegetation_indices"].read()
    assert collect_sorted(
        indices, "sat_metadata_id", "indices_ndvi_mean", "created_on"
    ) == [
        (1, 0.5, parse_ts("2025-03-10")),
        (2, 0.0, parse_ts("2025-03-16")),
    ]
    assert pending.read().isEmpty()


def test_scene_join_pushes_down_path_range_filter(spark, zones, tmp_path):
    tree = FileTree(spark, str(tmp_path / "files"))
    tree.write(
        make_df(
            spark, "scene_files", [("/a", BARE), ("/b", make_sidecar()), ("/c", GREEN)]
        )
    )
    catalogue = make_df(spark, "satellite_metadata", [(1, 1, "/c", "/b")])
    zones.landing["satellite_metadata"].append(catalogue)
    with patch.object(
        session, "materialize", wraps=session.materialize
    ) as materialize_spy:
        assert run_satellite(zones, tree.root, parse_ts("2025-03-10")) == 1
    join_plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert "GreaterThanOrEqual(path,/b), LessThanOrEqual(path,/c)" in join_plan
    assert materialize_spy.call_count == 3


def test_scenes_with_null_or_shared_paths_keep_their_status(spark, zones, tmp_path):
    tree = FileTree(spark, str(tmp_path / "files"))
    tree.write(
        make_df(spark, "scene_files", [("/a", make_sidecar()), ("/žito", GREEN)])
    )
    runs = [
        [],
        [(1, 1)],
        [(2, 1, "/žito"), (3, None, None, "/a")],
        [(4, 2, "/žito", "/a")] * 2,
    ]
    loaded_counts = []
    for catalogue in runs:
        zones.landing["satellite_metadata"].append(
            make_df(spark, "satellite_metadata", catalogue)
        )
        loaded_counts.append(run_satellite(zones, tree.root, parse_ts("2025-03-10")))
    assert loaded_counts == [0, 0, 0, 1]
    pending = collect_sorted(
        zones.audit["waiting_scenes"].read(), "sat_metadata_id", "status"
    )
    assert pending == [
        (1, "missing_both"),
        (2, "missing_sidecar"),
        (3, "missing_image"),
    ]


def test_satellite_job_processes_downloaded_scenes(spark, zones, tmp_path):
    responses = {1: (200, GREEN), 2: (429, b"slow down"), 3: (200, b"<html>")}

    def fake_transport(url, headers, data, timeout):
        return responses[json.loads(data)["input"]["bounds"]["bbox"][0]]

    boundaries = {n: f"POLYGON(({n} 0,9 0,9 9,{n} 0))" for n in responses} | {
        4: "POLYGON((1 0,"
    }
    rows = [{"field_id": n, "field_polygon_wkt": wkt} for n, wkt in boundaries.items()]
    fields = make_df(spark, "farm_fields", rows)
    root = str(tmp_path / "files")
    # The URL and token are dummy test values.
    imagery = HttpImageryService(
        "https://imagery.example", "made-up-token", HttpClient(transport=fake_transport)
    )
    landed_counts = [
        download_scenes(fields, imagery, zones, root, date(2025, 7, 1))
        for _ in range(2)
    ]
    assert landed_counts == [1, 0]
    assert collect_sorted(
        zones.audit["failed_calls"].read(), "source_id", "reason"
    ) == [
        (2, "http_error"),
        (3, "bad_image"),
        (4, "bad_boundary"),
    ]
    run_satellite(zones, root, parse_ts("2025-07-01 06:00"))
    indices = zones.exploration["vegetation_indices"].read()
    assert collect_sorted(
        indices, "field_id", "interval_from", "interval_to", "indices_ndvi_mean"
    ) == [(1, parse_ts("2025-06-24"), parse_ts("2025-06-30 23:59:59"), 0.5)]


def test_recorded_download_replays_responses_for_its_interval_in_order(spark, tmp_path):
    responses = [(1, 200, GREEN), (1, 503, None), (2, 429, None), (2, 200, GREEN)]
    responses += [(3, None, None), (3, 404, GREEN), (3, 200, GREEN)] + [
        (4, 200, GREEN[:20])
    ] * 2
    rows = [
        (n, field_id, *WEEKS[0], *response)
        for n, (field_id, *response) in enumerate(responses)
    ]
    rows.append((99, 5, "2025-06-27", "2025-06-30", 200, GREEN))
    data_dir = write_tables(
        tmp_path, farm_fields=[*FIELDS, (6,)], imagery_responses=rows[::-1]
    )
    outcomes = [
        row[1]
        for row in collect_sorted(
            scene_download(spark, data_dir), "field_id", "outcome"
        )
    ]
    assert outcomes == [
        "landed",
        "landed",
        "http_error",
        "bad_image",
        "no_reply",
        "bad_boundary",
    ]


def test_imagery_job_uses_custom_decoder_resumes_and_clears_landing_dir(
    spark, zones, tmp_path
):
    def decode_two_bytes(content: bytes):
        is_image = len(content) == 2
        return (
            np.array(list(content), np.float32).reshape(2, 1, 1) if is_image else None
        )

    rows = [(1, 1, *WEEKS[0], 200, b"\x01\x03"), (2, 1, *WEEKS[1], 200, b"\x01\x01")]
    imagery = RecordedImageryService(make_df(spark, "imagery_responses", rows))
    landing_dir = tmp_path / "files"

    def run_job(run_time: str) -> int:
        fields = make_df(spark, "farm_fields", FIELDS[:2])
        return run_imagery(
            fields,
            imagery,
            zones,
            str(landing_dir),
            parse_ts(run_time),
            decode_two_bytes,
        )

    assert [run_job("2025-07-04 02:00") for _ in range(2)] == [1, 0]
    assert list(landing_dir.iterdir()) == []
    with stopping_at("raw/scene_files"), pytest.raises(SimulatedInterrupt):
        run_job("2025-07-10 04:30")
    assert (
        len(list(landing_dir.rglob("*.tiff"))) == 1 and run_job("2025-07-10 04:30") == 1
    )

    staged = zones.staging["vegetation_indices"].read()
    assert collect_sorted(
        staged, "interval_from", "interval_to", "indices_ndvi_mean", "created_on"
    ) == [
        (
            parse_ts("2025-06-27"),
            parse_ts("2025-07-03 23:59:59"),
            0.5,
            parse_ts("2025-07-04 02:00"),
        ),
        (
            parse_ts("2025-07-03"),
            parse_ts("2025-07-09 23:59:59"),
            0.0,
            parse_ts("2025-07-10 04:30"),
        ),
    ]
    assert zones.landing["satellite_metadata"].read().isEmpty()


def test_imagery_job_deletes_landed_files_on_executors(
    spark, zones, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "files"
    original_resolve = hadoop.resolve
    remaining_at_driver_delete = []

    def resolve_with_spy(spark, location):
        filesystem, path = original_resolve(spark, location)

        def delete(*args):
            if location.startswith(str(landing_dir)):
                remaining_at_driver_delete.append(list(landing_dir.glob("*/*")))
            return filesystem.delete(*args)

        return Mock(wraps=filesystem, delete=delete), path

    monkeypatch.setattr(hadoop, "resolve", resolve_with_spy)
    responses = make_df(
        spark, "imagery_responses", [(n, n, *WEEKS[0], 200, GREEN) for n in (1, 2)]
    )
    fields = make_df(spark, "farm_fields", FIELDS[:2])
    imagery = RecordedImageryService(responses)
    assert (
        run_imagery(
            fields, imagery, zones, str(landing_dir), parse_ts("2025-07-04 02:00")
        )
        == 2
    )
    assert remaining_at_driver_delete == [[]] and list(landing_dir.iterdir()) == []
    names = [
        f"2025-07-04/{n}/{name}" for n in (1, 2) for name in ("bands.tiff", "meta.json")
    ]
    assert collect_sorted(zones.raw["scene_files"].read(), "path", "source_path") == [
        (f"/raw_zone/{name}", f"/landing/{name}") for name in names
    ]


def test_imagery_job_lands_in_batches_and_resumes_without_data_loss(
    spark, zones, tmp_path
):
    ids = range(1, 41)
    landing_dir = tmp_path / "files"
    fields = make_df(spark, "farm_fields", [FIELDS[0] | {"field_id": n} for n in ids])
    responses = make_df(
        spark, "imagery_responses", [(n, n, *WEEKS[0], 200, GREEN) for n in ids]
    )
    job_args = (
        fields,
        RecordedImageryService(responses),
        zones,
        str(landing_dir),
        parse_ts("2025-07-04 02:00"),
    )
    with stopping_at("raw/scene_files"), pytest.raises(SimulatedInterrupt):
        run_imagery(*job_args, batch_scenes=15)
    leftover_files = sorted(landing_dir.rglob("*.tiff"))
    assert 0 < len(leftover_files) < 20
    assert run_imagery(*job_args, batch_scenes=15) == len(ids)
    assert collect_sorted(zones.staging["vegetation_indices"].read(), "field_id") == [
        (n,) for n in ids
    ]
    assert zones.raw["scene_files"].read().count() == 2 * len(ids)
    assert sorted(landing_dir.rglob("*.tiff")) == leftover_files


def test_imagery_job_promotes_leftover_files_at_unsharded_paths(spark, zones, tmp_path):
    imagery = RecordedImageryService(
        make_df(spark, "imagery_responses", [(1, 1, *WEEKS[0], 200, GREEN)])
    )
    fields = make_df(spark, "farm_fields", FIELDS[:1])
    landing_dir = str(tmp_path / "files")
    download_scenes(
        fields, imagery, zones, f"{landing_dir}/2025-07-04-stopped", date(2025, 7, 4)
    )
    assert (
        run_imagery(fields, imagery, zones, landing_dir, parse_ts("2025-07-04 02:00"))
        == 1
    )


def test_sharded_tree_preserves_paths_with_bounded_directory_count(spark, tmp_path):
    files = [(f"/landing/{n}/bands.tiff", b"%d" % n) for n in range(2 * NUM_SHARDS)]
    files += [("/ručni unos/_a+b%2F", b""), ("/.hidden", b"x")]
    root = tmp_path / "files"
    tree = ShardedTree(spark, str(root))
    assert tree.write(make_df(spark, "scene_files", files)) == len(files)
    assert collect_sorted(tree.read(tree.listing()), "path", "content") == sorted(files)
    shard_sizes = [
        len(list(entry.iterdir())) for entry in root.rglob("*") if entry.is_dir()
    ]
    assert len(shard_sizes) <= NUM_SHARDS and max(shard_sizes) < 20


def test_most_sample_fields_reach_staging_in_both_runs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    keys = ["vegetation_index_id", "field_id", "created_on"]
    staged = collect_sorted(imagery_to_staging(spark, data_dir), *keys)
    assert (
        len({row[0] for row in staged})
        == len({row[1:] for row in staged})
        == len(staged)
    )
    assert len(staged) > 0.8 * 2 * Folder(spark, data_dir)["farm_fields"].count()


def test_recorded_download_reports_outcome_for_every_field(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    outcomes = scene_download(spark, data_dir)
    assert collect_sorted(outcomes, "field_id") == collect_sorted(
        Folder(spark, data_dir)["farm_fields"], "field_id"
    )
    assert (
        0 < outcomes.filter("outcome = 'landed'").count() == outcomes.dropna().count()
    )


def flood_fill_patches(pixel_rows) -> list[tuple]:
    """Find low-vigour patches in (path, row, column, NDVI) tuples using a reference flood fill."""
    patches = []
    for path, rows in itertools.groupby(pixel_rows, key=lambda row: row[0]):
        ndvi_by_pixel = {
            (row, col): ndvi for _, row, col, ndvi in rows if np.isfinite(ndvi)
        }
        mean = sum(ndvi_by_pixel.values()) / max(len(ndvi_by_pixel), 1)
        low_vigour_pixels = {
            pixel for pixel, ndvi in ndvi_by_pixel.items() if mean - ndvi > 0.1
        }
        while low_vigour_pixels:
            component = [low_vigour_pixels.pop()]
            for row, col in component:
                neighbours = low_vigour_pixels & {
                    (row + 1, col),
                    (row - 1, col),
                    (row, col + 1),
                    (row, col - 1),
                }
                low_vigour_pixels -= neighbours
                component += neighbours
            patches.append(
                (
                    path,
                    *min(component),
                    len(component),
                    min(map(ndvi_by_pixel.get, component)),
                )
            )
    return patches


def test_low_vigour_patches_match_flood_fill_on_irregular_shapes(spark):
    rng = np.random.default_rng(2)
    shapes = [(1, 1), (1, 9), (9, 1), (60, 70), (5, 5)]
    ndvi_values = [0.1, 0.15, 0.9, nan]
    probabilities = [0.3, 0.3, 0.35, 0.05]
    images = [
        make_ndvi_image(rng.choice(ndvi_values, shape, p=probabilities))
        for shape in shapes
    ]
    images += [
        make_ndvi_image([[nan]]),
        make_ndvi_image(np.eye(4)),
        image((-1, 1), (1, 1), (0, 1)),
        b"II*\0",
    ]
    files = make_df(
        spark, "scene_files", [(f"/{n}", content) for n, content in enumerate(images)]
    )
    pixel_rows = collect_sorted(
        pixels(decode_band_blocks(files)), "path", "pixel_row", "pixel_col", "ndvi"
    )
    assert_rows_equal(
        collect_sorted(find_low_vigour_patches(files)), flood_fill_patches(pixel_rows)
    )


def test_low_vigour_patches_match_flood_fill_on_sample_scenes(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pixel_rows = collect_sorted(
        pixel_indices(spark, data_dir), "path", "pixel_row", "pixel_col", "ndvi"
    )
    assert_rows_equal(
        collect_sorted(low_vigour_patches(spark, data_dir)),
        flood_fill_patches(pixel_rows),
    )
