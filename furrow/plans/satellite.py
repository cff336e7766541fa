"""Compute vegetation index statistics from landed satellite scene files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import raw_zone_path
from furrow.functions.times import instant
from furrow.operators.joins import anti_join, filter_by_keys
from furrow.operators.loads import insert_if_absent
from furrow.operators.rasters import Decoder
from furrow.operators.rows import (
    split_by_arrival,
    filter_created_after,
    get_latest_per_key,
)
from furrow.operators.scenes import (
    read_files_by_path,
    is_scene_ok,
    join_scene_files,
    compute_file_statistics,
    get_scene_paths,
)
from furrow.session import Materializer, cached, scratch_tables
from furrow.sources.files import FileSource, FileTable, FileTree
from furrow.sources.folder import Folder
from furrow.sources.tiff import read_bands
from furrow.zones import Zones


def land_catalogue(scenes: DataFrame, zones: Zones, run_time: datetime) -> int:
    """Insert a downloader's new scenes into landing and return the number inserted.

    Only the field id and the two paths are required. ``created_on`` defaults to ``run_time`` and
    the scene id to a hash of those three values, so loading the same list is idempotent.
    """
    natural_key = ["field_id", "image_path", "response_meta_path"]
    if "sat_metadata_id" not in scenes.columns:
        surrogate_key = F.xxhash64(F.to_json(F.struct(*natural_key)))
        scenes = scenes.dropDuplicates(natural_key).withColumn(
            "sat_metadata_id", surrogate_key
        )
    if "created_on" not in scenes.columns:
        scenes = scenes.withColumn("created_on", instant(run_time))
    return insert_if_absent(
        scenes, zones.landing["satellite_metadata"], ["sat_metadata_id"]
    )


def promote_catalogue(zones: Zones) -> int:
    """Promote the landed catalogue through raw to exploration and return the count inserted there.

    Paths are rewritten to the raw zone. Scenes already in raw for the same field and image are
    dropped. Landing is cleared last, so an interrupted run can be rerun without losing rows.
    """
    landing = zones.landing["satellite_metadata"]
    raw = zones.raw["satellite_metadata"]
    raw_paths = {
        name: raw_zone_path(F.col(name))
        for name in ("image_path", "response_meta_path")
    }
    new_scenes = anti_join(
        landing.read().withColumns(raw_paths), raw.read(), ["field_id", "image_path"]
    )
    insert_if_absent(new_scenes, raw, ["sat_metadata_id"])
    catalogue = zones.exploration["satellite_metadata"]
    inserted_count = insert_if_absent(raw.read(), catalogue, ["sat_metadata_id"])
    landing.clear()
    return inserted_count


def promote_files(files: FileSource, zones: Zones) -> int:
    """Copy new and changed files into the raw file store and return the number copied.

    If several files map to one raw path, the source path that sorts first takes precedence, so a
    landed file supersedes a copy already in the raw zone. Files are selected from the listing, and
    only those are read. The store is append-only: each promotion writes the next ``version``, and
    a path's highest version is the current one.
    """
    store = zones.raw["scene_files"]
    source_metadata = F.struct(F.col("path").alias("source_path"), "modified_on")
    files_by_raw_path = files.listing().groupBy(
        raw_zone_path(F.col("path")).alias("path")
    )
    is_changed = F.col("offer.modified_on") != F.col("modified_on")
    should_promote = (
        F.col("version").isNull()
        | (F.col("offer.source_path") < F.col("source_path"))
        | ((F.col("offer.source_path") == F.col("source_path")) & is_changed)
    )
    raw_columns = {
        "source_path": F.col("path"),
        "path": raw_zone_path(F.col("path")),
        "version": F.lit((store.latest("version") or 0) + 1),
    }
    with scratch_tables(zones.spark, "file-promotion") as materialize:
        candidates, path_filter = _materialize_with_path_filter(
            files_by_raw_path.agg(F.min(source_metadata).alias("offer")),
            materialize,
            "path",
        )
        stored_metadata = store.read().drop("content").filter(path_filter)
        current_versions = _get_latest_versions(
            stored_metadata.join(candidates, "path", "left_semi")
        )
        selected = candidates.join(current_versions, "path", "left").filter(
            should_promote
        )
        files_to_read = selected.select(
            F.col("offer.source_path").alias("path"), "offer.modified_on"
        )
        return store.append(files.read(files_to_read).withColumns(raw_columns))


def read_promoted_files(zones: Zones) -> DataFrame:
    """Read the current version of every file in the raw file store."""
    versions = zones.raw["scene_files"].read()
    return filter_by_keys(
        versions, _get_latest_versions(versions.select("path", "version"))
    )


def load_promoted_scene_statistics(
    zones: Zones, run_time: datetime, decoder: Decoder = read_bands
) -> int:
    """Load statistics for promoted scenes that have none and return the number of scenes loaded.

    Only files promoted since the last run are decoded, even if a scene's files arrive over several
    runs. Scenes with missing or invalid files are recorded in ``waiting_scenes``.
    """
    stats_table = zones.raw["measured_files"]
    is_new = F.col("version") > (stats_table.latest("version") or 0)
    new_files = zones.raw["scene_files"].read().filter(is_new)
    stats_table.append(compute_file_statistics(new_files, ["path", "version"], decoder))

    catalogue = zones.exploration["satellite_metadata"].read()
    indices = zones.exploration["vegetation_indices"].read()
    with scratch_tables(zones.spark, "open-scenes") as materialize:
        pending_scenes = anti_join(catalogue, indices, ["sat_metadata_id"])
        pending_scenes, path_filter = _materialize_with_path_filter(
            pending_scenes, materialize, "image_path", "response_meta_path"
        )
        stats_in_range = stats_table.read().filter(path_filter)
        latest_stats = _get_latest_versions(
            stats_in_range.join(get_scene_paths(pending_scenes), "path", "left_semi")
        )
        scenes = materialize(join_scene_files(pending_scenes, latest_stats))
        zones.audit["waiting_scenes"].replace(scenes.filter(~is_scene_ok()))
        return _append_indices(scenes, zones, run_time)


def load_vegetation_indices(
    catalogue: DataFrame,
    files: DataFrame,
    zones: Zones,
    run_time: datetime,
    decoder: Decoder = read_bands,
) -> int:
    """Load statistics for scenes catalogued since the last run and return the number loaded.

    Scenes with a missing or invalid file are recorded in ``skipped_scenes``. The watermark advances
    past them; use `run_satellite` to have such scenes retried.
    """
    watermark = zones.exploration["vegetation_indices"].latest("created_on")
    new_scenes = (
        catalogue if watermark is None else filter_created_after(catalogue, watermark)
    )
    file_stats = compute_file_statistics(
        read_files_by_path(get_scene_paths(new_scenes), files), decoder=decoder
    )
    with cached(join_scene_files(new_scenes, file_stats)) as scenes:
        insert_if_absent(
            scenes.filter(~is_scene_ok()),
            zones.audit["skipped_scenes"],
            ["sat_metadata_id"],
        )
        return _append_indices(scenes, zones, run_time)


def run_satellite(
    zones: Zones,
    files_root: str,
    run_time: datetime,
    subdir: str = "",
    decoder: Decoder = read_bands,
) -> int:
    """Promote landed scenes, load any missing statistics and return the number of scenes loaded.

    Catalogue paths refer to files under ``files_root``. If given, only ``subdir`` is scanned.
    Scenes with missing or invalid files are recorded in ``waiting_scenes`` and retried on every
    later run. Landed files are left in place; the upstream producer is responsible for cleanup.
    """
    promote_files(FileTree(zones.spark, files_root, subdir), zones)
    promote_catalogue(zones)
    return load_promoted_scene_statistics(zones, run_time, decoder)


def scene_catalogue_promotion(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Replay the catalogue through landing and raw in two runs and return the exploration table."""
    zones = Zones.fresh(spark)
    for batch in split_by_arrival(
        Folder(spark, data_dir)["satellite_metadata"], [cutoff]
    ):
        zones.landing["satellite_metadata"].append(batch)
        promote_catalogue(zones)
    return zones.exploration["satellite_metadata"].read()


def scene_file_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the scene files to a new raw file store and list them with sizes and checksums."""
    zones = Zones.fresh(spark)
    promote_files(FileTable(Folder(spark, data_dir)["scene_files"]), zones)
    return read_promoted_files(zones).select(
        "path",
        "source_path",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("content_md5"),
    )


def vegetation_statistics(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 5, 1),
    second_run: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Rebuild the table of NDVI, SAVI and WDRVI statistics per scene in two runs, and return it."""
    tables = Folder(spark, data_dir)
    zones = Zones.fresh(spark)
    catalogue = tables["satellite_metadata"]
    files = tables.spread("scene_files")
    first_batch = catalogue.filter(F.col("created_on") <= instant(first_run))
    load_vegetation_indices(first_batch, files, zones, first_run)
    load_vegetation_indices(catalogue, files, zones, second_run)
    return zones.exploration["vegetation_indices"].read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_per_key(versions, ["path"], ["version"])


def _materialize_with_path_filter(
    df: DataFrame, materialize: Materializer, *path_columns: str
) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with a ``path`` range filter covering ``path_columns``.

    The bounds are observed during the write. When pushed down, the filter skips other batches and dates.
    """
    bounds = Observation()
    paths = F.array(*path_columns)
    min_path = F.min(F.array_min(paths))
    max_path = F.max(F.array_max(paths))
    materialized = materialize(
        df.observe(bounds, min_path.alias("first"), max_path.alias("last"))
    )
    return materialized, F.col("path").between(bounds.get["first"], bounds.get["last"])


def _append_indices(scenes: DataFrame, zones: Zones, run_time: datetime) -> int:
    """Append one vegetation index row per valid scene in a single write, reusing the scene id."""
    metadata_columns = {
        "vegetation_index_id": F.col("sat_metadata_id"),
        "created_on": instant(run_time),
    }
    return zones.exploration["vegetation_indices"].append(
        scenes.filter(is_scene_ok()).withColumns(metadata_columns)
    )
