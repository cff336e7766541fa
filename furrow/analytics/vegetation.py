"""Vegetation trends per field, based on the mean NDVI of its satellite scenes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.analytics.fieldwork import derive_season_crops
from furrow.functions.indices import is_finite
from furrow.operators.joins import join_lookup, filter_by_keys
from furrow.operators.medians import compute_exact_medians
from furrow.operators.rasters import Decoder, image_statistics, summarise_images
from furrow.operators.scenes import (
    INTERVAL_COLUMNS,
    join_scene_intervals,
    is_scene_ok,
    join_scene_files,
    compute_file_statistics,
)
from furrow.schemas import IMAGE_STATISTICS
from furrow.session import materialize
from furrow.sources.folder import Folder
from furrow.sources.tiff import read_bands

# Histogram buckets per unit of NDVI, used to compute exact medians.
MEDIAN_BUCKETS = 4096


def get_measured_scenes(tables: Folder) -> DataFrame:
    """Return catalogue rows with readable files, with their intervals and index statistics."""
    file_stats = compute_file_statistics(tables.spread("scene_files"))
    return join_scene_files(tables["satellite_metadata"], file_stats).filter(
        is_scene_ok()
    )


def get_season_scenes(
    tables: Folder, season: int, decoder: Decoder = read_bands
) -> DataFrame:
    """Like `get_measured_scenes`, but decode only scenes whose interval ends in the given year."""
    intervals = join_scene_intervals(
        tables["satellite_metadata"], tables["scene_files"]
    )
    scenes = intervals.filter(F.year("interval_to") == season).withColumnRenamed(
        "image_path", "path"
    )
    scenes = materialize(scenes)
    images = filter_by_keys(
        tables.spread("scene_files"), scenes.select("path"), stored=True
    )
    image_stats = summarise_images(images, image_statistics, IMAGE_STATISTICS, decoder)
    return scenes.join(image_stats.filter("is_image"), "path")


def build_ndvi_series(scenes: DataFrame) -> DataFrame:
    """Return NDVI per field and date, with the previous value, gap in days and running peak.

    Scenes are deduplicated first, keeping the one with the most samples, so the window holds at
    most one row per field and day.
    """
    valid_scenes = scenes.filter(
        F.col("field_id").isNotNull() & is_finite(F.col("indices_ndvi_mean"))
    )
    best_scene = F.max(F.struct("sample_count", "sat_metadata_id", "indices_ndvi_mean"))
    daily_ndvi = (
        valid_scenes.groupBy(
            "field_id", F.col("interval_to").cast("date").alias("scene_date")
        )
        .agg(best_scene.alias("scene"))
        .select(
            "field_id", "scene_date", "scene.sat_metadata_id", "scene.indices_ndvi_mean"
        )
        .withColumnRenamed("indices_ndvi_mean", "ndvi")
    )
    field_window = Window.partitionBy("field_id").orderBy("scene_date")
    return daily_ndvi.withColumns(
        {
            "previous_ndvi": F.lag("ndvi").over(field_window),
            "gap_days": F.datediff(
                "scene_date", F.lag("scene_date").over(field_window)
            ),
            "peak_ndvi": F.max("ndvi").over(field_window),
        }
    )


def compare_with_peers(
    series: DataFrame, season_crops: DataFrame, min_peers: int = 3, margin: float = 0.1
) -> DataFrame:
    """Compare each NDVI with the exact median of all fields with the same crop on that date."""
    crops = season_crops.select("field_id", "season", "crop_id").dropna()
    series_with_season = series.withColumn("season", F.year("scene_date"))
    observations = series_with_season.join(crops, ["field_id", "season"])
    observations = materialize(
        observations.select("field_id", "scene_date", "crop_id", "ndvi")
    )

    peer_keys = ["crop_id", "scene_date"]
    bucket = F.floor(
        F.greatest(F.least("ndvi", F.lit(1.0)), F.lit(-1.0)) * MEDIAN_BUCKETS
    )
    medians = compute_exact_medians(observations, peer_keys, "ndvi", bucket)
    is_lagging = (F.col("count") >= min_peers) & (
        F.col("median") - F.col("ndvi") > margin
    )
    return join_lookup(observations, medians, peer_keys, "inner").select(
        *observations.columns,
        F.col("count").alias("peer_count"),
        F.col("median").alias("peer_median"),
        is_lagging.alias("is_lagging"),
    )


def join_ndvi_before_after(
    tasks: DataFrame, series: DataFrame, max_days: int = 21
) -> DataFrame:
    """Join each task to its field's last NDVI on or before the due date and the first after it.

    Both scenes must be within ``max_days`` of the due date, so at most ``max_days`` dates qualify
    between consecutive scenes. Exploding those dates turns the range join into an equi-join,
    regardless of how many tasks a field has.
    """
    scene_pairs = series.filter(F.col("gap_days") <= 2 * max_days).select(
        "field_id",
        F.date_sub("scene_date", "gap_days").alias("before_date"),
        F.col("previous_ndvi").alias("ndvi_before"),
        F.col("scene_date").alias("after_date"),
        F.col("ndvi").alias("ndvi_after"),
    )
    start_date = F.greatest("before_date", F.date_sub("after_date", max_days))
    end_date = F.least(F.date_sub("after_date", 1), F.date_add("before_date", max_days))
    candidates = scene_pairs.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.datediff(end_date, start_date)))
    )
    candidates = candidates.withColumn("due_date", F.date_add(start_date, "offset"))
    return tasks.join(candidates, ["field_id", "due_date"]).select(
        "field_task_id", "field_id", "due_date", *scene_pairs.columns[1:]
    )


def scene_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time interval of every scene with a readable sidecar, with or without an image."""
    tables = Folder(spark, data_dir)
    scenes = join_scene_intervals(tables["satellite_metadata"], tables["scene_files"])
    return scenes.select("sat_metadata_id", "field_id", *INTERVAL_COLUMNS)


def field_ndvi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's NDVI time series, excluding duplicate and fully clouded scenes."""
    return build_ndvi_series(get_measured_scenes(Folder(spark, data_dir)))


def ndvi_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fields for scouting when their NDVI lags behind other fields with the same crop."""
    season_crops = derive_season_crops(Folder(spark, data_dir))
    return compare_with_peers(field_ndvi_series(spark, data_dir), season_crops)


def task_vegetation_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field's NDVI before and after each field task."""
    return join_ndvi_before_after(
        Folder(spark, data_dir)["field_tasks"], field_ndvi_series(spark, data_dir)
    )
