"""Join catalogued scenes to their image and sidecar files.

Each file is summarised once, in the task that reads it, however many scenes reference it. Only
those summaries are joined to the catalogue, so image bytes are not shuffled.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.documents import parse_document, extract_path
from furrow.functions.times import parse_wall_clock
from furrow.operators.joins import join_lookup
from furrow.operators.rasters import (
    Decoder,
    ImageSummariser,
    image_statistics,
    summarise_images,
)
from furrow.operators.rows import with_pushdown_barrier
from furrow.schemas import IMAGE_STATISTICS, Schema
from furrow.sources.files import FileTable
from furrow.sources.tiff import read_bands

# JSON path in a sidecar to the time range its image was requested for.
TIME_RANGE_PATH = ".request.payload.input.data[0].dataFilter.timeRange"

INTERVAL_COLUMNS = ["interval_from", "interval_to"]


def with_interval(files: DataFrame) -> DataFrame:
    """Add ``interval_from`` and ``interval_to``; both are null unless the file is a sidecar."""
    text = F.try_validate_utf8(F.col("content").cast("string"))
    time_range = extract_path(
        parse_document(text), TIME_RANGE_PATH, "struct<from string, to string>"
    )
    start, end = (parse_wall_clock(F.col("span")[key]) for key in ("from", "to"))
    return with_pushdown_barrier(
        files.withColumn("span", F.when(text.isNotNull(), time_range)),
        interval_from=F.when(end.isNotNull(), start),
        interval_to=F.when(start.isNotNull(), end),
    ).drop("span")


def join_scene_intervals(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Join each scene to its sidecar's interval, dropping scenes without a readable sidecar."""
    sidecars = with_interval(files).filter(F.col("interval_to").isNotNull())
    intervals = sidecars.select(
        F.col("path").alias("response_meta_path"), *INTERVAL_COLUMNS
    )
    return catalogue.join(intervals, "response_meta_path")


def describe_files(
    files: DataFrame,
    summariser: ImageSummariser,
    summary_schema: Schema,
    keys: Sequence[str] = ("path",),
    decoder: Decoder = read_bands,
) -> DataFrame:
    """Return each file's ``keys``, ``is_image`` flag and any sidecar interval or image summary."""
    image_content = F.when(F.col("interval_to").isNull(), F.col("content")).alias(
        "content"
    )
    with_intervals = with_interval(files).select(
        *keys, *INTERVAL_COLUMNS, image_content
    )
    return summarise_images(with_intervals, summariser, summary_schema, decoder)


def inspect_files(files: DataFrame, decoder: Decoder = read_bands) -> DataFrame:
    """Run `describe_files` without computing image summaries."""
    return describe_files(files, lambda red, infrared: (), {}, decoder=decoder)


def compute_file_statistics(
    files: DataFrame, keys: Sequence[str] = ("path",), decoder: Decoder = read_bands
) -> DataFrame:
    """Run `describe_files`, computing index statistics for each image."""
    return describe_files(files, image_statistics, IMAGE_STATISTICS, keys, decoder)


def join_scene_files(
    catalogue: DataFrame,
    file_summaries: DataFrame,
    summary_cols: Iterable[str] = tuple(IMAGE_STATISTICS),
) -> DataFrame:
    """Add ``status``, the sidecar interval and any available ``summary_cols`` to each scene.

    The status is ``ok`` or identifies the missing or unreadable file, with missing files taking
    precedence. Paths must match exactly. ``file_summaries`` comes from `describe_files`. Both paths
    of a scene are looked up in a single join so the files are read only once.
    """
    paths = F.posexplode(F.array("image_path", "response_meta_path")).alias(
        "role", "path"
    )
    joined = join_lookup(catalogue.select("*", paths), file_summaries, ["path"])

    def max_for_role(role: int, value: Column) -> Column:
        return F.max(F.when(F.col("role") == role, value))

    stat_cols = [name for name in summary_cols if name in file_summaries.columns]
    scenes = joined.groupBy(*catalogue.columns).agg(
        max_for_role(0, F.col("is_image")).alias("is_image"),
        max_for_role(1, F.col("is_image").isNotNull()).alias("has_sidecar"),
        *(max_for_role(1, F.col(name)).alias(name) for name in INTERVAL_COLUMNS),
        *(max_for_role(0, F.col(name)).alias(name) for name in stat_cols),
    )
    missing_image = F.col("is_image").isNull()
    missing_sidecar = ~F.col("has_sidecar")
    status = (
        F.when(missing_image & missing_sidecar, "missing_both")
        .when(missing_image, "missing_image")
        .when(missing_sidecar, "missing_sidecar")
        .when(~F.col("is_image"), "bad_image")
        .when(F.col("interval_to").isNull(), "bad_sidecar")
        .otherwise("ok")
    )
    return scenes.select(
        *catalogue.columns, status.alias("status"), *INTERVAL_COLUMNS, *stat_cols
    )


def get_scene_paths(catalogue: DataFrame) -> DataFrame:
    """Return each distinct image or sidecar ``path`` referenced by the catalogue."""
    paths = catalogue.select(
        F.explode(F.array("image_path", "response_meta_path")).alias("path")
    )
    return paths.dropna().distinct()


def read_files_by_path(paths: DataFrame, files: DataFrame) -> DataFrame:
    """Read the files at any number of ``paths``, filtering the listing before reading content."""
    table = FileTable(files)
    return table.read(table.listing().join(paths, "path", "left_semi"))


def is_scene_ok() -> Column:
    """Check whether `join_scene_files` found both of a scene's files readable."""
    return F.col("status") == "ok"
