"""Pixel-level vegetation analysis within fields."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.indices import INDICES, compute_band_index, is_finite
from furrow.operators.components import local_connected_components
from furrow.operators.joins import join_wide_rows
from furrow.operators.rasters import Decoder, decode_band_blocks, pixels
from furrow.operators.scenes import (
    join_scene_intervals,
    describe_files,
    is_scene_ok,
    join_scene_files,
)
from furrow.schemas import to_ddl
from furrow.sources.folder import Folder
from furrow.sources.tiff import BYTE_ORDERS, read_bands

# Exclusive upper NDVI bound of each vigour class. Values at or above the last bound are "dense".
VIGOUR_CLASSES = {"bare": 0.2, "sparse": 0.4, "moderate": 0.6}

_PATCH_SCHEMA = {
    "path": "string",
    "first_row": "int",
    "first_col": "int",
    "pixel_count": "bigint",
    "ndvi_min": "float",
}


def filter_image_files(files: DataFrame, decoder: Decoder = read_bands) -> DataFrame:
    """Select ``path`` and ``content``, filtering on TIFF magic bytes when using the TIFF decoder."""
    if decoder is read_bands:
        files = files.filter(F.substring("content", 1, 4).isin(*BYTE_ORDERS))
    return files.select("path", "content")


def decode_image_blocks(
    image_refs: DataFrame, files: DataFrame, decoder: Decoder = read_bands
) -> DataFrame:
    """Replace each row's ``image_path`` with its pixel blocks, decoding only referenced files."""
    path_refs = image_refs.withColumnRenamed("image_path", "path")
    images = join_wide_rows(path_refs, filter_image_files(files, decoder), ["path"])
    return decode_band_blocks(images.drop("path"), decoder)


def get_finite_pixels(blocks: DataFrame) -> DataFrame:
    """Return the pixels that have a finite NDVI."""
    return pixels(blocks).filter(is_finite(F.col("ndvi")))


def classify_vigour(
    catalogue: DataFrame,
    files: DataFrame,
    fields: DataFrame,
    decoder: Decoder = read_bands,
) -> DataFrame:
    """Compute the pixel count, share and area in hectares per scene and vigour class."""
    class_schema = dict.fromkeys([*VIGOUR_CLASSES, "dense"], "bigint")
    file_stats = describe_files(
        files, _count_vigour_classes, class_schema, decoder=decoder
    )
    scenes = join_scene_files(catalogue, file_stats, class_schema).filter(is_scene_ok())
    scenes = scenes.join(fields, "field_id", "left").withColumn(
        "pixels", sum(map(F.col, class_schema))
    )
    scene_cols = ["sat_metadata_id", "field_id", "area_ha", "pixels"]
    counts = scenes.unpivot(
        scene_cols, list(class_schema), "vigour_class", "pixel_count"
    )
    share = F.col("pixel_count") / F.col("pixels")
    return counts.filter(F.col("pixel_count") > 0).select(
        "sat_metadata_id",
        "vigour_class",
        "field_id",
        "pixel_count",
        share.alias("share"),
        (share * F.col("area_ha")).alias("class_ha"),
    )


def build_monthly_composites(
    catalogue: DataFrame, files: DataFrame, decoder: Decoder = read_bands
) -> DataFrame:
    """Build a maximum-NDVI composite per field, month and image size.

    Each image stack is co-located before its compact blocks are exploded, so partial aggregation
    merges most pixel rows before the shuffle. The rebalance hint splits oversized stacks.
    """
    month = F.trunc(F.col("interval_to").cast("date"), "month").alias("month_start")
    scenes = join_scene_intervals(catalogue, files)
    image_refs = scenes.select("field_id", month, "image_path").dropna().distinct()
    stack_keys = ["field_id", "month_start", "height", "width"]
    blocks = decode_image_blocks(image_refs, files, decoder)
    return (
        get_finite_pixels(blocks.hint("rebalance", *stack_keys, "first_pixel"))
        .groupBy(*stack_keys, "pixel_row", "pixel_col")
        .agg(F.max("ndvi").alias("ndvi_max"), F.count("*").alias("image_count"))
    )


def find_low_vigour_patches(
    files: DataFrame, margin: float = 0.1, decoder: Decoder = read_bands
) -> DataFrame:
    """Find 4-connected patches whose NDVI is more than ``margin`` below the image mean.

    Patches never span images, so they are labelled within each partition without a shuffle.
    """
    extract_patches = partial(_extract_patch_batches, margin, decoder)
    return filter_image_files(files, decoder).mapInArrow(
        extract_patches, to_ddl(_PATCH_SCHEMA)
    )


def scene_pixels(
    spark: SparkSession, data_dir: str, decoder: Decoder = read_bands
) -> DataFrame:
    """Report the raw red and near-infrared values per pixel for all readable images."""
    return _read_all_pixels(Folder(spark, data_dir), decoder, "b4", "b8")


def pixel_indices(
    spark: SparkSession, data_dir: str, decoder: Decoder = read_bands
) -> DataFrame:
    """Report NDVI, SAVI and WDRVI per pixel for all readable images."""
    return _read_all_pixels(Folder(spark, data_dir), decoder, *INDICES)


def scene_vigour_classes(
    spark: SparkSession, data_dir: str, decoder: Decoder = read_bands
) -> DataFrame:
    """Report the field area classified as bare, sparse, moderate and dense in each scene."""
    tables = Folder(spark, data_dir)
    files = tables.spread("scene_files")
    return classify_vigour(
        tables["satellite_metadata"], files, tables["farm_fields"], decoder
    )


def ndvi_monthly_composite(
    spark: SparkSession, data_dir: str, decoder: Decoder = read_bands
) -> DataFrame:
    """Build an NDVI composite per field and month, filling cloud gaps from clear scenes."""
    tables = Folder(spark, data_dir)
    return build_monthly_composites(
        tables["satellite_metadata"], tables.spread("scene_files"), decoder
    )


def low_vigour_patches(
    spark: SparkSession, data_dir: str, decoder: Decoder = read_bands
) -> DataFrame:
    """Report the patches in each image where NDVI is well below the image mean."""
    return find_low_vigour_patches(
        Folder(spark, data_dir).spread("scene_files"), decoder=decoder
    )


def _read_all_pixels(tables: Folder, decoder: Decoder, *value_cols: str) -> DataFrame:
    blocks = decode_band_blocks(
        filter_image_files(tables.spread("scene_files"), decoder), decoder
    )
    return pixels(blocks).select("path", "pixel_row", "pixel_col", *value_cols)


def _count_vigour_classes(red: np.ndarray, infrared: np.ndarray) -> np.ndarray:
    ndvi = compute_band_index("ndvi", red, infrared)
    bin_edges = list(VIGOUR_CLASSES.values())
    return np.bincount(
        np.digitize(ndvi[np.isfinite(ndvi)], bin_edges), minlength=len(bin_edges) + 1
    )


def _extract_patch_batches(
    margin: float, decoder: Decoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patches_by_row = {}
        for row_index, content in enumerate(batch["content"]):
            if (bands := decoder(content.as_py())) is not None:
                ndvi, mask = _compute_low_vigour_mask(*bands, margin)
                if mask.any():
                    patches_by_row[row_index] = _summarise_patches(ndvi, mask)
        if patches_by_row:
            row_indices = np.repeat(
                list(patches_by_row),
                [len(columns[0]) for columns in patches_by_row.values()],
            )
            columns = map(np.concatenate, zip(*patches_by_row.values()))
            yield pa.record_batch(
                [batch["path"].take(row_indices), *columns], list(_PATCH_SCHEMA)
            )


def _compute_low_vigour_mask(
    red: np.ndarray, infrared: np.ndarray, margin: float
) -> tuple[np.ndarray, ...]:
    """Return NDVI and a mask of pixels more than ``margin`` below the mean of its finite values."""
    with np.errstate(all="ignore"):
        ndvi = compute_band_index("ndvi", red, infrared)
        finite = np.isfinite(ndvi)
        return ndvi, finite & (ndvi[finite].sum() / finite.sum() - ndvi > margin)


def _summarise_patches(ndvi: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the first pixel's row and column, the size and the minimum NDVI of each patch.

    Pixels set in ``mask`` are numbered in row-major order, so a patch's lowest id is its first pixel.
    """
    pixel_ids = np.cumsum(mask).reshape(mask.shape) - 1
    horizontal_edges = mask[:, :-1] & mask[:, 1:]
    vertical_edges = mask[:-1] & mask[1:]
    labels = local_connected_components(
        mask.sum(),
        np.concatenate(
            [pixel_ids[:, :-1][horizontal_edges], pixel_ids[:-1][vertical_edges]]
        ),
        np.concatenate(
            [pixel_ids[:, 1:][horizontal_edges], pixel_ids[1:][vertical_edges]]
        ),
    )
    first_pixel_ids, sizes = np.unique(labels, return_counts=True)
    min_ndvi = ndvi[mask]
    np.minimum.at(min_ndvi, labels, ndvi[mask])
    rows, cols = np.argwhere(mask)[first_pixel_ids].astype(np.int32).T
    return rows, cols, sizes, min_ndvi[first_pixel_ids].astype(np.float32)
