"""Decode image files into pixel rows and per-image statistics.

Each image is summarised in the task that decodes it. Pixels are exploded into rows only for
pixel-level queries.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.functions.indices import INDICES, compute_band_index
from furrow.schemas import Schema, to_ddl
from furrow.sources.tiff import read_bands

# Decodes file bytes to a float32 array of shape (2, height, width), or None if unreadable.
Decoder = Callable[[bytes], np.ndarray | None]

# Computes summary values from an image's red and near-infrared bands.
ImageSummariser = Callable[[np.ndarray, np.ndarray], Sequence]

BLOCK_PIXELS = 1 << 16

# Approximate batch size per worker when decoding blocks, for both input files and decoded pixels.
BATCH_BYTES = 2 << 20

_BLOCK_SCHEMA = {
    "height": "int",
    "width": "int",
    "first_pixel": "bigint",
    "red": "array<float>",
    "infrared": "array<float>",
}


def decode_band_blocks(files: DataFrame, decoder: Decoder = read_bands) -> DataFrame:
    """Replace each file's ``content`` with one row per block of up to ``BLOCK_PIXELS`` pixels.

    An unreadable image yields one row with a null ``height`` and no pixels. As a side effect, this
    caps Arrow batches sent to Python workers at about ``BATCH_BYTES`` for the rest of the session.
    """
    files.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    passthrough = {name: dtype for name, dtype in files.dtypes if name != "content"}
    return files.mapInArrow(
        partial(_decode_batches, decoder), to_ddl(passthrough | _BLOCK_SCHEMA)
    )


def pixels(blocks: DataFrame) -> DataFrame:
    """Return one row per pixel with its position, bands ``b4`` and ``b8``, and three indices."""
    passthrough = [
        name
        for name in blocks.columns
        if name not in ("first_pixel", "red", "infrared")
    ]
    band_pairs = F.posexplode(F.arrays_zip("red", "infrared")).alias("offset", "pixel")
    position = F.col("first_pixel") + F.col("offset")
    red = F.col("pixel.red")
    infrared = F.col("pixel.infrared")
    return blocks.select(*passthrough, "first_pixel", band_pairs).select(
        *passthrough,
        F.floor(position / F.col("width")).cast("int").alias("pixel_row"),
        (position % F.col("width")).cast("int").alias("pixel_col"),
        red.alias("b4"),
        infrared.alias("b8"),
        *(index_fn(red, infrared).alias(name) for name, index_fn in INDICES.items()),
    )


def summarise_images(
    files: DataFrame,
    summariser: ImageSummariser,
    summary_schema: Schema,
    decoder: Decoder = read_bands,
) -> DataFrame:
    """Replace each file's ``content`` with ``is_image`` and, for readable images, a summary."""
    passthrough = {name: dtype for name, dtype in files.dtypes if name != "content"}
    added_schema = {"is_image": "boolean"} | summary_schema
    arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(added_schema)))

    def summarise_file(content: pa.BinaryScalar) -> dict:
        bands = decoder(content.as_py()) if content.is_valid else None
        return dict(
            zip(added_schema, [False] if bands is None else [True, *summariser(*bands)])
        )

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = pa.RecordBatch.from_pylist(
                list(map(summarise_file, batch["content"])), arrow_schema
            )
            arrays = batch.drop_columns("content").columns + summaries.columns
            yield pa.record_batch(arrays, [*passthrough, *added_schema])

    return files.mapInArrow(summarise_batches, to_ddl(passthrough | added_schema))


def image_statistics(red: np.ndarray, infrared: np.ndarray) -> list:
    """Return each index's min, max, mean and stddev, then the valid and nodata sample counts.

    NaNs are skipped, but infinities are not. An index with no values has NaN statistics. The counts
    cover both bands, so they add up to twice the number of pixels.
    """
    statistics = []
    for name in INDICES:
        values = compute_band_index(name, red, infrared)
        values = values[~np.isnan(values)]
        with np.errstate(all="ignore"):
            agg_fns = (values.min, values.max, values.mean, values.std)
            statistics += [agg_fn() if len(values) else np.nan for agg_fn in agg_fns]
    nodata_count = np.count_nonzero(np.isnan(red)) + np.count_nonzero(
        np.isnan(infrared)
    )
    return [*statistics, 2 * red.size - nodata_count, nodata_count]


def _decode_batches(
    decoder: Decoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode files into batches of blocks, flushing at ``BATCH_BYTES`` regardless of image size."""
    for batch in batches:
        blocks, buffered_bytes = [], 0
        for row_index, content in enumerate(batch["content"]):
            for *metadata, values in _split_into_blocks(
                decoder(content.as_py()) if content.is_valid else None
            ):
                blocks.append((row_index, *metadata, values))
                buffered_bytes += values.nbytes
                if buffered_bytes >= BATCH_BYTES:
                    yield _build_block_batch(batch, blocks)
                    blocks, buffered_bytes = [], 0
        if blocks:
            yield _build_block_batch(batch, blocks)


def _split_into_blocks(bands: np.ndarray | None) -> list[tuple]:
    """Split an image into ``(height, width, first_pixel, values)`` tuples, one per block."""
    if bands is None:
        return [(None, None, 0, np.empty((2, 0), np.float32))]
    _, height, width = bands.shape
    flat = bands.reshape(2, -1)
    return [
        (height, width, start, flat[:, start : start + BLOCK_PIXELS])
        for start in range(0, height * width, BLOCK_PIXELS)
    ]


def _build_block_batch(files: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    row_indices, heights, widths, starts, values = zip(*blocks)
    offsets = np.cumsum([0, *(block.shape[1] for block in values)], dtype=np.int32)
    passthrough = files.drop_columns("content").take(pa.array(row_indices))
    block_arrays = [
        pa.array(heights, pa.int32()),
        pa.array(widths, pa.int32()),
        pa.array(starts, pa.int64()),
        *(
            pa.ListArray.from_arrays(offsets, band)
            for band in np.concatenate(values, axis=1)
        ),
    ]
    return pa.record_batch(
        [*passthrough.columns, *block_arrays],
        [*passthrough.schema.names, *_BLOCK_SCHEMA],
    )
