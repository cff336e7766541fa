"""Decode the red and near-infrared bands of an uncompressed strip TIFF. Runs in Spark tasks."""

import struct

import numpy as np

# TIFF magic bytes mapped to the byte order they indicate.
BYTE_ORDERS = {b"II*\x00": "<", b"MM\x00*": ">"}

# Tag IDs from the TIFF 6.0 specification.
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
STRIP_OFFSETS = 273
BANDS = 277
ROWS_PER_STRIP = 278
STRIP_BYTES = 279
PLANAR, SAMPLE_FORMAT = 284, 339

# Integer field types mapped to `struct` codes, and (sample format, bits) to NumPy dtypes.
FIELD_TYPES = {1: "B", 3: "H", 4: "I"}
SAMPLE_TYPES = {(3, 32): "f4", (1, 16): "u2"}


def read_bands(content: bytes) -> np.ndarray | None:
    """Return bands 1 and 2 as a (2, height, width) float32 array, or None if unreadable."""
    try:
        byte_order = BYTE_ORDERS[content[:4]]
        return _read_strips(content, byte_order, _read_tags(content, byte_order))
    except (LookupError, ValueError, struct.error):
        return None


def _read_tags(content: bytes, byte_order: str) -> dict[int, tuple[int, ...]]:
    """Parse the integer tags of the first image file directory (IFD), applying TIFF defaults."""
    tags = {COMPRESSION: (1,), BANDS: (1,), PLANAR: (1,), SAMPLE_FORMAT: (1,)}
    (ifd_offset,) = struct.unpack_from(byte_order + "I", content, 4)
    (num_entries,) = struct.unpack_from(byte_order + "H", content, ifd_offset)
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * num_entries, 12):
        tag, field_type, count, value_offset = struct.unpack_from(
            byte_order + "HHII", content, entry_offset
        )
        if field_type in FIELD_TYPES:
            struct_format = f"{byte_order}{count}{FIELD_TYPES[field_type]}"
            is_inline = struct.calcsize(struct_format) <= 4
            tags[tag] = struct.unpack_from(
                struct_format, content, entry_offset + 8 if is_inline else value_offset
            )
    return tags


def _read_strips(
    content: bytes, byte_order: str, tags: dict[int, tuple[int, ...]]
) -> np.ndarray:
    width = tags[WIDTH][0]
    height = tags[HEIGHT][0]
    num_bands = tags[BANDS][0]
    rows_per_strip = tags.get(ROWS_PER_STRIP, (height,))[0]
    if (
        tags[COMPRESSION] != (1,)
        or num_bands < 2
        or min(width, height, rows_per_strip) < 1
    ):
        raise ValueError("not an uncompressed image of two or more bands")
    (sample_format,), (bits,) = set(tags[SAMPLE_FORMAT]), set(tags[BITS])
    dtype = np.dtype(byte_order + SAMPLE_TYPES[sample_format, bits])
    if width * height * num_bands * dtype.itemsize > len(content):
        raise ValueError("the file is shorter than its pixels")

    num_planes = {1: 1, 2: num_bands}[tags[PLANAR][0]]
    row_bytes = width * (num_bands // num_planes) * dtype.itemsize
    strip_sizes = [
        min(rows_per_strip, height - start_row) * row_bytes
        for start_row in range(0, height, rows_per_strip)
    ]
    strips = list(
        zip(
            tags[STRIP_OFFSETS],
            tags[STRIP_BYTES],
            strip_sizes * num_planes,
            strict=True,
        )
    )
    if any(
        byte_count < size or offset + byte_count > len(content)
        for offset, byte_count, size in strips
    ):
        raise ValueError("a strip is cut off")

    data = b"".join(content[offset : offset + size] for offset, _, size in strips)
    values = np.frombuffer(data, dtype)
    if num_planes == 1:
        raster = values.reshape(height, width, num_bands).transpose(2, 0, 1)
    else:
        raster = values.reshape(num_bands, height, width)
    return np.ascontiguousarray(raster[:2], dtype=np.float32)
