"""NumPy helpers for ragged and grouped data, used inside tasks."""

import numpy as np
import pyarrow as pa

ArrowArray = pa.Array | pa.ChunkedArray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each ``start`` to ``start + size``, one after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def flatten_bytes(values: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some strings or binaries, one after another, and their offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of some lists, one after another, and the lists' sizes."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(records: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Cut records into runs of the given sizes, each as its raw bytes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * records.itemsize),
        pa.py_buffer(records),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers. Byte places lie together, so unused ones cost nothing."""
    rows, width = matrix.shape
    places = (
        np.ascontiguousarray(matrix, np.int64).view(np.uint8).reshape(rows, width, 8)
    )
    body = pa.compress(places.transpose(0, 2, 1).copy().tobytes(), "zstd", asbytes=True)
    return np.array([rows, width], np.int32).tobytes() + body


def unpack(packed: bytes) -> np.ndarray:
    """The inverse of `pack`."""
    rows, width = np.frombuffer(packed, np.int32, 2).tolist()
    body = np.frombuffer(pa.decompress(packed[8:], rows * width * 8, "zstd"), np.uint8)
    places = np.ascontiguousarray(body.reshape(rows, 8, width).transpose(0, 2, 1))
    return places.view(np.int64).reshape(rows, width)


class FingerprintGroups:
    """Fingerprints grouped by value. ``keys`` are the distinct ones, ascending."""

    def __init__(self, values: np.ndarray):
        self._order, ordered = _stable_sort(values)
        self._starts = run_starts(ordered)
        self.keys = ordered[self._starts]
        self.sizes = np.diff(self._starts, append=len(values))

    def fold(self, how: np.ufunc, per_element: np.ndarray) -> np.ndarray:
        """Aggregate a value per element into one per key."""
        return how.reduceat(per_element[self._order], self._starts)

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of each key's first and last element."""
        return self._order[self._starts], self._order[self._starts + self.sizes - 1]

    def spread(self, per_key: np.ndarray) -> np.ndarray:
        """Give each element the value of its key."""
        per_element = np.empty(len(self._order), per_key.dtype)
        per_element[self._order] = np.repeat(per_key, self.sizes)
        return per_element


def _stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of some 64-bit values, and the values in it.

    Sorting values with their places in the low bits is three times as fast as an ``argsort``, and
    leaves only those to be put right that differ in nothing but these bits.
    """
    bits = len(values).bit_length()
    tagged = values >> bits << bits | np.arange(len(values), dtype=values.dtype)
    tagged.sort()
    order = (tagged & (1 << bits) - 1).view(np.int64)
    ordered = values[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = values[order]
    return order, ordered
