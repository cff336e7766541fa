"""Compute pairwise set overlaps within a tile by counting per fragment, then summing per pair.

A tile is a pair of blocks of sets, ``left`` and ``right``, which may be the same block.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.llm.arrays import (
    FingerprintGroups,
    flatten_lists,
    sizes_to_run_ids,
    compress_matrix,
    unpack,
)
from furrow.operators.components import local_connected_components

# Maximum number of n-gram columns in a fragment's incidence matrix at a time.
MATRIX_COLUMNS = 2048


def link_tiles(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Link the sets in each tile whose Jaccard similarity is at least ``threshold``.

    Args:
        segments: One row per tile, ``fragment`` and set in the tile, with the set's ``doc_id``,
            ``block``, ``copies``, ``n_shingles``, ``n_unshared`` and ``segment`` (its n-grams in
            that fragment).

    Returns:
        One row per tile and linked ``doc_id``, with its ``n_links`` and the ``lowest`` id in its
        connected component, both local to the tile.
    """

    def count_overlaps(fragment: pa.Table) -> pa.Table:
        return _compute_partial_overlaps(fragment.sort_by("doc_id"), threshold)

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    partial_overlaps = segments.groupBy("left", "right", "fragment").applyInArrow(
        count_overlaps, "left bigint, right bigint, sets binary, overlaps binary"
    )
    return partial_overlaps.groupBy("left", "right").applyInArrow(
        find_links, "doc_id bigint, n_links bigint, lowest bigint"
    )


def _compute_partial_overlaps(fragment: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one row with the tile's set metadata and the overlap matrix for this fragment."""
    metadata_cols = ("doc_id", "block", "copies", "n_shingles")
    metadata = np.stack([fragment[name].to_numpy() for name in metadata_cols])
    left, right = _get_side_indices(fragment, blocks=metadata[1])
    grams, lengths = flatten_lists(fragment["segment"])
    overlaps = _count_common_ngrams(grams, lengths, left, right)

    # The symmetric difference of linked sets is at most (1 - t) / (1 + t) of their combined size.
    # Pairs that exceed this bound in this fragment alone cannot link, so prune their counts.
    diff_factor = threshold.denominator + threshold.numerator
    max_distance = 1 - threshold
    slack = (
        metadata[3] * max_distance.numerator
        - (lengths + fragment["n_unshared"].to_numpy()) * diff_factor
    )
    overlaps[slack[left, None] + slack[right] + 2 * diff_factor * overlaps < 0] = 0

    tile = fragment.select(["left", "right"]).slice(0, 1)
    return tile.append_column("sets", [[compress_matrix(metadata)]]).append_column(
        "overlaps", [[compress_matrix(overlaps)]]
    )


def _count_common_ngrams(
    grams: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair of distinct left and right segments."""
    groups = FingerprintGroups(grams)
    is_shared = groups.sizes > 1
    columns = groups.spread(np.where(is_shared, is_shared.cumsum() - 1, -1))
    rows = sizes_to_run_ids(lengths)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_shared = is_shared.sum()
    for start in range(0, n_shared, MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(lengths), min(n_shared - start, MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids, blocks, copies, sizes = unpack(tile["sets"][0].as_py())
    left, right = _get_side_indices(tile, blocks)
    overlap = sum(unpack(partial.as_py()) for partial in tile["overlaps"])
    union = sizes[left, None] + sizes[right] - overlap
    is_link = overlap * threshold.denominator >= union * threshold.numerator
    rows, columns = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(left, right) else is_link
    )

    src, dst = left[rows], right[columns]
    n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    component_ids = ids[local_connected_components(len(ids), src, dst)]
    link_stats = pa.table(
        {"doc_id": ids, "n_links": n_links.astype(np.int64), "lowest": component_ids}
    )
    return link_stats.filter(n_links > 0)


def _get_side_indices(tile: pa.Table, blocks: np.ndarray) -> list[np.ndarray]:
    return [
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    ]
