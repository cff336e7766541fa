"""Hierarchical 3D grid index for distance searches over geographic points.

A point's ``position`` is its Cartesian coordinates on the unit sphere in integer grid units, so the
poles and the antimeridian need no special handling. A cell's side is ``2 ** shift`` units, so
right-shifting a position gives its cell, and right-shifting a cell gives its parent.

Each cell is represented by a small sample of its points. If the sample is incomplete and the result
is inconclusive, the cell is subdivided and checked again. Dense areas therefore cost extra passes
over their own cells, but never an all-pairs comparison.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup

AXES = ("x", "y", "z")

# A cell with more points than this is subdivided when needed, by reducing its shift by `SPLIT`.
MAX_POINTS_PER_CELL = 16
SPLIT = 2

# Tolerance added to distance bounds, in grid units, because positions are floored to integers.
SLACK = 4


def build_vector(coordinate_fn: Callable[[str], Column]) -> Column:
    """Build a position or cell struct from one expression per axis."""
    return F.struct(*(coordinate_fn(axis).alias(axis) for axis in AXES))


def length(coordinate_fn: Callable[[str], Column]) -> Column:
    """Return the Euclidean norm of a vector given as one expression per axis."""
    return F.sqrt(sum(F.pow(coordinate_fn(axis), 2) for axis in AXES))


def with_grid_position(points: DataFrame, grid_unit: float) -> DataFrame:
    """Add the grid ``position`` of each ``point``. ``grid_unit`` is in earth radii."""
    lon = F.radians("point.lon")
    lat = F.radians("point.lat")
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return points.withColumn(
        "position", build_vector(lambda axis: F.floor(unit_vector[axis] / grid_unit))
    )


def get_parent_cell(column: str, shift: int) -> Column:
    """Return the cell ``shift`` levels coarser that contains the position or cell in ``column``."""
    return build_vector(lambda axis: F.shiftright(F.col(column)[axis], shift))


def gap(col_a: str, col_b: str, shift: int) -> Column:
    """Return the minimum distance between the cells in two columns, in grid units."""
    cells_between = length(
        lambda axis: F.greatest(
            F.abs(F.col(col_a)[axis] - F.col(col_b)[axis]) - 1, F.lit(0)
        )
    )
    return cells_between * 2.0**shift


def filter_points_in_cells(
    points: DataFrame, cells: DataFrame, shift: int
) -> DataFrame:
    """Semi-join ``points`` to ``cells`` on the containing ``cell`` and any other ``cells`` columns."""
    indexed_points = points.withColumn("cell", get_parent_cell("position", shift))
    return join_lookup(
        indexed_points, cells.distinct(), cells.columns, "left_semi"
    ).drop("cell")


def get_occupied_cells(
    points: DataFrame, shift: int, cell_points: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each non-empty ``cell`` with sampled ``members``; ``is_whole`` flags a complete sample.

    The rank filter runs in each task before the shuffle, so a dense cell does not become a hot key.
    Single-unit cells cannot be subdivided, so they list all of their distinct points.
    """
    indexed_points = points.withColumn("cell", get_parent_cell("position", shift))
    if shift:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols, "cell").orderBy(F.xxhash64("point"))
        )
        indexed_points = indexed_points.withColumn("rank", rank).filter(
            F.col("rank") <= cell_points + 1
        )
    return indexed_points.groupBy(*group_cols, "cell").agg(
        F.collect_list(F.struct("id", "point", "position")).alias("members"),
        ((F.count("*") <= cell_points) | F.lit(shift == 0)).alias("is_whole"),
    )
