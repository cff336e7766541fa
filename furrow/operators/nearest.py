"""Exact geospatial nearest-neighbour search without broadcasting either side."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.geometry import great_circle_km
from furrow.operators import grid
from furrow.operators.rows import union_all
from furrow.session import materialize, scratch_tables

# One grid unit in earth radii: about six micrometres.
GRID_UNIT = 2.0**-40


def find_nearest_sites(
    queries: DataFrame, sites: DataFrame, cell_points: int = grid.MAX_POINTS_PER_CELL
) -> DataFrame:
    """Return the nearest ``site_id`` and its ``distance_km`` for each query ``id``.

    Both inputs have ``id`` and ``point``, a struct of ``lon`` and ``lat``. Ties go to the lowest
    site id.

    The search works on (query cell, site cell) pairs, starting from a single root cell. Each pass
    subdivides the unresolved pairs and prunes those too far apart to contain a nearest site. A pair
    is resolved once its site cell has few enough points to list in full; only those points are
    compared with the queries.
    """
    distinct_sites = sites.groupBy("point").agg(F.min("id").alias("id"))
    queries, sites, shift = _fit_root_cell(queries, distinct_sites)
    origin = grid.build_vector(lambda axis: F.col("id"))
    unresolved_pairs = queries.sparkSession.range(1).select(
        origin.alias("query_cell"), origin.alias("cell"), F.lit(math.inf).alias("bound")
    )
    resolved_by_shift, remaining_sites = {}, sites
    with scratch_tables(queries.sparkSession, "nearest") as checkpoint:
        while True:
            shift -= grid.SPLIT
            site_cells = grid.get_occupied_cells(remaining_sites, shift, cell_points)
            pairs = checkpoint(
                _refine_cell_pairs(unresolved_pairs, queries, site_cells, shift)
            )
            resolved_by_shift[shift] = pairs.filter("is_whole").withColumn(
                "shift", F.lit(shift)
            )
            unresolved_pairs = pairs.filter(~F.col("is_whole"))
            if unresolved_pairs.isEmpty():
                return materialize(_find_nearest_candidates(queries, resolved_by_shift))
            remaining_sites = grid.filter_points_in_cells(
                sites, unresolved_pairs.select("cell"), shift
            )


def _fit_root_cell(
    queries: DataFrame, sites: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Add positions relative to the bounding box's minimum corner and compute the root cell's shift."""
    queries = grid.with_grid_position(queries, GRID_UNIT)
    sites = grid.with_grid_position(sites, GRID_UNIT)
    positions = queries.select("position.*").unionByName(sites.select("position.*"))
    bbox_min, bbox_max = positions.agg(
        grid.build_vector(F.min), grid.build_vector(F.max)
    ).first()
    extent = max((bbox_max[axis] or 0) - (bbox_min[axis] or 0) for axis in grid.AXES)
    relative_pos = grid.build_vector(
        lambda axis: F.col("position")[axis] - (bbox_min[axis] or 0)
    )
    shift = max(math.ceil(extent.bit_length() / grid.SPLIT), 1) * grid.SPLIT
    return (
        queries.withColumn("position", relative_pos),
        sites.withColumn("position", relative_pos),
        shift,
    )


def _refine_cell_pairs(
    parent_pairs: DataFrame, queries: DataFrame, site_cells: DataFrame, shift: int
) -> DataFrame:
    """Expand parent pairs into child pairs, keeping those that may contain a query's nearest site.

    ``bound`` is an upper bound on the nearest-site distance for every point in the query cell.
    """
    query_cells = queries.select(
        grid.get_parent_cell("position", shift).alias("query_cell")
    ).distinct()
    query_cells = query_cells.withColumn(
        "query_parent", grid.get_parent_cell("query_cell", grid.SPLIT)
    )
    pairs = (
        parent_pairs.selectExpr("query_cell AS query_parent", "cell AS parent", "bound")
        .join(query_cells, "query_parent")
        .join(
            site_cells.withColumn("parent", grid.get_parent_cell("cell", grid.SPLIT)),
            "parent",
        )
    )
    cell_size = 2.0**shift
    centre = {axis: (F.col("query_cell")[axis] + 0.5) * cell_size for axis in grid.AXES}

    def farthest_corner_distance(site: Column) -> Column:
        return grid.length(
            lambda axis: F.abs(site["position"][axis] - centre[axis]) + cell_size / 2
        )

    upper_bound = F.least(
        "bound",
        F.array_min(F.transform("members", farthest_corner_distance)) + grid.SLACK,
    )
    return (
        pairs.withColumn(
            "bound", F.min(upper_bound).over(Window.partitionBy("query_cell"))
        )
        .filter(grid.gap("query_cell", "cell", shift) <= F.col("bound"))
        .select("query_cell", "cell", "bound", "members", "is_whole")
    )


def _find_nearest_candidates(
    queries: DataFrame, resolved_by_shift: dict[int, DataFrame]
) -> DataFrame:
    """Select each query's nearest site from the resolved pairs for its cell across all shifts."""
    cells = [
        F.struct(
            F.lit(shift).alias("shift"),
            grid.get_parent_cell("position", shift).alias("query_cell"),
        )
        for shift in resolved_by_shift
    ]
    candidates = queries.select("id", "point", F.inline(F.array(*cells))).join(
        union_all(resolved_by_shift.values()), ["shift", "query_cell"]
    )

    def to_distance_struct(site: Column) -> Column:
        distance = great_circle_km(F.col("point"), site["point"])
        return F.struct(distance.alias("distance_km"), site["id"].alias("site_id"))

    nearest_per_cell = candidates.select(
        "id", F.array_min(F.transform("members", to_distance_struct)).alias("best")
    )
    return (
        nearest_per_cell.groupBy("id")
        .agg(F.min("best").alias("best"))
        .select("id", "best.*")
    )
