"""Exact single-linkage clustering of geographic points with a distance threshold."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.geometry import EARTH_RADIUS_KM, great_circle_km
from furrow.operators import grid
from furrow.operators.components import connected_components
from furrow.operators.joins import join_lookup
from furrow.operators.rows import with_pushdown_barrier, union_all
from furrow.session import Materializer, materialize, scratch_tables

# The grid is scaled so that a cell's diagonal at this shift is just under the distance threshold.
NODE_SHIFT = 24


def cluster_by_distance(
    points: DataFrame,
    max_distance_km: float,
    cell_points: int = grid.MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Assign each ``id`` a ``cluster``, labelled with the id of a representative point.

    Two rows are linked if they share a ``group`` and their ``point`` values (structs of ``lon`` and
    ``lat``) are within ``max_distance_km``. A group's points in one cell are always linked, so each
    cell becomes a single graph node and only edges between nearby cells have to be found. One close
    pair of sampled members proves an edge. If there is none and either sample is incomplete, both
    cells are subdivided and checked again.
    """
    with scratch_tables(points.sparkSession, "clusters") as checkpoint:
        return materialize(
            _cluster_points(points, max_distance_km, cell_points, checkpoint)
        )


def _cluster_points(
    points: DataFrame,
    max_distance_km: float,
    cell_points: int,
    checkpoint: Materializer,
) -> DataFrame:
    chord = 2 * math.sin(max_distance_km / (2 * EARTH_RADIUS_KM))
    grid_unit = chord / math.sqrt(3) / (2**NODE_SHIFT + grid.SLACK)
    indexed_points = checkpoint(_with_node(grid.with_grid_position(points, grid_unit)))
    sites = indexed_points.select(
        "group", F.col("node").alias("id"), "point", "position"
    ).distinct()

    shift, edge_dfs = NODE_SHIFT, []
    pairs = _find_neighbouring_pairs(
        grid.get_occupied_cells(sites, shift, cell_points, ["group"])
    )
    while True:
        candidate_pairs = pairs.filter(
            grid.gap("cell_a", "cell_b", shift) <= chord / grid_unit + grid.SLACK
        )
        classified_pairs = checkpoint(_classify_pairs(candidate_pairs, max_distance_km))
        edge_dfs.append(classified_pairs.filter("is_linked").select("a", "b"))
        if classified_pairs.filter(~F.col("is_linked")).isEmpty():
            break
        unresolved_pairs = classified_pairs.join(edge_dfs[-1], ["a", "b"], "left_anti")
        cells = unresolved_pairs.select(
            "group", F.explode(F.array("cell_a", "cell_b")).alias("cell")
        )
        remaining_sites = grid.filter_points_in_cells(sites, cells, shift)
        shift -= grid.SPLIT
        pairs = _expand_child_pairs(
            unresolved_pairs,
            grid.get_occupied_cells(remaining_sites, shift, cell_points, ["group"]),
        )

    clustered = indexed_points.join(
        connected_components(union_all(edge_dfs)), "node", "left"
    )
    return clustered.select("id", F.coalesce("component", "node").alias("cluster"))


def _with_node(points: DataFrame) -> DataFrame:
    """Add ``node``, the lowest id among the points of the same group and cell."""
    indexed_points = points.withColumn(
        "cell", grid.get_parent_cell("position", NODE_SHIFT)
    )
    nodes = indexed_points.groupBy("group", "cell").agg(F.min("id").alias("node"))
    return join_lookup(indexed_points, nodes, ["group", "cell"], "inner").drop("cell")


def _alias_pair_side(cells: DataFrame, side: str, join_key: Column) -> DataFrame:
    """Suffix the cell columns for side ``a`` or ``b`` of a self-join and add the join key."""
    aliased_cols = [
        F.col(name).alias(f"{name}_{side}") for name in ("cell", "members", "is_whole")
    ]
    return cells.select("group", *aliased_cols, join_key)


def _find_neighbouring_pairs(cells: DataFrame) -> DataFrame:
    """Pair each cell with those up to two cells away, the maximum span of an edge.

    The join key is a tile of 4 x 4 x 4 cells; a cell's neighbourhood overlaps exactly eight tiles.
    """

    def get_tile(*offsets: int) -> Column:
        offset_by_axis = dict(zip(grid.AXES, offsets))
        return grid.build_vector(
            lambda axis: F.shiftright(F.col("cell")[axis] + offset_by_axis[axis], 2)
        )

    nearby_tiles = F.array(
        *(get_tile(x, y, z) for x in (-2, 2) for y in (-2, 2) for z in (-2, 2))
    )
    left_df = _alias_pair_side(cells, "a", F.explode(nearby_tiles).alias("tile"))
    right_df = _alias_pair_side(cells, "b", get_tile(0, 0, 0).alias("tile"))
    return left_df.join(right_df, ["group", "tile"]).filter(
        F.col("cell_a") < F.col("cell_b")
    )


def _expand_child_pairs(parent_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand each parent pair into all pairs of its non-empty child cells."""
    pairs = parent_pairs.selectExpr("group", "cell_a AS parent_a", "cell_b AS parent_b")
    for side in "ab":
        parent = grid.get_parent_cell("cell", grid.SPLIT).alias(f"parent_{side}")
        pairs = pairs.join(
            _alias_pair_side(cells, side, parent), ["group", f"parent_{side}"]
        )
    return pairs


def _classify_pairs(pairs: DataFrame, max_distance_km: float) -> DataFrame:
    """Flag the cell pairs that link their nodes ``a`` and ``b`` with ``is_linked``.

    An unlinked pair is kept only if unsampled points could still link it.
    """

    def has_neighbour_in_b(member: Column) -> Column:
        return F.exists(
            "members_b",
            lambda other: great_circle_km(member["point"], other["point"])
            <= max_distance_km,
        )

    classified_pairs = with_pushdown_barrier(
        pairs, is_linked=F.exists("members_a", has_neighbour_in_b)
    )
    node_cols = [F.col(f"members_{side}")[0]["id"].alias(side) for side in "ab"]
    is_ruled_out = ~F.col("is_linked") & F.col("is_whole_a") & F.col("is_whole_b")
    return classified_pairs.filter(~is_ruled_out).select(
        "group", "cell_a", "cell_b", *node_cols, "is_linked"
    )
