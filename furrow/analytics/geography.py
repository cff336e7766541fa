"""Spatial reports: nearest weather locations and clusters of neighbouring fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.geometry import is_on_globe, parse_point
from furrow.operators.clusters import cluster_by_distance
from furrow.operators.joins import join_lookup
from furrow.operators.nearest import find_nearest_sites
from furrow.operators.rows import with_pushdown_barrier
from furrow.sources.folder import Folder


def find_nearest_locations(fields: DataFrame, locations: DataFrame) -> DataFrame:
    """Find each field's nearest weather location and flag whether it is the assigned one.

    The search has no distance limit.
    """
    nearest = find_nearest_sites(
        _parse_valid_points(fields, "field_id", "centroid_coordinates_wkt").select(
            "id", "point"
        ),
        _parse_valid_points(
            locations, "meteo_location_id", "meteo_coordinates_wkt"
        ).select("id", "point"),
    )
    return fields.join(nearest, F.col("field_id") == F.col("id")).select(
        "field_id",
        "meteo_location_id",
        F.col("site_id").alias("nearest_location_id"),
        "distance_km",
        F.col("meteo_location_id").eqNullSafe(F.col("site_id")).alias("is_assigned"),
    )


def cluster_fields_into_blocks(
    fields: DataFrame, max_distance_km: float = 0.3
) -> DataFrame:
    """Cluster each organization's fields into blocks by centroid distance.

    Fields within ``max_distance_km`` are linked transitively. The block id is its lowest field id.
    A field with no organization forms its own block.
    """
    field_points = _parse_valid_points(fields, "field_id", "centroid_coordinates_wkt")
    org_points = field_points.select(
        "id", "point", F.col("agro_organization_id").alias("group")
    ).dropna()
    members = field_points.join(
        cluster_by_distance(org_points, max_distance_km), "id", "left"
    ).select("field_id", "area_ha", F.coalesce("cluster", "field_id").alias("cluster"))
    blocks = members.groupBy("cluster").agg(
        F.min("field_id").alias("block_id"),
        F.count("*").alias("block_fields"),
        F.coalesce(F.sum("area_ha"), F.lit(0)).alias("block_ha"),
    )
    return join_lookup(members, blocks, ["cluster"], "inner").drop("cluster", "area_ha")


def nearest_weather_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each field's assigned weather location is the nearest one."""
    tables = Folder(spark, data_dir)
    return find_nearest_locations(tables["farm_fields"], tables["meteo_locations"])


def field_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocks of neighbouring fields that can be worked or imaged together."""
    return cluster_fields_into_blocks(Folder(spark, data_dir)["farm_fields"])


def _parse_valid_points(df: DataFrame, id_col: str, wkt_col: str) -> DataFrame:
    """Return rows whose WKT is a point with valid coordinates, adding ``id`` and ``point``."""
    parsed = with_pushdown_barrier(
        df.withColumn("id", F.col(id_col)), point=parse_point(F.col(wkt_col))
    )
    return parsed.filter(is_on_globe(F.col("point")))
