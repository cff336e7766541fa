"""Consistency checks between the scene catalogue and the file store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import raw_zone_path
from furrow.operators.joins import anti_join
from furrow.operators.scenes import inspect_files, join_scene_files
from furrow.sources.folder import Folder


def find_orphan_files(catalogue: DataFrame, files: DataFrame) -> DataFrame:
    """Find files that no scene references by either their landing or raw zone path."""
    referenced = catalogue.select(
        F.explode(F.array("image_path", "response_meta_path")).alias("path")
    )
    join_cols = {"raw_path": raw_zone_path(F.col("path"))}
    listing = files.select("path", "modified_on")
    orphans = anti_join(
        listing.withColumns(join_cols), referenced.withColumns(join_cols), ["raw_path"]
    )
    return orphans.drop("raw_path")


def scene_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each catalogued scene's image and sidecar exist and are readable."""
    tables = Folder(spark, data_dir)
    scenes = join_scene_files(
        tables["satellite_metadata"], inspect_files(tables.spread("scene_files"))
    )
    return scenes.select("sat_metadata_id", "field_id", "status")


def stray_scene_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan files, such as partial downloads, that use storage but are never processed."""
    tables = Folder(spark, data_dir)
    return find_orphan_files(tables["satellite_metadata"], tables["scene_files"])
