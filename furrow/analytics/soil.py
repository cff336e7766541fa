"""Soil profiles and topsoil summaries per field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.feeds import SOIL
from furrow.operators.payloads import parse_payloads, pivot_soil_profiles
from furrow.schemas import SOIL_MEASURES
from furrow.sources.folder import Folder

TOPSOIL_CM = 30


def get_soil_profiles(tables: Folder) -> DataFrame:
    """Parse and pivot all valid soil payloads into one row per field and depth."""
    return pivot_soil_profiles(parse_payloads(tables.spread(SOIL.table), SOIL))


def summarise_topsoil(profiles: DataFrame) -> DataFrame:
    """Compute the thickness-weighted mean of each measure over each field's topsoil layers."""
    top_cm, bottom_cm = (
        F.regexp_extract("soil_depth", r"\A(\d+)-(\d+)cm\z", group).try_cast("int")
        for group in (1, 2)
    )
    layers = profiles.filter(
        (top_cm < bottom_cm) & (bottom_cm <= TOPSOIL_CM)
    ).withColumn("cm", bottom_cm - top_cm)

    def weighted_mean(measure: str):
        total_weight = F.sum(F.when(F.col(measure).isNotNull(), F.col("cm")))
        return (
            F.sum(F.col(measure) * F.col("cm")).cast("double") / total_weight
        ).alias(measure)

    return layers.groupBy("field_id").agg(
        F.count("*").alias("depth_count"), *map(weighted_mean, SOIL_MEASURES)
    )


def soil_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the eight soil properties per field and depth, in conventional units."""
    return get_soil_profiles(Folder(spark, data_dir))


def topsoil_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean soil properties per field for the top 30 cm (the crop root zone)."""
    return summarise_topsoil(soil_profile(spark, data_dir))
