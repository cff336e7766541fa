"""Season summary report with one row per field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.fieldwork import field_season_crops
from furrow.analytics.soil import topsoil_summary
from furrow.analytics.vegetation import build_ndvi_series, get_season_scenes
from furrow.analytics.weather import LOCATION_ID_COL, daily_weather
from furrow.operators.joins import join_lookup
from furrow.sources.folder import Folder


def summarise_season(
    fields: DataFrame,
    season_crops: DataFrame,
    topsoil: DataFrame,
    weather_days: DataFrame,
    ndvi_series: DataFrame,
    season: int,
) -> DataFrame:
    """Enrich every field with its crop, soil, weather and peak NDVI for the year ``season``."""
    weather = (
        weather_days.filter(F.year("weather_date") == season)
        .groupBy(LOCATION_ID_COL)
        .agg(
            F.sum("rain_mm").alias("rain_mm"),
            F.count_if(F.col("temperature_min") < 0).alias("frost_days"),
        )
    )
    vegetation = (
        ndvi_series.filter(F.year("scene_date") == season)
        .groupBy("field_id")
        .agg(
            F.count("*").alias("scene_count"),
            F.max("ndvi").alias("ndvi_peak"),
            F.min_by("scene_date", F.struct(-F.col("ndvi"), "scene_date")).alias(
                "ndvi_peak_date"
            ),
        )
    )
    summary = join_lookup(fields, weather, [LOCATION_ID_COL])
    for per_field in (
        season_crops.filter(F.col("season") == season),
        topsoil,
        vegetation,
    ):
        summary = summary.join(per_field, "field_id", "left")
    return summary.fillna(0, ["task_count", "frost_days", "scene_count"]).select(
        "field_id",
        "agro_organization_id",
        "area_ha",
        "crop_id",
        "sown_on",
        "task_count",
        "phh2o",
        "soc",
        "rain_mm",
        "frost_days",
        "scene_count",
        "ndvi_peak",
        "ndvi_peak_date",
    )


def field_season_summary(
    spark: SparkSession, data_dir: str, season: int = 2025
) -> DataFrame:
    """Summarise the season for every registered field, combining all warehouse sources."""
    tables = Folder(spark, data_dir)
    return summarise_season(
        tables["farm_fields"],
        field_season_crops(spark, data_dir),
        topsoil_summary(spark, data_dir),
        daily_weather(spark, data_dir),
        build_ndvi_series(get_season_scenes(tables, season)),
        season,
    )
