"""Field-level weather for growing seasons, task dates and scene intervals.

Many fields share a location and have identical periods. Weather is aggregated once per location
and distinct period, then joined back to the fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.analytics.fieldwork import derive_season_crops
from furrow.analytics.vegetation import scene_intervals
from furrow.analytics.weather import (
    BLOCK_DAYS,
    LOCATION_ID_COL,
    daily_weather,
    decimal_mean,
    weather_hourly_latest,
)
from furrow.functions.times import epoch_day
from furrow.operators.joins import join_lookup
from furrow.operators.scenes import INTERVAL_COLUMNS
from furrow.operators.series import range_join, with_rolling_aggregates
from furrow.session import materialize
from furrow.sources.folder import Folder


def accumulate_degree_days(
    season_crops: DataFrame,
    fields: DataFrame,
    days: DataFrame,
    base_temp: int = 10,
    target_gdd: int = 200,
) -> DataFrame:
    """Sum growing degree days (GDD) above ``base_temp`` from sowing to harvest.

    Also returns the date ``target_gdd`` was reached. Crops with no harvest date accumulate until
    the end of the season's year. Intermediate sums are doubled to keep the mean of the minimum and
    maximum temperature exact.
    """
    year_end = F.make_date("season", F.lit(12), F.lit(31))
    crop_periods = (
        season_crops.withColumn("last_day", F.coalesce("harvested_on", year_end))
        .join(fields.select("field_id", LOCATION_ID_COL), "field_id")
        .dropna(subset=["sown_on", LOCATION_ID_COL])
    )
    crop_periods = materialize(crop_periods)

    period_keys = [LOCATION_ID_COL, "sown_on", "last_day"]
    doubled_gdd = F.greatest(
        F.col("temperature_min") + F.col("temperature_max") - 2 * base_temp, F.lit(0)
    )
    daily_gdd = days.filter(F.col("temperature_min").isNotNull()).withColumn(
        "doubled", doubled_gdd
    )
    period_days = range_join(
        crop_periods.select(*period_keys).distinct(),
        daily_gdd,
        [LOCATION_ID_COL],
        ("sown_on", "last_day"),
        "weather_date",
        _make_time_bucketer(days=64),
    )
    running_total = F.sum("doubled").over(
        Window.partitionBy(*period_keys).orderBy("weather_date")
    )
    target_reached_date = F.when(
        F.col("so_far") >= 2 * target_gdd, F.col("weather_date")
    )
    metrics = {
        "day_count": F.count("*"),
        "degree_days": F.sum("doubled").cast("double") / 2,
        f"reached_{target_gdd}_on": F.min(target_reached_date),
    }
    totals = period_days.withColumn("so_far", running_total).groupBy(*period_keys)
    totals = totals.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return join_lookup(crop_periods, totals, period_keys, "inner").select(
        "field_id", "season", "crop_id", *metrics
    )


def join_task_weather(
    tasks: DataFrame, fields: DataFrame, days: DataFrame
) -> DataFrame:
    """Join each task to its due date's weather and the next two days' rainfall (wash-off risk)."""
    rolling_aggs = {"rain_next_2d": (F.sum("rain_mm"), 1, 2)}
    weather = with_rolling_aggregates(
        days,
        [LOCATION_ID_COL],
        epoch_day(F.col("weather_date")),
        BLOCK_DAYS,
        rolling_aggs,
    )
    weather = weather.withColumnRenamed("weather_date", "due_date")
    metric_cols = ["temperature_min", "temperature_max", "rain_mm", "rain_next_2d"]
    tasks_with_location = tasks.join(
        fields.select("field_id", LOCATION_ID_COL), "field_id"
    )
    return tasks_with_location.join(weather, [LOCATION_ID_COL, "due_date"]).select(
        "field_task_id", "field_id", LOCATION_ID_COL, "due_date", *metric_cols
    )


def aggregate_scene_weather(
    scenes: DataFrame, fields: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Compute hour count, rainfall and mean temperature at each scene's field over its interval."""
    scenes_with_location = materialize(
        scenes.join(fields.select("field_id", LOCATION_ID_COL), "field_id", "left")
    )
    period_keys = [LOCATION_ID_COL, *INTERVAL_COLUMNS]
    period_hours = range_join(
        scenes_with_location.select(*period_keys).distinct(),
        hourly_weather,
        [LOCATION_ID_COL],
        INTERVAL_COLUMNS,
        "meteo_time",
        _make_time_bucketer(days=2),
    )
    totals = period_hours.groupBy(*period_keys).agg(
        F.count("*").alias("hours"),
        F.sum("precipitation").alias("rain_mm"),
        decimal_mean("air_temperature").alias("temperature_mean"),
    )
    return join_lookup(scenes_with_location, totals, period_keys).select(
        "sat_metadata_id",
        "field_id",
        F.coalesce("hours", F.lit(0)).alias("hour_count"),
        "rain_mm",
        "temperature_mean",
    )


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report growing degree days per field and season as a measure of crop development."""
    tables = Folder(spark, data_dir)
    days = daily_weather(spark, data_dir)
    return accumulate_degree_days(
        derive_season_crops(tables), tables["farm_fields"], days
    )


def task_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather for each task whose location has weather data on its due date."""
    tables = Folder(spark, data_dir)
    days = daily_weather(spark, data_dir)
    return join_task_weather(tables["field_tasks"], tables["farm_fields"], days)


def scene_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather for each scene to distinguish drought from other causes of poor growth."""
    fields = Folder(spark, data_dir)["farm_fields"]
    hourly_weather = weather_hourly_latest(spark, data_dir)
    return aggregate_scene_weather(
        scene_intervals(spark, data_dir), fields, hourly_weather
    )


def _make_time_bucketer(days: int):
    def to_bucket(time_col: Column) -> Column:
        return F.floor(epoch_day(time_col) / days)

    return to_bucket
