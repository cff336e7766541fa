"""Detect gaps and outliers in hourly air temperature readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.weather import BLOCK_HOURS, LOCATION_ID_COL, weather_hourly_latest
from furrow.functions.times import (
    MICROS_PER_HOUR,
    epoch_hour,
    epoch_hour_to_timestamp,
    micros,
)
from furrow.operators.rows import with_pushdown_barrier
from furrow.operators.series import with_rolling_aggregates, with_previous_row


def find_gaps(hourly_readings: DataFrame) -> DataFrame:
    """Find ranges of clock hours with no temperature between two hours that have one."""
    covered_hours = _select_known_temperatures(hourly_readings).select(
        LOCATION_ID_COL, epoch_hour(F.col("meteo_time")).alias("hour")
    )
    lagged = with_previous_row(
        covered_hours.distinct(), [LOCATION_ID_COL], "hour", BLOCK_HOURS
    )
    gap_start = F.col("previous.hour") + 1
    gap_end = F.col("hour") - 1
    return lagged.filter(gap_start <= gap_end).select(
        LOCATION_ID_COL,
        epoch_hour_to_timestamp(gap_start).alias("gap_start"),
        epoch_hour_to_timestamp(gap_end).alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_hours"),
    )


def find_spikes(
    hourly_readings: DataFrame,
    threshold_degrees: int = 8,
    radius_hours: int = 3,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find temperatures more than ``threshold_degrees`` from the median of their neighbours."""
    radius_micros = radius_hours * MICROS_PER_HOUR
    window_readings = F.collect_list(F.struct("air_temperature", "meteo_time"))
    readings = with_rolling_aggregates(
        _select_known_temperatures(hourly_readings),
        [LOCATION_ID_COL],
        micros(F.col("meteo_time")),
        BLOCK_HOURS * MICROS_PER_HOUR,
        {"nearby": (window_readings, -radius_micros, radius_micros)},
    )
    neighbours = F.filter(
        "nearby", lambda reading: reading["meteo_time"] != F.col("meteo_time")
    )
    readings = with_pushdown_barrier(
        readings, others=F.sort_array(neighbours["air_temperature"])
    )
    neighbour_count = F.size("others")
    middle_values = [
        F.get("others", F.shiftright(index, 1))
        for index in (neighbour_count - 1, neighbour_count)
    ]
    twice_median = middle_values[0] + middle_values[1]
    is_spike = (
        F.abs(2 * F.col("air_temperature") - twice_median) > 2 * threshold_degrees
    )
    return readings.filter((neighbour_count >= min_neighbours) & is_spike).select(
        LOCATION_ID_COL,
        "meteo_time",
        "air_temperature",
        neighbour_count.cast("bigint").alias("neighbours"),
        (twice_median.cast("double") / 2).alias("neighbour_median"),
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the hourly weather data that should be refetched."""
    return find_gaps(weather_hourly_latest(spark, data_dir))


def weather_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report air temperature outliers that are likely errors from the weather service."""
    return find_spikes(weather_hourly_latest(spark, data_dir))


def _select_known_temperatures(hourly_readings: DataFrame) -> DataFrame:
    non_null_readings = hourly_readings.filter(F.col("air_temperature").isNotNull())
    return non_null_readings.select(LOCATION_ID_COL, "meteo_time", "air_temperature")
