"""Hourly and daily weather analytics per location.

Payloads overlap and are refetched, so readings are first deduplicated to the latest for each hour.
Each location's series is then processed in time blocks, never as a single partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.feeds import SOIL_CLIMATE, WEATHER, Feed
from furrow.functions.times import epoch_day, epoch_hour, epoch_hour_to_timestamp
from furrow.operators.payloads import (
    READING_DATE,
    READING_KEY,
    flatten_hours,
    get_latest_readings,
    parse_payloads,
)
from furrow.operators.series import (
    merge_intervals,
    with_rolling_aggregates,
    with_previous_row,
    explode_range,
)
from furrow.sources.folder import Folder

LOCATION_ID_COL = "meteo_location_id"
DAY_KEY = [LOCATION_ID_COL, "weather_date"]

# Hourly series are processed in blocks of four weeks, and daily ones in blocks of a year.
BLOCK_HOURS = 28 * 24
BLOCK_DAYS = 366


def get_latest_hourly_readings(tables: Folder, feed: Feed) -> DataFrame:
    """Return the latest reading per location and time across all payloads of an hourly feed."""
    hourly_df = flatten_hours(parse_payloads(tables.spread(feed.table), feed))
    return get_latest_readings(hourly_df).select(
        *READING_KEY, *feed.measures, "created_on"
    )


def aggregate_daily_weather(hourly_df: DataFrame) -> DataFrame:
    """Aggregate temperature range, means and rainfall per location and day, even if incomplete."""
    return hourly_df.groupBy(LOCATION_ID_COL, _reading_date(hourly_df)).agg(
        F.count("*").alias("hour_count"),
        F.min("air_temperature").alias("temperature_min"),
        F.max("air_temperature").alias("temperature_max"),
        decimal_mean("air_temperature").alias("temperature_mean"),
        decimal_mean("humidity").alias("humidity_mean"),
        decimal_mean("pressure").alias("pressure_mean"),
        F.sum("precipitation").alias("rain_mm"),
    )


def aggregate_daily_soil_climate(hourly_df: DataFrame) -> DataFrame:
    """Aggregate the soil temperature range and the mean of each measure per location and day."""
    return hourly_df.groupBy(LOCATION_ID_COL, _reading_date(hourly_df)).agg(
        F.count("*").alias("hour_count"),
        F.min("soil_temperature").alias("soil_temperature_min"),
        F.max("soil_temperature").alias("soil_temperature_max"),
        *(decimal_mean(name).alias(f"{name}_mean") for name in SOIL_CLIMATE.measures),
    )


def decimal_mean(col_name: str) -> Column:
    """Return the mean as a double, using an exact sum so it does not depend on row order."""
    return F.try_divide(F.sum(col_name).cast("double"), F.count(col_name))


def join_weather_and_soil_climate(
    weather: DataFrame, soil_climate: DataFrame
) -> DataFrame:
    """Full outer join the two feeds on location and time, flagging which feeds are present."""
    feeds_by_flag = {"has_weather": weather, "has_soil_climate": soil_climate}
    left, right = (
        df.withColumn(flag, F.lit(True)) for flag, df in feeds_by_flag.items()
    )
    return left.join(right, READING_KEY, "full").select(
        *READING_KEY,
        *WEATHER.measures,
        *SOIL_CLIMATE.measures,
        *(F.col(flag).isNotNull().alias(flag) for flag in feeds_by_flag),
    )


def compute_rolling_rainfall(daily_df: DataFrame) -> DataFrame:
    """Compute rainfall totals for the trailing 7 and 30 calendar days and the year to date."""
    rolling_aggregates = {
        "rain_7d": (F.sum("rain_mm"), -6, 0),
        "rain_30d": (F.sum("rain_mm"), -29, 0),
        "days_30d": (F.count("rain_mm"), -29, 0),
    }
    year_window = Window.partitionBy(LOCATION_ID_COL, F.year("weather_date")).orderBy(
        "weather_date"
    )
    return (
        with_rolling_aggregates(
            daily_df,
            [LOCATION_ID_COL],
            epoch_day(F.col("weather_date")),
            BLOCK_DAYS,
            rolling_aggregates,
        )
        .withColumn("rain_year", F.sum("rain_mm").over(year_window))
        .select(*DAY_KEY, "rain_7d", "rain_30d", "rain_year", "days_30d")
    )


def find_dry_spells(
    daily_df: DataFrame, fields: DataFrame, min_days: int = 5, dry_below_mm: int = 1
) -> DataFrame:
    """Find runs of consecutive dry days, with each location's field count and total area."""
    dry_days = daily_df.filter(F.col("rain_mm") < dry_below_mm).select(
        LOCATION_ID_COL,
        F.col("weather_date").alias("first_date"),
        F.col("weather_date").alias("last_date"),
        F.lit(1).alias("day_count"),
    )
    spells = merge_intervals(
        dry_days,
        [LOCATION_ID_COL],
        ("first_date", "last_date"),
        max_gap=F.lit(1),
        block=F.year("first_date"),
        totals={"day_count": F.sum},
    )
    field_totals = fields.groupBy(LOCATION_ID_COL).agg(
        F.count("*").alias("fields"), F.sum("area_ha").alias("ha")
    )
    return (
        spells.filter(F.col("day_count") >= min_days)
        .join(field_totals, LOCATION_ID_COL, "left")
        .select(
            LOCATION_ID_COL,
            "first_date",
            "last_date",
            "day_count",
            F.coalesce("fields", F.lit(0)).alias("field_count"),
            F.coalesce("ha", F.lit(0)).alias("area_ha"),
        )
    )


def interpolate_hourly_gaps(hourly_df: DataFrame, max_missing: int = 6) -> DataFrame:
    """Return a row for every full hour between a location's first and last observed temperature.

    Gaps of up to ``max_missing`` hours are linearly interpolated; longer ones stay null.
    """
    time = F.col("meteo_time")
    is_full_hour = epoch_hour_to_timestamp(epoch_hour(time)) == time
    observations = hourly_df.filter(F.col("air_temperature").isNotNull() & is_full_hour)
    observations = observations.select(
        LOCATION_ID_COL,
        epoch_hour(time).alias("known_hour"),
        F.col("air_temperature").cast("double").alias("value"),
    )
    segments = with_previous_row(
        observations, [LOCATION_ID_COL], "known_hour", BLOCK_HOURS
    )
    hour = F.col("hour")
    start = F.col("previous.known_hour")
    end = F.col("known_hour")
    start_value = F.col("previous.value")
    end_value = F.col("value")
    interpolated = start_value + (end_value - start_value) * (hour - start) / (
        end - start
    )
    is_observed = hour == end
    is_short_gap = end - start - 1 <= max_missing
    return explode_range(segments, "hour", F.coalesce(start + 1, end), end).select(
        LOCATION_ID_COL,
        epoch_hour_to_timestamp(hour).alias("meteo_time"),
        F.when(is_observed, end_value)
        .when(is_short_gap, interpolated)
        .alias("air_temperature"),
        F.when(is_observed, "observed")
        .when(is_short_gap, "filled")
        .otherwise("missing")
        .alias("origin"),
    )


def weather_hourly_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading per location and hour.

    Ties on arrival time are broken by the highest landing id, then the last position in the
    payload. The whole record is kept: its nulls are never filled from older readings.
    """
    return get_latest_hourly_readings(Folder(spark, data_dir), WEATHER)


def hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest weather and soil climate readings on location and time."""
    tables = Folder(spark, data_dir)
    return join_weather_and_soil_climate(
        get_latest_hourly_readings(tables, WEATHER),
        get_latest_hourly_readings(tables, SOIL_CLIMATE),
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather per location from deduplicated hourly readings."""
    return aggregate_daily_weather(weather_hourly_latest(spark, data_dir))


def daily_soil_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily soil moisture and temperature per location from deduplicated hourly readings."""
    return aggregate_daily_soil_climate(
        get_latest_hourly_readings(Folder(spark, data_dir), SOIL_CLIMATE)
    )


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 7-day, 30-day and year-to-date rainfall per location and day."""
    return compute_rolling_rainfall(daily_weather(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more days with under 1 mm of rain each, and the field area affected."""
    return find_dry_spells(
        daily_weather(spark, data_dir), Folder(spark, data_dir)["farm_fields"]
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular hourly temperature series per location, for models that need every hour."""
    return interpolate_hourly_gaps(weather_hourly_latest(spark, data_dir))


def _reading_date(hourly_df: DataFrame) -> Column:
    """Return the date to group by, reusing the partitioning column if present to avoid a shuffle."""
    time_col = READING_DATE if READING_DATE in hourly_df.columns else "meteo_time"
    return F.col(time_col).cast("date").alias("weather_date")
