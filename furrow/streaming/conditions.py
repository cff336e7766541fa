"""Streaming jobs that incrementally update the weather and soil conditions at each location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.analytics.weather import DAY_KEY, LOCATION_ID_COL, aggregate_daily_weather
from furrow.feeds import SOIL_CLIMATE, WEATHER
from furrow.operators.joins import join_lookup
from furrow.operators.loads import upsert
from furrow.operators.payloads import (
    READING_KEY,
    READING_ORDER,
    flatten_hours,
    get_latest_readings,
    parse_payloads,
)
from furrow.operators.rows import get_latest_per_key
from furrow.operators.series import merge_intervals
from furrow.schemas import HOURLY_MEASURE_TYPE
from furrow.session import cached
from furrow.sources.folder import Folder
from furrow.sources.stored import TimePartitioning, StoredTable
from furrow.streaming.runs import StreamJob


class DailyWeather(StreamJob):
    """Maintains daily weather aggregates using the latest revision of each hourly reading.

    A value cannot be retracted from a running minimum, so readings are kept in an append-only
    table and only the locations and days affected by a batch are recomputed.
    """

    STREAMS = (WEATHER.table,)

    def readings(self) -> StoredTable:
        """Return the table of all readings, with the columns that order each hour's revisions."""
        schema = WEATHER.ranked_schema | {"weather_date": "date"}
        return self._table("readings", schema, TimePartitioning("weather_date", "day"))

    def days(self) -> StoredTable:
        """Return the table of aggregates per location and day."""
        schema = {
            LOCATION_ID_COL: "bigint",
            "weather_date": "date",
            "hour_count": "bigint",
            "temperature_min": HOURLY_MEASURE_TYPE,
            "temperature_max": HOURLY_MEASURE_TYPE,
            "rain_mm": "decimal(28,6)",
        }
        return self._table(
            "daily_weather", schema, TimePartitioning("weather_date", "month")
        )

    def start(self, payloads_df: DataFrame) -> StreamingQuery:
        """Update both tables idempotently for each micro-batch."""
        readings_table = self.readings()

        def write_batch(batch_df: DataFrame, label: str) -> None:
            with cached(batch_df):
                dates = readings_table.periods_of(batch_df)
                # Snapshot the table before appending so the batch is not read back from it.
                existing_df = readings_table.read(dates)
                readings_table.append(batch_df.hint("rebalance", "weather_date"), label)
                months = {f"{date[:-2]}01" for date in dates}
                upsert(
                    self._touched_days(batch_df, existing_df),
                    self.days(),
                    DAY_KEY,
                    months,
                )

        hourly_df = flatten_hours(parse_payloads(payloads_df, WEATHER))
        readings_df = hourly_df.withColumn(
            "weather_date", F.col("meteo_time").cast("date")
        )
        return self._start(
            readings_df.filter(F.col("weather_date").isNotNull()), write_batch
        )

    @staticmethod
    def _touched_days(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Re-aggregate each location and day in a batch from its new and existing readings.

        The join keys are distinct, so an inner join adds no duplicates, and unlike a semi join it
        is not pushed into both sides of the union. A shuffle hash join avoids sorting the much
        larger readings side.
        """
        day_keys_df = batch_df.select(*DAY_KEY).distinct().hint("shuffle_hash")
        affected_df = join_lookup(
            existing_df.unionByName(batch_df), day_keys_df, DAY_KEY, "inner"
        )
        return aggregate_daily_weather(
            get_latest_readings(affected_df.drop("weather_date"))
        )


class LatestSoilClimate(StreamJob):
    """Tracks current soil moisture and temperature, keeping one reading per location in state."""

    STREAMS = (SOIL_CLIMATE.table,)

    def current(self) -> StoredTable:
        """Return the table with the latest revision of each location's most recent reading."""
        schema = {
            LOCATION_ID_COL: "bigint",
            "meteo_time": "timestamp_ntz",
        } | SOIL_CLIMATE.hourly_schema
        return self._table("latest_soil_climate", schema)

    def start(self, payloads_df: DataFrame) -> StreamingQuery:
        """Upsert the locations updated by each micro-batch."""
        hourly_df = flatten_hours(parse_payloads(payloads_df, SOIL_CLIMATE))
        valid_df = hourly_df.filter(F.col("meteo_time").isNotNull())
        latest_df = get_latest_per_key(
            valid_df, [LOCATION_ID_COL], ["meteo_time", *READING_ORDER]
        )

        def write_batch(updates_df: DataFrame, _: str) -> None:
            upsert(updates_df, self.current(), [LOCATION_ID_COL])

        return self._start(latest_df, write_batch, "update")


class FrostEvents(StreamJob):
    """Sessionizes sub-zero readings into events. Late data can extend or merge any past events."""

    STREAMS = (WEATHER.table,)
    MAX_PAUSE_HOURS = 1

    def frosty_times(self) -> StoredTable:
        """Return the table of sub-zero reading timestamps, used to avoid double counting."""
        schema = {LOCATION_ID_COL: "bigint", "meteo_time": "timestamp_ntz"}
        return self._table(
            "frosty_times", schema, TimePartitioning("meteo_time", "month")
        )

    def events(self) -> StoredTable:
        """Return the frost events table, partitioned by end time, which never decreases."""
        schema = {
            LOCATION_ID_COL: "bigint",
            "first_time": "timestamp_ntz",
            "last_time": "timestamp_ntz",
            "frost_hours": "bigint",
            "temperature_min": HOURLY_MEASURE_TYPE,
        }
        return self._table(
            "frost_events", schema, TimePartitioning("last_time", "month")
        )

    def start(self, payloads_df: DataFrame) -> StreamingQuery:
        """Merge each batch's sub-zero readings into events that end late enough to be affected."""
        hourly_df = flatten_hours(parse_payloads(payloads_df, WEATHER))
        frost_df = hourly_df.filter(
            F.col("meteo_time").isNotNull() & (F.col("air_temperature") < 0)
        )

        def write_batch(batch_df: DataFrame, label: str) -> None:
            with cached(batch_df):
                self._fold_in(batch_df, label)

        return self._start(
            frost_df.select(*READING_KEY, "air_temperature"), write_batch
        )

    def _fold_in(self, frost_df: DataFrame, label: str) -> None:
        times_table = self.frosty_times()
        events_table = self.events()
        max_gap = F.make_dt_interval(hours=F.lit(self.MAX_PAUSE_HOURS))
        reading_time = F.col("meteo_time")
        lookback_bounds = F.explode(F.array(reading_time - max_gap, reading_time))
        months = times_table.periods_of(
            frost_df.select(lookback_bounds.alias("meteo_time"))
        )
        if not months:
            return
        existing_times_df = times_table.read(months).withColumn("is_known", F.lit(True))
        min_temperature_df = frost_df.groupBy(*READING_KEY).agg(
            F.min("air_temperature").alias("temperature_min")
        )
        readings_df = min_temperature_df.join(existing_times_df, READING_KEY, "left")
        is_new = F.col("is_known").isNull()
        intervals_df = readings_df.select(
            LOCATION_ID_COL,
            F.col("meteo_time").alias("first_time"),
            F.col("meteo_time").alias("last_time"),
            is_new.cast("bigint").alias("frost_hours"),
            "temperature_min",
        )
        affected_partitions = {
            *months,
            *(month for month in events_table.stored_periods() if month > min(months)),
        }
        merged_df = merge_intervals(
            events_table.read(affected_partitions).unionByName(intervals_df),
            [LOCATION_ID_COL],
            ("first_time", "last_time"),
            max_gap=max_gap,
            block=F.trunc(F.col("first_time").cast("date"), "month"),
            totals={"frost_hours": F.sum, "temperature_min": F.min},
        )
        events_table.replace(merged_df, affected_partitions, label)
        times_table.append(readings_df.filter(is_new), label)


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather history into a new table of daily aggregates, and return it."""
    return DailyWeather.rebuilt_from(Folder(spark, data_dir)).days().read()


def stream_latest_soil_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the soil climate history, and return the latest reading for each location."""
    return LatestSoilClimate.rebuilt_from(Folder(spark, data_dir)).current().read()


def stream_frost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather history into a new table of frost events, and return it."""
    return FrostEvents.rebuilt_from(Folder(spark, data_dir)).events().read()
