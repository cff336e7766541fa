"""Store and flatten hourly payloads as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.feeds import SOIL_CLIMATE, WEATHER, Feed
from furrow.operators.loads import merge
from furrow.operators.payloads import (
    flatten_hours,
    filter_valid_payloads,
    parse_payloads,
    get_quarantine_rows,
)
from furrow.plans.landing import find_unpromoted_payloads
from furrow.schemas import WEATHER_PAYLOADS
from furrow.session import cached
from furrow.sources.folder import Folder
from furrow.sources.stored import TimePartitioning, StoredTable
from furrow.streaming.runs import StreamJob
from furrow.zones import AUDIT_SCHEMAS


class RawPromotion(StreamJob):
    """Stores each unparsed weather payload exactly once, despite duplicate or late delivery."""

    STREAMS = (WEATHER.table,)

    def raw(self) -> StoredTable:
        """Return the raw table of promoted payloads."""
        return self._table(
            WEATHER.table, WEATHER_PAYLOADS, TimePartitioning("created_on", "month")
        )

    def start(self, payloads_df: DataFrame) -> StreamingQuery:
        """Append the payloads in each micro-batch that are not yet in the raw table."""
        raw_table = self.raw()

        def write_batch(batch_df: DataFrame, label: str) -> None:
            with cached(batch_df):
                raw_table.append(
                    find_unpromoted_payloads(
                        batch_df, WEATHER, raw_table
                    ).dropDuplicates([*WEATHER.key]),
                    label,
                )

        return self._start(payloads_df, write_batch)


class HourlyFlattening(StreamJob):
    """Flattens weather payloads into typed hourly rows and quarantines invalid payloads."""

    STREAMS = (WEATHER.table,)

    def hours(self) -> StoredTable:
        """Return the table with one row per payload and hour, including its payload array index."""
        lineage_schema = dict.fromkeys(WEATHER.key, "bigint") | {"hour_index": "int"}
        partitioning = TimePartitioning("created_on", "month")
        return self._table(
            WEATHER.typed_table, lineage_schema | WEATHER.hourly_schema, partitioning
        )

    def quarantine(self) -> StoredTable:
        """Return the table of invalid payloads and their rejection reasons."""
        return self._table("quarantine", AUDIT_SCHEMAS["quarantine"])

    def start(self, payloads_df: DataFrame) -> StreamingQuery:
        """Parse each micro-batch once and append to both tables."""

        def write_batch(parsed_df: DataFrame, label: str) -> None:
            with cached(parsed_df):
                self.quarantine().append(get_quarantine_rows(parsed_df, WEATHER), label)
                self.hours().append(flatten_hours(parsed_df), label)

        return self._start(parse_payloads(payloads_df, WEATHER), write_batch)


class FeedPairing(StreamJob):
    """Tracks the first arrival time of weather and soil climate data per location and day."""

    STREAMS = (WEATHER.table, SOIL_CLIMATE.table)
    ARRIVALS = ("weather_on", "soil_climate_on")

    def pairs(self) -> StoredTable:
        """Return the table of first arrival times, with ``complete_on`` set once both exist."""
        timestamp_schema = dict.fromkeys(
            [*self.ARRIVALS, "complete_on"], "timestamp_ntz"
        )
        schema = {
            "meteo_location_id": "bigint",
            "weather_date": "date",
        } | timestamp_schema
        return self._table(
            "feed_pairs", schema, TimePartitioning("weather_date", "month")
        )

    def start(
        self, weather_df: DataFrame, soil_climate_df: DataFrame
    ) -> StreamingQuery:
        """Merge arrival times from both streams. Taking the minimum makes the merge idempotent."""

        def extract_arrivals(
            payloads_df: DataFrame, feed: Feed, arrival_col: str
        ) -> DataFrame:
            weather_date = (
                F.array_min("readings.meteo_time").cast("date").alias("weather_date")
            )
            valid_df = filter_valid_payloads(parse_payloads(payloads_df, feed))
            arrival_time = F.col("created_on").alias(arrival_col)
            return valid_df.select(
                "meteo_location_id", weather_date, arrival_time
            ).dropna()

        def merge_earliest_arrivals(
            existing_df: DataFrame, batch_df: DataFrame
        ) -> DataFrame:
            combined_df = existing_df.unionByName(batch_df, allowMissingColumns=True)
            first_arrivals = combined_df.groupBy("meteo_location_id", "weather_date")
            first_arrivals = first_arrivals.agg(
                *(F.min(name).alias(name) for name in self.ARRIVALS)
            )
            is_complete = (
                F.col("weather_on").isNotNull() & F.col("soil_climate_on").isNotNull()
            )
            return first_arrivals.withColumn(
                "complete_on", F.when(is_complete, F.greatest(*self.ARRIVALS))
            )

        weather_arrivals_df, soil_arrivals_df = map(
            extract_arrivals,
            (weather_df, soil_climate_df),
            (WEATHER, SOIL_CLIMATE),
            self.ARRIVALS,
        )
        stream_df = weather_arrivals_df.unionByName(
            soil_arrivals_df, allowMissingColumns=True
        )
        return self._start(
            stream_df,
            lambda batch_df, _: merge(batch_df, self.pairs(), merge_earliest_arrivals),
        )


def stream_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather history into a new raw table, and return each payload's checksum."""
    raw_df = RawPromotion.rebuilt_from(Folder(spark, data_dir)).raw().read()
    return raw_df.select(
        *WEATHER.key, "created_on", F.md5(WEATHER.payload).alias("payload_md5")
    )


def stream_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather history into a new table of typed hourly rows, and return it."""
    return HourlyFlattening.rebuilt_from(Folder(spark, data_dir)).hours().read()


def stream_feed_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both hourly histories, and return feed arrival times per location and day."""
    return FeedPairing.rebuilt_from(Folder(spark, data_dir)).pairs().read()
