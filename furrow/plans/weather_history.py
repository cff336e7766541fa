"""Deduplicate the weather history by location and hour, and compact it into daily payloads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.feeds import WEATHER, Feed
from furrow.operators.loads import merge
from furrow.operators.payloads import (
    READING_KEY,
    flatten_hours,
    get_latest_readings,
    parse_payloads,
)
from furrow.operators.rows import split_by_arrival, union_all
from furrow.session import run_concurrently, materialize, new_work_path
from furrow.sources.folder import Folder
from furrow.sources.stored import TimePartitioning, StoredTable


def readings_table(spark: SparkSession, path: str, feed: Feed = WEATHER) -> StoredTable:
    """Return a table for the latest reading per location and hour, with its ranking columns."""
    return StoredTable(
        spark, path, feed.ranked_schema, TimePartitioning("meteo_time", "month")
    )


def merge_readings(readings: DataFrame, target: StoredTable) -> None:
    """Upsert readings into a `readings_table`, rewriting only the affected monthly partitions.

    The latest reading is kept, whether existing or incoming, so batches can be replayed or arrive
    out of order.
    """
    merge(
        readings,
        target,
        lambda existing, incoming: get_latest_readings(existing.unionByName(incoming)),
    )


def build_merge_report(
    batch: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count inserted, updated, unchanged and total post-merge rows per location in a batch."""
    values = F.struct(*WEATHER.measures)
    compared = batch.select(*READING_KEY, values.alias("new")).join(
        before.select(*READING_KEY, values.alias("old")), READING_KEY, "left"
    )
    changes = compared.groupBy("meteo_location_id").agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old") != F.col("new")).alias("updated"),
        F.count_if(F.col("old") == F.col("new")).alias("unchanged"),
    )
    row_counts = after.groupBy("meteo_location_id").agg(
        F.count("*").alias("rows_after")
    )
    return changes.join(row_counts, "meteo_location_id")


def compact_payloads(readings: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Serialize readings to the service's JSON format, one payload per location and day."""
    iso_time = F.replace(F.col("meteo_time").cast("string"), F.lit(" "), F.lit("T"))
    measures = [
        F.when(
            F.col(column).isNotNull(), F.struct(F.col(column).alias(feed.value_key))
        ).alias(key)
        for key, column in feed.columns.items()
    ]
    hour_struct = F.struct(F.concat(iso_time, F.lit("+00:00")).alias("time"), *measures)
    hours = F.sort_array(F.collect_list(hour_struct)).alias("hours")
    day = F.col("meteo_time").cast("date").alias("weather_date")
    return readings.groupBy("meteo_location_id", day).agg(
        F.count("*").alias("hour_count"),
        F.to_json(F.struct(hours), {"ignoreNullFields": "true"}).alias("payload"),
    )


def weather_hourly_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2025, 4, 15), datetime(2025, 6, 1)),
) -> DataFrame:
    """Merge the weather history into a new table in batches, and report the changes per batch."""
    target = readings_table(spark, new_work_path(spark, "weather-readings"))

    def extract_latest_readings(payloads: DataFrame) -> DataFrame:
        return materialize(
            get_latest_readings(flatten_hours(parse_payloads(payloads, WEATHER)))
        )

    history = Folder(spark, data_dir).spread(WEATHER.table)
    reports = []
    batches = run_concurrently(
        spark, extract_latest_readings, split_by_arrival(history, cutoffs)
    )
    for batch_number, batch in enumerate(batches, 1):
        before = target.read(target.periods_of(batch))
        merge_readings(batch, target)
        report = build_merge_report(batch, before, target.read())
        reports.append(report.select(F.lit(batch_number).alias("batch_number"), "*"))
    return union_all(reports)


def weather_payload_compaction(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Compact overlapping weather payloads into deduplicated daily payloads in a new folder."""
    parsed = parse_payloads(Folder(spark, data_dir).spread(WEATHER.table), WEATHER)
    compacted = compact_payloads(get_latest_readings(flatten_hours(parsed)))
    return materialize(
        compacted, output_folder or new_work_path(spark, "compacted-weather")
    )
