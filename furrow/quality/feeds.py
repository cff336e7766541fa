"""Web feed health checks: invalid payloads, schema drift, freshness and late arrivals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.feeds import FEEDS, HOURLY_FEEDS, Feed
from furrow.functions.documents import parse_document, extract_path
from furrow.functions.times import instant
from furrow.operators.joins import join_lookup
from furrow.operators.payloads import filter_valid_payloads, parse_payloads
from furrow.operators.rows import union_all
from furrow.plans.exploration import quarantine
from furrow.session import run_concurrently, materialize
from furrow.sources.folder import Folder
from furrow.zones import Zones


def summarise_deliveries(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return each payload's rejection reason, hour count and latest reading time, deduplicated."""
    is_valid = F.col("reason").isNull()
    return (
        parse_payloads(payloads, feed)
        .select(
            F.lit(feed.name).alias("feed"),
            *feed.key,
            "created_on",
            "reason",
            F.when(is_valid, F.array_size("readings"))
            .cast("bigint")
            .alias("hour_count"),
            F.when(is_valid, F.array_max("readings.meteo_time")).alias("last_time"),
        )
        .distinct()
    )


def count_payload_keys(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Count occurrences of each measure and value key, with first-seen and last-seen times."""
    document = parse_document(F.col(feed.payload))
    hours = extract_path(document, ".hours", "array<map<string, map<string, string>>>")
    values = (
        payloads.select("created_on", F.explode(hours).alias("hour"))
        .select("created_on", F.explode("hour").alias("measure", "values"))
        .select(
            "created_on", "measure", F.explode("values").alias("value_key", "value")
        )
    )
    key_stats = values.groupBy(
        F.lit(feed.name).alias("feed"), "measure", "value_key"
    ).agg(
        F.count("*").alias("occurrences"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("created_on").alias("first_seen"),
        F.max("created_on").alias("last_seen"),
    )
    is_loaded = F.col("measure").isin(*feed.columns) & (
        F.col("value_key") == feed.value_key
    )
    return key_stats.withColumn("is_loaded", is_loaded)


def find_day_watermark_losses(deliveries: DataFrame, load_hour: int = 9) -> DataFrame:
    """Find payloads that arrive after a load has already advanced the watermark to their date."""
    loadable = (
        filter_valid_payloads(deliveries)
        .filter(F.col("hour_count") > 0)
        .drop("reason", "last_time")
    )
    loadable = materialize(loadable).withColumn("day", F.col("created_on").cast("date"))
    is_before_load = F.hour("created_on") < load_hour
    watermark_days = loadable.filter(is_before_load).select("feed", "day").distinct()
    return join_lookup(
        loadable.filter(~is_before_load), watermark_days, ["feed", "day"], "left_semi"
    ).drop("day")


def check_freshness(
    locations: DataFrame, deliveries: DataFrame, as_of: date, grace_days: int = 2
) -> DataFrame:
    """Summarise deliveries per location and hourly feed, and flag those that are stale."""
    key_cols = ["meteo_location_id", "feed"]
    feeds = F.explode(F.lit([feed.name for feed in HOURLY_FEEDS])).alias("feed")
    delivery_stats = deliveries.groupBy(*key_cols).agg(
        F.count("*").alias("payloads"),
        F.count("reason").alias("bad_payloads"),
        F.max("created_on").alias("last_created_on"),
        F.max("last_time").alias("last_meteo_time"),
    )
    is_fresh = F.col("last_meteo_time") >= instant(as_of - timedelta(grace_days))
    return (
        locations.select("meteo_location_id", feeds)
        .join(delivery_stats, key_cols, "left")
        .fillna(0, ["payloads", "bad_payloads"])
        .withColumn("is_stale", ~F.coalesce(is_fresh, F.lit(False)))
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid historical payloads, and list them with their rejection reasons."""
    tables = Folder(spark, data_dir)
    zones = Zones.fresh(spark)

    def quarantine_invalid_payloads(feed: Feed) -> int:
        return quarantine(parse_payloads(tables.spread(feed.table), feed), feed, zones)

    run_concurrently(spark, quarantine_invalid_payloads, FEEDS)
    return (
        zones.audit["quarantine"]
        .read()
        .select("feed", "source_id", "created_on", "reason")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys found in the hourly feeds, including those that the loads ignore."""
    tables = Folder(spark, data_dir)
    return union_all(
        count_payload_keys(tables.spread(feed.table), feed) for feed in HOURLY_FEEDS
    )


def day_mark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payloads that a 09:00 load misses when it uses a date-only watermark."""
    return find_day_watermark_losses(
        _summarise_hourly_deliveries(Folder(spark, data_dir))
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Report the freshness of the weather and soil climate feeds for each location."""
    tables = Folder(spark, data_dir)
    return check_freshness(
        tables["meteo_locations"], _summarise_hourly_deliveries(tables), as_of
    )


def _summarise_hourly_deliveries(tables: Folder) -> DataFrame:
    return union_all(
        summarise_deliveries(tables.spread(feed.table), feed) for feed in HOURLY_FEEDS
    )
