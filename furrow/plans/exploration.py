"""Load raw payloads into the typed soil and hourly tables of the exploration zone.

Invalid payloads are quarantined without blocking the rest, unless the load is ``strict``. The
quarantine is written before the typed rows, so an interrupted load is safe to rerun.
"""

from datetime import date, datetime, time
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from furrow.errors import BadDataError
from furrow.feeds import SOIL, SOIL_CLIMATE, WEATHER, Feed
from furrow.functions.times import local_time
from furrow.operators.joins import anti_join, filter_by_keys
from furrow.operators.loads import (
    read_created_on_day,
    insert_if_absent,
    read_after_watermark,
)
from furrow.operators.payloads import (
    flatten_hours,
    parse_payloads,
    payload_key_columns,
    get_quarantine_rows,
    pivot_soil_profiles,
)
from furrow.operators.rows import filter_created_before
from furrow.session import cached
from furrow.sources.folder import Folder
from furrow.sources.stored import StoredTable
from furrow.zones import Zones

FARM_TIME_ZONE = "Europe/Zagreb"

# Watermark used when an hourly table is empty.
INITIAL_HOURLY_WATERMARK = datetime(2000, 1, 1)


def quarantine(parsed: DataFrame, feed: Feed, zones: Zones) -> int:
    """Insert invalid payloads that are not yet quarantined and return the number inserted."""
    keys = ["feed", "source_id", "created_on" if feed is SOIL else "meteo_landing_id"]
    return insert_if_absent(
        get_quarantine_rows(parsed, feed), zones.audit["quarantine"], keys
    )


def find_unprofiled_payloads(zones: Zones) -> DataFrame:
    """Return raw soil payloads for fields with no profile, without shuffling the history."""
    raw = zones.raw[SOIL.table].read()
    profiles = zones.exploration[SOIL.typed_table].read()
    return filter_by_keys(
        raw, anti_join(raw.select("field_id").distinct(), profiles, ["field_id"])
    )


def load_soil_profiles(
    payloads: DataFrame,
    zones: Zones,
    run_time: datetime,
    strict: bool = False,
    time_zone: str = FARM_TIME_ZONE,
) -> int:
    """Append soil profiles for fields that have none and return the number of rows written.

    Fields that already have a profile are filtered out before parsing. ``run_time`` is in UTC and
    is converted to ``time_zone`` local time for ``created_on``.
    """
    target = zones.exploration[SOIL.typed_table]
    with cached(
        parse_payloads(anti_join(payloads, target.read(), ["field_id"]), SOIL)
    ) as parsed:
        _handle_invalid_payloads(parsed, SOIL, zones, strict)
        created_on = local_time(run_time, time_zone)
        return target.append(
            pivot_soil_profiles(parsed).withColumn("created_on", created_on)
        )


def load_hourly(
    payloads: DataFrame | StoredTable,
    feed: Feed,
    zones: Zones,
    strict: bool = False,
    mark_by: Literal["day", "instant"] = "day",
) -> int:
    """Load payloads newer than the hourly table's watermark and return the number of rows written.

    With ``mark_by="day"``, payloads that arrive on an already loaded day are left to
    `backfill_hourly`. With ``mark_by="instant"``, everything after the latest loaded ``created_on``
    is included. Hours are not deduplicated.
    """
    watermark = _get_hourly_watermark(feed, zones)
    if mark_by == "day":
        watermark = datetime.combine(watermark, time.max)
    return _append_hours(read_after_watermark(payloads, watermark), feed, zones, strict)


def record_late_payloads(feed: Feed, zones: Zones, day: date) -> int:
    """Record a day's late-arriving payloads in ``shut_out_payloads``; return the number added."""
    if _get_hourly_watermark(feed, zones).date() < day:
        return 0
    late_payloads = _find_unflattened_payloads(feed, zones, day).select(
        *payload_key_columns(feed), "created_on"
    )
    keys = ["feed", "source_id", "meteo_landing_id"]
    return insert_if_absent(late_payloads, zones.audit["shut_out_payloads"], keys)


def backfill_hourly(feed: Feed, zones: Zones, day: date) -> int:
    """Load a day's raw payloads that have no hourly rows yet, regardless of the watermark."""
    if _get_hourly_watermark(feed, zones).date() < day:
        return load_hourly(zones.raw[feed.table], feed, zones)
    return _append_hours(
        _find_unflattened_payloads(feed, zones, day), feed, zones, strict=False
    )


def soil_profile_load(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 3, 25, 9),
    second_run: datetime = datetime(2025, 7, 1, 9),
) -> DataFrame:
    """Rebuild the soil profile table from the payload history in two runs, and return it.

    The first run loads payloads created before its run date; the second adds the remaining fields.
    """
    history = Folder(spark, data_dir).spread(SOIL.table)
    zones = Zones.fresh(spark)
    cutoff = datetime.combine(first_run, time.min)
    load_soil_profiles(filter_created_before(history, cutoff), zones, first_run)
    load_soil_profiles(history, zones, second_run)
    return zones.exploration[SOIL.typed_table].read()


def hourly_weather_load(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2025, 5, 1, 9)
) -> DataFrame:
    """Rebuild the hourly weather table: load up to ``first_run``, then incrementally."""
    return _replay_hourly(Folder(spark, data_dir), WEATHER, first_run)


def hourly_soil_climate_load(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2025, 5, 1, 9)
) -> DataFrame:
    """Rebuild the hourly soil climate table: load up to ``first_run``, then incrementally."""
    return _replay_hourly(Folder(spark, data_dir), SOIL_CLIMATE, first_run)


def _replay_hourly(tables: Folder, feed: Feed, first_run: datetime) -> DataFrame:
    history = tables.spread(feed.table)
    zones = Zones.fresh(tables.spark)
    load_hourly(filter_created_before(history, first_run), feed, zones)
    load_hourly(history, feed, zones)
    return zones.exploration[feed.typed_table].read().select(*feed.hourly_schema)


def _get_hourly_watermark(feed: Feed, zones: Zones) -> datetime:
    return (
        zones.exploration[feed.typed_table].latest("created_on")
        or INITIAL_HOURLY_WATERMARK
    )


def _find_unflattened_payloads(feed: Feed, zones: Zones, day: date) -> DataFrame:
    tables = zones.raw[feed.table], zones.exploration[feed.typed_table]
    return anti_join(*(read_created_on_day(table, day) for table in tables), feed.key)


def _append_hours(payloads: DataFrame, feed: Feed, zones: Zones, strict: bool) -> int:
    with cached(parse_payloads(payloads, feed)) as parsed:
        _handle_invalid_payloads(parsed, feed, zones, strict)
        return zones.exploration[feed.typed_table].append(flatten_hours(parsed))


def _handle_invalid_payloads(
    parsed: DataFrame, feed: Feed, zones: Zones, strict: bool
) -> None:
    if not strict:
        quarantine(parsed, feed, zones)
    elif invalid_row := get_quarantine_rows(parsed, feed).drop("payload").first():
        raise BadDataError(f"A payload cannot be loaded: {invalid_row.asDict()}")
