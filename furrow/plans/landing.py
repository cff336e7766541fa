"""Load payloads into the landing zone, promote them to raw and clean up afterwards."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.feeds import FEEDS, SOIL, Feed
from furrow.functions.times import instant
from furrow.operators.joins import anti_join
from furrow.operators.payloads import payload_key_columns
from furrow.operators.rows import (
    split_by_arrival,
    filter_created_before,
    get_latest_per_key,
    union_all,
)
from furrow.session import run_concurrently
from furrow.sources.folder import Folder
from furrow.sources.stored import StoredTable
from furrow.zones import Zones


def get_latest_soil_payloads(payloads: DataFrame) -> DataFrame:
    """Return the latest payload for each field, regardless of its content."""
    return get_latest_per_key(payloads, ["field_id"], ["created_on"])


def upsert_soil_landing(payloads: DataFrame, zones: Zones) -> int:
    """Upsert each field's latest payload in a batch into the landing table.

    ``first_created_on`` preserves the arrival time of the first row inserted for the field.
    Returns the number of fields in landing.
    """
    landing = zones.landing[SOIL.table]
    payload_struct = F.struct(SOIL.payload, "created_on")
    existing = landing.read().select(
        "field_id", payload_struct.alias("old"), "first_created_on"
    )
    batch = get_latest_soil_payloads(payloads).select(
        "field_id", payload_struct.alias("new")
    )
    merged = existing.join(batch, "field_id", "full").select(
        "field_id",
        F.coalesce("new", "old").alias("current"),
        F.coalesce("first_created_on", "new.created_on").alias("first_created_on"),
    )
    return landing.replace(merged.select("field_id", "current.*", "first_created_on"))


def find_unpromoted_payloads(
    landed: DataFrame, feed: Feed, raw: StoredTable
) -> DataFrame:
    """Return the landed payloads whose key is not in raw.

    Raw rows below the minimum landed id are filtered out, which cannot change the result. Because
    ids increase over time, this lets the scan skip older files.
    """
    leading_key = F.col(feed.key[0])
    recent_raw = raw.read().filter(
        leading_key >= landed.agg(F.min(leading_key)).scalar()
    )
    return anti_join(landed, recent_raw, feed.key)


def promote_to_raw(
    landed: DataFrame, feed: Feed, zones: Zones, run_time: datetime
) -> int:
    """Append the unpromoted payloads to raw, unparsed, with ``created_on`` set to ``run_time``.

    Existing keys are skipped, so a field keeps the soil payload that was promoted first.
    """
    raw = zones.raw[feed.table]
    return raw.append(
        find_unpromoted_payloads(landed, feed, raw).withColumn(
            "created_on", instant(run_time)
        )
    )


def promote_landing(zones: Zones, run_time: datetime) -> None:
    """Promote the payloads in all three landing tables to raw."""

    def promote_feed(feed: Feed) -> int:
        return promote_to_raw(zones.landing[feed.table].read(), feed, zones, run_time)

    run_concurrently(zones.spark, promote_feed, FEEDS)


def clean_landing(zones: Zones, everything: bool = False) -> None:
    """Delete the landed payloads whose key is in raw, or all of them if ``everything`` is set."""

    def clean_feed(feed: Feed) -> None:
        landing = zones.landing[feed.table]
        if everything:
            landing.clear()
        else:
            landing.replace(
                find_unpromoted_payloads(landing.read(), feed, zones.raw[feed.table])
            )

    run_concurrently(zones.spark, clean_feed, FEEDS)


def read_zone_payloads(zone: Mapping[str, StoredTable]) -> DataFrame:
    """Read the payloads of all three feeds from the landing or raw zone into a common schema."""
    return union_all(
        zone[feed.table]
        .read()
        .select(
            *payload_key_columns(feed),
            "created_on",
            F.col(feed.payload).alias("payload")
        )
        for feed in FEEDS
    )


def soil_landing_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2025, 4, 15), datetime(2025, 6, 1)),
) -> DataFrame:
    """Replay the soil history into an empty landing table, batch by batch, and return it."""
    zones = Zones.fresh(spark)
    for batch in split_by_arrival(Folder(spark, data_dir)[SOIL.table], cutoffs):
        upsert_soil_landing(batch, zones)
    return zones.landing[SOIL.table].read()


def landing_to_raw(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 5, 1),
    second_run: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Rebuild raw from the landing history in two runs and return a checksum for each payload.

    The first run promotes payloads created before ``first_run``; the second promotes the rest.
    """
    tables = Folder(spark, data_dir)
    zones = Zones.fresh(spark)

    def replay_feed(feed: Feed) -> None:
        history = tables[feed.table]
        snapshots = {
            first_run: filter_created_before(history, first_run),
            second_run: history,
        }
        for run_time, landed in snapshots.items():
            promote_to_raw(
                get_latest_soil_payloads(landed) if feed is SOIL else landed,
                feed,
                zones,
                run_time,
            )

    run_concurrently(spark, replay_feed, FEEDS)
    return read_zone_payloads(zones.raw).select(
        "feed",
        "source_id",
        "meteo_landing_id",
        F.when(F.col("created_on") == instant(first_run), 1)
        .otherwise(2)
        .alias("run_number"),
        F.md5("payload").alias("payload_md5"),
    )
