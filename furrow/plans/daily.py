"""Daily pipeline from the operational tables and web services to warehouse staging."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import partial
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.feeds import FEEDS, SOIL, SOIL_CLIMATE, WEATHER, Feed
from furrow.operators.rows import union_all
from furrow.plans.exploration import (
    record_late_payloads,
    load_hourly,
    load_soil_profiles,
    find_unprofiled_payloads,
)
from furrow.plans.ingest import RECORDED_DATES, ingest_hourly, ingest_soil
from furrow.plans.landing import clean_landing, promote_landing
from furrow.plans.master_data import extract_master_data, sync_master_data
from furrow.plans.staging import increment_staging, refresh_staging
from furrow.session import run_concurrently, create_literal_df
from furrow.sources.folder import Folder, Source
from furrow.sources.services import RecordedService, Service
from furrow.zones import Zones

logger = logging.getLogger(__name__)

# UTC times of day used to timestamp raw payloads and soil profiles.
PROMOTION_TIME = time(8)
LOAD_TIME = time(9)

# The measure summed as each feed's control total when reconciling a load.
CONTROL_MEASURES = {
    SOIL: "clay",
    WEATHER: "air_temperature",
    SOIL_CLIMATE: "soil_temperature",
}

Stages = dict[str, Callable[[], object]]


def run_day(
    source: Source,
    service: Service,
    zones: Zones,
    run_date: date,
    max_attempts: int = 1,
    strict: bool = False,
) -> None:
    """Run every stage that has not yet succeeded for ``run_date``.

    Each outcome is recorded in ``stage_outcomes``. A failure ends the run once the other stages in
    its phase finish. To resume, call this again with the same date; all state is in the stored
    tables. ``max_attempts`` limits the attempts per service call. With ``strict``, an overlong name
    or an invalid payload fails its stage instead of being quarantined.

    Failed service calls and late payloads behind a later day's watermark do not fail a stage. Both
    are recorded in the audit zone, and `repair_day` recovers them.
    """
    spark = zones.spark
    audit_log = zones.audit["stage_outcomes"]
    prior_outcomes = audit_log.read().filter(F.col("run_date") == run_date).collect()
    run_attempt = max((row.attempt for row in prior_outcomes), default=0) + 1
    succeeded = {row.stage for row in prior_outcomes if row.outcome == "succeeded"}

    def run_stage(stages: Stages, name: str) -> None:
        start_time = monotonic()
        outcome = "failed"
        detail = None
        try:
            stages[name]()
            outcome = "succeeded"
        except Exception as error:
            detail = f"{type(error).__name__}: {error}"
            raise
        finally:
            logger.info("%s, attempt %d: %s %s", run_date, run_attempt, name, outcome)
            row = (
                run_date,
                run_attempt,
                name,
                outcome,
                detail,
                monotonic() - start_time,
            )
            audit_log.append(create_literal_df(spark, [row], audit_log.schema))

    for stages in _build_phases(source, service, zones, run_date, max_attempts, strict):
        run_concurrently(
            spark,
            partial(run_stage, stages),
            [name for name in stages if name not in succeeded],
        )


def reconcile_zones(zones: Zones) -> DataFrame:
    """Count rows and distinct fields or locations per feed in each of the four zones."""
    tables = {}
    for feed in FEEDS:
        tables["landing", feed] = zones.landing[feed.table]
        tables["raw", feed] = zones.raw[feed.table]
        tables["exploration", feed] = zones.exploration[feed.typed_table]
        tables["staging", feed] = zones.staging[feed.typed_table]
    all_rows = union_all(
        table.read().select(
            F.lit(zone).alias("zone"),
            F.lit(feed.name).alias("feed"),
            F.col(feed.source_column).alias("source_id"),
        )
        for (zone, feed), table in tables.items()
    )
    counts = all_rows.groupBy("zone", "feed").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_id").alias("source_count"),
    )
    zone_feeds = [(zone, feed.name) for zone, feed in tables]
    zone_feeds_df = create_literal_df(
        zones.spark, zone_feeds, {"zone": "string", "feed": "string"}
    )
    return zone_feeds_df.join(counts, ["zone", "feed"], "left").fillna(0)


def compute_staging_totals(zones: Zones) -> DataFrame:
    """Return the staged row count, time range and control total per feed and field or location."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    staged = union_all(
        zones.staging[feed.typed_table]
        .read()
        .select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.source_column).alias("source_id"),
            (null_timestamp if feed is SOIL else F.col("meteo_time")).alias("time"),
            F.col(measure).cast("decimal(18,6)").alias("value"),
        )
        for feed, measure in CONTROL_MEASURES.items()
    )
    return staged.groupBy("feed", "source_id").agg(
        F.count("*").alias("staged_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("value").alias("value_sum"),
    )


def daily_run(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RECORDED_DATES
) -> DataFrame:
    """Replay the recorded days into new zones and return the staging control totals."""
    tables = Folder(spark, data_dir)
    zones = Zones.fresh(spark)
    for run_date in run_dates:
        run_day(tables, RecordedService(tables["api_responses"]), zones, run_date)
    return compute_staging_totals(zones)


def _build_phases(
    source: Source,
    service: Service,
    zones: Zones,
    run_date: date,
    max_attempts: int,
    strict: bool,
) -> list[Stages]:
    """Return the phases in execution order. Stages in a phase do not read each other's output."""
    promoted_at, loaded_at = (
        datetime.combine(run_date, t) for t in (PROMOTION_TIME, LOAD_TIME)
    )

    def sync() -> None:
        sync_master_data(extract_master_data(zones.spark, source), zones, strict)

    def ingest(feed: Feed) -> None:
        options = {
            "attempts": max_attempts,
            "journal": zones.journal(run_date, feed.name),
        }
        if feed is SOIL:
            ingest_soil(
                source.extract("farm_fields"), service, zones, run_date, **options
            )
        else:
            locations = source.extract("meteo_locations")
            ingest_hourly(locations, feed, service, zones, run_date, **options)

    def load(feed: Feed) -> None:
        if feed is SOIL:
            load_soil_profiles(
                find_unprofiled_payloads(zones), zones, loaded_at, strict
            )
        else:
            if late_count := record_late_payloads(feed, zones, run_date):
                logger.warning(
                    "%s needs a repair: %d payloads are shut out", run_date, late_count
                )
            load_hourly(zones.raw[feed.table], feed, zones, strict)

    ingest_stages = {f"ingest_{feed.name}": partial(ingest, feed) for feed in FEEDS}
    return [
        {"sync_master_data": sync, **ingest_stages},
        {"promote_landing": partial(promote_landing, zones, promoted_at)},
        {f"load_{feed.name}": partial(load, feed) for feed in FEEDS},
        {"refresh_staging": partial(refresh_staging, zones)},
        {"increment_staging": partial(increment_staging, zones)},
        {"clean_landing": partial(clean_landing, zones)},
    ]
