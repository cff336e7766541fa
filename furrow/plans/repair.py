"""Backfill a day whose calls failed during an outage, or that was run out of order."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.feeds import FEEDS, SOIL, Feed
from furrow.functions.times import instant
from furrow.operators.joins import anti_join
from furrow.operators.loads import append_newer, read_created_on_day, full_refresh
from furrow.operators.rows import union_all
from furrow.plans import exploration, ingest
from furrow.plans.daily import CONTROL_MEASURES, LOAD_TIME, PROMOTION_TIME
from furrow.plans.landing import clean_landing, promote_to_raw
from furrow.session import run_concurrently, scratch_folder
from furrow.sources.folder import Source
from furrow.sources.services import Service
from furrow.zones import Zones

_CALL_KEY = ["feed", "source_id", "run_date"]


def repair_day(source: Source, service: Service, zones: Zones, run_date: date) -> None:
    """Retry the failed calls for ``run_date`` once and load all of that day's payloads to staging.

    Fields whose soil data has since been imported are skipped. New payloads are backdated to
    ``run_date`` and loaded regardless of the watermarks, together with the late arrivals in
    ``shut_out_payloads``. No payload is loaded twice.

    New failures are recorded last. A restart before that point counts as the same attempt and
    replays responses from its journal; a repair after that point starts a new attempt.
    """
    failed_calls = _read_failed_calls(zones).filter(F.col("run_date") == run_date)
    last_attempt_by_feed = dict(
        failed_calls.groupBy("feed").agg(F.max("attempt")).collect()
    )

    def retry_failed_calls(feed: Feed, work_dir: str) -> DataFrame:
        if feed is SOIL:
            fields = ingest.with_current_flags(source.extract("farm_fields"), zones)
            pending = ingest.filter_pending_fields(fields)
        else:
            pending = ingest.find_pending_locations(
                source.extract("meteo_locations"), feed, zones, run_date
            )
        requests = ingest.plan_requests(pending, feed, run_date)
        return ingest.fetch_with_retries(
            requests.join(failed_calls, ["feed", "source_id"], "left_semi"),
            service,
            run_date,
            f"{work_dir}/{feed.name}",
            first_attempt=last_attempt_by_feed.get(feed.name, 0) + 1,
            journal=zones.journal(run_date, feed.name),
        )

    with scratch_folder(zones.spark, "repair") as work_dir:

        def repair_feed(feed: Feed) -> DataFrame:
            outcomes = retry_failed_calls(feed, work_dir)
            ingest.land_responses(outcomes, feed, zones, run_date)
            _backfill_to_staging(feed, zones, run_date)
            return outcomes

        outcomes = run_concurrently(zones.spark, repair_feed, FEEDS)
        clean_landing(zones)
        late_payloads = zones.audit["shut_out_payloads"]
        late_payloads.replace(
            late_payloads.read().filter(F.col("created_on").cast("date") != run_date)
        )
        ingest.record_failed_calls(union_all(outcomes), zones, run_date)


def build_call_report(zones: Zones) -> DataFrame:
    """Report the call outcome and staged totals per feed, field or location, and run date.

    A call has ``succeeded`` if its payload is in raw. ``staged_rows`` is 0 and the control total
    ``value_sum`` is null for a failed call, and for an invalid or empty payload.
    """
    failures = (
        _read_failed_calls(zones)
        .groupBy(_CALL_KEY)
        .agg(F.max("attempt").alias("failures"))
    )
    calls = union_all(_read_successful_calls(feed, zones) for feed in FEEDS).join(
        failures, _CALL_KEY, "full"
    )
    calls = calls.fillna({"failures": 0, "succeeded": False, "staged_rows": 0})
    attempts = (F.col("failures") + F.col("succeeded").cast("int")).alias("attempts")
    return calls.select(*_CALL_KEY, attempts, "succeeded", "staged_rows", "value_sum")


def _read_failed_calls(zones: Zones) -> DataFrame:
    return zones.audit["failed_calls"].read().filter(F.col("reason") != "bad_point")


def _backfill_to_staging(feed: Feed, zones: Zones, run_date: date) -> None:
    """Backfill one day. Regular loads run first so no watermark advances past unloaded rows."""
    landed = (
        zones.landing[feed.table]
        .read()
        .filter(F.col("created_on") == instant(run_date))
    )
    promote_to_raw(landed, feed, zones, datetime.combine(run_date, PROMOTION_TIME))
    typed_table = zones.exploration[feed.typed_table]
    staging_table = zones.staging[feed.typed_table]
    if feed is SOIL:
        payloads = exploration.find_unprofiled_payloads(zones)
        exploration.load_soil_profiles(
            payloads, zones, datetime.combine(run_date, LOAD_TIME)
        )
        full_refresh(typed_table.read(), staging_table)
    else:
        exploration.backfill_hourly(feed, zones, run_date)
        append_newer(typed_table, staging_table)
        typed_rows = read_created_on_day(typed_table, run_date)
        staged_rows = read_created_on_day(staging_table, run_date)
        staging_table.append(anti_join(typed_rows, staged_rows, feed.key))


def _read_successful_calls(feed: Feed, zones: Zones) -> DataFrame:
    control_value = F.col(CONTROL_MEASURES[feed]).cast("decimal(18,6)")
    staged = zones.staging[feed.typed_table].read().groupBy(*feed.key)
    staged = staged.agg(
        F.count("*").alias("staged_rows"), F.sum(control_value).alias("value_sum")
    )
    payloads = zones.raw[feed.table].read().join(staged, list(feed.key), "left")
    return payloads.select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.source_column).alias("source_id"),
        F.col("created_on").cast("date").alias("run_date"),
        F.lit(True).alias("succeeded"),
        "staged_rows",
        "value_sum",
    )
