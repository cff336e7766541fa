"""Call the web services for fields and locations, and write the unparsed responses to landing.

An invalid point or a failed call affects only its own field or location. Responses are materialized
before any downstream read, so neither a second action nor a lost executor repeats calls whose
result is already stored. With a ``journal`` folder, this also holds across restarts.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.feeds import HOURLY_FEEDS, SOIL, SOIL_CLIMATE, SOIL_DEPTHS, WEATHER, Feed
from furrow.functions.documents import parse_document
from furrow.functions.geometry import parse_point
from furrow.functions.times import EPOCH, instant
from furrow.operators.joins import anti_join
from furrow.operators.loads import insert_if_absent, upsert
from furrow.operators.rows import union_all
from furrow.plans.landing import upsert_soil_landing
from furrow.session import materialize, scratch_folder, new_work_path
from furrow.sources.folder import Folder
from furrow.sources.services import RecordedService, Service
from furrow.zones import Zones

logger = logging.getLogger(__name__)

# Dates covered by the recorded responses.
RECORDED_DATES = (date(2025, 7, 1), date(2025, 7, 2))

# Size of the landing id range reserved for each run date (a prime).
IDS_PER_DAY = 100_000_000_000_031

_FIELD_POINT = "centroid_coordinates_wkt"
_LOCATION_POINT = "meteo_coordinates_wkt"
_OUTCOME_COLUMNS = ["response_id", "status", "body", "attempt", "reason"]


def plan_requests(
    sites: DataFrame,
    feed: Feed,
    run_date: date,
    days_back: int = 1,
    depths: Sequence[str] = SOIL_DEPTHS,
) -> DataFrame:
    """Build one request per field (soil) or location; invalid points get null coordinates."""
    is_soil = feed is SOIL
    point = parse_point(F.col(_FIELD_POINT if is_soil else _LOCATION_POINT))
    parameters = {
        "measures": feed.requested,
        "depths": ",".join(depths) if is_soil else None,
        "value_key": feed.value_key,
        "start_date": (
            None if is_soil else (run_date - timedelta(days_back)).isoformat()
        ),
        "end_date": None if is_soil else run_date.isoformat(),
    }
    return sites.select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.source_column).alias("source_id"),
        F.lit(feed.endpoint).alias("endpoint"),
        point["lon"].alias("lon"),
        point["lat"].alias("lat"),
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in parameters.items()
        ),
    )


def fetch_once(
    requests: DataFrame,
    service: Service,
    run_date: date,
    attempt: int = 1,
    journal: str | None = None,
) -> DataFrame:
    """Send each request once, adding its response and a failure ``reason`` (null on success).

    Any valid JSON with a status below 400 counts as a success. Downstream loads validate the
    content after it has been persisted.
    """
    has_point = F.col("lon").isNotNull()
    responses = service.answer(requests.filter(has_point), run_date, attempt, journal)
    reason = (
        F.when(~has_point, "bad_point")
        .when(F.col("status").isNull(), "no_reply")
        .when(F.col("status") >= 400, "http_error")
        .when(parse_document(F.col("body")).isNull(), "bad_body")
    )
    outcomes = responses.unionByName(
        requests.filter(~has_point), allowMissingColumns=True
    )
    return outcomes.withColumns({"attempt": F.lit(attempt), "reason": reason})


def fetch_with_retries(
    requests: DataFrame,
    service: Service,
    run_date: date,
    work_dir: str,
    attempts: int = 1,
    first_attempt: int = 1,
    journal: str | None = None,
) -> DataFrame:
    """Send each request up to ``attempts`` times and return its final outcome.

    Each attempt's outcomes are materialized under ``work_dir``, and only the failed requests are
    retried.
    """
    final_outcomes = []
    last_attempt = first_attempt + attempts - 1
    for attempt in range(first_attempt, last_attempt + 1):
        fetched = fetch_once(
            requests, service, run_date, attempt, journal and f"{journal}/{attempt}"
        )
        outcomes = materialize(fetched, f"{work_dir}/attempt-{attempt}")
        should_retry = (
            F.col("reason").isNotNull()
            & F.col("lon").isNotNull()
            & F.lit(attempt < last_attempt)
        )
        final_outcomes.append(outcomes.filter(~should_retry))
        requests = outcomes.filter(should_retry).drop(*_OUTCOME_COLUMNS)
    return union_all(final_outcomes)


def with_current_flags(fields: DataFrame, zones: Zones) -> DataFrame:
    """Overlay ``soil_grid_imported`` with the flags that the jobs have stored since.

    Flags live in a table of the warehouse, so the operational table is only ever read.
    """
    stored_flags = (
        zones.audit["soil_flags"]
        .read()
        .withColumnRenamed("soil_grid_imported", "stored")
    )
    flag = F.coalesce("stored", "soil_grid_imported")
    flagged = fields.join(stored_flags, "field_id", "left").withColumn(
        "soil_grid_imported", flag
    )
    return flagged.select(*fields.columns)


def filter_pending_fields(fields: DataFrame) -> DataFrame:
    """Return the fields that still need soil data. Fields with a null flag are excluded."""
    return fields.filter(~F.col("soil_grid_imported"))


def ingest_soil(
    fields: DataFrame,
    service: Service,
    zones: Zones,
    run_date: date,
    attempts: int = 1,
    depths: Sequence[str] = SOIL_DEPTHS,
    flag_all_pending: bool = False,
    journal: str | None = None,
) -> None:
    """Fetch soil data for pending fields, upsert it into landing, then flag them as imported.

    Fields whose call failed stay pending, unless ``flag_all_pending`` is set to flag them too.
    """
    pending = filter_pending_fields(with_current_flags(fields, zones))
    requests = plan_requests(pending, SOIL, run_date, depths=depths)
    with scratch_folder(zones.spark, "soil-calls") as work_dir:
        outcomes = fetch_with_retries(
            requests, service, run_date, work_dir, attempts, journal=journal
        )
        record_failed_calls(outcomes, zones, run_date)
        land_responses(outcomes, SOIL, zones, run_date)
        if flag_all_pending:
            _flag_as_imported(outcomes, zones)


def ingest_hourly(
    locations: DataFrame,
    feed: Feed,
    service: Service,
    zones: Zones,
    run_date: date,
    attempts: int = 1,
    days_back: int = 1,
    journal: str | None = None,
) -> int:
    """Fetch an hourly feed per location, append the responses to landing and return their count.

    Locations whose payload for ``run_date`` is already in landing or raw are skipped.
    """
    requests = plan_requests(
        find_pending_locations(locations, feed, zones, run_date),
        feed,
        run_date,
        days_back,
    )
    with scratch_folder(zones.spark, "hourly-calls") as work_dir:
        outcomes = fetch_with_retries(
            requests, service, run_date, work_dir, attempts, journal=journal
        )
        record_failed_calls(outcomes, zones, run_date)
        return land_responses(outcomes, feed, zones, run_date)


def find_pending_locations(
    locations: DataFrame, feed: Feed, zones: Zones, run_date: date
) -> DataFrame:
    """Return the locations with no payload for ``run_date`` in either landing or raw."""
    landing = zones.landing[feed.table]
    raw = zones.raw[feed.table]
    ingested = landing.read().unionByName(raw.read_since(run_date))
    return anti_join(_with_landing_id(locations, run_date), ingested, feed.key)


def land_responses(
    outcomes: DataFrame, feed: Feed, zones: Zones, run_date: date
) -> int:
    """Write the successful responses to landing and return the number of rows written.

    Soil flags are written last, so an interrupted run may repeat a request but never loses a payload.
    """
    succeeded = outcomes.filter(F.col("reason").isNull())
    payloads = succeeded.select(
        F.col("source_id").alias(feed.source_column),
        F.col("body").alias(feed.payload),
        instant(run_date).alias("created_on"),
    )
    if feed is not SOIL:
        return zones.landing[feed.table].append(_with_landing_id(payloads, run_date))
    written_count = upsert_soil_landing(payloads, zones)
    _flag_as_imported(succeeded, zones)
    return written_count


def record_failed_calls(outcomes: DataFrame, zones: Zones, run_date: date) -> None:
    """Record the failed outcomes in ``failed_calls``, once per attempt."""
    failed = outcomes.filter(F.col("reason").isNotNull()).withColumn(
        "run_date", F.lit(run_date)
    )
    key = ["feed", "source_id", "run_date", "attempt"]
    if count := insert_if_absent(failed, zones.audit["failed_calls"], key):
        logger.info(
            "%s: %d requests failed and are listed in failed_calls", run_date, count
        )


def make_landing_id(location_id: Column, run_date: date) -> Column:
    """Build a deterministic payload id from a location and run date.

    No sequence is needed. Ids increase with the date, so later jobs can skip old raw files by id range.
    """
    day_offset = (run_date - EPOCH.date()).days * IDS_PER_DAY
    return day_offset + F.pmod(location_id, F.lit(IDS_PER_DAY))


def point_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request coordinates of every field and weather location."""
    tables = Folder(spark, data_dir)
    point_sources = [
        ("field", "farm_fields", "field_id", _FIELD_POINT),
        ("location", "meteo_locations", "meteo_location_id", _LOCATION_POINT),
    ]
    points = union_all(
        tables[table].select(
            F.lit(kind).alias("source_kind"),
            F.col(key).alias("source_id"),
            parse_point(F.col(wkt_column)).alias("point"),
        )
        for kind, table, key, wkt_column in point_sources
    )
    is_valid = F.col("point").isNotNull().alias("is_valid")
    return points.select("source_kind", "source_id", is_valid, "point.*")


def request_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RECORDED_DATES[0],
    days_back: int = 1,
    depths: Sequence[str] = SOIL_DEPTHS,
) -> DataFrame:
    """Return one day's requests to the three services, without hosts or API keys."""
    requests = _plan_daily_requests(
        Folder(spark, data_dir), run_date, days_back, depths
    )
    return requests.filter(F.col("lon").isNotNull())


def ingest_rejects(
    spark: SparkSession, data_dir: str, run_date: date = RECORDED_DATES[0]
) -> DataFrame:
    """Return the fields and locations with no payload on a recorded day, and the failure reason."""
    tables = Folder(spark, data_dir)
    service = RecordedService(tables["api_responses"])
    outcomes = fetch_once(_plan_daily_requests(tables, run_date), service, run_date)
    failed = outcomes.filter(F.col("reason").isNotNull())
    return failed.select("feed", "source_id", "reason", "status")


def ingest_retry(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RECORDED_DATES[0],
    attempts: int = 2,
) -> DataFrame:
    """Replay a recorded day with retries and return the final outcome of each call."""
    service = RecordedService(Folder(spark, data_dir)["api_responses"])
    requests = request_plan(spark, data_dir, run_date)
    return fetch_with_retries(
        requests, service, run_date, new_work_path(spark, "calls"), attempts
    ).select(
        "feed",
        "source_id",
        F.col("attempt").alias("attempts"),
        F.col("reason").isNull().alias("succeeded"),
        "response_id",
        "status",
    )


def weather_ingest(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RECORDED_DATES
) -> DataFrame:
    """Ingest recorded weather responses day by day and return the landing table."""
    return _land_recorded(Folder(spark, data_dir), WEATHER, run_dates)


def soil_climate_ingest(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RECORDED_DATES
) -> DataFrame:
    """Ingest recorded soil moisture and temperature day by day and return the landing table."""
    return _land_recorded(Folder(spark, data_dir), SOIL_CLIMATE, run_dates)


def _land_recorded(tables: Folder, feed: Feed, run_dates: Sequence[date]) -> DataFrame:
    zones = Zones.fresh(tables.spark)
    service = RecordedService(tables["api_responses"])
    for run_date in run_dates:
        ingest_hourly(tables["meteo_locations"], feed, service, zones, run_date)
    landed = zones.landing[feed.table].read()
    landing_date = F.col("created_on").cast("date").alias("run_date")
    return landed.select(*feed.key, landing_date, feed.payload)


def _plan_daily_requests(
    tables: Folder,
    run_date: date,
    days_back: int = 1,
    depths: Sequence[str] = SOIL_DEPTHS,
) -> DataFrame:
    sites_by_feed = dict.fromkeys(HOURLY_FEEDS, tables["meteo_locations"])
    sites_by_feed[SOIL] = filter_pending_fields(tables["farm_fields"])
    return union_all(
        plan_requests(sites, feed, run_date, days_back, depths)
        for feed, sites in sites_by_feed.items()
    )


def _with_landing_id(df: DataFrame, run_date: date) -> DataFrame:
    return df.withColumn(
        "meteo_landing_id", make_landing_id(F.col("meteo_location_id"), run_date)
    )


def _flag_as_imported(outcomes: DataFrame, zones: Zones) -> None:
    flags = outcomes.selectExpr("source_id AS field_id", "true AS soil_grid_imported")
    upsert(flags, zones.audit["soil_flags"], ["field_id"])
