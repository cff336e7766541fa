"""Tests for API ingestion into the landing zone, using fake hosts, API keys and responses."""

import json
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import parse_qs, urlsplit

import pytest

from furrow.feeds import SOIL, SOIL_CLIMATE, WEATHER
from furrow.operators.rows import union_all
from furrow.plans.ingest import (
    fetch_once,
    fetch_with_retries,
    ingest_hourly,
    ingest_soil,
    plan_requests,
    with_current_flags,
)
from furrow.plans.landing import clean_landing, promote_landing
from furrow.sources.http import HttpClient
from furrow.sources.services import HttpService, RecordedService
from tests.building import parse_ts, make_df
from tests.comparing import get_physical_plan, collect_sorted

DAY = date(2025, 7, 1)


@dataclass
class SpyService:
    """Replay recorded responses and track the source IDs requested in each call."""

    recorded: RecordedService
    asked: list = field(default_factory=list)

    def answer(self, requests, run_date, attempt, journal):
        self.asked.append(
            [source_id for (source_id,) in collect_sorted(requests, "source_id")]
        )
        return self.recorded.answer(requests, run_date, attempt, journal)


def make_spy_service(spark, feed) -> SpyService:
    """Build a spy where point 1 succeeds, point 2 succeeds on retry, and the rest always fail."""
    responses = [
        (1, 200, "[]"),
        (2, 503, "{}"),
        (2, 200, "{}"),
        (3, 200, "<html>"),
        (4, None, None),
    ]
    rows = [
        (n, feed.name, float(lon), 0.0, DAY, *response)
        for n, (lon, *response) in enumerate(responses)
    ]
    return SpyService(RecordedService(make_df(spark, "api_responses", rows)))


@pytest.fixture
def locations(spark):
    points = [f"POINT({lon} 0)" for lon in (1, 2, 3, 4, 5)] + [
        "POINT(1,0)",
        "POINT(1.0 -0)",
    ]
    return make_df(
        spark, "meteo_locations", [(n, "", point) for n, point in enumerate(points, 1)]
    )


@pytest.fixture
def fields(spark):
    states = [(1, 1, False), (2, 2, False), (3, 1, None), (4, 1, True)]
    rows = [
        {
            "field_id": n,
            "centroid_coordinates_wkt": f"POINT({lon} 0)",
            "soil_grid_imported": flag,
        }
        for n, lon, flag in states
    ]
    return make_df(spark, "farm_fields", rows)


def test_failures_are_isolated_per_location(spark, zones, locations):
    assert (
        ingest_hourly(locations, WEATHER, make_spy_service(spark, WEATHER), zones, DAY)
        == 2
    )
    landing_df = zones.landing["meteo_data"].read()
    assert collect_sorted(landing_df, "meteo_location_id", "meteo_data") == [
        (1, "[]"),
        (7, "[]"),
    ]
    assert collect_sorted(
        zones.audit["failed_calls"].read(), "source_id", "reason", "status"
    ) == [
        (2, "http_error", 503),
        (3, "bad_body", 200),
        (4, "no_reply", None),
        (5, "no_reply", None),
        (6, "bad_point", None),
    ]


def test_rerunning_a_date_is_idempotent_even_after_cleanup(spark, zones, locations):
    service = make_spy_service(spark, SOIL_CLIMATE)
    ingested_counts = [
        ingest_hourly(locations, SOIL_CLIMATE, service, zones, DAY) for _ in range(2)
    ]
    promote_landing(zones, parse_ts("2025-07-01 08:00"))
    clean_landing(zones)
    ingested_counts.append(ingest_hourly(locations, SOIL_CLIMATE, service, zones, DAY))
    assert ingested_counts == [2, 0, 0]
    assert service.asked[1:] == [[2, 3, 4, 5]] * 2
    assert zones.audit["failed_calls"].read().count() == 5


def test_retries_only_failed_requests(spark, tmp_path, locations):
    service = make_spy_service(spark, WEATHER)
    requests_df = plan_requests(locations, WEATHER, DAY)
    outcomes_df = fetch_with_retries(
        requests_df, service, DAY, str(tmp_path), attempts=3
    )
    assert service.asked == [[1, 2, 3, 4, 5, 7], [2, 3, 4, 5], [3, 4, 5]]
    succeeded_df = outcomes_df.filter("reason IS NULL")
    assert collect_sorted(succeeded_df, "source_id", "attempt") == [
        (1, 1),
        (2, 2),
        (7, 1),
    ]
    assert outcomes_df.count() == 7


@pytest.mark.parametrize("flag_all, still_pending", [(False, [2]), (True, [])])
def test_soil_ingestion_updates_import_flags(
    spark, zones, fields, flag_all, still_pending
):
    service = make_spy_service(spark, SOIL)
    for _ in range(2):
        ingest_soil(fields, service, zones, DAY, flag_all_pending=flag_all)
    assert service.asked == [[1, 2], still_pending]
    flags = collect_sorted(
        with_current_flags(fields, zones), "field_id", "soil_grid_imported"
    )
    assert flags == [(1, True), (2, flag_all), (3, None), (4, True)]
    assert collect_sorted(
        zones.landing["soil_data"].read(), "field_id", "soil_grid_data"
    ) == [(1, "[]")]


def test_http_requests_send_query_params_without_leaking_api_key(spark, fields):
    def echo_transport(url, headers, data, timeout):
        if "lon=2&" in url:
            raise TimeoutError
        return (
            200,
            json.dumps([url, headers.get("Authorization") == "made-up-key"]).encode(),
        )

    client = HttpClient(concurrency=2, transport=echo_transport)
    service = HttpService(
        "https://soil.example/v2/", "https://sky.example", "made-up-key", client
    )
    location_df = make_df(spark, "meteo_locations", [(9, "", "POINT(-0.0001 45.5)")])
    request_dfs = [plan_requests(fields, SOIL, DAY, depths=["0-5cm", "5-15cm"])]
    request_dfs += [plan_requests(location_df, WEATHER, DAY, days_back=3)]
    outcomes_df = fetch_once(union_all(request_dfs), service, DAY)
    rows = collect_sorted(outcomes_df, "source_id", "reason", "body")
    reasons = {source_id: reason for source_id, reason, _ in rows}
    assert reasons == {1: None, 2: "no_reply", 3: None, 4: None, 9: None}
    assert "made-up-key" not in get_physical_plan(outcomes_df) + repr(
        collect_sorted(outcomes_df)
    ) + repr(service)
    assert "Broadcast" not in get_physical_plan(outcomes_df)

    soil_url, soil_has_key = json.loads(rows[0][2])
    weather_url, weather_has_key = json.loads(rows[-1][2])
    assert weather_has_key and not soil_has_key
    assert soil_url.startswith("https://soil.example/v2/properties/query?")
    assert parse_qs(urlsplit(soil_url).query) == {
        "lon": ["1"],
        "lat": ["0"],
        "property": SOIL.requested.split(","),
        "depth": ["0-5cm", "5-15cm"],
        "value": ["mean"],
    }
    assert weather_url.startswith("https://sky.example/weather/point?")
    assert parse_qs(urlsplit(weather_url).query) == {
        "lat": ["45.5"],
        "lng": ["-0.0001"],
        "params": [WEATHER.requested],
        "start": ["2025-06-28"],
        "end": ["2025-07-01"],
        "source": ["sg"],
    }
