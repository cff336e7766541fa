"""Tests for recovery from crashes, outages and out-of-order runs. Hosts and responses are fake."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from furrow.feeds import WEATHER
from furrow.plans.daily import run_day
from furrow.plans.ingest import ingest_hourly
from furrow.plans.repair import build_call_report, repair_day
from furrow.sources.folder import Folder
from furrow.sources.http import ThrottledCaller, HttpClient
from furrow.sources.journal import RESPONSES_PER_BATCH
from furrow.sources.services import HttpService, RecordedService
from tests.building import (
    make_df,
    make_soil_payload,
    make_temperature_payload,
    write_tables,
)
from tests.comparing import collect_sorted
from tests.stopping import SimulatedInterrupt, stopping_at

FIRST, SECOND = date(2025, 7, 1), date(2025, 7, 2)


def test_restart_skips_journaled_requests(spark, zones, tmp_path):
    log_path = tmp_path / "calls"
    journal = zones.journal(FIRST, WEATHER.name)
    log_path.touch()

    def logging_transport(url, headers, data, timeout):
        with log_path.open("a") as log_file:
            print(url, file=log_file)
        return 200, b"{}"

    def crash_after_two_batches(*request):
        if len(log_path.read_text().splitlines()) == 2 * RESPONSES_PER_BATCH:
            raise RuntimeError("power cut")
        return logging_transport(*request)

    locations_df = make_df(
        spark, "meteo_locations", [(n, "", f"POINT({n} 0)") for n in range(150)]
    )
    client = HttpClient(concurrency=1, transport=crash_after_two_batches)
    service = HttpService(
        "https://soil.example", "https://sky.example", "made-up-key", client
    )
    with pytest.raises(Exception, match="power cut"):
        ingest_hourly(locations_df, WEATHER, service, zones, FIRST, journal=journal)
    batch_sizes = [
        pq.read_metadata(file).num_rows for file in Path(journal).rglob("*.parquet")
    ]
    assert batch_sizes == [RESPONSES_PER_BATCH] * 2

    service = replace(service, client=replace(client, transport=logging_transport))
    assert (
        ingest_hourly(locations_df, WEATHER, service, zones, FIRST, journal=journal)
        == 150
    )
    requested_urls = log_path.read_text().splitlines()
    assert len(requested_urls) == len(set(requested_urls)) == 150


def test_backs_off_exponentially_while_rate_limited(monkeypatch):
    delays = []
    statuses = iter([429, 429, 429, 200, 503, 429, 200])
    monkeypatch.setattr("time.sleep", delays.append)
    caller = ThrottledCaller(
        HttpClient(backoff=20, transport=lambda *_: (next(statuses), b"")), {}
    )
    for _ in range(7):
        caller.send("https://sky.example", None)
    assert delays == [20, 40, 60, 20]


def test_repair_backfills_failed_requests_and_late_payloads_exactly_once(
    spark, zones, tmp_path
):
    responses = [
        ("weather", 1, FIRST, 200, make_temperature_payload("2025-06-30", 1, 2)),
        ("weather", 2, FIRST, 503, None),
        ("weather", 2, FIRST, 200, make_temperature_payload("2025-06-30", 4)),
        ("weather", 1, SECOND, 200, make_temperature_payload("2025-07-01", 8)),
        ("soil", 1, FIRST, 503, None),
        ("soil", 1, FIRST, 200, make_soil_payload(clay=[("0-5cm", 160)])),
    ]
    field = {
        "field_id": 7,
        "centroid_coordinates_wkt": "POINT(1 0)",
        "soil_grid_imported": False,
    }
    data_dir = write_tables(
        tmp_path / "data",
        meteo_locations=[
            (1, "", "POINT(1 0)"),
            (2, "", "POINT(2 0)"),
            (3, "", "nowhere"),
        ],
        farm_fields=[field],
        api_responses=[
            (n, feed, lon, 0, *rest) for n, (feed, lon, *rest) in enumerate(responses)
        ],
    )
    tables = Folder(spark, data_dir)
    service = RecordedService(tables["api_responses"])
    late_payloads = zones.audit["shut_out_payloads"]
    for run_date in (SECOND, FIRST):
        run_day(tables, service, zones, run_date)
    assert collect_sorted(late_payloads.read(), "feed", "source_id") == [("weather", 1)]

    with stopping_at("staging/hourly_meteo_data"), pytest.raises(SimulatedInterrupt):
        repair_day(tables, service, zones, FIRST)
    repair_day(tables, service, zones, FIRST)
    assert collect_sorted(
        build_call_report(zones).filter("feed <> 'soil_climate'")
    ) == [
        ("soil", 7, FIRST, 2, True, 1, 16),
        ("soil", 7, SECOND, 1, False, 0, None),
        ("weather", 1, FIRST, 1, True, 2, 3),
        ("weather", 1, SECOND, 1, True, 1, 8),
        ("weather", 2, FIRST, 2, True, 1, 4),
        ("weather", 2, SECOND, 1, False, 0, None),
    ]
    assert (
        late_payloads.read().isEmpty() and zones.landing["meteo_data"].read().isEmpty()
    )
