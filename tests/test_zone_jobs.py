"""Tests for the zone jobs: master data sync, promotion, typed loads, staging and the daily run."""

from datetime import date

import pytest

from furrow.errors import BadDataError
from furrow.feeds import WEATHER
from furrow.operators.payloads import flatten_hours, get_latest_readings, parse_payloads
from furrow.plans.daily import reconcile_zones, run_day
from furrow.plans.exploration import load_hourly, load_soil_profiles
from furrow.plans.landing import (
    clean_landing,
    promote_landing,
    read_zone_payloads,
    upsert_soil_landing,
)
from furrow.plans.master_data import sync_master_data
from furrow.plans.staging import stage_tasks
from furrow.plans.weather_history import (
    merge_readings,
    readings_table,
    weather_payload_compaction,
)
from furrow.sources.folder import Folder
from furrow.sources.services import RecordedService
from furrow.sources.stored import StoredTable
from furrow.zones import Zones
from tests.building import (
    parse_ts,
    make_df,
    hour,
    make_hourly_payload,
    make_soil_payload,
    make_temperature_payload,
    write_tables,
)
from tests.comparing import get_physical_plan, collect_sorted
from tests.stopping import SimulatedInterrupt, stopping_at


def test_master_data_is_insert_only_and_rejects_overlong_names(spark, zones, tmp_path):
    code_rows = [
        (1, "measurement_units", "🌾" * 10),
        (2, "measurement_units", "kg" + " " * 9),
    ]
    code_rows += [(1, "crops", None), (1, "unknown_list", "x" * 200)]
    old_agents = [(1, 1, "old"), (2, 1, "gone")]
    new_agents = [(1, 1, "new"), (3, 1, "added")]
    old_dir = write_tables(tmp_path / "first", code_lists=code_rows, agents=old_agents)
    new_dir = write_tables(tmp_path / "later", code_lists=code_rows, agents=new_agents)

    with pytest.raises(BadDataError, match="measurement_units"):
        sync_master_data(Folder(spark, old_dir), zones, strict=True)
    assert not (tmp_path / "zones").exists()

    reports = [
        sync_master_data(Folder(spark, path), zones)
        for path in (old_dir, new_dir, new_dir)
    ]
    assert [report["agents"].inserted for report in reports] == [2, 1, 0]
    assert [report["measurement_units"] for report in reports] == [
        (1, 1),
        (0, 1),
        (0, 1),
    ]
    assert reports[0]["crops"] == (1, 0) and len(reports[0]) == 13
    agents_df = zones.exploration["agents"].read()
    assert collect_sorted(agents_df, "agent_id", "agent_name") == [
        (1, "old"),
        (2, "gone"),
        (3, "added"),
    ]
    assert collect_sorted(
        zones.audit["rejected_rows"].read(), "table_name", "row_id", "reason"
    ) == [("measurement_units", 2, "name has 11 of 10 characters")]


@pytest.fixture
def sync(spark, zones, tmp_path_factory):
    """Sync the given master tables, with the others empty, and return insert counts per table."""

    def run_sync(**tables) -> dict[str, int]:
        source_dir = write_tables(tmp_path_factory.mktemp("source"), **tables)
        report = sync_master_data(Folder(spark, source_dir), zones)
        return {name: report[name].inserted for name in tables}

    return run_sync


def make_task_rows(*entries: tuple) -> list[dict]:
    """Build task rows from ``(field_task_id, created_on)`` pairs."""
    return [{"field_task_id": task_id, "created_on": time} for task_id, time in entries]


def test_sync_avoids_full_row_shuffle_and_prunes_older_tasks(sync, monkeypatch):
    original_append = StoredTable.append
    written_dfs = {}
    plans = []

    def spy_append(table, df):
        written_dfs[table.path.rpartition("/")[2]] = df
        return original_append(table, df)

    monkeypatch.setattr(StoredTable, "append", spy_append)
    fields = [(1,), (2,)]
    tasks = make_task_rows((1, "2024-05-09"), (2, "2025-03-09"))
    for row_count in (1, 2):
        insert_counts = sync(
            farm_fields=fields[:row_count], field_tasks=tasks[:row_count]
        )
        assert insert_counts == {"farm_fields": 1, "field_tasks": 1}
        plans.append(
            {name: get_physical_plan(written_dfs[name]) for name in insert_counts}
        )
    assert plans[0]["field_tasks"].count("ReadSchema") == 1
    assert not any("hashpartitioning" in plan for plan in plans[1].values())
    assert "GreaterThanOrEqual(created_on,2025-03-01" in plans[1]["field_tasks"]


def test_sync_inserts_backdated_undated_and_duplicate_rows_but_skips_null_task_ids(
    sync, zones
):
    fields = [(1,), (1,), (None,)]
    tasks = make_task_rows((5, "2025-01-01"), (None, "2025-01-01"))
    sync(farm_fields=fields, field_tasks=tasks * 2)
    batches = [
        (
            [(2,), (2,)],
            [(5, "2025-06-01"), (1, "1999-12-31 23:59"), *[(6, "2025-06-01")] * 2],
        ),
        ([], [(7, None), (None, None)]),
        ([], []),
    ]
    insert_counts = []
    for new_fields, new_tasks in batches:
        fields = fields + new_fields
        tasks = tasks + make_task_rows(*new_tasks)
        insert_counts.append(
            tuple(sync(farm_fields=fields, field_tasks=tasks).values())
        )
    assert insert_counts == [(3, 3), (1, 1), (1, 0)]
    synced_ids = collect_sorted(
        zones.exploration["field_tasks"].read(), "field_task_id"
    )
    assert synced_ids == [(1,), (5,), (5,), (6,), (6,), (7,)]


def test_landing_keeps_latest_soil_payload_and_raw_keeps_first_promoted(spark, zones):
    for day, payloads in enumerate([["older", "first"], [None]], 1):
        rows = [
            (1, payload, parse_ts(f"2025-03-0{day} 0{n}:00"))
            for n, payload in enumerate(payloads)
        ]
        upsert_soil_landing(make_df(spark, "soil_data", rows), zones)
        promote_landing(zones, parse_ts(f"2025-03-0{day} 08:00"))
    landing_df = zones.landing["soil_data"].read()
    assert collect_sorted(landing_df) == [
        (1, None, parse_ts("2025-03-02"), parse_ts("2025-03-01 01:00"))
    ]
    assert collect_sorted(zones.raw["soil_data"].read()) == [
        (1, "first", parse_ts("2025-03-01 08:00"))
    ]


def test_cleanup_retains_unpromoted_payloads(spark, zones):
    landing_table = zones.landing["meteo_data"]
    landing_table.append(make_df(spark, "meteo_data", [(5, 1, "a", "2025-03-01")] * 2))
    promote_landing(zones, parse_ts("2025-03-01 08:00"))
    promote_landing(zones, parse_ts("2025-03-01 09:00"))
    landing_table.append(make_df(spark, "meteo_data", [(5, 2, "b", "2025-03-02")]))
    clean_landing(zones)
    assert collect_sorted(read_zone_payloads(zones.landing), "payload") == [("b",)]
    clean_landing(zones, everything=True)
    assert collect_sorted(read_zone_payloads(zones.landing)) == []
    assert collect_sorted(read_zone_payloads(zones.raw), "payload") == [("a",), ("a",)]


def test_soil_load_skips_existing_fields_and_quarantines_invalid_payloads_once(
    spark, zones
):
    old_rows = [
        (1, make_soil_payload(clay=[("0-5cm", 100)]), "2025-01-01"),
        *[(2, "{", "2025-01-01")] * 2,
    ]
    new_rows = [
        (n, make_soil_payload(clay=[("5-15cm", 200)]), "2025-07-01") for n in (1, 2)
    ]
    runs = [
        (old_rows, "2025-01-01 09:00"),
        *[(old_rows + new_rows, "2025-07-01 09:00")] * 2,
    ]
    insert_counts = [
        load_soil_profiles(make_df(spark, "soil_data", rows), zones, parse_ts(t))
        for rows, t in runs
    ]
    assert insert_counts == [1, 1, 0]
    assert collect_sorted(
        zones.exploration["soil_data"].read(), "field_id", "clay", "created_on"
    ) == [
        (1, 10, parse_ts("2025-01-01 10:00")),
        (2, 20, parse_ts("2025-07-01 11:00")),
    ]
    assert (
        collect_sorted(zones.audit["quarantine"].read(), "source_id", "payload")
        == [(2, "{")] * 2
    )


@pytest.mark.parametrize("mark_by, loaded", [("day", [1, 3]), ("instant", [1, 2, 3])])
def test_hourly_load_respects_watermark_granularity(spark, zones, mark_by, loaded):
    arrival_times = [
        "2025-01-02 08:00",
        "2025-01-02 23:59:59.999999",
        "2025-01-03 00:00",
    ]
    rows = [
        (n, 1, make_temperature_payload("2025-01-01", n), time)
        for n, time in enumerate(arrival_times, 1)
    ]
    rows.append((4, 1, None, "2025-01-04"))
    for batch in (rows[:1], rows, rows):
        load_hourly(
            make_df(spark, "meteo_data", batch), WEATHER, zones, mark_by=mark_by
        )
    hourly_df = zones.exploration["hourly_meteo_data"].read()
    assert collect_sorted(hourly_df, "air_temperature") == [
        (value,) for value in loaded
    ]
    assert zones.audit["quarantine"].read().count() == 1


def test_strict_loads_write_nothing_on_invalid_data(spark, zones, tmp_path):
    weather_rows = [
        (1, 1, make_temperature_payload("2025-01-01", 1), "2025-01-02"),
        (2, 1, "{", "2025-01-02"),
    ]
    with pytest.raises(BadDataError, match="not_json"):
        load_hourly(
            make_df(spark, "meteo_data", weather_rows), WEATHER, zones, strict=True
        )
    soil_df = make_df(
        spark,
        "soil_data",
        [(1, make_soil_payload(clay=[("0-5cm", 10_000)]), "2025-01-02")],
    )
    with pytest.raises(BadDataError, match="out_of_range"):
        load_soil_profiles(soil_df, zones, parse_ts("2025-01-02"), strict=True)
    assert not (tmp_path / "zones").exists()


def test_tasks_excluded_by_watermark_are_audited(spark, zones):
    times = ["2025-03-02", "2025-03-01", "2025-03-02", None, "2025-03-03"]
    tasks = [{"field_task_id": n, "created_on": time} for n, time in enumerate(times)]
    batches = [make_df(spark, "field_tasks", rows) for rows in (tasks[:1], tasks)]
    insert_counts = [stage_tasks(df, zones).rows for df in batches]
    assert insert_counts == [1, 1]
    assert collect_sorted(zones.audit["shut_out_tasks"].read(), "field_task_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_merge_readings_is_order_independent_and_idempotent(spark, tmp_path):
    old = (1, 1, make_temperature_payload("2025-03-31 22:00", 1, 1, 1), "2025-04-01")
    new = (2, 1, make_temperature_payload("2025-03-31 23:00", 2, None, 2), "2025-04-02")
    target = readings_table(spark, str(tmp_path))
    for payload in (new, old, old):
        hourly_df = flatten_hours(
            parse_payloads(make_df(spark, "meteo_data", [payload]), WEATHER)
        )
        merge_readings(hourly_df, target)
    merged = collect_sorted(target.read(), "meteo_time", "air_temperature")
    assert [value for _, value in merged] == [1, 2, None, 2]


def test_compacted_payloads_use_canonical_json_format(spark, tmp_path):
    payload = make_hourly_payload(
        hour("2025-03-01T08:00:00Z"),
        hour(
            "2025-03-01T07:00:00+02:00", pressure=1e11, precipitation=0, humidity=1e-6
        ),
    )
    data_dir = write_tables(tmp_path, meteo_data=[(1, 1, payload, "2025-03-02")])
    assert collect_sorted(
        weather_payload_compaction(spark, data_dir), "hour_count", "payload"
    ) == [
        (
            2,
            '{"hours":[{"time":"2025-03-01T07:00:00+00:00","humidity":{"sg":0.000001},'
            '"precipitation":{"sg":0.000000},"pressure":{"sg":100000000000.000000}},'
            '{"time":"2025-03-01T08:00:00+00:00"}]}',
        )
    ]


def test_compaction_round_trip_preserves_latest_readings(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    compacted_df = weather_payload_compaction(spark, data_dir).selectExpr(
        "0L AS meteo_landing_id",
        "meteo_location_id",
        "payload AS meteo_data",
        "0 AS created_on",
    )
    original_df = flatten_hours(
        parse_payloads(Folder(spark, data_dir)["meteo_data"], WEATHER)
    )
    columns = ["meteo_location_id", "meteo_time", *WEATHER.measures]
    flattened_df = flatten_hours(parse_payloads(compacted_df, WEATHER))
    assert collect_sorted(flattened_df, *columns) == collect_sorted(
        get_latest_readings(original_df), *columns
    )


def test_strict_daily_run_fails_before_staging(spark, zones, tmp_path):
    agents = [(1, 1, "short"), (2, 1, "x" * 101)]
    tables = Folder(spark, write_tables(tmp_path / "data", agents=agents))
    service = RecordedService(tables["api_responses"])
    with pytest.raises(BadDataError, match="agents"):
        run_day(tables, service, zones, date(2025, 7, 1), strict=True)
    assert (
        zones.exploration["agents"].read().isEmpty()
        and zones.staging["agents"].read().isEmpty()
    )


def test_resumed_daily_run_matches_uninterrupted_run(spark, zones, tmp_path, data_root):
    tables = Folder(spark, str(data_root / "sf0.001"))
    run_date = date(2025, 7, 1)
    service = RecordedService(tables["api_responses"])
    baseline_zones = Zones.under(spark, str(tmp_path / "undisturbed"))
    run_day(tables, service, baseline_zones, run_date)

    failure_points = [
        "audit/soil_flags",
        "raw/meteo_data",
        "exploration/hourly_meteo_data",
    ]
    failure_points += ["staging/field_tasks", "landing/agro_meteo_data"]
    for table in failure_points:
        with stopping_at(table), pytest.raises(SimulatedInterrupt):
            run_day(tables, service, zones, run_date)
    run_day(tables, service, zones, run_date)

    for zone in ("landing", "raw", "exploration", "staging"):
        for name, table in getattr(zones, zone).items():
            assert collect_sorted(table.read()) == collect_sorted(
                getattr(baseline_zones, zone)[name].read()
            ), name
    counts = {
        (zone, feed): row_count
        for zone, feed, row_count, _ in collect_sorted(reconcile_zones(zones))
    }
    assert counts["landing", "weather"] == 0 < counts["staging", "weather"]
    failures_df = zones.audit["stage_outcomes"].read().filter("outcome = 'failed'")
    assert collect_sorted(failures_df, "attempt", "stage") == [
        (1, "ingest_soil"),
        (2, "promote_landing"),
        (3, "load_weather"),
        (4, "increment_staging"),
        (5, "clean_landing"),
    ]
