"""Query tests on small inputs with hand-computed results: ties, nulls and boundary values."""

from datetime import date
from functools import partial
from math import nan

import pytest

from furrow.catalog import QUERIES
from tests.building import (
    parse_ts,
    hour,
    make_hourly_payload,
    image,
    make_sidecar,
    make_soil_payload,
    make_temperature_payload,
    write_tables,
)
from tests.comparing import assert_rows_equal, collect_sorted

march_date = partial(date, 2025, 3)

PROTECTION = {
    "code_lists": [
        (1, "agrotechnical_operation_groups", " PROTECTION "),
        (2, "crops", "Protection"),
    ],
    "agrotechnical_operations": [(1, "spraying", 1), (2, "other", 2)],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query over the given tables, and return some or all of its columns."""

    def run_query(name: str, *columns: str, **tables) -> list[tuple]:
        return collect_sorted(
            QUERIES[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def tasks(columns: str, *rows, **defaults) -> list[dict]:
    records = (dict(zip(columns.split(), row)) for row in rows)
    return [
        defaults | row | {"field_task_id": task_id}
        for task_id, row in enumerate(records)
    ]


def pixel(ndvi_in_tenths: int) -> tuple[int, int]:
    return 10 - ndvi_in_tenths, 10 + ndvi_in_tenths


def test_top_agents_counts_distinct_fields_and_breaks_ties_by_lowest_id(run):
    applications = [
        (1, 3),
        (2, 1),
        (2, 1),
        (3, 1),
        (3, 3),
        (4, 2),
        (4, 9),
        (5, 2),
        (6, 3),
        (1, 2, None),
    ]
    assert run(
        "top_agents_per_crop",
        *("agent_type_id", "place", "agent_id", "field_count", "treated_ha"),
        agents=[(1, 1), (2, 1), (3, 1), (4, 1), (5, None), (6, 2)],
        farm_fields=[(1, 1, "", 5), (2, 1, "", 6), (3, 1, "", None)],
        field_tasks=tasks(
            "agent_id field_id crop_id", *applications, season_id=1, crop_id=1
        ),
    ) == [(1, 1, 4, 1, 6), (1, 2, 2, 1, 5), (1, 3, 3, 2, 5), (2, 1, 6, 1, 0)]


def test_repeat_treatments_counts_distinct_days(run):
    rows = [
        (1, march_date(1)),
        (1, march_date(1)),
        (1, march_date(11)),
        (1, march_date(14)),
        (1, None),
    ]
    rows += [
        (1, march_date(15), 2),
        (2, march_date(1)),
        (2, march_date(1)),
        (3, march_date(1)),
        (3, march_date(2)),
    ]
    defaults = {"field_id": 7, "season_id": 1, "agrotechnical_operation_id": 1}
    spray_tasks = tasks(
        "agent_id due_date agrotechnical_operation_id", *rows, **defaults
    )
    assert run("repeat_treatments", field_tasks=spray_tasks, **PROTECTION) == [
        (7, 1, 1, 3, march_date(1), march_date(14), 3),
        (7, 1, 3, 2, march_date(1), march_date(2), 1),
    ]


def test_tank_mix_lift_includes_single_agent_mixes(run):
    mixes = [[1, 2, 2], [1, 2, 3], [1, 2, 3], [1], [4], [4, None]]
    rows = [
        (agent, march_date(day))
        for day, agents in enumerate(mixes, 1)
        for agent in agents
    ]
    spray_tasks = tasks(
        "agent_id due_date", *rows, field_id=1, agrotechnical_operation_id=1
    )
    assert run("tank_mix_pairs", field_tasks=spray_tasks, **PROTECTION) == [
        (1, 2, 3, 3 * 6 / (4 * 3))
    ]


def test_task_weather_sums_rain_over_next_two_calendar_days(run):
    rain_by_day = {1: 1, 2: 2, 3: 4, 5: 8, 6: None}
    hours = [
        hour(f"{march_date(day)}T12:00", precipitation=mm)
        for day, mm in rain_by_day.items()
    ]
    task_rows = [(1, march_date(day)) for day in (1, 2, 3, 4, 5)] + [
        (2, march_date(1)),
        (1, None),
    ]
    assert run(
        "task_weather",
        *("due_date", "rain_mm", "rain_next_2d"),
        farm_fields=[{"field_id": 1, "meteo_location_id": 9}, {"field_id": 2}],
        field_tasks=tasks("field_id due_date", *task_rows),
        meteo_data=[(n, 9, make_hourly_payload(*hours), "2025-03-07") for n in (1, 2)],
    ) == [
        (march_date(1), 1, 6),
        (march_date(2), 2, 4),
        (march_date(3), 4, 8),
        (march_date(5), 8, None),
    ]


def test_task_fact_wide_resolves_names_from_matching_code_lists(run):
    list_by_column = {
        "organization_name": "agro_organizations",
        "crop_name": "crops",
        "variety_name": "varieties",
        "production_type_name": "production_types",
        "unit_label": "measurement_units",
        "group_name": "agrotechnical_operation_groups",
        "agent_type_name": "agent_types",
    }
    id_columns = (
        "agro_organization_id crop_id variety_id production_type_id measurement_unit_id"
    )
    id_columns += " season_id agent_id agrotechnical_operation_id field_id"
    code_rows = [
        (n, name, f"{name} {n}")
        for name in list_by_column.values()
        for n in range(1, 8)
    ]
    assert run(
        "task_fact_wide",
        *(
            *list_by_column,
            "season",
            "agent_name",
            "operation_name",
            "field_name",
            "meteo_location_name",
        ),
        code_lists=[*code_rows, (6, "seasons", "2024/25", None, 2025)],
        agents=[(7, 7, " Urea ")],
        agrotechnical_operations=[(8, "Spreading", 6)],
        farm_fields=[{"field_id": 9, "field_name": "Low", "meteo_location_id": 3}],
        meteo_locations=[(3, "Hill")],
        field_tasks=tasks(id_columns, range(1, 10), [99] * 9),
    ) == [
        (None,) * 12,
        (
            *(f"{name} {n}" for n, name in enumerate(list_by_column.values(), 1)),
            *(2025, " Urea ", "Spreading", "Low", "Hill"),
        ),
    ]


def test_lagging_flag_requires_at_least_three_peers(run):
    fields = {
        1: (1, 0),
        2: (1, 5),
        3: (1, 6),
        4: (1, 10),
        5: (2, 0),
        6: (2, 10),
        7: (None, 5),
    }
    actual = run(
        "ndvi_peer_comparison",
        *("field_id", "peer_count", "peer_median", "is_lagging"),
        code_lists=[(1, "seasons", "", None, 2025), (2, "seasons", "", None, 2024)],
        field_tasks=tasks(
            "field_id crop_id season_id",
            *((n, attrs[0], 1) for n, attrs in fields.items()),
            (7, 1, 2),
        ),
        satellite_metadata=[(n, n, f"/{n}", "/meta") for n in fields],
        scene_files=[("/meta", make_sidecar())]
        + [(f"/{n}", image(pixel(ndvi))) for n, (_, ndvi) in fields.items()],
    )
    assert [(*row[:2], round(row[2], 6), row[3]) for row in actual] == [
        *((n, 4, 0.55, n == 1) for n in (1, 2, 3, 4)),
        *((n, 2, 0.5, False) for n in (5, 6)),
    ]


def test_vigour_class_lower_bound_is_inclusive(run):
    pixels = [*map(pixel, (1, 2, 3, 4, 6)), (0, 0), (-1, 1), (nan, 1)]
    actual = run(
        "scene_vigour_classes",
        farm_fields=[(1, 1, "", 10)],
        satellite_metadata=[
            (1, 1, "/a", "/meta"),
            (2, 9, "/b", "/meta"),
            (3, 1, "/a", "/a"),
        ],
        scene_files=[
            ("/a", image(*pixels)),
            ("/b", image(pixel(9))),
            ("/meta", make_sidecar()),
        ],
    )
    counts = {"bare": 1, "sparse": 2, "moderate": 1, "dense": 1}
    expected = [
        (1, name, 1, count, count / 5, count * 2.0) for name, count in counts.items()
    ]
    assert_rows_equal(actual, [*expected, (2, "dense", 9, 1, 1.0, None)])


def test_composite_deduplicates_images_and_drops_non_finite_pixels(run):
    files = [
        ("/a", image(pixel(5), (nan, 1), (0, 0))),
        ("/b", image(pixel(0), pixel(-5), (-1, 1))),
    ]
    files += [
        ("/small", image(pixel(10))),
        ("/march", make_sidecar(end="2025-03-31T23:59:59Z")),
    ]
    files += [("/april", make_sidecar(end="2025-04-01T00:00:00Z"))]
    scenes = [
        (1, "/a", "/march"),
        (1, "/a", "/march"),
        (1, "/b", "/march"),
        (None, "/a", "/march"),
    ]
    scenes += [(1, "/small", "/march"), (1, "/small", "/april"), (2, "/a", "/missing")]
    metadata = [(n, *scene) for n, scene in enumerate(scenes)]
    assert run(
        "ndvi_monthly_composite", satellite_metadata=metadata, scene_files=files
    ) == [
        (1, march_date(1), 1, 1, 0, 0, 1, 1),
        (1, march_date(1), 1, 3, 0, 0, 0.5, 2),
        (1, march_date(1), 1, 3, 0, 1, -0.5, 1),
        (1, date(2025, 4, 1), 1, 1, 0, 0, 1, 1),
    ]


def test_hourly_conditions_full_outer_joins_on_exact_timestamp(run):
    soil_hours = [hour("2025-03-01T00:00", soilTemperature=t) for t in (9, 3)]
    soil_hours.append(hour("2025-03-01T01:30"))
    assert run(
        "hourly_conditions",
        *(
            "meteo_time",
            "air_temperature",
            "soil_temperature",
            "has_weather",
            "has_soil_climate",
        ),
        meteo_data=[
            (1, 1, make_temperature_payload("2025-03-01", 5, None), "2025-03-02")
        ],
        agro_meteo_data=[
            (1, 1, make_hourly_payload(*soil_hours, hour(None)), "2025-03-02")
        ],
    ) == [
        (parse_ts("2025-03-01 00:00"), 5, 3, True, True),
        (parse_ts("2025-03-01 01:00"), None, None, True, False),
        (parse_ts("2025-03-01 01:30"), None, None, False, True),
    ]


def test_daily_soil_climate_uses_latest_readings_and_ignores_nulls(run):
    readings = {"01T00:00": 9, "01T12:00": None, "01T23:59": 4, "02T00:00": 7}
    original = make_hourly_payload(
        *(hour(f"2025-03-{t}", soilTemperature=v) for t, v in readings.items())
    )
    revised = make_hourly_payload(hour("2025-03-01T00:00", soilTemperature=1))
    assert run(
        "daily_soil_climate",
        *("weather_date", "hour_count", "soil_moisture_mean"),
        *(f"soil_temperature_{stat}" for stat in ("min", "max", "mean")),
        agro_meteo_data=[(1, 1, original, "2025-03-02"), (2, 1, revised, "2025-03-02")],
    ) == [(march_date(1), 3, None, 1, 4, 2.5), (march_date(2), 1, None, 7, 7, 7)]


def test_schema_drift_is_case_sensitive_and_includes_invalid_payloads(run):
    two_sources = {"humidity": {"noaa": 1, "sg": None}}
    drifted = make_hourly_payload(hour("x", humidity="bad", Humidity=1), two_sources)
    days = [parse_ts("2025-03-01"), parse_ts("2025-03-05")]
    assert run(
        "payload_schema_drift",
        meteo_data=[
            (1, 1, drifted, days[1]),
            (2, 1, drifted, days[0]),
            (3, 1, drifted[:-1], "2025-04-01"),
        ],
        agro_meteo_data=[(1, 1, make_hourly_payload(hour(None, humidity=1)), days[0])],
    ) == [
        ("soil_climate", "humidity", "sg", 1, 0, days[0], days[0], False),
        ("weather", "Humidity", "sg", 2, 0, *days, False),
        ("weather", "humidity", "noaa", 2, 0, *days, False),
        ("weather", "humidity", "sg", 4, 2, *days, True),
    ]


def test_day_watermark_drops_payloads_from_9am_after_earlier_valid_payload(run):
    valid = make_temperature_payload("2025-03-01", 1, 2)
    cutoff = "2025-03-02 09:00"
    payloads = [
        (1, 1, valid, "2025-03-02 08:59:59.999999"),
        (2, 2, valid, cutoff),
        (2, 2, valid, cutoff),
    ]
    payloads += [
        (3, 1, "{", "2025-03-03 08:00"),
        (4, 1, make_hourly_payload(), "2025-03-03 08:00"),
    ]
    payloads += [(5, 1, valid, "2025-03-03 10:00"), (6, 1, "{", cutoff)]
    actual = run(
        "day_mark_losses", meteo_data=payloads, agro_meteo_data=[(7, 1, valid, cutoff)]
    )
    assert actual == [("weather", 2, 2, parse_ts(cutoff), 2)]


def test_feed_freshness_threshold_is_inclusive(run):
    fresh = (1, 1, make_temperature_payload("2025-06-28 23:00", 1, 1), "2025-06-29")
    stale = (2, 2, make_hourly_payload(hour("2025-06-28T23:59:59-02:00")), "2025-06-29")
    invalid = (3, 2, make_temperature_payload("2025-06-30", "warm"), "2025-06-30")
    payloads = [fresh, fresh, stale, invalid, (4, 9, "{}", "2025-06-30")]
    assert run("feed_freshness", meteo_locations=[(1,), (2,)], meteo_data=payloads) == [
        (1, "soil_climate", 0, 0, None, None, True),
        (1, "weather", 1, 0, parse_ts("2025-06-29"), parse_ts("2025-06-29"), False),
        (2, "soil_climate", 0, 0, None, None, True),
        (
            2,
            "weather",
            2,
            1,
            parse_ts("2025-06-30"),
            parse_ts("2025-06-28 23:59:59"),
            True,
        ),
    ]


def test_soil_revisions_compares_rounded_first_and_last_valid_payloads(run):
    payloads = [
        make_soil_payload(
            clay=[("a", 100), ("b", 100), (None, 10)], sand=[("a", None)]
        ),
        make_soil_payload(clay=[("a", 900)]),
        make_soil_payload(clay=[("a", 100.04), (None, 20)], silt=[("a", 30)]),
        make_soil_payload(clay=[("a", "bad")]),
    ]
    rows = [(1, payload, f"2025-03-0{day}") for day, payload in enumerate(payloads, 1)]
    assert run(
        "soil_revisions", soil_data=rows + [(2, payloads[0], "2025-03-01")] * 2
    ) == [
        (1, None, "clay", 1, 2),
        (1, "a", "silt", None, 3),
        (1, "b", "clay", 10, None),
    ]


def test_merge_counts_inserted_updated_and_unchanged_rows(run):
    payloads = [
        (
            1,
            1,
            make_temperature_payload("2025-03-01", 1, None, 3),
            "2025-04-14 23:59:59",
        ),
        (2, 1, make_temperature_payload("2025-03-01", 9, None, None, 4), "2025-04-15"),
        (3, 1, make_temperature_payload("2025-03-01", 1), "2025-05-31"),
        (4, 2, make_temperature_payload("2025-03-01", 1), "2025-06-01"),
    ]
    assert run("weather_hourly_merge", meteo_data=payloads) == [
        (1, 1, 3, 0, 0, 3),
        (2, 1, 1, 1, 2, 4),
        (3, 2, 1, 0, 0, 1),
    ]


def test_variety_mismatch_requires_both_crop_ids(run):
    code_rows = [
        (1, "varieties", "", 5),
        (2, "varieties", "", None),
        (3, "crops", "", 5),
    ]
    task_rows = tasks(
        "variety_id crop_id", (1, 6), (1, 5), (1, None), (2, 6), (3, 6), (None, 6)
    )
    assert run("task_variety_check", code_lists=code_rows, field_tasks=task_rows) == [
        (0, None, 1, 6, 5)
    ]


def test_raw_copy_of_catalogued_file_is_not_orphaned(run):
    paths = ["/landing/a", "/raw_zone/a", "/landing/A", "/landing/meta", "/raw_zone/b"]
    assert run(
        "stray_scene_files",
        "path",
        satellite_metadata=[(1, 1, "/landing/a", None), (2, 1, None, "/landing/meta")],
        scene_files=[(path, b"") for path in paths],
    ) == [("/landing/A",), ("/raw_zone/b",)]
