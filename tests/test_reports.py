"""Boundary and tie-breaking tests for reports and data quality checks, using small datasets."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np

from furrow.analytics.field_weather import (
    accumulate_degree_days,
    aggregate_scene_weather,
)
from furrow.analytics.fieldwork import (
    count_rotations,
    derive_season_crops,
    roll_up_usage,
)
from furrow.analytics.geography import cluster_fields_into_blocks
from furrow.analytics.soil import summarise_topsoil
from furrow.analytics.vegetation import join_ndvi_before_after, build_ndvi_series
from furrow.analytics.water import compute_water_balance
from furrow.analytics.weather import (
    compute_rolling_rainfall,
    interpolate_hourly_gaps,
    find_dry_spells,
)
from furrow.feeds import WEATHER
from furrow.quality.records import (
    check_task_foreign_keys,
    find_duplicate_tasks,
    find_inconsistent_totals,
)
from furrow.quality.soil import repair_soil_flags
from furrow.quality.weather import find_gaps, find_spikes
from furrow.schemas import SCENE_STATISTICS, SOIL_PROFILES
from furrow.sources.folder import Folder
from tests.building import parse_ts, make_df, write_tables
from tests.comparing import assert_rows_equal, collect_sorted

DAILY_WEATHER_SCHEMA = {
    "meteo_location_id": "bigint",
    "weather_date": "date",
    "rain_mm": "decimal(28,6)",
    "temperature_max": "decimal(18,6)",
    "temperature_min": "decimal(18,6)",
}
SEASON_CROPS_SCHEMA = {
    "field_id": "bigint",
    "season": "int",
    "crop_id": "bigint",
    "sown_on": "date",
    "harvested_on": "date",
}
START = parse_ts("2025-03-30")


def day(offset: int) -> date:
    return date(2024, 12, 28) + timedelta(offset)


def hours(spark, temperatures: dict[float, float | str | None]):
    """Build readings for one location from temperatures keyed by hour offset from `START`."""
    rows = [
        {
            "meteo_location_id": 1,
            "meteo_time": START + timedelta(hours=n),
            "air_temperature": value,
        }
        for n, value in temperatures.items()
    ]
    return make_df(spark, WEATHER.hourly_schema, rows)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def test_hour_with_any_non_null_reading_is_not_a_gap(spark):
    gaps = find_gaps(hours(spark, {0: 1, 1.5: 1, 1.75: 1, 2: None, 4: 1, 9: None}))
    assert collect_sorted(gaps) == [
        (1, parse_ts("2025-03-30 02:00"), parse_ts("2025-03-30 03:00"), 2)
    ]


def test_interpolates_gaps_of_at_most_six_hours(spark):
    filled = collect_sorted(
        interpolate_hourly_gaps(hours(spark, {0: 0, 3.5: 99, 7: 14, 15: 1, 16: None}))
    )
    assert [row[2] for row in filled] == [0, 2, 4, 6, 8, 10, 12, 14, *[None] * 7, 1]
    expected_origins = [
        "observed",
        *["filled"] * 6,
        "observed",
        *["missing"] * 7,
        "observed",
    ]
    assert [row[3] for row in filled] == expected_origins


def test_spike_requires_three_neighbours_and_deviation_above_eight_degrees(spark):
    readings = {0: 1, 2: 2, 3: "10.500001", 4: 3, 6: 4}
    readings |= {20: 1, 22: 2, 23: "10.5", 24: 3, 26: 4} | {
        40: 1,
        41: 50,
        42: 1,
        44.001: 1,
    }
    spikes = find_spikes(hours(spark, readings))
    assert collect_sorted(spikes) == [
        (1, parse_ts("2025-03-30 03:00"), Decimal("10.500001"), 4, 2.5)
    ]


def test_rolling_rainfall_uses_calendar_days_and_resets_year_to_date(spark):
    days = make_df(
        spark,
        DAILY_WEATHER_SCHEMA,
        [(1, day(0), 1), (1, day(6), 2), (1, day(7), 4), (1, day(30), None)],
    )
    assert [row[2:] for row in collect_sorted(compute_rolling_rainfall(days))] == [
        (1, 1, 1, 1),
        (3, 3, 2, 2),
        (6, 7, 6, 3),
        (None, 6, 6, 2),
    ]


def test_missing_day_or_null_rainfall_ends_dry_spell(spark):
    rain = dict.fromkeys(range(20), "0.999999") | {5: None, 10: 1}
    days = make_df(
        spark,
        DAILY_WEATHER_SCHEMA,
        [(1, day(n), mm) for n, mm in rain.items() if n != 15],
    )
    spells = find_dry_spells(days, make_df(spark, "farm_fields", []))
    assert collect_sorted(spells) == [(1, day(0), day(4), 5, 0, 0)]


def test_water_balance_matches_sequential_reference(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = []
    for location, rain_choices in enumerate(
        [[0, 0, 0, 10], [0] * 30 + [500], [0, 5, None]]
    ):
        level = Decimal(100)
        for offset in sorted(rng.choice(900, 500, replace=False).tolist()):
            rain = rain_choices[rng.integers(len(rain_choices))]
            max_temp = int(rng.integers(-5, 30))
            level = min(
                max(level + (rain or 0) - max(max_temp, 0) * Decimal("0.2"), 0), 100
            )
            rows.append((location, day(offset), rain, max_temp or None))
            expected.append((location, day(offset), level, level < 50))
    result = compute_water_balance(make_df(spark, DAILY_WEATHER_SCHEMA, rows)).drop(
        "loss_mm"
    )
    assert collect_sorted(result) == expected


def test_degree_day_target_is_inclusive(spark):
    days = [
        (1, day(n), 0, max_temp, 10)
        for n, max_temp in enumerate([400, 210.1, 209.9, -50, 400])
    ]
    crops = [
        (1, 2024, 7, day(1), None),
        (2, 2024, 7, day(1), day(1)),
        (3, 2024, 7, day(1), day(0)),
    ]
    fields = records("field_id meteo_location_id", (1, 1), (2, 1), (3, 1))
    result = accumulate_degree_days(
        make_df(spark, SEASON_CROPS_SCHEMA, crops),
        make_df(spark, "farm_fields", fields),
        make_df(spark, DAILY_WEATHER_SCHEMA, days),
    )
    assert collect_sorted(result) == [
        (1, 2024, 7, 3, 200.0, day(2)),
        (2, 2024, 7, 1, 100.05, None),
    ]


def test_scene_interval_bounds_are_inclusive(spark):
    end = START + timedelta(hours=100)
    scenes = [(1, 1, START, end), (2, 1, end, START), (3, None, START, end)]
    result = aggregate_scene_weather(
        make_df(spark, SCENE_STATISTICS, scenes),
        make_df(spark, "farm_fields", records("field_id meteo_location_id", (1, 1))),
        hours(spark, {-1: 9, 0: 1, 50: None, 100: 2, 101: 9}),
    )
    assert [row[2:] for row in collect_sorted(result)] == [
        (3, None, 1.5),
        (0, None, None),
        (0, None, None),
    ]


def test_tasks_join_to_previous_and_next_scenes_within_three_weeks(spark):
    scene_days = [0, 10, 52, 95]
    scenes = records(
        "sat_metadata_id field_id interval_to indices_ndvi_mean sample_count",
        *((n, 1, str(day(n)), float(n), 4) for n in scene_days),
        (200, 1, str(day(10)), -1.0, 2),
        (201, 1, str(day(70)), float("inf"), 4),
    )
    tasks = records(
        "field_task_id field_id due_date", *((n, 1, day(n)) for n in range(-2, 100))
    )
    series = build_ndvi_series(make_df(spark, SCENE_STATISTICS, scenes))
    result = join_ndvi_before_after(make_df(spark, "field_tasks", tasks), series)
    expected = [*((n, 0, 10) for n in range(10)), (31, 10, 52)]
    assert (
        collect_sorted(result, "field_task_id", "ndvi_before", "ndvi_after") == expected
    )


def test_season_crop_is_most_frequent_non_null_crop(spark, tmp_path):
    tasks = records(
        "field_id season_id crop_id agrotechnical_operation_id due_date",
        *[(1, 1, None, None, day(0))] * 3,
        (1, 1, 8, 1, day(5)),
        (1, 2, 7, 1, day(3)),
        (1, 3, 8, 1, day(1)),
        (2, 1, None, 99, day(1)),
    )
    code_lists = [
        (1, "seasons", "", None, 2025),
        (2, "seasons", "", None, 2025),
        (3, "seasons", ""),
    ]
    code_lists += [(1, "agrotechnical_operation_groups", " SOWING ")]
    data_dir = write_tables(
        tmp_path,
        field_tasks=tasks,
        code_lists=code_lists,
        agrotechnical_operations=[(1, "Drill", 1)],
    )
    assert collect_sorted(derive_season_crops(Folder(spark, data_dir))) == [
        (1, 2025, 5, 7, day(3), None),
        (2, 2025, 1, None, None, None),
    ]


def test_rotations_require_known_crops_in_consecutive_years(spark):
    crops = [
        (1, 2021, 7),
        (1, 2022, 7),
        (1, 2023, None),
        (1, 2024, 8),
        (2, 2021, 7),
        (2, 2022, 8),
    ]
    result = count_rotations(
        make_df(spark, SEASON_CROPS_SCHEMA, crops), make_df(spark, "farm_fields", [])
    )
    assert collect_sorted(result) == [(2022, 7, 7, 1, 0, 0.5), (2022, 7, 8, 1, 0, 0.5)]


def test_rollup_distinguishes_subtotals_from_null_groups(spark):
    tasks = records(
        "field_id season_id total_quantity", (1, None, 5), (1, 2, -1), (None, 2, None)
    )
    totals = roll_up_usage(
        make_df(spark, "field_tasks", tasks), make_df(spark, "agents", [])
    )
    result = collect_sorted(
        totals.filter("rollup_level >= 2").drop("agro_organization_id", "agent_type_id")
    )
    assert result == [
        (2, None, None, 1, 1, 5),
        (2, None, 2, 2, 1, -1),
        (3, None, None, 3, 1, 4),
    ]


def test_topsoil_summary_includes_only_valid_depths(spark):
    depths = [
        "0-30cm",
        "5-15cm",
        "15-5cm",
        "0-31cm",
        "0-5cm\n",
        "0-5",
        None,
        "0-99999999999cm",
    ]
    rows = [(1, depth, None, 10 * n) for n, depth in enumerate(depths, 1)] + [
        (1, "00-05cm", 2)
    ]
    summary = summarise_topsoil(make_df(spark, SOIL_PROFILES, rows))
    assert collect_sorted(summary, "depth_count", "bdod", "clay", "sand") == [
        (3, 2.0, 12.5, None)
    ]


def test_fields_without_organization_form_singleton_blocks(spark):
    fields = records(
        "field_id agro_organization_id area_ha centroid_coordinates_wkt",
        (0, None, 2, "POINT(1 1)"),
        (1, 5, None, "POINT(1 1)"),
        (2, 5, 2, "POINT(1 1)"),
        (3, None, 2, "POINT(1 1)"),
        (9, 5, 1, "POINT(181 1)"),
    )
    blocks = cluster_fields_into_blocks(make_df(spark, "farm_fields", fields))
    assert_rows_equal(
        collect_sorted(blocks), [(0, 0, 1, 2), (1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 2)]
    )


def test_duplicates_reference_task_with_earliest_non_null_timestamp(spark):
    timestamps = [None, "2025-03-02", "2025-03-01", "2025-03-01"]
    tasks = records(
        "field_task_id created_on field_id", *enumerate(timestamps), (9, None, 1)
    )
    duplicates = find_duplicate_tasks(make_df(spark, "field_tasks", tasks))
    assert collect_sorted(duplicates) == [(0, 2, 4), (1, 2, 4), (3, 2, 4)]


def test_inconsistent_total_must_exceed_absolute_and_relative_tolerances(spark):
    amounts = [
        (100, 101),
        (100, 101.001),
        (-100, -98.999),
        (0, 0.001),
        (0, 0.002),
        (None, 5),
    ]
    columns = "field_task_id field_id quantity_ha total_quantity"
    tasks = records(columns, *((n, 1, *pair) for n, pair in enumerate(amounts)))
    fields = make_df(spark, "farm_fields", records("field_id area_ha", (1, 1)))
    inconsistent = find_inconsistent_totals(
        make_df(spark, "field_tasks", tasks), fields
    )
    assert collect_sorted(inconsistent, "field_task_id") == [(1,), (2,), (4,)]


def test_foreign_key_from_wrong_code_list_is_audited_as_unknown(spark, zones, tmp_path):
    tasks = records("field_task_id crop_id variety_id", (1, 5, 5), (2, None, 5))
    data_dir = write_tables(
        tmp_path / "data", field_tasks=tasks, code_lists=[(5, "crops")]
    )
    report = {
        row[0]: row[1:]
        for row in collect_sorted(
            check_task_foreign_keys(Folder(spark, data_dir), zones)
        )
    }
    assert len(report) == 9
    assert report["crop_id"] == (1, 1, 0, 0, None) and report["variety_id"] == (
        0,
        0,
        2,
        1,
        1,
    )
    audit_rows = collect_sorted(zones.audit["unknown_task_ids"].read())
    assert audit_rows == [(1, "variety_id", 5), (2, "variety_id", 5)]


def test_soil_flag_repair_is_idempotent(spark, zones):
    flags = records("field_id soil_grid_imported", (1, False), (2, True), (3, None))
    fields = make_df(spark, "farm_fields", flags)
    profiles = make_df(
        spark, SOIL_PROFILES, [(1, "0-5cm", 1), (2, "0-5cm"), (3, "", 1), (4, "", 1)]
    )
    first_run = collect_sorted(repair_soil_flags(fields, profiles, zones))
    assert first_run == [
        (1, False, True, True),
        (2, True, False, True),
        (3, None, None, False),
    ]
    assert repair_soil_flags(fields, profiles, zones).filter("changed").isEmpty()
