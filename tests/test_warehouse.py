"""Tests for the warehouse models and their data quality checks."""

from datetime import date

import pytest

from furrow.analytics.weather import daily_soil_climate, daily_weather
from furrow.plans.staging import (
    build_incremental_sources,
    build_snapshot_sources,
    increment_staging,
    refresh_staging,
)
from furrow.plans.warehouse import (
    EXPECTATIONS,
    build_warehouse,
    check_warehouse,
    warehouse_model_build,
)
from furrow.sources.folder import Folder
from furrow.sources.stored import StoredTable
from furrow.zones import Zones
from tests.building import (
    parse_ts,
    make_df,
    hour,
    make_hourly_payload,
    image,
    make_sidecar,
    make_soil_payload,
    make_temperature_payload,
    write_tables,
)
from tests.comparing import get_physical_plan, collect_sorted


@pytest.fixture
def small_farm(spark, tmp_path) -> str:
    """Write one field with a full season, one with no usable data, and some invalid records."""
    base_task = {"season_id": 1, "crop_id": 7, "created_on": "2025-03-01"}
    frost_row = (1, 1, make_temperature_payload("2025-03-01", -2, 99), "2025-03-02")
    return write_tables(
        tmp_path / "data",
        code_lists=[(1, "seasons", "2024/2025", None, 2025)],
        agents=[(1, 5, None)],
        meteo_locations=[(1,)],
        farm_fields=[
            {"field_id": 1, "area_ha": 2, "meteo_location_id": 1},
            {"field_id": 2},
        ],
        field_tasks=[
            base_task | {"field_task_id": 1, "field_id": 1},
            base_task | {"field_task_id": 2, "field_id": 9, "total_quantity": -1},
        ],
        soil_data=[
            (1, make_soil_payload(phh2o=[("0-5cm", 65)]), "2025-03-01"),
            (2, None, "2025-03-01"),
        ],
        meteo_data=[
            frost_row,
            frost_row,
            (2, 1, make_temperature_payload("2025-03-01 01:00", 4), "2025-03-03"),
        ],
        satellite_metadata=[
            (1, 1, "/image", "/meta", "2025-03-10"),
            (2, 2, None, None, "2025-03-10"),
        ],
        scene_files=[("/image", image((0.25, 0.75))), ("/meta", make_sidecar())],
    )


def test_models_count_revised_and_duplicate_hours_once(
    spark, zones, small_farm, tmp_path
):
    tables = Folder(spark, small_farm)
    refresh_staging(zones, build_snapshot_sources(tables, parse_ts("2025-07-01")))
    increment_staging(zones, build_incremental_sources(tables))
    models = build_warehouse(zones, str(tmp_path / "models"), 2025)

    metric_columns = ["hour_count", "temperature_min", "temperature_max"]
    assert collect_sorted(models["fact_daily_weather"], *metric_columns) == [(2, -2, 4)]
    assert collect_sorted(models["mart_field_season"]) == [
        (1, None, 2, 7, None, 1, 6.5, None, None, 1, 1, 0.5, date(2025, 3, 9)),
        (2, None, None, None, None, 0, None, None, None, 0, 0, None, None),
    ]


def test_colder_revision_is_selected_when_arrival_times_tie(spark, zones, tmp_path):
    duplicate_hours = make_hourly_payload(
        *(hour("2025-03-01T01:00", airTemperature=value) for value in (8, 2))
    )
    payloads = [
        make_temperature_payload("2025-03-01", 9, 9),
        make_temperature_payload("2025-03-01", 1),
        duplicate_hours,
    ]
    rows = [(n, 1, payload, "2025-03-02") for n, payload in enumerate(payloads)]
    tables = Folder(spark, write_tables(tmp_path / "data", meteo_data=rows))
    increment_staging(zones, build_incremental_sources(tables))
    daily_df = build_warehouse(zones, str(tmp_path / "models"), 2025)[
        "fact_daily_weather"
    ]
    assert collect_sorted(daily_df, "temperature_min", "temperature_max") == [(1, 2)]


def test_daily_facts_match_daily_reports(spark, zones, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    increment_staging(zones, build_incremental_sources(Folder(spark, data_dir)))
    models = build_warehouse(zones, str(tmp_path / "models"), 2025)
    for report in (daily_weather, daily_soil_climate):
        assert collect_sorted(models[f"fact_{report.__name__}"]) == collect_sorted(
            report(spark, data_dir)
        )


def test_hours_shuffle_once_and_task_lookup_joins_avoid_shuffles(
    spark, small_farm, tmp_path
):
    session = spark.newSession()
    written_dfs = {}
    original_replace = StoredTable.replace
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    zones = Zones.under(session, str(tmp_path / "zones"))
    tables = Folder(session, small_farm)
    refresh_staging(zones, build_snapshot_sources(tables, parse_ts("2025-07-01")))
    increment_staging(zones, build_incremental_sources(tables))
    for name in ("agent_types", "agrotechnical_operation_groups"):
        zones.staging[name].append(
            make_df(session, "code_lists", [(5, name, "Sowing")])
        )
    operations_df = make_df(session, "agrotechnical_operations", [(1, "drilling", 5)])
    zones.staging["agrotechnical_operations"].append(operations_df)

    def spy_replace(table, df):
        written_dfs[table.path.rpartition("/")[2]] = df
        return original_replace(table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "replace", spy_replace)
        build_warehouse(zones, str(tmp_path / "models"), 2025)
    plans = {name: get_physical_plan(df) for name, df in written_dfs.items()}
    assert plans["fact_daily_weather"].count("hashpartitioning(") == 1
    for join_key in ("agrotechnical_operation_id", "agent_id"):
        assert (
            f"hashpartitioning({join_key}"
            not in plans["fact_task"] + plans["fact_season_crop"]
        )


def test_rebuild_warns_only_about_invalid_records(spark, small_farm):
    violations_df = warehouse_model_build(spark, small_farm).filter(
        "outcome <> 'passed'"
    )
    assert collect_sorted(violations_df) == [
        ("dim_agent", "has_type", 1, 1, "warning"),
        ("fact_season_crop", "found_in_dim_field", 2, 1, "warning"),
        ("fact_task", "found_in_dim_field", 2, 1, "warning"),
        ("fact_task", "quantity_not_negative", 2, 1, "warning"),
    ]


def test_rebuild_populates_every_model_without_key_violations(spark, data_root):
    results = collect_sorted(warehouse_model_build(spark, str(data_root / "sf0.01")))
    assert {model for model, _, row_count, _, _ in results if row_count} == set(
        EXPECTATIONS
    )
    assert {outcome for *_, outcome in results} == {"passed", "warning"}


def test_quality_checks_count_failing_rows(spark):
    rows = [(1, 1, 1), (1, 0, 2), (None, None, None)]
    schema = {
        "field_id": "bigint",
        "area_ha": "decimal(11,2)",
        "meteo_location_id": "bigint",
    }
    models = {
        "dim_field": make_df(spark, schema, rows),
        "dim_location": make_df(spark, "meteo_locations", [(1,)]),
    }
    assert collect_sorted(
        check_warehouse(models).filter("model = 'dim_field'").drop("model")
    ) == [
        ("area_is_positive", 3, 1, "warning"),
        ("found_in_dim_location", 3, 1, "warning"),
        ("key_is_filled", 3, 1, "error"),
        ("key_is_unique", 3, 1, "error"),
    ]
