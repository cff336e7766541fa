"""Tests for JDBC extracts and loads, using an in-memory Derby database in the test JVM."""

import pytest
from pyspark.sql import functions as F

from furrow.analytics.dimensions import get_lookup_table
from furrow.cli import main
from furrow.operators.loads import append_newer, full_refresh
from furrow.plans.extracts import source_task_extract
from furrow.plans.master_data import MASTER_SOURCES
from furrow.schemas import CODE_LIST_SPECS, TASKS
from furrow.sources.database import Database
from furrow.sources.folder import Folder
from furrow.zones import STAGING_SCHEMAS
from tests.building import make_arrow_table, parse_ts, make_df, write_tables
from tests.comparing import get_physical_plan, collect_sorted

# Dummy credentials for testing only.
CREDENTIALS = {"user": "farm", "password": "made-up-password"}

TASK_ROWS = [
    {"field_task_id": 1, "created_on": "2024-09-30 22:00"},
    {
        "field_task_id": 2,
        "created_on": "2024-09-30 22:00:00.000001",
        "quantity_ha": "0.001",
    },
    {"field_task_id": 500, "created_on": "2025-03-30 02:30", "due_date": "2025-03-30"},
    {"field_task_id": 1000},
]


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", "farm", CREDENTIALS, 4
    )


def create_table(database: Database, table: str, df) -> None:
    """Create a table with uppercase column names, as Derby does for unquoted identifiers."""
    uppercase_df = df.toDF(*map(str.upper, df.columns))
    uppercase_df.write.save(format="jdbc", dbtable=table, **database.options)


def test_database_and_folder_extracts_match(spark, tmp_path, database):
    create_table(
        database,
        "farm.field_tasks",
        make_df(spark, TASKS | {"field_task_id": "int"}, TASK_ROWS),
    )
    database_df = source_task_extract(spark, database=database)
    folder_df = source_task_extract(
        spark, write_tables(tmp_path, field_tasks=TASK_ROWS)
    )
    expected = collect_sorted(make_arrow_table(TASKS, TASK_ROWS[1:3]))
    assert collect_sorted(database_df) == collect_sorted(folder_df) == expected

    plan = get_physical_plan(database_df)
    assert "numPartitions=4" in plan and "GreaterThan(CREATED_ON" in plan
    assert CREDENTIALS["password"] not in plan + repr(database)


def test_new_tasks_are_distributed_across_all_jdbc_partitions(spark, database):
    tasks = [
        {"field_task_id": n, "created_on": f"{2000 + n // 4}-01-01"} for n in range(112)
    ]
    create_table(database, "farm.field_tasks", make_df(spark, TASKS, tasks))
    new_tasks_df = source_task_extract(spark, database=database)
    assert (
        new_tasks_df.count() == 12
        and new_tasks_df.select(F.spark_partition_id()).distinct().count() == 4
    )


def test_database_table_supports_incremental_load_and_full_refresh(spark, database):
    schema = {"id": "bigint", "created_on": "timestamp_ntz"}
    create_table(
        database, "farm.staged", make_df(spark, dict(reversed(schema.items())), [])
    )
    target = database.tables({"staged": schema})["staged"]
    rows = [(1, parse_ts("2025-03-01")), (2, parse_ts("2025-03-02"))]
    assert append_newer(make_df(spark, schema, rows[:1]), target).rows == 1
    assert append_newer(make_df(spark, schema, rows), target) == (
        parse_ts("2025-03-01"),
        1,
    )

    failing_df = make_df(spark, schema, rows).withColumn(
        "id", F.raise_error("no source").cast("bigint")
    )
    with pytest.raises(Exception, match="no source"):
        full_refresh(failing_df, target)
    assert collect_sorted(target.read()) == rows
    assert full_refresh(make_df(spark, schema, rows[1:]), target) == 1
    assert collect_sorted(
        database.query("SELECT id FROM farm.staged", {"id": "bigint"})
    ) == [(2,)]


@pytest.mark.parametrize("load", [append_newer, full_refresh])
def test_failed_load_preserves_rows_and_watermark(spark, database, load):
    schema = {"id": "bigint", "created_on": "timestamp_ntz"}
    existing_rows = [(1, parse_ts("2025-03-01"))]
    create_table(database, "farm.staged", make_df(spark, schema, existing_rows))
    database.execute("ALTER TABLE farm.staged ADD CONSTRAINT not_seven CHECK (id <> 7)")
    target = database.tables({"staged": schema})["staged"]
    with pytest.raises(Exception, match="NOT_SEVEN"):
        load(
            make_df(spark, schema, [(day, f"2025-03-0{day}") for day in range(2, 10)]),
            target,
        )
    assert collect_sorted(target.read()) == existing_rows and target.latest(
        "created_on"
    ) == parse_ts("2025-03-01")
    list_tables_sql = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    assert collect_sorted(database.query(list_tables_sql, {"tablename": "string"})) == [
        ("STAGED",)
    ]


def test_geometry_to_text_cast_is_pushed_down(spark, database):
    rows = [(1, "Hill", "POINT(1 2)", "0101")]
    create_table(
        database, "farm.meteo_locations", make_df(spark, "meteo_locations", rows)
    )
    locations_df = database.extract("meteo_locations")
    assert collect_sorted(
        locations_df
    ) == rows and "CAST(meteo_coordinates AS CLOB)" in get_physical_plan(locations_df)


def test_daily_run_loads_staging_database_from_source_database(
    spark, zones, data_root, tmp_path, database
):
    tables = Folder(spark, str(data_root / "sf0.001"))
    sources = {
        name: get_lookup_table(tables["code_lists"], name) for name in CODE_LIST_SPECS
    }
    targets = {
        name: make_df(spark, schema, []) for name, schema in STAGING_SCHEMAS.items()
    }
    targets |= {name: df.limit(0) for name, df in sources.items()}
    sources |= {name: tables[name] for name in MASTER_SOURCES if name != "code_lists"}

    args = ["daily", "--zones", str(tmp_path / "zones"), "--date", "2025-07-01"]
    for schema, schema_tables in {"source": sources, "staging": targets}.items():
        for name, df in schema_tables.items():
            create_table(database, f"{schema}.{name.removeprefix('farm_')}", df)
        settings = {"url": database.url, "schema": schema, **CREDENTIALS}
        (tmp_path / schema).write_text("\n".join(map("=".join, settings.items())))
        args += [f"--{schema}-database", str(tmp_path / schema)]
    main([*args, "--recorded", tables.path])

    staging_tables = Database(spark, database.url, "staging", CREDENTIALS).tables(
        STAGING_SCHEMAS
    )
    for name in (
        "seasons",
        "varieties",
        "farm_fields",
        "soil_data",
        "hourly_meteo_data",
    ):
        expected = collect_sorted(
            zones.exploration[name].read(), *STAGING_SCHEMAS[name]
        )
        assert expected and collect_sorted(staging_tables[name].read()) == expected
    crops_df = database.query(
        "SELECT * FROM staging.crops", dict(sources["crops"].dtypes)
    )
    assert collect_sorted(crops_df) == collect_sorted(sources["crops"])
