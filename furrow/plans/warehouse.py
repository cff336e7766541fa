"""Build the warehouse models from the staging tables and run their data tests."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.dimensions import (
    OPERATION_ID_COL,
    get_agents_with_type,
    get_lookup_table,
    get_operations_with_group,
)
from furrow.analytics.fieldwork import derive_season_crops, enrich_tasks_with_names
from furrow.analytics.seasons import summarise_season
from furrow.analytics.soil import summarise_topsoil
from furrow.analytics.vegetation import build_ndvi_series
from furrow.analytics.weather import (
    DAY_KEY,
    LOCATION_ID_COL,
    aggregate_daily_weather,
    aggregate_daily_soil_climate,
)
from furrow.feeds import HOURLY_FEEDS, SOIL, SOIL_CLIMATE, WEATHER
from furrow.operators.payloads import get_latest_readings
from furrow.operators.rows import union_all
from furrow.plans.staging import (
    build_incremental_sources,
    build_snapshot_sources,
    increment_staging,
    refresh_staging,
)
from furrow.schemas import CODE_LIST_SPECS
from furrow.session import run_concurrently, new_work_path
from furrow.sources.folder import Folder
from furrow.sources.stored import StoredTable
from furrow.zones import Zones


@dataclass(frozen=True)
class Expectations:
    """Data quality expectations for a model.

    A ``key`` violation is a build error. The other tests measure source data quality and only
    produce warnings.

    Attributes:
        key: Primary key columns, which must be non-null and unique in combination.
        parents: Foreign key columns, each mapped to a parent model with a column of the same name.
        rules: Row-level SQL conditions by name. A row passes if the condition evaluates to null.
    """

    key: list[str]
    parents: dict[str, str] = field(default_factory=dict)
    rules: dict[str, str] = field(default_factory=dict)


_FIELD_FOREIGN_KEY = {"field_id": "dim_field"}
_LOCATION_FOREIGN_KEY = {LOCATION_ID_COL: "dim_location"}

EXPECTATIONS = {
    "dim_agent": Expectations(
        ["agent_id"], rules={"has_type": "agent_type_name IS NOT NULL"}
    ),
    "dim_operation": Expectations(
        [OPERATION_ID_COL], rules={"has_group": "group_name IS NOT NULL"}
    ),
    "dim_location": Expectations([LOCATION_ID_COL]),
    "dim_field": Expectations(
        ["field_id"], _LOCATION_FOREIGN_KEY, {"area_is_positive": "area_ha > 0"}
    ),
    "dim_topsoil": Expectations(
        ["field_id"], _FIELD_FOREIGN_KEY, {"ph_on_scale": "phh2o BETWEEN 0 AND 14"}
    ),
    "fact_task": Expectations(
        ["field_task_id"],
        _FIELD_FOREIGN_KEY,
        {"quantity_not_negative": "total_quantity >= 0"},
    ),
    "fact_season_crop": Expectations(
        ["field_id", "season"],
        _FIELD_FOREIGN_KEY,
        {"sown_before_harvest": "sown_on <= harvested_on"},
    ),
    "fact_daily_weather": Expectations(
        DAY_KEY,
        _LOCATION_FOREIGN_KEY,
        {
            "temperature_is_plausible": "temperature_min >= -60 AND temperature_max <= 60",
            "rain_not_negative": "rain_mm >= 0",
        },
    ),
    "fact_daily_soil_climate": Expectations(
        DAY_KEY,
        _LOCATION_FOREIGN_KEY,
        {"moisture_is_a_share": "soil_moisture_mean BETWEEN 0 AND 1"},
    ),
    "fact_field_ndvi": Expectations(
        ["field_id", "scene_date"],
        _FIELD_FOREIGN_KEY,
        {"ndvi_in_range": "ndvi BETWEEN -1 AND 1"},
    ),
    "mart_field_season": Expectations(["field_id"]),
}


def build_warehouse(zones: Zones, folder: str, season: int) -> dict[str, DataFrame]:
    """Overwrite every model under ``folder`` and return the stored models by name."""
    spark = zones.spark
    staged = {name: table.read() for name, table in zones.staging.items()}
    staged["code_lists"] = union_all(staged[name] for name in CODE_LIST_SPECS)
    organizations = get_lookup_table(staged["code_lists"], "agro_organizations")
    readings = {
        feed: get_latest_readings(staged[feed.typed_table], by_day=True)
        for feed in HOURLY_FEEDS
    }
    definitions = {
        "dim_agent": get_agents_with_type(staged),
        "dim_operation": get_operations_with_group(staged),
        "dim_location": staged["meteo_locations"],
        "dim_field": staged["farm_fields"].join(
            organizations, "agro_organization_id", "left"
        ),
        "dim_topsoil": summarise_topsoil(staged[SOIL.typed_table]),
        "fact_task": enrich_tasks_with_names(staged),
        "fact_season_crop": derive_season_crops(staged),
        "fact_daily_weather": aggregate_daily_weather(readings[WEATHER]),
        "fact_daily_soil_climate": aggregate_daily_soil_climate(readings[SOIL_CLIMATE]),
        "fact_field_ndvi": build_ndvi_series(staged["vegetation_indices"]),
    }

    def write_model(model: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = model
        table = StoredTable(spark, f"{folder}/{name}", dict(df.dtypes))
        table.replace(df)
        return name, table.read()

    models = dict(run_concurrently(spark, write_model, definitions.items()))
    mart_inputs = (
        "dim_field",
        "fact_season_crop",
        "dim_topsoil",
        "fact_daily_weather",
        "fact_field_ndvi",
    )
    mart = summarise_season(*(models[name] for name in mart_inputs), season)
    return models | dict([write_model(("mart_field_season", mart))])


def check_warehouse(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the tested and failing row counts and the ``outcome`` per model and data test."""
    results = union_all(_check_model(name, models) for name in models)
    outcome = F.when(F.col("failing_rows") == 0, "passed").otherwise(F.col("severity"))
    return results.select(
        "model", "test", "model_rows", "failing_rows", outcome.alias("outcome")
    )


def warehouse_model_build(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 7, 1, 9)
) -> DataFrame:
    """Backfill a new staging zone, build the models and return their test results."""
    tables = Folder(spark, data_dir)
    zones = Zones.fresh(spark)
    loads = [
        lambda: refresh_staging(zones, build_snapshot_sources(tables, run_time)),
        lambda: increment_staging(zones, build_incremental_sources(tables)),
    ]
    run_concurrently(spark, lambda load: load(), loads)
    return check_warehouse(
        build_warehouse(zones, new_work_path(spark, "warehouse"), run_time.year)
    )


def _check_model(name: str, models: Mapping[str, DataFrame]) -> DataFrame:
    """Run all data tests for one model in a single pass."""
    df = models[name]
    expectations = EXPECTATIONS[name]
    failure_conditions = {
        "key_is_filled": F.array_contains(
            F.array(*map(F.isnull, expectations.key)), True
        )
    }
    for column, parent in expectations.parents.items():
        parent_keys = models[parent].select(column, F.lit(True).alias(parent))
        df = df.join(parent_keys, column, "left")
        failure_conditions[f"found_in_{parent}"] = (
            F.col(column).isNotNull() & F.col(parent).isNull()
        )
    failure_conditions |= {
        rule: ~F.expr(condition) for rule, condition in expectations.rules.items()
    }

    counts_by_key = df.groupBy(*expectations.key).agg(
        F.count("*").alias("model_rows"),
        (F.count("*") - 1).alias("key_is_unique"),
        *(
            F.count_if(condition).alias(test)
            for test, condition in failure_conditions.items()
        ),
    )
    tests = ["key_is_unique", *failure_conditions]
    totals = counts_by_key.agg(
        *(
            F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
            for count_col in ["model_rows", *tests]
        )
    )
    severity = F.when(F.col("test").startswith("key_"), "error").otherwise("warning")
    results = totals.unpivot("model_rows", tests, "test", "failing_rows")
    return results.withColumns({"model": F.lit(name), "severity": severity})
