"""Load the seventeen staging tables from the exploration zone, matching columns by name."""

from collections.abc import Mapping
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.soil import get_soil_profiles
from furrow.analytics.vegetation import get_measured_scenes
from furrow.feeds import HOURLY_FEEDS, SOIL
from furrow.functions.times import EPOCH, local_time
from furrow.operators.joins import anti_join
from furrow.operators.loads import IncrementalLoadResult, append_newer, full_refresh
from furrow.operators.payloads import flatten_hours, parse_payloads
from furrow.operators.rows import filter_created_before
from furrow.plans.exploration import FARM_TIME_ZONE
from furrow.schemas import CODE_LIST_SPECS
from furrow.session import run_concurrently, create_literal_df, materialize
from furrow.sources.folder import Folder
from furrow.zones import STAGING_SCHEMAS, Zones

INCREMENTAL_TABLES = [
    "field_tasks",
    "hourly_meteo_data",
    "hourly_agro_meteo_data",
    "vegetation_indices",
]
FULL_REFRESH_TABLES = [
    name for name in STAGING_SCHEMAS if name not in INCREMENTAL_TABLES
]

_INCREMENT_REPORT_SCHEMA = {
    "table_name": "string",
    "run_number": "int",
    "mark_before": "timestamp_ntz",
    "rows_appended": "bigint",
    "mark_after": "timestamp_ntz",
    "rows_after": "bigint",
}


def refresh_staging(
    zones: Zones, sources: Mapping[str, DataFrame] | None = None
) -> dict[str, int]:
    """Fully refresh the thirteen smaller staging tables, and return each one's loaded row count.

    A table whose source is empty loads nothing and keeps its existing rows. If given, ``sources``
    is read instead of the exploration zone.
    """

    def refresh_table(name: str) -> int:
        source_df = sources[name] if sources else zones.exploration[name].read()
        return full_refresh(source_df, zones.staging[name])

    return dict(
        zip(
            FULL_REFRESH_TABLES,
            run_concurrently(zones.spark, refresh_table, FULL_REFRESH_TABLES),
        )
    )


def increment_staging(
    zones: Zones, sources: Mapping[str, DataFrame] | None = None
) -> dict[str, IncrementalLoadResult]:
    """Append rows created after each table's watermark to the four large staging tables."""

    def load_increment(name: str) -> IncrementalLoadResult:
        return append_newer((sources or zones.exploration)[name], zones.staging[name])

    return dict(
        zip(
            INCREMENTAL_TABLES,
            run_concurrently(zones.spark, load_increment, INCREMENTAL_TABLES),
        )
    )


def stage_tasks(tasks: DataFrame, zones: Zones) -> IncrementalLoadResult:
    """Append new tasks to staging, then record any that are still missing in ``shut_out_tasks``.

    The watermark always excludes tasks with a null entry time and late arrivals with an old one.
    """
    target = zones.staging["field_tasks"]
    load_result = append_newer(tasks, target)
    zones.audit["shut_out_tasks"].replace(
        anti_join(tasks, target.read(), ["field_task_id"])
    )
    return load_result


def build_snapshot_sources(tables: Folder, run_time: datetime) -> dict[str, DataFrame]:
    """Build `refresh_staging` sources directly from historical data to backfill a new warehouse."""
    code_lists = tables["code_lists"]
    sources = {
        name: code_lists.filter(F.col("list_name") == name) for name in CODE_LIST_SPECS
    }
    created_on = local_time(run_time, FARM_TIME_ZONE)
    sources[SOIL.typed_table] = get_soil_profiles(tables).withColumn(
        "created_on", created_on
    )
    return sources | {
        name: tables[name] for name in FULL_REFRESH_TABLES if name not in sources
    }


def build_incremental_sources(tables: Folder) -> dict[str, DataFrame]:
    """Build `increment_staging` sources directly from historical data, keeping arrival times."""
    scenes = get_measured_scenes(tables).withColumn(
        "vegetation_index_id", F.col("sat_metadata_id")
    )
    hourly_sources = {
        feed.typed_table: flatten_hours(parse_payloads(tables.spread(feed.table), feed))
        for feed in HOURLY_FEEDS
    }
    return {
        "field_tasks": tables["field_tasks"],
        **hourly_sources,
        "vegetation_indices": scenes,
    }


def staging_increment(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Rebuild the four large staging tables, and report watermarks and row counts after each run.

    The first run loads the history up to ``first_run`` and the second loads the rest. The third
    appends nothing, confirming that the watermarks are up to date.
    """
    zones = Zones.fresh(spark)
    history = build_incremental_sources(Folder(spark, data_dir))

    def rebuild_table(name: str) -> list[tuple]:
        # Watermark filters are pushed down to the task and payload scans. Scene statistics are
        # materialized so that images are decoded only once across the three runs.
        df = (
            materialize(history[name])
            if name == "vegetation_indices"
            else history[name]
        )
        target, report = zones.staging[name], []
        for run_number, source_df in enumerate(
            [filter_created_before(df, first_run), df, df], 1
        ):
            load_result = append_newer(source_df, target)
            watermark = target.latest("created_on")
            row_count = target.read().count()
            report.append(
                (name, run_number, *load_result, watermark or EPOCH, row_count)
            )
        return report

    return create_literal_df(
        spark,
        chain(*run_concurrently(spark, rebuild_table, INCREMENTAL_TABLES)),
        _INCREMENT_REPORT_SCHEMA,
    )
