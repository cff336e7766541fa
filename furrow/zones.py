"""Warehouse table definitions, organized by zone.

* landing: incoming API responses and satellite scenes; cleared after promotion.
* raw: the append-only history of those payloads and files.
* exploration: replicated master data and typed rows parsed from raw.
* staging: the seventeen tables that the warehouse models read.
* audit: failures, rejected records, flags and stage outcomes recorded by the jobs.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from furrow import schemas
from furrow.feeds import FEEDS, HOURLY_FEEDS, SOIL
from furrow.schemas import SOURCE_TABLES, Schema, drop_columns
from furrow.session import configure_session, new_work_path
from furrow.sources.stored import TimePartitioning, StoredTable, Table

_PAYLOAD_SCHEMAS = {feed.table: SOURCE_TABLES[feed.table] for feed in FEEDS}

LANDING_SCHEMAS = _PAYLOAD_SCHEMAS | {
    SOIL.table: schemas.SOIL_PAYLOADS | {"first_created_on": "timestamp_ntz"},
    "satellite_metadata": schemas.SCENE_CATALOGUE,
}

RAW_SCHEMAS = _PAYLOAD_SCHEMAS | {
    "satellite_metadata": schemas.SCENE_CATALOGUE,
    "scene_files": schemas.SCENE_FILES | {"source_path": "string", "version": "int"},
    "measured_files": schemas.FILE_MEASUREMENTS | {"version": "int"},
}

EXPLORATION_SCHEMAS = {
    **dict.fromkeys(schemas.CODE_LIST_SPECS, schemas.CODE_LISTS),
    "agents": schemas.AGENTS,
    "agrotechnical_operations": schemas.OPERATIONS,
    "meteo_locations": schemas.LOCATIONS,
    "farm_fields": drop_columns(schemas.FIELDS, "soil_grid_imported"),
    "field_tasks": schemas.TASKS,
    SOIL.typed_table: schemas.SOIL_PROFILES,
    **{feed.typed_table: feed.ranked_schema for feed in HOURLY_FEEDS},
    "vegetation_indices": schemas.VEGETATION_INDICES,
    "satellite_metadata": schemas.SCENE_CATALOGUE,
}

# Staging excludes the scene catalogue and the native geometry columns.
STAGING_SCHEMAS = {
    name: schema
    for name, schema in EXPLORATION_SCHEMAS.items()
    if name != "satellite_metadata"
} | {
    "meteo_locations": drop_columns(schemas.LOCATIONS, "meteo_coordinates"),
    "farm_fields": drop_columns(
        EXPLORATION_SCHEMAS["farm_fields"], "field_polygon", "centroid_coordinates"
    ),
}

AUDIT_SCHEMAS = {
    "rejected_rows": {
        "table_name": "string",
        "row_id": "bigint",
        "reason": "string",
        "row_json": "string",
    },
    "failed_calls": {
        "feed": "string",
        "source_id": "bigint",
        "run_date": "date",
        "reason": "string",
        "status": "int",
        "attempt": "int",
    },
    "shut_out_payloads": {
        "feed": "string",
        "source_id": "bigint",
        "meteo_landing_id": "bigint",
        "created_on": "timestamp_ntz",
    },
    "quarantine": {
        "feed": "string",
        "source_id": "bigint",
        "meteo_landing_id": "bigint",
        "created_on": "timestamp_ntz",
        "reason": "string",
        "payload": "string",
    },
    "soil_flags": {"field_id": "bigint", "soil_grid_imported": "boolean"},
    "skipped_scenes": schemas.SCENE_CATALOGUE | {"status": "string"},
    "waiting_scenes": schemas.SCENE_CATALOGUE | {"status": "string"},
    "shut_out_tasks": schemas.TASKS,
    "unknown_task_ids": {
        "field_task_id": "bigint",
        "column_name": "string",
        "value": "bigint",
    },
    "stage_outcomes": {
        "run_date": "date",
        "attempt": "int",
        "stage": "string",
        "outcome": "string",
        "detail": "string",
        "seconds": "double",
    },
}

# Tables read by watermark are partitioned by ingestion time, so loads scan only recent partitions.
RAW_PARTITIONING = {
    feed.table: TimePartitioning("created_on", "day") for feed in HOURLY_FEEDS
}
TYPED_PARTITIONING = {
    "field_tasks": TimePartitioning("created_on", "year"),
    **{
        feed.typed_table: TimePartitioning("created_on", "month")
        for feed in HOURLY_FEEDS
    },
    "vegetation_indices": TimePartitioning("created_on", "month"),
}


@dataclass(frozen=True)
class Zones:
    """Each zone's tables, keyed by name. Tables that have never been written read as empty."""

    spark: SparkSession
    landing: Mapping[str, StoredTable]
    raw: Mapping[str, StoredTable]
    exploration: Mapping[str, StoredTable]
    staging: Mapping[str, Table]
    audit: Mapping[str, StoredTable]
    journals: str

    def journal(self, run_date: date, feed_name: str) -> str:
        """Return a feed's response journal path for a run date. Only a restart of that run reads it."""
        return f"{self.journals}/{run_date}/{feed_name}"

    def stored_tables(self) -> dict[str, StoredTable]:
        """Return the file-backed tables, keyed by ``<zone>/<table>``."""
        return {
            f"{zone}/{name}": table
            for zone in ("landing", "raw", "exploration", "staging", "audit")
            for name, table in getattr(self, zone).items()
            if isinstance(table, StoredTable)
        }

    @classmethod
    def under(cls, spark: SparkSession, root: str, **path_overrides: str) -> "Zones":
        """Create zones at ``root/<zone>``. Keyword arguments override individual zone paths."""

        def build_zone(
            name: str,
            table_schemas: Mapping[str, Schema],
            partitioning: Mapping[str, TimePartitioning],
        ):
            zone_path = path_overrides.pop(name, f"{root}/{name}")
            return {
                table: StoredTable(
                    spark, f"{zone_path}/{table}", schema, partitioning.get(table)
                )
                for table, schema in table_schemas.items()
            }

        zones = cls(
            configure_session(spark),
            landing=build_zone("landing", LANDING_SCHEMAS, {}),
            raw=build_zone("raw", RAW_SCHEMAS, RAW_PARTITIONING),
            exploration=build_zone(
                "exploration", EXPLORATION_SCHEMAS, TYPED_PARTITIONING
            ),
            staging=build_zone("staging", STAGING_SCHEMAS, TYPED_PARTITIONING),
            audit=build_zone("audit", AUDIT_SCHEMAS, {}),
            journals=path_overrides.pop("journals", f"{root}/journals"),
        )
        if path_overrides:
            raise ValueError(f"Unknown zones: {', '.join(path_overrides)}")
        return zones

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Zones":
        """Create empty zones in the shared work directory for rebuilds and trial runs."""
        return cls.under(spark, new_work_path(spark, "zones"))
