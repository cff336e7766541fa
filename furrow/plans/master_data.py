"""Insert-only sync of the thirteen farm master tables.

The target keeps the first loaded version of each row. Later updates and deletes in the
operational system are not propagated.
"""

from datetime import datetime
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.errors import BadDataError
from furrow.functions.text import lookup_value
from furrow.functions.times import instant
from furrow.operators.joins import anti_join, filter_by_keys
from furrow.operators.loads import insert_if_absent
from furrow.operators.rows import filter_created_before, count_rows, union_all
from furrow.schemas import CODE_LIST_SPECS, SOURCE_TABLES, get_primary_key
from furrow.session import run_concurrently, create_literal_df, scratch_tables
from furrow.sources.folder import Folder, Source, Tables
from furrow.sources.stored import StoredTable
from furrow.zones import EXPLORATION_SCHEMAS, Zones

# Name column and its maximum length in characters for each of the larger master tables.
NAME_LIMITS = {
    "agents": ("agent_name", 100),
    "agrotechnical_operations": ("agrotechnical_operation_name", 50),
    "meteo_locations": ("meteo_location_name", 50),
    "farm_fields": ("field_name", 100),
}

MASTER_SOURCES = ["code_lists", *NAME_LIMITS, "field_tasks"]

# Compared with the target by id only: field boundaries are large and the task table has many rows.
LARGE_TABLES = ("farm_fields", "field_tasks")

# Tables reference only tables in earlier phases, so those within a phase can load concurrently.
LOAD_PHASES = [
    [*(name for name in CODE_LIST_SPECS if name != "varieties"), "meteo_locations"],
    ["varieties", "agents", "agrotechnical_operations", "farm_fields"],
    ["field_tasks"],
]


class SyncResult(NamedTuple):
    """Inserted and rejected row counts for one table in one run."""

    inserted: int
    rejected: int


def extract_master_data(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read the master source tables with their declared schemas."""
    return dict(
        zip(MASTER_SOURCES, run_concurrently(spark, source.extract, MASTER_SOURCES))
    )


def compute_name_lengths(sources: Tables) -> DataFrame:
    """Return each named master row as JSON, with its actual and maximum name length."""
    list_name = F.col("list_name")
    list_limit = lookup_value(
        list_name, {name: spec.name_length for name, spec in CODE_LIST_SPECS.items()}
    )
    checks = [("code_lists", list_name, "entry_name", list_limit)]
    checks += [
        (table, F.lit(table), name_column, F.lit(limit))
        for table, (name_column, limit) in NAME_LIMITS.items()
    ]
    return union_all(
        sources[source].select(
            table.alias("table_name"),
            F.col(get_primary_key(SOURCE_TABLES[source])).alias("row_id"),
            F.length(name_column).alias("name_length"),
            limit.alias("declared_length"),
            F.to_json(F.struct("*")).alias("row_json"),
        )
        for source, table, name_column, limit in checks
    ).filter(F.col("declared_length").isNotNull())


def sync_master_data(
    sources: Tables, zones: Zones, strict: bool = False
) -> dict[str, SyncResult]:
    """Insert rows with new keys into the exploration zone and return the counts per table.

    Rows whose name exceeds the length limit go to ``rejected_rows`` instead. With ``strict``, any
    such row raises ``BadDataError`` before anything is written.
    """
    name_lengths = compute_name_lengths(sources)
    rejected_counts, tables_with_new_rows = _count_changes(name_lengths, zones)
    if rejected_counts and strict:
        raise BadDataError(
            f"Names are too long in: {', '.join(sorted(rejected_counts))}"
        )
    if rejected_counts:
        reason = F.format_string(
            "name has %d of %d characters", "name_length", "declared_length"
        )
        rejected_rows = name_lengths.filter(_is_name_too_long()).withColumn(
            "reason", reason
        )
        insert_if_absent(
            rejected_rows, zones.audit["rejected_rows"], ["table_name", "row_id"]
        )

    def load_table(table: str) -> int:
        valid_rows = _get_valid_rows(sources, table)
        target = zones.exploration[table]
        if table in LARGE_TABLES and target.stored_periods():
            return _append_new_rows(valid_rows, target)
        return insert_if_absent(valid_rows, target, [get_primary_key(target.schema)])

    inserted_counts = {}
    for phase in LOAD_PHASES:
        tables_to_load = [
            table
            for table in phase
            if table in tables_with_new_rows or table == "field_tasks"
        ]
        inserted_counts.update(
            zip(
                tables_to_load,
                run_concurrently(zones.spark, load_table, tables_to_load),
            )
        )
    return {
        name: SyncResult(inserted_counts.get(name, 0), rejected_counts.get(name, 0))
        for name in chain(*LOAD_PHASES)
    }


def master_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows a sync would reject, with their actual and maximum name length."""
    return (
        compute_name_lengths(Folder(spark, data_dir))
        .filter(_is_name_too_long())
        .drop("row_json")
    )


def master_data_sync(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Sync master data into empty tables in two runs and return each run's row counts per table.

    The initial load covers fields whose soil data has been imported and tasks created before
    ``cutoff``. The second run loads the remaining rows.
    """
    sources = extract_master_data(spark, Folder(spark, data_dir))
    zones = Zones.fresh(spark)
    initial_sources = sources | {
        "farm_fields": sources["farm_fields"].filter("soil_grid_imported"),
        "field_tasks": filter_created_before(sources["field_tasks"], cutoff),
    }
    first_sync = sync_master_data(initial_sources, zones)
    second_sync = sync_master_data(sources, zones)
    target_counts = count_rows(
        {table: zones.exploration[table].read() for table in second_sync}
    )
    report = [
        (table, first_sync[table].inserted, *second_sync[table], target_counts[table])
        for table in second_sync
    ]
    count_columns = ["first_inserted", "second_inserted", "rejected", "target_rows"]
    schema = {"table_name": "string"} | dict.fromkeys(count_columns, "bigint")
    return create_literal_df(spark, report, schema)


def _is_name_too_long() -> Column:
    return F.coalesce("name_length", F.lit(0)) > F.col("declared_length")


def _count_changes(
    name_lengths: DataFrame, zones: Zones
) -> tuple[dict[str, int], set[str]]:
    """Return the rejected row count per table and the tables in ``name_lengths`` with new rows.

    Both are computed in one job. Most tables usually have no new rows, so their write is skipped.
    """
    existing_keys = union_all(
        zones.exploration[table]
        .read()
        .select(
            F.lit(table).alias("table_name"),
            F.col(get_primary_key(EXPLORATION_SCHEMAS[table])).alias("row_id"),
        )
        for table in (*CODE_LIST_SPECS, *NAME_LIMITS)
    )
    counts = (
        name_lengths.join(
            existing_keys.withColumn("is_copied", F.lit(True)),
            ["table_name", "row_id"],
            "left",
        )
        .groupBy("table_name")
        .agg(
            F.count_if(_is_name_too_long()),
            F.count_if(~_is_name_too_long() & F.isnull("is_copied")),
        )
        .collect()
    )
    rejected_counts = {
        table: rejected_count for table, rejected_count, _ in counts if rejected_count
    }
    return rejected_counts, {table for table, _, new_count in counts if new_count}


def _append_new_rows(df: DataFrame, target: StoredTable) -> int:
    """Append rows with a new or null id to a non-empty target and return the number appended.

    Ids are compared once. Dated rows before the earliest month with a new id are then filtered
    out, so older history is not shuffled even if there are too many new ids to broadcast.
    """
    key = get_primary_key(target.schema)
    created_on = F.col("created_on") if "created_on" in target.schema else F.lit(None)
    source_ids = df.select(
        key, F.trunc(created_on.cast("date"), "month").alias("month")
    )
    with scratch_tables(target.spark, "new-ids") as materialize:
        new_ids = materialize(anti_join(source_ids, target.read(), [key], unique=True))
        min_month, has_null_id = new_ids.agg(
            F.min("month"), F.bool_or(F.isnull(key))
        ).first()
        is_recent = created_on.isNull() | (
            created_on >= instant(min_month) if min_month else F.lit(False)
        )
        recent_rows = df.filter(is_recent & F.col(key).isNotNull())
        new_rows = filter_by_keys(recent_rows, new_ids.select(key), stored=True)
        return target.append(
            new_rows.unionByName(df.filter(F.isnull(key))) if has_null_id else new_rows
        )


def _get_valid_rows(sources: Tables, table: str) -> DataFrame:
    """Return a table's source rows, excluding names over the length limit and tasks with no id."""
    if table in CODE_LIST_SPECS:
        df = sources["code_lists"].filter(F.col("list_name") == table)
        name_column = "entry_name"
        limit = CODE_LIST_SPECS[table].name_length
    elif table in NAME_LIMITS:
        df, (name_column, limit) = sources[table], NAME_LIMITS[table]
    else:
        return sources[table].filter(F.col("field_task_id").isNotNull())
    return df.filter(F.col(name_column).isNull() | (F.length(name_column) <= limit))
