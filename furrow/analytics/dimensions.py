"""Dimension table lookups shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import matches_name
from furrow.schemas import CODE_LIST_SPECS
from furrow.sources.folder import Tables

OPERATION_ID_COL = "agrotechnical_operation_id"
OPERATION_GROUP_ID_COL = "agrotechnical_operation_group_id"


def get_lookup_table(
    code_lists: DataFrame, list_name: str, name_alias: str | None = None
) -> DataFrame:
    """Return one code list as a lookup table with its own id and name columns."""
    spec = CODE_LIST_SPECS[list_name]
    return code_lists.filter(F.col("list_name") == list_name).select(
        F.col("entry_id").alias(spec.id_column),
        F.col("entry_name").alias(name_alias or spec.name_column),
        *spec.extra_columns,
    )


def get_season_years(code_lists: DataFrame) -> DataFrame:
    """Map each ``season_id`` to its harvest year, ``season``, excluding null years."""
    seasons = get_lookup_table(code_lists, "seasons").filter(
        F.col("season").isNotNull()
    )
    return seasons.select("season_id", F.col("season").cast("int"))


def get_operations_with_group(tables: Tables) -> DataFrame:
    """Left join operations to their groups to add ``group_name``."""
    groups = get_lookup_table(
        tables["code_lists"], "agrotechnical_operation_groups", "group_name"
    )
    return tables["agrotechnical_operations"].join(
        groups, OPERATION_GROUP_ID_COL, "left"
    )


def get_agents_with_type(tables: Tables) -> DataFrame:
    """Left join agents to their types to add ``agent_type_name``."""
    agent_types = get_lookup_table(tables["code_lists"], "agent_types")
    return tables["agents"].join(agent_types, "agent_type_id", "left")


def get_tasks_in_group(tables: Tables, group_name: str) -> DataFrame:
    """Return the tasks whose operation belongs to the named group, such as Protection."""
    operations = get_operations_with_group(tables).filter(
        matches_name(F.col("group_name"), group_name)
    )
    return tables["field_tasks"].join(operations, OPERATION_ID_COL, "left_semi")
