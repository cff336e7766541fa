"""Field work reports: input usage, crops grown and plant protection treatments.

Tasks may be heavily skewed towards one catch-all field, so they are pre-aggregated before any
per-field step. Lookup join strategy is left to Spark, which broadcasts small dimension tables and
otherwise splits the skewed partition. Joins between dimension tables are materialized first:
otherwise Spark would estimate their size as the product of the inputs and shuffle all tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.analytics.dimensions import (
    OPERATION_ID_COL,
    get_agents_with_type,
    get_lookup_table,
    get_operations_with_group,
    get_season_years,
    get_tasks_in_group,
)
from furrow.functions.text import matches_name
from furrow.operators.pairs import find_frequent_pairs
from furrow.session import materialize, new_work_path
from furrow.sources.folder import Folder, Tables


def enrich_tasks_with_names(tables: Tables) -> DataFrame:
    """Left join tasks to their dimension tables to add names. Unmatched ids yield nulls."""
    code_lists = tables["code_lists"]
    operations = materialize(get_operations_with_group(tables))
    fields = tables["farm_fields"].join(
        tables["meteo_locations"], "meteo_location_id", "left"
    )
    dimensions = {
        "field_id": fields.drop("agro_organization_id"),
        OPERATION_ID_COL: operations.withColumnRenamed(
            "agrotechnical_operation_name", "operation_name"
        ),
        "agent_id": materialize(get_agents_with_type(tables)),
        "agro_organization_id": get_lookup_table(
            code_lists, "agro_organizations", "organization_name"
        ),
        "crop_id": get_lookup_table(code_lists, "crops"),
        "variety_id": get_lookup_table(code_lists, "varieties").drop("crop_id"),
        "production_type_id": get_lookup_table(code_lists, "production_types"),
        "season_id": get_season_years(code_lists),
        "measurement_unit_id": get_lookup_table(
            code_lists, "measurement_units", "unit_label"
        ),
    }
    tasks = tables["field_tasks"]
    for join_key, dimension in dimensions.items():
        tasks = tasks.join(dimension, join_key, "left")
    return tasks.select(
        "field_task_id",
        "field_id",
        "due_date",
        "quantity_ha",
        "total_quantity",
        "operation_name",
        "group_name",
        "organization_name",
        "field_name",
        "area_ha",
        "meteo_location_name",
        "crop_name",
        "variety_name",
        "production_type_name",
        "agent_name",
        "agent_type_name",
        "season",
        "unit_label",
    )


def roll_up_usage(tasks: DataFrame, agents: DataFrame) -> DataFrame:
    """Aggregate usage by unit, season, organization and agent type, rolling up to unit level.

    ``rollup_level`` is the number of trailing grouping columns that are rolled up in a row.
    """
    group_cols = [
        "measurement_unit_id",
        "season_id",
        "agro_organization_id",
        "agent_type_id",
    ]
    per_field = (
        tasks.join(agents, "agent_id", "left")
        .groupBy(*group_cols, "field_id")
        .agg(F.count("*").alias("tasks"), F.sum("total_quantity").alias("quantity"))
    )
    grouping_sets = [
        group_cols[:prefix_len] for prefix_len in range(len(group_cols), 0, -1)
    ]
    totals = per_field.groupingSets(grouping_sets, *group_cols).agg(
        F.bit_count(F.grouping_id()).alias("rollup_level"),
        F.sum("tasks").alias("task_count"),
        F.count_distinct("field_id").alias("field_count"),
        F.sum("quantity").cast("decimal(22,3)").alias("total_quantity"),
    )
    return totals.select(
        "rollup_level", *group_cols, "task_count", "field_count", "total_quantity"
    )


def rank_agents(
    tasks: DataFrame, agents: DataFrame, fields: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` agents by treated field area per season, crop and agent type."""
    group_cols = ["season_id", "crop_id", "agent_id"]
    treated_fields = tasks.select(*group_cols, "field_id").dropna().distinct()
    coverage = (
        treated_fields.join(fields.select("field_id", "area_ha"), "field_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("field_count"),
            F.coalesce(F.sum("area_ha"), F.lit(0)).alias("treated_ha"),
        )
        .join(agents.filter(F.col("agent_type_id").isNotNull()), "agent_id")
    )
    partition_cols = ["season_id", "crop_id", "agent_type_id"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("treated_ha"), "agent_id"
    )
    ranked = coverage.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked.select(
        *partition_cols, "place", "agent_id", "agent_name", "field_count", "treated_ha"
    )


def derive_season_crops(tables: Tables) -> DataFrame:
    """Derive the crop, first sowing date and last harvest date per field and season.

    No table records a field's crop, so it is inferred as the most frequent crop in the field's
    tasks. Ties are broken by the lowest ``crop_id``.
    """
    operations = materialize(get_operations_with_group(tables)).select(
        OPERATION_ID_COL,
        matches_name(F.col("group_name"), "Sowing").alias("is_sowing"),
        matches_name(F.col("group_name"), "Harvest").alias("is_harvest"),
    )
    per_crop = (
        tables["field_tasks"]
        .filter(F.col("field_id").isNotNull())
        .join(get_season_years(tables["code_lists"]), "season_id")
        .join(operations, OPERATION_ID_COL, "left")
        .groupBy("field_id", "season", "crop_id")
        .agg(
            F.count("*").alias("tasks"),
            F.min(F.when(F.col("is_sowing"), F.col("due_date"))).alias("sown_on"),
            F.max(F.when(F.col("is_harvest"), F.col("due_date"))).alias("harvested_on"),
        )
    )
    crop_sort_key = F.when(
        F.col("crop_id").isNotNull(), F.struct(-F.col("tasks"), "crop_id")
    )
    return per_crop.groupBy("field_id", "season").agg(
        F.sum("tasks").alias("task_count"),
        F.min_by("crop_id", crop_sort_key).alias("crop_id"),
        F.min("sown_on").alias("sown_on"),
        F.max("harvested_on").alias("harvested_on"),
    )


def count_rotations(season_crops: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute the field count and area for each crop transition between consecutive years."""
    season_window = Window.partitionBy("field_id").orderBy("season")
    transitions = (
        season_crops.filter(F.col("crop_id").isNotNull())
        .withColumn(
            "previous", F.lag(F.struct("season", "crop_id")).over(season_window)
        )
        .filter(F.col("previous.season") == F.col("season") - 1)
        .join(fields.select("field_id", "area_ha"), "field_id", "left")
    )
    previous_crop = F.col("previous.crop_id").alias("previous_crop_id")
    counts = transitions.groupBy("season", previous_crop, "crop_id").agg(
        F.count("*").alias("field_count"),
        F.coalesce(F.sum("area_ha"), F.lit(0)).alias("area_ha"),
    )
    previous_crop_total = F.sum("field_count").over(
        Window.partitionBy("season", "previous_crop_id")
    )
    return counts.withColumn("share", F.col("field_count") / previous_crop_total)


def find_repeat_treatments(protection_tasks: DataFrame) -> DataFrame:
    """Find agents applied to a field on multiple dates in a season, with the minimum gap in days."""
    treatment_keys = ["field_id", "season_id", "agent_id"]
    applications = (
        protection_tasks.select(*treatment_keys, "due_date").dropna().distinct()
    )
    previous_date = F.lag("due_date").over(
        Window.partitionBy(*treatment_keys).orderBy("due_date")
    )
    return (
        applications.withColumn("gap", F.datediff("due_date", previous_date))
        .groupBy(*treatment_keys)
        .agg(
            F.count("*").alias("applications"),
            F.min("due_date").alias("first_date"),
            F.max("due_date").alias("last_date"),
            F.min("gap").alias("shortest_gap_days"),
        )
        .filter(F.col("applications") > 1)
    )


def find_tank_mixes(protection_tasks: DataFrame, min_mixes: int = 3) -> DataFrame:
    """Find pairs of agents sprayed on the same field and day at least ``min_mixes`` times.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    basket_items = protection_tasks.dropna(
        subset=["field_id", "due_date", "agent_id"]
    ).select(
        F.struct("field_id", "due_date").alias("basket"),
        F.col("agent_id").alias("item"),
    )
    basket_items = materialize(basket_items.distinct())
    basket_count = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    pairs = find_frequent_pairs(basket_items, min_mixes)
    for side in "ab":
        by_item = basket_items.groupBy(F.col("item").alias(side))
        pairs = pairs.join(
            by_item.agg(F.count("*").cast("double").alias(f"with_{side}")), side
        )
    return pairs.select(
        F.col("a").alias("agent_a"),
        F.col("b").alias("agent_b"),
        F.col("count").alias("mix_count"),
        (F.col("count") * basket_count / (F.col("with_a") * F.col("with_b"))).alias(
            "lift"
        ),
    )


def task_fact_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized task fact table to a new directory, so consumers need no joins."""
    enriched_tasks = enrich_tasks_with_names(Folder(spark, data_dir))
    return materialize(enriched_tasks, output_dir or new_work_path(spark, "task-facts"))


def input_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input usage with subtotals. Quantities are never summed across units."""
    tables = Folder(spark, data_dir)
    return roll_up_usage(tables["field_tasks"], tables["agents"])


def top_agents_per_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three agents by treated area per season, crop and agent type."""
    tables = Folder(spark, data_dir)
    return rank_agents(tables["field_tasks"], tables["agents"], tables["farm_fields"])


def field_season_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the crop for each field and season, inferred from its tasks."""
    return derive_season_crops(Folder(spark, data_dir))


def crop_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year crop transitions per season."""
    tables = Folder(spark, data_dir)
    return count_rotations(derive_season_crops(tables), tables["farm_fields"])


def repeat_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated use of a plant protection agent on a field, which promotes resistance."""
    return find_repeat_treatments(
        get_tasks_in_group(Folder(spark, data_dir), "Protection")
    )


def tank_mix_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of plant protection agents that are frequently applied together."""
    return find_tank_mixes(get_tasks_in_group(Folder(spark, data_dir), "Protection"))
