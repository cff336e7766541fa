"""Data quality checks for manually entered farm records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.dimensions import get_lookup_table
from furrow.functions.geometry import area_hectares, parse_rings
from furrow.operators.joins import join_lookup
from furrow.operators.rows import union_all
from furrow.schemas import CODE_LIST_SPECS
from furrow.session import materialize
from furrow.sources.folder import Folder, Tables
from furrow.zones import Zones

# Maps each foreign key column of a task to the master table it references.
TASK_FOREIGN_KEYS = {
    "field_id": "farm_fields",
    "agent_id": "agents",
    "agrotechnical_operation_id": "agrotechnical_operations",
    "agro_organization_id": "agro_organizations",
    "crop_id": "crops",
    "variety_id": "varieties",
    "production_type_id": "production_types",
    "season_id": "seasons",
    "measurement_unit_id": "measurement_units",
}


def check_task_foreign_keys(tables: Tables, zones: Zones) -> DataFrame:
    """Count tasks with matched, null and unknown values for each foreign key column.

    Tasks with an unknown value are written to ``unknown_task_ids`` for repair. Tasks are
    pre-aggregated by value so that only distinct values are joined to the master tables.
    """
    key_cols = ["column_name", "value"]
    master_ids = union_all(
        (
            get_lookup_table(tables["code_lists"], master)
            if master in CODE_LIST_SPECS
            else tables[master]
        ).select(
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
            F.lit(True).alias("known"),
        )
        for column, master in TASK_FOREIGN_KEYS.items()
    )
    references = tables["field_tasks"].unpivot(
        "field_task_id", list(TASK_FOREIGN_KEYS), *key_cols
    )
    reference_counts = references.groupBy(*key_cols).agg(
        F.count("*").alias("tasks"), F.min("field_task_id").alias("first_task")
    )
    value_stats = materialize(reference_counts.join(master_ids, key_cols, "left"))
    is_null = F.col("value").isNull()
    is_unknown = ~is_null & F.col("known").isNull()
    zones.audit["unknown_task_ids"].replace(
        references.join(value_stats.filter(is_unknown), key_cols, "left_semi")
    )

    def count_tasks_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("tasks"))), F.lit(0))

    column_names = zones.spark.range(1).select(
        F.explode(F.lit(list(TASK_FOREIGN_KEYS))).alias("column_name")
    )
    return (
        value_stats.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_tasks_where(F.col("known")).alias("matched_rows"),
            count_tasks_where(is_null).alias("null_rows"),
            count_tasks_where(is_unknown).alias("unknown_rows"),
            F.count_if(is_unknown).alias("unknown_ids"),
            F.min(F.when(is_unknown, F.col("first_task"))).alias("first_unknown_task"),
        )
    )


def find_duplicate_tasks(tasks: DataFrame) -> DataFrame:
    """Find tasks that duplicate an earlier entry in every column except id and entry time.

    A hash of the compared columns first filters out most tasks, which have no duplicate. The
    remaining candidates are compared exactly. Groups are aggregated and joined back, rather than
    ranked in a window, so that a heavily skewed group is spread across Spark tasks.
    """
    compare_cols = [
        name for name in tasks.columns if name not in ("field_task_id", "created_on")
    ]
    hashed = tasks.withColumn("work_hash", F.xxhash64(*compare_cols))
    duplicate_hashes = hashed.groupBy("work_hash").count().filter(F.col("count") > 1)
    # The join co-locates each group's rows; rebalance to spread them across the output files.
    candidates = materialize(
        join_lookup(hashed, duplicate_hashes, ["work_hash"], "left_semi").hint(
            "rebalance"
        )
    )

    entry_order = F.struct(F.col("created_on").isNull(), "created_on", "field_task_id")
    groups = candidates.groupBy(*compare_cols).agg(
        F.min_by("field_task_id", entry_order).alias("original_task_id"),
        F.count("*").alias("entries"),
    )
    join_conditions = [
        F.col(f"task.{name}").eqNullSafe(F.col(f"group.{name}"))
        for name in compare_cols
    ]
    return (
        candidates.alias("task")
        .join(groups.alias("group"), join_conditions)
        .filter(F.col("field_task_id") != F.col("original_task_id"))
        .select("field_task_id", "original_task_id", "entries")
    )


def find_inconsistent_totals(tasks: DataFrame, fields: DataFrame) -> DataFrame:
    """Find tasks whose total differs from rate times area by more than both 1% and 0.001."""
    expected = (F.col("quantity_ha") * F.col("area_ha")).cast("decimal(24,5)")
    difference = (F.col("total_quantity") - expected).cast("decimal(25,5)")
    exceeds_tolerance = (F.abs(difference) * 1000 > 1) & (
        F.abs(difference) * 100 > F.abs(expected)
    )
    return (
        tasks.join(fields.select("field_id", "area_ha"), "field_id")
        .filter(exceeds_tolerance)
        .select(
            "field_task_id",
            "field_id",
            "total_quantity",
            expected.alias("expected_total"),
            difference.alias("difference"),
        )
    )


def find_variety_crop_mismatches(tasks: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Find tasks that reference a known variety belonging to a different crop."""
    varieties = get_lookup_table(code_lists, "varieties").withColumnRenamed(
        "crop_id", "variety_crop_id"
    )
    return (
        tasks.join(varieties, "variety_id")
        .filter(F.col("crop_id") != F.col("variety_crop_id"))
        .select("field_task_id", "field_id", "variety_id", "crop_id", "variety_crop_id")
    )


def check_field_areas(fields: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compute each field's polygon area, and flag recorded areas outside the relative tolerance."""
    polygon_ha = F.col("polygon_ha")
    return (
        fields.withColumn("rings", parse_rings(F.col("field_polygon_wkt")))
        .select(
            "field_id", "area_ha", area_hectares(F.col("rings")).alias("polygon_ha")
        )
        .withColumn(
            "is_mismatch", F.abs(F.col("area_ha") - polygon_ha) > tolerance * polygon_ha
        )
    )


def task_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks that reference nonexistent fields, agents or codes."""
    return check_task_foreign_keys(Folder(spark, data_dir), Zones.fresh(spark))


def task_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate tasks that should be removed to avoid double-counting work."""
    return find_duplicate_tasks(Folder(spark, data_dir)["field_tasks"])


def task_quantity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tasks whose rate, total and field area are inconsistent."""
    tables = Folder(spark, data_dir)
    return find_inconsistent_totals(tables["field_tasks"], tables["farm_fields"])


def task_variety_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tasks whose crop and variety are both present but do not match."""
    tables = Folder(spark, data_dir)
    return find_variety_crop_mismatches(tables["field_tasks"], tables["code_lists"])


def field_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's recorded area with the area of its boundary polygon."""
    return check_field_areas(Folder(spark, data_dir)["farm_fields"])
