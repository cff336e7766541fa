"""Reconcile stored soil data with the source payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.soil import get_soil_profiles
from furrow.feeds import SOIL
from furrow.operators.payloads import filter_valid_payloads, parse_payloads
from furrow.plans.ingest import with_current_flags
from furrow.schemas import SOIL_MEASURES
from furrow.sources.folder import Folder
from furrow.zones import Zones


def repair_soil_flags(
    fields: DataFrame, profiles: DataFrame, zones: Zones
) -> DataFrame:
    """Set each field's imported flag to whether it has soil data, and report old and new flags.

    The next ingest then re-requests the fields without soil data. A null flag, which excludes a
    field from ingestion entirely, stays null.
    """
    flags_table = zones.audit["soil_flags"]
    old_flags = with_current_flags(fields, zones).select(
        "field_id", F.col("soil_grid_imported").alias("old_flag")
    )
    fields_with_soil = (
        profiles.filter(F.coalesce(*SOIL_MEASURES).isNotNull())
        .select("field_id")
        .distinct()
    )
    soil_status = old_flags.join(
        fields_with_soil.withColumn("has_soil", F.lit(True)), "field_id", "left"
    )
    new_flag = F.when(F.col("old_flag").isNotNull(), F.col("has_soil").isNotNull())
    flags_table.replace(soil_status.withColumn("soil_grid_imported", new_flag))
    has_changed = ~F.col("old_flag").eqNullSafe(F.col("soil_grid_imported"))
    return old_flags.join(flags_table.read(), "field_id").withColumn(
        "changed", has_changed
    )


def find_revisions(payloads: DataFrame) -> DataFrame:
    """Find values that differ between each field's first and last valid payload."""
    delivery = F.struct("created_on", "readings")
    first_and_last = (
        filter_valid_payloads(parse_payloads(payloads, SOIL))
        .groupBy("field_id")
        .agg(
            F.min_by(delivery, "created_on").alias("first"),
            F.max_by(delivery, "created_on").alias("last"),
        )
        .filter(F.col("first.created_on") < F.col("last.created_on"))
    )
    versions = F.posexplode(F.array("first.readings", "last.readings")).alias(
        "end", "readings"
    )
    readings = first_and_last.select("field_id", versions).select(
        "field_id", "end", F.inline("readings")
    )
    compared = readings.groupBy(
        "field_id", "soil_depth", F.col("layer").alias("measure")
    ).agg(
        F.max(F.when(F.col("end") == 0, F.col("value"))).alias("first_reading"),
        F.max(F.when(F.col("end") == 1, F.col("value"))).alias("latest_reading"),
    )
    return compared.filter(~F.col("first_reading").eqNullSafe(F.col("latest_reading")))


def soil_flag_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the imported flags from the payload history and write them to a new flag table."""
    tables = Folder(spark, data_dir)
    return repair_soil_flags(
        tables["farm_fields"], get_soil_profiles(tables), Zones.fresh(spark)
    )


def soil_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report soil service revisions, which the loads miss as they keep a field's first profile."""
    return find_revisions(Folder(spark, data_dir).spread(SOIL.table))
