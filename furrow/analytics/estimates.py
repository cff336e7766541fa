"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.analytics.pixels import get_finite_pixels, decode_image_blocks
from furrow.operators.rasters import Decoder
from furrow.operators.scenes import join_scene_intervals
from furrow.session import materialize, new_work_path
from furrow.sources.folder import Folder
from furrow.sources.tiff import read_bands

# The relative rank error of an approximate quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Number of quantile points used to represent a sketch when merging. Adds 0.25% rank error.
SKETCH_POINTS = 200

# Theta sketches are exact up to 2 ** SKETCH_BITS distinct fields, and within about 1% above that.
SKETCH_BITS = 13


def estimate_ndvi_quantiles(
    catalogue: DataFrame,
    files: DataFrame,
    fields: DataFrame,
    decoder: Decoder = read_bands,
) -> DataFrame:
    """Estimate the p10, p50 and p90 of pixel NDVI per organization and month.

    Each image is read once and weighted by its number of catalogue entries. Images with the same
    entry count share a sketch. The few sketches for a month are merged by converting each to evenly
    spaced quantile points, weighted by pixel count times entry count.
    """
    group_cols = ["agro_organization_id", "month_start"]
    field_owners = fields.select("field_id", "agro_organization_id").dropna()
    image_refs = (
        join_scene_intervals(catalogue, files)
        .join(field_owners, "field_id")
        .withColumn("month_start", F.trunc(F.col("interval_to").cast("date"), "month"))
        .groupBy("image_path", *group_cols)
        .agg(F.count("*").alias("copies"))
    )
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / SKETCH_POINTS}D" for i in range(SKETCH_POINTS)
    )
    sketches = (
        get_finite_pixels(decode_image_blocks(image_refs, files, decoder))
        .groupBy(*group_cols, "copies")
        .agg(
            (F.count("*") * F.col("copies")).alias("weight"),
            F.percentile_approx(
                "ndvi", F.expr(f"array({probabilities_sql})"), PERCENTILE_ACCURACY
            ).alias("points"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    points = sketches.withColumn("pixel_count", F.sum("weight").over(group_window))
    points = points.select(
        *group_cols, "pixel_count", "weight", F.explode("points").alias("ndvi")
    )
    cdf = (
        F.sum("weight").over(group_window.orderBy("ndvi"))
        / F.col("pixel_count")
        / SKETCH_POINTS
    )
    quantiles = [
        F.min(F.when(F.col("share") >= probability, F.col("ndvi")))
        .cast("double")
        .alias(name)
        for name, probability in {
            "ndvi_p10": 0.1,
            "ndvi_p50": 0.5,
            "ndvi_p90": 0.9,
        }.items()
    ]
    return (
        points.withColumn("share", cdf)
        .groupBy(*group_cols, "pixel_count")
        .agg(*quantiles)
    )


def estimate_dose_quantiles(tasks: DataFrame) -> DataFrame:
    """Estimate the p05, p50 and p95 of positive per-hectare rates for each agent and unit."""
    group_cols = ["agent_id", "measurement_unit_id"]
    doses = tasks.dropna(subset=group_cols).filter(F.col("quantity_ha") > 0)
    probabilities = {"dose_p05": 0.05, "dose_p50": 0.5, "dose_p95": 0.95}
    estimates = F.percentile_approx(
        "quantity_ha", list(probabilities.values()), PERCENTILE_ACCURACY
    )
    return doses.groupBy(*group_cols).agg(
        F.count("*").alias("task_count"),
        F.max("quantity_ha").alias("dose_max"),
        *(
            estimates[index].cast("double").alias(name)
            for index, name in enumerate(probabilities)
        ),
    )


def sketch_treated_fields(tasks: DataFrame) -> DataFrame:
    """Compute the task count and a Theta sketch of field ids per agent and season."""
    valid_tasks = tasks.dropna(subset=["agent_id", "season_id", "field_id"])
    return valid_tasks.groupBy("agent_id", "season_id").agg(
        F.count("*").alias("task_count"),
        F.theta_sketch_agg("field_id", SKETCH_BITS).alias("fields"),
    )


def estimate_treated_fields(
    sketches: DataFrame, group_cols: Sequence[str] = ("agent_id",)
) -> DataFrame:
    """Merge any subset of `sketch_treated_fields` rows to estimate distinct fields per group."""
    merged_sketch = F.theta_union_agg("fields", SKETCH_BITS)
    return sketches.groupBy(*group_cols).agg(
        F.sum("task_count").alias("task_count"),
        F.theta_sketch_estimate(merged_sketch).alias("field_count"),
    )


def ndvi_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate monthly NDVI quantiles per organization to show vegetation variability."""
    tables = Folder(spark, data_dir)
    files = tables.spread("scene_files")
    return estimate_ndvi_quantiles(
        tables["satellite_metadata"], files, tables["farm_fields"]
    )


def dose_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate application rate quantiles for each agent."""
    return estimate_dose_quantiles(Folder(spark, data_dir)["field_tasks"])


def treated_fields_approx(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct treated fields per agent, by season and overall (null ``season_id``).

    The sketches are written to a new directory so they can be reused for other sets of seasons.
    """
    sketches = sketch_treated_fields(Folder(spark, data_dir)["field_tasks"])
    stored_sketches = materialize(
        sketches, sketch_dir or new_work_path(spark, "treated-fields")
    )
    per_season = estimate_treated_fields(stored_sketches, ["agent_id", "season_id"])
    return per_season.unionByName(
        estimate_treated_fields(stored_sketches), allowMissingColumns=True
    )
