"""Classify a field's crop from its NDVI curve to validate the recorded crop.

The model is naive Bayes over weeks, with an NDVI mean and variance per crop and week of the year.
Its sufficient statistics are sums, so a field's own contribution can be subtracted exactly. This
gives leave-one-out predictions for every field at the cost of training a single model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.fieldwork import field_season_crops
from furrow.analytics.vegetation import field_ndvi_series
from furrow.session import materialize

# NDVI and scores use fixed-point integers, so sums are exact regardless of aggregation order.
FIXED_POINT_SCALE = 10_000

# Fallback mean and standard deviation for a crop and week with no observations from other fields.
UNSEEN_NDVI, UNSEEN_SPREAD = 0.4, 0.25

# A crop's standard deviation is shrunk towards this prior, weighted as two pseudo-observations.
PRIOR_STDDEV = 0.06

# Degrees of freedom of the Student's t-distribution, whose heavy tails are robust to hazy scenes.
DEGREES_OF_FREEDOM = 3

# Salt buckets per week. The week alone has too few distinct values to parallelise the join.
WEEK_PARTS = 128


def build_weekly_curves(
    series: DataFrame, season_crops: DataFrame, season: int, min_scenes: int = 8
) -> DataFrame:
    """Compute weekly mean NDVI for fields with a recorded crop and at least ``min_scenes`` scenes."""
    scaled_ndvi = F.round(
        F.greatest(F.least("ndvi", F.lit(1.0)), F.lit(-1.0)) * FIXED_POINT_SCALE
    )
    weekly_ndvi = (
        series.filter(F.year("scene_date") == season)
        .groupBy("field_id", F.floor(F.dayofyear("scene_date") / 7).alias("week"))
        .agg(
            F.count("*").alias("scenes"),
            F.avg(scaled_ndvi).cast("bigint").alias("value"),
        )
    )
    curves = weekly_ndvi.groupBy("field_id").agg(
        F.sum("scenes").alias("scene_count"),
        F.collect_list(F.struct("week", "value")).alias("curve"),
    )
    labels = (
        season_crops.filter(F.col("season") == season)
        .select("field_id", "crop_id")
        .dropna()
    )
    return curves.filter(F.col("scene_count") >= min_scenes).join(labels, "field_id")


def predict_leave_one_out(curves: DataFrame) -> DataFrame:
    """Predict the most likely crop for each `build_weekly_curves` row, training on all the others."""
    value = F.col("value")
    weekly_ndvi = curves.select("field_id", "scene_count", "crop_id", F.inline("curve"))
    weekly_stats = weekly_ndvi.groupBy("crop_id", "week").agg(
        F.count("*").alias("seen"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )
    crop_weeks = curves.groupBy("crop_id").agg(F.count("*").alias("fields"))
    crop_weeks = crop_weeks.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(366 // 7)))
    )
    model = crop_weeks.join(weekly_stats, ["crop_id", "week"], "left")
    model = model.withColumnRenamed("crop_id", "candidate")
    model = model.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(WEEK_PARTS - 1)))
    )
    weekly_ndvi = weekly_ndvi.withColumn(
        "part", F.pmod(F.hash("field_id"), F.lit(WEEK_PARTS))
    )

    held_out_count = (F.col("candidate") == F.col("crop_id")).cast("int")
    log_likelihood = _log_likelihood(
        value / FIXED_POINT_SCALE,
        seen=F.col("seen") - held_out_count,
        total=(F.col("total") - held_out_count * value) / FIXED_POINT_SCALE,
        squares=(F.col("squares") - held_out_count * value * value)
        / FIXED_POINT_SCALE**2,
    )
    field_cols = ["field_id", "scene_count", "crop_id"]
    scores = (
        weekly_ndvi.join(model, ["week", "part"])
        .groupBy(
            *field_cols, "candidate", (F.col("fields") - held_out_count).alias("others")
        )
        .agg(F.sum((log_likelihood * FIXED_POINT_SCALE).cast("bigint")).alias("score"))
    )
    log_posterior = F.col("score") / FIXED_POINT_SCALE + F.log("others")
    sort_key = F.when(F.col("others") > 0, F.struct(-log_posterior, "candidate"))
    return scores.groupBy(*field_cols).agg(
        F.min_by("candidate", sort_key).alias("predicted_crop_id")
    )


def crop_classifier(
    spark: SparkSession, data_dir: str, season: int = 2025
) -> DataFrame:
    """Return the recorded and predicted crop for each field with enough scenes."""
    series = field_ndvi_series(spark, data_dir)
    crops = field_season_crops(spark, data_dir)
    return predict_leave_one_out(
        materialize(build_weekly_curves(series, crops, season))
    )


def _log_likelihood(
    ndvi: Column, seen: Column, total: Column, squares: Column
) -> Column:
    mean = F.when(seen > 0, total / seen).otherwise(UNSEEN_NDVI)
    smoothed_variance = (squares - total * mean + 2 * PRIOR_STDDEV**2) / (seen + 1)
    variance = F.when(seen > 0, smoothed_variance).otherwise(UNSEEN_SPREAD**2)
    residual_term = F.log1p(
        F.pow(ndvi - mean, 2) / (variance * (DEGREES_OF_FREEDOM - 2))
    )
    return -(F.log(variance) + (DEGREES_OF_FREEDOM + 1) * residual_term) / 2
