"""Soil water balance per location: rainfall minus temperature-driven loss, within [0, capacity].

Because of the bounds, the level is not a cumulative sum. However, any sequence of days composes
into a single step: add ``change``, then clamp between ``low`` and ``high``, the closing levels when
starting from zero and from capacity. Each month is therefore reduced to one step, the steps give
every month's opening level, and daily levels are then computed independently for each month.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.analytics.weather import LOCATION_ID_COL, daily_weather

CAPACITY_MM = 100
IRRIGATE_BELOW_MM = 50

# Daily water loss per degree of maximum temperature.
LOSS_MM_PER_DEGREE = Decimal("0.2")

_MM_TYPE = "decimal(18,6)"
_MONTH_KEY = [LOCATION_ID_COL, "month"]


def compute_water_balance(daily_df: DataFrame) -> DataFrame:
    """Compute end-of-day water levels, starting at capacity. Missing days have no effect."""
    loss = F.greatest(
        (F.col("temperature_max") * LOSS_MM_PER_DEGREE).cast(_MM_TYPE), _mm_literal(0)
    )
    daily_step = F.struct(
        "weather_date",
        loss.alias("loss_mm"),
        (F.coalesce("rain_mm", _mm_literal(0)) - loss).alias("change"),
        _mm_literal(0).alias("low"),
        _mm_literal(CAPACITY_MM).alias("high"),
    )
    monthly_df = (
        daily_df.withColumns(
            {"month": F.trunc("weather_date", "month"), "day": daily_step}
        )
        .groupBy(*_MONTH_KEY)
        .agg(
            F.sort_array(F.collect_list("day")).alias("days"),
            F.sum("day.change").alias("total"),
        )
    )
    with_opening_levels = monthly_df.join(
        _compute_opening_levels(monthly_df), _MONTH_KEY
    )
    levels = with_opening_levels.select(
        "*", F.posexplode("days").alias("index", "day")
    ).select(
        LOCATION_ID_COL,
        "day.weather_date",
        "day.loss_mm",
        _walk(F.slice("days", 1, F.col("index") + 1), F.col("opening")).alias(
            "water_mm"
        ),
    )
    return levels.withColumn("needs_water", F.col("water_mm") < IRRIGATE_BELOW_MM)


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily soil water level per location and whether irrigation is needed."""
    return compute_water_balance(daily_weather(spark, data_dir))


def _compute_opening_levels(monthly_df: DataFrame) -> DataFrame:
    """Compute each month's opening level by folding one step per month.

    A month whose closing level is independent of its opening level resets the state, so the fold
    only needs to start from the most recent such month.
    """
    monthly_step = F.struct(
        F.col("total").cast("decimal(32,6)").alias("change"),
        _walk(F.col("days"), _mm_literal(0)).alias("low"),
        _walk(F.col("days"), _mm_literal(CAPACITY_MM)).alias("high"),
    )
    location_window = Window.partitionBy(LOCATION_ID_COL).orderBy("month")
    reset_window = Window.partitionBy(LOCATION_ID_COL, "resets").orderBy("month")
    opening_level = F.coalesce(
        F.lag("closing").over(location_window), _mm_literal(CAPACITY_MM)
    )
    return (
        monthly_df.select(*_MONTH_KEY, monthly_step.alias("step"))
        .withColumn(
            "resets",
            F.count_if(F.col("step.low") == F.col("step.high")).over(location_window),
        )
        .withColumn("steps", F.collect_list("step").over(reset_window))
        .withColumn("closing", _walk(F.col("steps"), _mm_literal(CAPACITY_MM)))
        .select(*_MONTH_KEY, opening_level.alias("opening"))
    )


def _walk(steps: Column, initial_level: Column) -> Column:
    def apply_step(level: Column, step: Column) -> Column:
        return F.least(
            F.greatest(level + step["change"], step["low"]), step["high"]
        ).cast(_MM_TYPE)

    return F.aggregate(steps, initial_level, apply_step)


def _mm_literal(millimetres: int) -> Column:
    return F.lit(millimetres).cast(_MM_TYPE)
