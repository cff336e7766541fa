"""Estimate soil temperature from air temperature for hours missing from the soil climate feed.

Soil temperature is a damped, lagged response to air temperature. The model therefore predicts the
offset from the current air temperature, using trailing air temperature means and the time of day.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.weather import BLOCK_HOURS, LOCATION_ID_COL, hourly_conditions
from furrow.functions.times import MICROS_PER_HOUR, instant, micros
from furrow.models.linear import LinearModel
from furrow.operators.series import with_rolling_aggregates
from furrow.session import materialize, new_work_path

TRAILING_HOURS = {f"air_trend_{hours}h": hours for hours in (1, 3, 8, 23)}
FEATURES = [*TRAILING_HOURS, "day_sine", "day_cosine"]

# Huber threshold. Larger residuals mostly come from spikes in a feed and are down-weighted.
TYPICAL_ERROR_DEGREES = 2.0

_OBSERVATION_COLS = [
    LOCATION_ID_COL,
    "meteo_time",
    "air_temperature",
    "soil_temperature",
]


def with_air_features(conditions: DataFrame) -> DataFrame:
    """Drop rows with a null air temperature and add features that use no future data."""
    air_temp = F.col("air_temperature").cast("double")
    rolling_means = {
        name: (F.avg(air_temp), -n * MICROS_PER_HOUR, 0)
        for name, n in TRAILING_HOURS.items()
    }
    hourly_df = conditions.filter(air_temp.isNotNull())
    block_micros = BLOCK_HOURS * MICROS_PER_HOUR
    hourly_df = with_rolling_aggregates(
        hourly_df,
        [LOCATION_ID_COL],
        micros(F.col("meteo_time")),
        block_micros,
        rolling_means,
    )
    angle = F.hour("meteo_time") * (math.tau / 24)
    trends = {name: F.col(name) - air_temp for name in TRAILING_HOURS}
    return hourly_df.withColumns(
        trends | {"day_sine": F.sin(angle), "day_cosine": F.cos(angle)}
    )


def train_soil_temperature(features_df: DataFrame) -> LinearModel:
    """Train on all `with_air_features` rows with a non-null soil temperature."""
    offset = (F.col("soil_temperature") - F.col("air_temperature")).cast("double")
    train_df = features_df.withColumn("offset", offset).dropna(subset="offset")
    return LinearModel.fit(train_df, FEATURES, "offset", 0.001, TYPICAL_ERROR_DEGREES)


def predict_soil_temperature(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``predicted`` soil temperature column to the output of `with_air_features`."""
    air_temp = F.col("air_temperature").cast("double")
    return features_df.withColumn("predicted", air_temp + model.prediction())


def soil_temperature_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 6, 1),
    model_folder: str | None = None,
) -> DataFrame:
    """Train on the hours before ``train_before``, save the model and predict the remaining hours."""
    features_df = materialize(
        with_air_features(hourly_conditions(spark, data_dir).select(*_OBSERVATION_COLS))
    )
    is_train = F.col("meteo_time") < instant(train_before)
    model = train_soil_temperature(features_df.filter(is_train))
    model.save(spark, model_folder or new_work_path(spark, "soil-temperature-model"))
    return predict_soil_temperature(features_df.filter(~is_train), model).select(
        *_OBSERVATION_COLS, "predicted"
    )
