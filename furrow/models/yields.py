"""Expected harvest yield per hectare.

Log yield is modelled as the crop median, plus a production type effect, plus a regression on the
topsoil measures, plus small variety and organization effects. Outliers far from their crop's median
are treated as data entry errors and excluded when fitting the remaining components.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.dimensions import (
    get_lookup_table,
    get_season_years,
    get_tasks_in_group,
)
from furrow.analytics.soil import topsoil_summary
from furrow.functions.text import matches_name
from furrow.models.linear import DECIMALS, LinearModel
from furrow.operators.joins import join_lookup
from furrow.operators.medians import compute_exact_medians
from furrow.schemas import SOIL_MEASURES
from furrow.session import materialize, new_work_path
from furrow.sources.folder import Folder, Tables

# Outlier threshold: maximum deviation of log yield from the crop median (a factor of about three).
MAX_DEVIATION = 1.1

# Shrinkage pseudo-counts: each level is fitted as if it had this many extra zero-effect harvests.
PRIOR_HARVESTS = {"production_type_id": 3, "variety_id": 30, "agro_organization_id": 30}


@dataclass(frozen=True)
class YieldModel:
    """Additive model of log yield.

    Attributes:
        effects: Maps each id column to a lookup table of that column and its ``effect``.
        soil: Linear model for the topsoil contribution.
        max_deviation: Maximum deviation from the crop median; infinity disables the limit.
    """

    effects: dict[str, DataFrame]
    soil: LinearModel
    max_deviation: float = MAX_DEVIATION

    @classmethod
    def train(
        cls, harvests: DataFrame, folder: str, max_deviation: float = MAX_DEVIATION
    ) -> "YieldModel":
        """Fit each component on the residuals of the previous ones and save it under ``folder``."""
        residual, effects = F.col("rest"), {}

        def save_and_subtract_effect(
            df: DataFrame, factor: str, effect_df: DataFrame
        ) -> DataFrame:
            effects[factor] = materialize(effect_df.dropna(), f"{folder}/{factor}")
            return _with_effect(df, factor, effects[factor], "rest", sign=-1)

        def compute_shrunk_means(df: DataFrame, factor: str) -> DataFrame:
            effect = F.round(
                F.sum(residual) / (F.count("*") + PRIOR_HARVESTS[factor]), DECIMALS
            )
            return df.groupBy(factor).agg(effect.alias("effect"))

        df = harvests.withColumn("rest", F.log("quantity_ha"))
        medians = compute_exact_medians(
            df, ["crop_id"], "rest", F.floor(residual * 1000)
        )
        df = save_and_subtract_effect(
            df, "crop_id", medians.select("crop_id", F.col("median").alias("effect"))
        )
        df = df.filter(F.abs(residual) <= max_deviation)
        df = save_and_subtract_effect(
            df, "production_type_id", compute_shrunk_means(df, "production_type_id")
        )
        soil_model = LinearModel.fit(df, SOIL_MEASURES, "rest", penalty=0.01)
        soil_model.save(harvests.sparkSession, f"{folder}/soil")
        df = df.withColumn("rest", residual - soil_model.prediction())
        for factor in ("variety_id", "agro_organization_id"):
            df = save_and_subtract_effect(df, factor, compute_shrunk_means(df, factor))
        return cls(effects, soil_model, max_deviation)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, max_deviation: float = MAX_DEVIATION
    ) -> "YieldModel":
        """Load a model saved by `train`."""
        factors = ["crop_id", *PRIOR_HARVESTS]
        effects = {
            factor: spark.read.parquet(f"{folder}/{factor}") for factor in factors
        }
        return cls(effects, LinearModel.load(spark, f"{folder}/soil"), max_deviation)

    def predict(self, harvests: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Unseen crops fall back to the mean crop effect."""
        df = harvests.withColumn("deviation", self.soil.prediction())
        for factor in PRIOR_HARVESTS:
            df = _with_effect(df, factor, self.effects[factor], "deviation", sign=1)
        crop_effects = self.effects["crop_id"]
        mean_crop_effect = crop_effects.agg(F.round(F.avg("effect"), DECIMALS)).scalar()
        limit = F.lit(self.max_deviation)
        clipped_deviation = F.greatest(F.least("deviation", limit), -limit)
        predicted = F.exp(
            F.coalesce("effect", mean_crop_effect, F.lit(0.0)) + clipped_deviation
        )
        df = df.join(crop_effects, "crop_id", "left")
        return df.select(*harvests.columns, predicted.alias("predicted"))


def get_harvest_yields(tables: Tables, topsoil: DataFrame) -> DataFrame:
    """Return harvest tasks in tonnes with a crop, season and positive yield, joined to topsoil."""
    code_lists = tables["code_lists"]
    tonne_units = get_lookup_table(code_lists, "measurement_units", "unit").filter(
        matches_name(F.col("unit"), "t")
    )
    harvests = (
        get_tasks_in_group(tables, "Harvest")
        .filter(F.col("crop_id").isNotNull() & (F.col("quantity_ha") > 0))
        .join(tonne_units, "measurement_unit_id", "left_semi")
        .join(get_season_years(code_lists), "season_id")
    )
    return join_lookup(harvests, topsoil, ["field_id"]).select(
        "field_task_id",
        "season",
        "crop_id",
        "quantity_ha",
        *PRIOR_HARVESTS,
        *SOIL_MEASURES,
    )


def yield_model(
    spark: SparkSession,
    data_dir: str,
    last_training_season: int = 2023,
    model_folder: str | None = None,
    max_deviation: float = MAX_DEVIATION,
) -> DataFrame:
    """Train on seasons through ``last_training_season``, save the model and predict later harvests."""
    topsoil = topsoil_summary(spark, data_dir)
    harvests = materialize(get_harvest_yields(Folder(spark, data_dir), topsoil))
    is_training = F.col("season") <= last_training_season
    folder = model_folder or new_work_path(spark, "yield-model")
    model = YieldModel.train(harvests.filter(is_training), folder, max_deviation)
    predictions = model.predict(harvests.filter(~is_training))
    return predictions.select("field_task_id", "crop_id", "quantity_ha", "predicted")


def _with_effect(
    df: DataFrame, factor: str, effect_df: DataFrame, column: str, sign: int
) -> DataFrame:
    adjusted = F.col(column) + sign * F.coalesce("effect", F.lit(0.0))
    return (
        df.join(effect_df, factor, "left").withColumn(column, adjusted).drop("effect")
    )
