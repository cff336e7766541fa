"""Soil management zones: clusters of fields with similar topsoil."""

from dataclasses import astuple, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.analytics.soil import topsoil_summary
from furrow.schemas import SOIL_MEASURES
from furrow.session import (
    cached,
    run_concurrently,
    create_literal_df,
    materialize,
    new_work_path,
)

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)

_MODEL_SCHEMA = {
    "means": "array<double>",
    "scales": "array<double>",
    "centres": "array<array<double>>",
}


@dataclass(frozen=True)
class ZoneModel:
    """Scaling parameters for the soil measures, and the zone centroids in standardised units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def standardised(self) -> Column:
        """Return a topsoil row's measures as an array of z-scores."""
        scaling_params = zip(SOIL_MEASURES, self.means, self.scales)
        return F.array(
            *((F.col(name) - mean) * scale for name, mean, scale in scaling_params)
        )

    def distances(self) -> Column:
        """Return the Euclidean distance from a topsoil row to each zone centroid."""

        def distance_to(centroid: Column) -> Column:
            squared_diffs = F.zip_with(
                self.standardised(), centroid, lambda a, b: (a - b) * (a - b)
            )
            return F.sqrt(
                F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
            )

        return F.transform(
            F.lit(self.centres).cast(_MODEL_SCHEMA["centres"]), distance_to
        )

    def zone(self) -> Column:
        """Return the zone with the nearest centroid. Also used to assign new fields."""
        indexed_distances = F.transform(
            self.distances(), lambda dist, i: F.struct(dist, i.alias("zone"))
        )
        return F.array_min(indexed_distances)["zone"]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        create_literal_df(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ZoneModel":
        """Load a model written by `save`."""
        return cls(*spark.read.parquet(folder).first())


def cluster_topsoil(topsoil: DataFrame, zones: int = 5) -> tuple[ZoneModel, DataFrame]:
    """Cluster the fields that have all eight measures; return the model and zone assignments."""
    fields = materialize(topsoil.select("field_id", *SOIL_MEASURES).dropna())
    model = _fit_scaler(fields)
    model = replace(model, centres=_fit_k_means(fields, model, zones))

    # K-means may leave a cluster empty. Reseed it with the field farthest from its nearest centroid.
    while True:
        assignments = fields.withColumn("zone", model.zone())
        means, outlier = _compute_zone_means(assignments, model)
        if len(means) == len(model.centres) and (
            len(means) == zones or outlier is None
        ):
            break
        model = replace(model, centres=sorted(means + ([outlier] if outlier else [])))

    model = replace(model, centres=means)
    distance = F.get(model.distances(), F.col("zone")).alias("distance")
    return model, assignments.select("field_id", "zone", distance)


def soil_zones(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Assign each field to one of five soil zones and save the model for scoring new fields."""
    model, assignments = cluster_topsoil(topsoil_summary(spark, data_dir))
    model.save(spark, model_folder or new_work_path(spark, "soil-zone-model"))
    return assignments


def _fit_scaler(fields: DataFrame) -> ZoneModel:
    """Compute each measure's mean and inverse standard deviation. Constant measures get scale 0."""

    def inverse_stddev(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), 1 / F.stddev_pop(name)).otherwise(0.0)

    means = F.array(*(F.coalesce(F.avg(name), F.lit(0.0)) for name in SOIL_MEASURES))
    return ZoneModel(
        *fields.agg(means, F.array(*map(inverse_stddev, SOIL_MEASURES))).first(),
        centres=[]
    )


def _fit_k_means(fields: DataFrame, model: ZoneModel, zones: int) -> list[list[float]]:
    """Fit k-means on the distinct soil profiles and return the sorted centroids.

    Profiles are partitioned and sorted by value because initialisation depends on row order.
    """
    spark = fields.sparkSession
    profiles = (
        fields.groupBy(*SOIL_MEASURES)
        .count()
        .repartition(spark.sparkContext.defaultParallelism, *SOIL_MEASURES)
        .sortWithinPartitions(*SOIL_MEASURES)
        .select(array_to_vector(model.standardised()).alias("features"), "count")
    )
    with cached(profiles):
        if profiles.count() <= zones:
            return sorted(row.features.tolist() for row in profiles.collect())
        params = {"k": zones, "initSteps": zones, "maxIter": 100, "weightCol": "count"}
        estimators = [KMeans(seed=seed, **params) for seed in SEEDS]
        fitted_models = run_concurrently(
            spark, lambda estimator: estimator.fit(profiles), estimators
        )
    best_model = min(fitted_models, key=lambda fitted: fitted.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _compute_zone_means(
    assignments: DataFrame, model: ZoneModel
) -> tuple[list[list[float]], list[float] | None]:
    """Return the means of the non-empty zones and the profile farthest from its centroid.

    The profile is taken from zones with multiple distinct profiles, or is None if there are none.
    """
    point = F.col("point")
    features_df = assignments.withColumn("point", model.standardised())
    features_df = features_df.withColumn("far", F.array_min(model.distances()))
    zone_stats = features_df.groupBy("zone").agg(
        F.array(*(F.avg(point[index]) for index in range(len(SOIL_MEASURES)))).alias(
            "mean"
        ),
        F.when(F.min(point) < F.max(point), F.max(F.struct("far", point))).alias(
            "outermost"
        ),
    )
    rows = sorted(zone_stats.collect())
    farthest = max((row.outermost for row in rows if row.outermost), default=None)
    return [row.mean for row in rows], farthest and farthest.point
