"""Ridge regression, stored as a small coefficient table and evaluated as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import create_literal_df

# Floating-point sums vary slightly with task order. Fitted parameters are rounded to this many
# decimal places to make training reproducible.
DECIMALS = 6

REWEIGHTING_ITERATIONS = 3

_TERM_SCHEMA = {"feature": "string", "centre": "double", "weight": "double"}


class Term(NamedTuple):
    """A feature's coefficient, applied after centring the feature on its training mean."""

    feature: str
    centre: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A linear model that imputes null features with their training mean."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        penalty: float,
        huber_delta: float | None = None,
    ) -> "LinearModel":
        """Fit on all rows using the normal equations. Empty input gives a model that predicts 0.

        Residuals above ``huber_delta`` are penalised linearly rather than quadratically (Huber
        loss) to limit the influence of outliers. This takes a few extra passes of iteratively
        reweighted least squares.
        """
        means = df.agg(
            *(F.round(F.avg(name), DECIMALS) for name in (label_col, *feature_cols))
        ).first()
        if means[0] is None:
            return cls(0.0, ())
        feature_means = {
            name: mean or 0.0 for name, mean in zip(feature_cols, means[1:])
        }
        centred_cols = {
            f"centred_{name}": _centred(name, mean)
            for name, mean in feature_means.items()
        }
        assembler = VectorAssembler(inputCols=list(centred_cols), outputCol="features")
        assembled_df = assembler.transform(df.withColumns(centred_cols))
        ridge = LinearRegression(
            labelCol=label_col, weightCol="say", regParam=penalty, solver="normal"
        )

        def fit_weighted(sample_weight: Column) -> "LinearModel":
            fitted = ridge.fit(assembled_df.withColumn("say", sample_weight))
            weights = (round(float(weight), DECIMALS) for weight in fitted.coefficients)
            terms = sorted(map(Term, feature_means, feature_means.values(), weights))
            return cls(round(fitted.intercept, DECIMALS), tuple(terms))

        model = fit_weighted(F.lit(1.0))
        for _ in range(REWEIGHTING_ITERATIONS if huber_delta else 0):
            abs_residual = F.abs(F.col(label_col) - model.prediction())
            model = fit_weighted(
                huber_delta / F.greatest(abs_residual, F.lit(huber_delta))
            )
        return model

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        contributions = (
            _centred(feature, centre) * weight for feature, centre, weight in self.terms
        )
        return sum(contributions, F.lit(self.intercept))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder. The row with a null feature holds the intercept."""
        rows = [(None, None, self.intercept), *self.terms]
        create_literal_df(spark, rows, _TERM_SCHEMA).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a model written by `save`."""
        terms = {
            row.feature: Term(*row) for row in spark.read.parquet(folder).collect()
        }
        return cls(terms.pop(None).weight, tuple(sorted(terms.values())))


def _centred(feature: str, centre: float) -> Column:
    return F.coalesce(F.col(feature) - centre, F.lit(0.0))
