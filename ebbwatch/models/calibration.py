"""Probability calibration for raw scores. Inputs have ``score`` and a 0/1 ``label``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import sigmoid
from ebbwatch.models.linear import prior_log_odds
from ebbwatch.operators.sampling import count_by_class


@dataclass(frozen=True)
class PlattCurve:
    """Platt scaling: a logistic function of the raw score."""

    slope: float
    intercept: float

    def apply(self, raw_score: Column) -> Column:
        """Return the calibrated probability."""
        return sigmoid(self.slope * raw_score + self.intercept)


def fit_platt(labelled_df: DataFrame) -> PlattCurve:
    """Fit Platt scaling on held-out data. The curve is constant if either class is missing."""
    n_negative, n_positive = count_by_class(labelled_df, "label")
    if not (n_negative and n_positive):
        return PlattCurve(0.0, prior_log_odds(n_negative, n_positive))
    # Spark ML averages the loss, so this is equivalent to an L2 penalty of slope**2 / 2 on the summed loss.
    estimator = LogisticRegression(
        regParam=1 / (n_negative + n_positive), standardization=False, tol=1e-12
    )
    model = estimator.fit(
        labelled_df.withColumn("features", array_to_vector(F.array("score")))
    )
    return PlattCurve(float(model.coefficients[0]), model.intercept)


def fit_isotonic(labelled_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic (non-decreasing) regression model that maps ``score`` to ``calibrated_score``.

    Tied scores are aggregated into one weighted point, so frequent scores cost no more to fit than rare ones.
    """
    points_df = labelled_df.groupBy("score").agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    estimator = IsotonicRegression(
        featuresCol="score", weightCol="weight", predictionCol="calibrated_score"
    )
    return estimator.fit(points_df)
