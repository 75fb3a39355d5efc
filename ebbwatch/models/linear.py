"""Linear models and logistic regression fitting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.functions.features import feature, unpivot_features, select_features
from ebbwatch.models.newton import Derivatives, design_matrix, maximise
from ebbwatch.operators.joins import join_summary
from ebbwatch.operators.sampling import count_by_class
from ebbwatch.workspace import checkpointed


@dataclass(frozen=True)
class LinearModel:
    """An intercept and weights on unscaled features. Missing values are treated as 0."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def from_row(cls, row: Row) -> LinearModel:
        """Build a model from the ``intercept`` and ``terms`` of a stored row."""
        return cls(row.intercept, {term.feature: term.weight for term in row.terms})

    def predict(self, df: DataFrame) -> Column:
        """Return the linear predictor over the stored or derived features of ``df``."""
        columns = set(df.columns)
        terms = (
            weight * feature(name, columns, fill=0)
            for name, weight in self.weights.items()
        )
        return F.lit(self.intercept) + sum(terms, F.lit(0.0))


@dataclass(frozen=True)
class Standardiser:
    """Scales features to zero mean and unit variance, dropping constant features."""

    features: list[str]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], of_sample: bool = False
    ) -> Standardiser:
        """Compute each feature's mean and standard deviation (sample if ``of_sample``, otherwise population)."""
        stddev = F.stddev_samp("value") if of_sample else F.stddev_pop("value")
        moments = sorted(
            unpivot_features(df, [], features, fill=0)
            .groupBy("feature")
            .agg(
                F.avg("value").alias("mean"),
                stddev.alias("deviation"),
                F.expr("min(value) < max(value) AS varies"),
            )
            .filter("varies")
            .collect()
        )
        return cls(
            [row.feature for row in moments],
            np.array([row.mean for row in moments]),
            np.array([row.deviation for row in moments]),
        )

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and an ``inputs`` array column of standardised features."""
        scaled_sql = ", ".join(
            f"(`{name}` - {mean}D) / {stddev}D"
            for name, mean, stddev in zip(
                self.features, self.means, self.deviations, strict=True
            )
        )
        imputed_df = select_features(df, keep_cols, self.features, fill=0)
        return imputed_df.select(
            *keep_cols,
            F.expr(f"array({scaled_sql})").cast("array<double>").alias("inputs"),
        )

    def unscaled(self, intercept: float, coefficients: np.ndarray) -> LinearModel:
        """Convert a model fitted on standardised inputs back to the original feature units."""
        weights = coefficients / self.deviations
        return LinearModel(
            float(intercept - weights @ self.means),
            dict(zip(self.features, weights.tolist(), strict=True)),
        )


def prior_log_odds(n_negative: int, n_positive: int) -> float:
    """Return the smoothed prior log-odds of churn, the fallback prediction when no model can be fitted."""
    return math.log((n_positive + 1e-3) / (n_negative + 1e-3))


def _logistic_likelihood(batch: pa.RecordBatch, parameters: np.ndarray) -> Derivatives:
    x = design_matrix(batch)
    label = batch["label"].to_numpy()
    weight = batch["weight"].to_numpy()
    log_odds = x @ parameters
    log_normaliser = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - log_normaliser)
    return (
        weight @ (label * log_odds - log_normaliser),
        x.T @ (weight * (label - probability)),
        -(x.T * (weight * probability * (1 - probability))) @ x,
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str, balanced: bool = True
) -> LinearModel:
    """Fit a logistic regression on standardised features and return a linear model of the log-odds.

    Minimises the weighted sum of log losses plus an L2 penalty of half the sum of the
    squared coefficients. Class weights are balanced by default.
    """
    n_negative, n_positive = count_by_class(df, label_col)
    if not (n_negative and n_positive):
        return LinearModel(prior_log_odds(n_negative, n_positive), {})
    standardiser = Standardiser.fit(df, features)
    class_size = F.when(F.col(label_col) == 1, n_positive).otherwise(n_negative)
    weight = (n_negative + n_positive) / 2 / class_size if balanced else F.lit(1.0)
    train_df = standardiser.transform(df, [label_col]).select(
        "inputs", F.col(label_col).alias("label"), weight.alias("weight")
    )
    l2_penalty = np.array([0.0, *[1.0] * len(standardiser.features)])
    initial_params = (1 - l2_penalty) * (
        0.0 if balanced else math.log(n_positive / n_negative)
    )
    fitted_params = maximise(
        checkpointed(train_df), _logistic_likelihood, initial_params, l2_penalty
    )
    return standardiser.unscaled(fitted_params[0], fitted_params[1:])


def linear_contributions(
    df: DataFrame, model: LinearModel, group_cols: Sequence[str]
) -> DataFrame:
    """Return the mean signed and absolute ``weight * (value - overall mean)`` per group and feature."""
    columns = set(df.columns)
    terms = F.array(
        *(
            F.struct(
                F.lit(name),
                F.lit(weight),
                feature(name, columns, fill=0).alias("value"),
            )
            for name, weight in model.weights.items()
        )
    )
    terms_schema = "array<struct<feature:string,weight:double,value:double>>"
    values_df = df.select(*group_cols, F.inline(terms.cast(terms_schema)))
    means_df = values_df.groupBy("feature").agg(F.avg("value").alias("mean"))
    contribution = F.col("weight") * (F.col("value") - F.col("mean"))
    return (
        join_summary(values_df, means_df, ["feature"])
        .groupBy(*group_cols, "feature")
        .agg(
            F.avg(contribution).alias("mean_contribution"),
            F.avg(F.abs(contribution)).alias("mean_abs_contribution"),
        )
    )
