"""Weibull time-to-churn model: predictions, survival curves and evaluation metrics."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.features import (
    unpivot_features,
    numeric_features,
    get_source_columns,
)
from ebbwatch.functions.labels import FOLLOW_UP_DAYS, HORIZONS, label_name
from ebbwatch.models.classifier import get_latest_version
from ebbwatch.models.linear import LinearModel
from ebbwatch.operators.joins import join_summary, local_table
from ebbwatch.operators.metrics import compute_discrimination_metrics
from ebbwatch.operators.ordering import with_value_range
from ebbwatch.operators.quantiles import percentile_by_feature, values_at_ranks

SURVIVAL_SCHEMA = """
    model_version bigint, intercept double, shape double,
    terms array<struct<feature:string, weight:double>>
"""

# Adjustments applied to the median customer to build the stressed profile: (delta, cap or floor).
_STRESS_RANGES = {
    "months": (12, 72),
    "revenue": (30, 200),
    "mou": (-200, 0),
    "eqpdays": (200, 800),
    "custcare": (5, 20),
}

_BANDS_PER_LOG_UNIT = 16
_SERIES_TERMS = 12
_MODELS_PER_PASS = 256


@dataclass(frozen=True)
class WeibullModel:
    """Weibull survival model ``S(t) = exp(-(t / scale) ** shape)``, with log scale linear in the features.

    Formulas use the log scale because it stays finite even for extreme outliers.
    """

    version: int
    shape: float
    log_scale: LinearModel

    @classmethod
    def from_row(cls, row: Row) -> WeibullModel:
        """Build a model from one row of a survival model table."""
        return cls(row.model_version, row["shape"], LinearModel.from_row(row))

    @classmethod
    def current(cls, models: DataFrame) -> WeibullModel:
        """Load the latest version from a survival model table."""
        return cls.from_row(get_latest_version(models))

    @classmethod
    def in_chunks(cls, models: DataFrame) -> Iterator[list[WeibullModel]]:
        """Yield all model versions in chunks, so each chunk can be evaluated in one pass over the customers."""
        versions = map(cls.from_row, models.toLocalIterator())
        yield list(islice(versions, _MODELS_PER_PASS))
        while chunk := list(islice(versions, _MODELS_PER_PASS)):
            yield chunk

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return this version as a single-row model table."""
        terms = list(self.log_scale.weights.items())
        row = (self.version, self.log_scale.intercept, self.shape, terms)
        return local_table(spark, [row], SURVIVAL_SCHEMA)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each feature's ``weight`` on the log scale and its ``hazard_ratio`` per unit increase."""
        terms_df = self.to_table(spark).select(F.inline("terms"), "intercept", "shape")
        return terms_df.withColumn(
            "hazard_ratio", F.exp(-F.col("shape") * F.col("weight"))
        )

    def with_log_scale(self, rows: DataFrame) -> DataFrame:
        """Add the predicted ``log_scale`` column."""
        return rows.withColumn("log_scale", self.log_scale.predict(rows))

    def cumulative_hazard(
        self, days: Column | int, log_scale_col: str = "log_scale"
    ) -> Column:
        """Return the cumulative hazard ``-ln S(days)``."""
        return F.exp(self.shape * (F.log(F.lit(days)) - F.col(log_scale_col)))

    def churn_probability(
        self, days: Column | int, log_scale_col: str = "log_scale"
    ) -> Column:
        """Return the probability of churn within ``days``."""
        return -F.expm1(-self.cumulative_hazard(days, log_scale_col))

    def median_days(self, log_scale_col: str = "log_scale") -> Column:
        """Return the median survival time in days."""
        return F.exp(log_scale_col) * math.log(2) ** (1 / self.shape)

    def horizon_probabilities(self, horizons: Sequence[int] = HORIZONS) -> list[Column]:
        """Return one ``churn_prob_<days>d`` column per horizon."""
        return [
            self.churn_probability(days).alias(f"churn_prob_{days}d")
            for days in horizons
        ]


def apply_survival_models(
    labelled: DataFrame, models: Sequence[WeibullModel]
) -> DataFrame:
    """Return one row per input row and model, with the duration, event indicator, ``log_scale`` and shape."""
    predictions = F.array(
        *(
            F.struct(
                F.lit(model.version).cast("long"),
                F.lit(model.shape),
                F.lit(len(model.log_scale.weights) + 2),
                model.log_scale.predict(labelled),
            )
            for model in models
        )
    )
    predictions_schema = "array<struct<model_version:long, shape:double, n_parameters:int, log_scale:double>>"
    return labelled.select(
        "duration_days",
        "event_observed",
        F.inline(predictions.cast(predictions_schema)),
    )


def information_criterion(
    labelled: DataFrame, models: Sequence[WeibullModel]
) -> DataFrame:
    """Compute each model's right-censored log-likelihood and Akaike information criterion (AIC)."""
    log_cumulative_hazard = F.expr("shape * (ln(duration_days) - log_scale)")
    log_hazard = F.log(F.col("shape") / F.col("duration_days")) + log_cumulative_hazard
    log_likelihood = F.col("event_observed") * log_hazard - F.exp(log_cumulative_hazard)
    return (
        apply_survival_models(labelled, models)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n"),
            F.sum("event_observed").alias("n_events"),
            F.max("n_parameters").alias("n_parameters"),
            F.sum(log_likelihood).alias("log_likelihood"),
        )
        .withColumn("aic", F.expr("2 * n_parameters - 2 * log_likelihood"))
    )


def horizon_quality(labelled: DataFrame, model: WeibullModel) -> DataFrame:
    """Compute the mean predicted churn probability and the AUROC for each horizon.

    Customers are ranked by negative log scale, which gives the same order as the
    probability at any horizon but avoids ties where probabilities saturate.
    """
    outcomes_sql = ", ".join(
        f"struct({days} AS horizon, {label_name(days)} AS label)" for days in HORIZONS
    )
    scored_df = model.with_log_scale(labelled).selectExpr(
        "log_scale", "-log_scale AS score", f"inline(array({outcomes_sql}))"
    )
    means_df = scored_df.groupBy("horizon").agg(
        F.avg(model.churn_probability(F.col("horizon"))).alias("mean_probability")
    )
    metrics_df = compute_discrimination_metrics(scored_df, ["horizon"]).join(
        means_df, "horizon"
    )
    return metrics_df.select("horizon", "n", "positives", "mean_probability", "auroc")


def tertile_curves(
    rows: DataFrame, model: WeibullModel, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the mean daily survival and hazard for the high, medium and low risk tertiles.

    Evaluating every customer on every day would multiply the row count by 730.
    Customers are instead bucketed into narrow bands of the rate
    ``scale ** -shape``, aggregating the power sums of their relative distance ``d``
    from the band's centre. Each band's sum of ``exp(-z * (1 + d))`` is then a short
    Taylor series in ``z`` whose truncation error is below floating-point precision.
    """
    log_scales_df = rows.select(model.log_scale.predict(rows).alias("value"))
    tertile_ranks = F.expr("array((n - 1) div 3, 2 * (n - 1) div 3)")
    cutoffs_df = values_at_ranks(
        with_value_range(log_scales_df, "value"), [], tertile_ranks
    )
    segment = (
        F.when(F.col("value") <= F.col("picked")[0], "High risk")
        .when(F.col("value") <= F.col("picked")[1], "Medium risk")
        .otherwise("Low risk")
    )
    log_rate = -model.shape * F.col("value")
    bands_df = (
        join_summary(log_scales_df, cutoffs_df, [])
        .withColumn(
            "band", F.rint(log_rate * _BANDS_PER_LOG_UNIT) / _BANDS_PER_LOG_UNIT
        )
        .withColumn("d", F.expm1(log_rate - F.col("band")))
        .groupBy(segment.alias("segment"), "band")
        .agg(
            *(
                F.expr(f"sum(1L{' * d' * power}) AS sum{power}")
                for power in range(_SERIES_TERMS)
            )
        )
    )
    z, t = F.col("z"), F.col("t")
    series = F.lit(0.0)
    for power in reversed(range(_SERIES_TERMS)):
        series = F.col(f"sum{power}") - z * series / (power + 1)
    survival = F.when(
        F.exp(-z) > 0, F.exp(-z) * F.greatest(series, F.lit(0.0))
    ).otherwise(0.0)
    hazard = model.shape * z / t * (F.col("sum0") + F.col("sum1"))
    return (
        bands_df.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .withColumn("z", F.exp(model.shape * F.log(t) + F.col("band")))
        .groupBy("segment", "t")
        .agg(
            F.sum("sum0").alias("n_customers"),
            (F.sum(survival) / F.sum("sum0")).alias("mean_survival"),
            (F.sum(hazard) / F.sum("sum0")).alias("mean_hazard"),
        )
    )


def what_if_curves(
    population: DataFrame,
    model: WeibullModel,
    profile_a: Mapping[str, float] | None = None,
    profile_b: Mapping[str, float] | None = None,
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Compute daily survival curves for the median customer (A) and a stressed customer (B).

    B has longer tenure, higher charges, lower usage, an older handset and more
    customer care calls. ``profile_a`` and ``profile_b`` override individual values;
    derived features are computed from the resulting profile.
    """
    required_cols = {*_STRESS_RANGES, *get_source_columns(model.log_scale.weights)}
    available_cols = [
        name for name in numeric_features(population) if name in required_cols
    ]
    medians = dict.fromkeys(required_cols, 0.0) | percentile_by_feature(
        unpivot_features(population, [], available_cols), 50
    )
    baseline = medians | {name: math.trunc(medians[name]) for name in _STRESS_RANGES}
    stressed = baseline | {
        name: (min if delta > 0 else max)(baseline[name] + delta, bound)
        for name, (delta, bound) in _STRESS_RANGES.items()
    }
    curves_df = population.sparkSession.range(1, days + 1, numPartitions=1).selectExpr(
        "int(id) AS t"
    )
    for suffix, profile in (
        ("a", baseline | dict(profile_a or {})),
        ("b", stressed | dict(profile_b or {})),
    ):
        profile_df = curves_df.withColumns(
            {name: F.lit(float(value)) for name, value in profile.items()}
        )
        curves_df = profile_df.select(
            *curves_df.columns, model.log_scale.predict(profile_df).alias(suffix)
        )
    survival_a, survival_b = (
        F.exp(-model.cumulative_hazard(F.col("t"), name)) for name in "ab"
    )
    return curves_df.select(
        "t",
        survival_a.alias("survival_a"),
        survival_b.alias("survival_b"),
        (survival_a - survival_b).alias("churn_difference"),
        model.median_days("a").alias("median_a"),
        model.median_days("b").alias("median_b"),
    )
