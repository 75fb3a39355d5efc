"""Right-censored Weibull model fitting with L2 regularisation, which Spark ML's estimator lacks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.features import candidate_features, get_source_columns
from ebbwatch.functions.labels import DEFAULT_HORIZON, FOLLOW_UP_DAYS
from ebbwatch.models.linear import LinearModel, Standardiser
from ebbwatch.models.newton import Derivatives, NoMaximumError, design_matrix, maximise
from ebbwatch.models.store import new_version, survival_store
from ebbwatch.models.survival import (
    WeibullModel,
    horizon_quality,
    information_criterion,
)
from ebbwatch.models.training import TrainingSet
from ebbwatch.operators.cleaning import with_numeric_text
from ebbwatch.operators.concordance import concordance
from ebbwatch.operators.sampling import SEED
from ebbwatch.session import run_concurrently
from ebbwatch.sources.sinks import log_run
from ebbwatch.workspace import checkpointed

PENALTY = 0.1

# Tenure, usage, equipment and household features with little redundancy, in order of preference.
PREFERRED_FEATURES = (
    "months",
    "revenue",
    "mou",
    "eqpdays",
    "custcare",
    "overage",
    "hnd_price",
    "changem",
    "changer",
    "dropvce",
    "custcare_rate",
    "revenue_per_mou",
    "eqp_age_ratio",
    "mou_trend",
    "overage_rate",
    "drop_rate",
    "age1",
    "lor",
    "income",
    "phones",
    "uniqsubs",
)

# The shape diverges only if the features predict every event time exactly. It is roughly the inverse
# of the relative prediction error, so beyond this threshold that error is lost to rounding in the fit.
_EXACT_FIT_LOG_SHAPE = -math.log(np.finfo(float).eps) / 2


def select_survival_features(
    available_features: Sequence[str], limit: int = 20
) -> list[str]:
    """Select up to ``limit`` of the available features, taking the preferred ones first."""
    ranked_features = dict.fromkeys([*PREFERRED_FEATURES, *available_features])
    return [name for name in ranked_features if name in available_features][:limit]


def _weibull_derivatives(
    days: np.ndarray, event: np.ndarray, x: np.ndarray, parameters: np.ndarray
) -> Derivatives:
    """Return the log-likelihood, gradient and Hessian for durations ``days``, censored where ``event`` is 0."""
    log_shape = parameters[0]
    shape = np.exp(parameters[0])
    log_time = np.log(days)
    u = shape * (log_time - x @ parameters[1:])
    cumulative_hazard = np.exp(np.minimum(u, 300))
    # Jacobian of u, the log cumulative hazard. Its derivative with respect to the log shape is du itself.
    du = np.column_stack([u, -shape * x])
    gradient = du.T @ (event - cumulative_hazard)
    hessian = -(du.T * cumulative_hazard) @ du
    hessian[0, :] += gradient
    hessian[1:, 0] += gradient[1:]
    gradient[0] += event.sum()
    return (
        event @ (log_shape + u - log_time) - cumulative_hazard.sum(),
        gradient,
        hessian,
    )


def _likelihood(batch: pa.RecordBatch, parameters: np.ndarray) -> Derivatives:
    """Return the derivatives at (log shape, intercept, coefficients), with left truncation at ``start_day``."""
    x = design_matrix(batch)
    start_day = batch["start_day"].to_numpy()
    exit_terms = _weibull_derivatives(
        batch["duration_days"].to_numpy(),
        batch["event_observed"].to_numpy(),
        x,
        parameters,
    )
    is_truncated = start_day > 0
    entry_terms = _weibull_derivatives(
        start_day[is_truncated],
        np.zeros(is_truncated.sum()),
        x[is_truncated],
        parameters,
    )
    return tuple(
        exit_term - entry_term
        for exit_term, entry_term in zip(exit_terms, entry_terms, strict=True)
    )


def fit_weibull(
    labelled_df: DataFrame, features: Sequence[str], penalty: float = PENALTY
) -> WeibullModel:
    """Fit a Weibull model by maximising the mean log-likelihood minus ``penalty / 2`` times the squared coefficients.

    The penalty applies to the coefficients of the standardised features, not to the intercept
    or the shape. Missing features are treated as 0. Rows with a ``start_day`` are at risk only
    from that day until ``duration_days``, which allows time-varying covariates.

    Raises :class:`NoMaximumError` if no event is observed or the shape diverges.
    """
    if "start_day" not in labelled_df.columns:
        labelled_df = labelled_df.withColumn("start_day", F.lit(0))
    totals_df = labelled_df.selectExpr(
        "count(*)", "sum(event_observed)", "sum(duration_days - start_day)"
    )
    n_rows, n_events, exposure = totals_df.first()
    if not n_events:
        raise NoMaximumError("No event was observed")
    standardiser = Standardiser.fit(labelled_df, features, of_sample=True)
    train_df = checkpointed(
        standardiser.transform(
            labelled_df, ["start_day", "duration_days", "event_observed"]
        )
    )
    n_features = len(standardiser.features)
    initial_params = np.array([0.0, math.log(exposure / n_events), *[0.0] * n_features])
    l2_penalty = np.array([0.0, 0.0, *[n_rows * penalty] * n_features])
    fitted_params = maximise(
        train_df,
        _likelihood,
        initial_params,
        l2_penalty,
        lambda params: abs(params[0]) > _EXACT_FIT_LOG_SHAPE,
    )
    return WeibullModel(
        new_version(),
        math.exp(fitted_params[0]),
        standardiser.unscaled(fitted_params[1], fitted_params[2:]),
    )


def _fit_constant_hazard(labelled_df: DataFrame) -> WeibullModel:
    """Fit the fallback model: a single smoothed, constant hazard rate for all customers."""
    n_events, exposure = labelled_df.agg(
        F.sum("event_observed"), F.sum("duration_days")
    ).first()
    days_per_event = (exposure or FOLLOW_UP_DAYS) / ((n_events or 0) + 0.5)
    return WeibullModel(new_version(), 1.0, LinearModel(math.log(days_per_event), {}))


@dataclass(frozen=True)
class SurvivalRun:
    """Training result: the fitted model, all rows with their ``log_scale`` and train/test split, and metrics."""

    model: WeibullModel
    rows: DataFrame
    metrics: dict[str, float | None]


def train_survival_model(
    snapshot_df: DataFrame,
    output_dir: str,
    horizon: int = DEFAULT_HORIZON,
    seed: int = SEED,
    penalty: float = PENALTY,
    version: int | None = None,
) -> SurvivalRun:
    """Fit, evaluate, save and log a new survival model version from a raw snapshot.

    Holds out the same test rows as the classifier for ``horizon`` and trains on all other rows, since no
    calibration set is needed. If the likelihood has no maximum, falls back to a constant hazard and logs why.
    """
    spark = snapshot_df.sparkSession
    features = select_survival_features(
        candidate_features(with_numeric_text(snapshot_df))
    )
    required_cols = {
        "customerid",
        "churndep",
        "days_to_churn",
        *features,
        *get_source_columns(features),
    }
    training_set = TrainingSet.build(
        snapshot_df.drop(*set(snapshot_df.columns) - required_cols), horizon, seed
    )
    is_test = F.col("split") == "test"
    labelled_df = training_set.rows.withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    )
    run_params = {"penalty": penalty, "features": ",".join(features)}
    try:
        model = fit_weibull(labelled_df.filter(~is_test), features, penalty)
    except NoMaximumError as error:
        model, run_params["constant_hazard_because"] = (
            _fit_constant_hazard(labelled_df.filter(~is_test)),
            error,
        )
    model = replace(model, version=version or model.version)
    predictions_df = model.with_log_scale(labelled_df)
    concordance_rows, fit_stats, horizon_rows, _ = run_concurrently(
        spark,
        [
            lambda: concordance(
                predictions_df.withColumnRenamed("log_scale", "prediction"), ["split"]
            ).collect(),
            lambda: information_criterion(
                labelled_df.filter(~is_test), [model]
            ).first(),
            lambda: horizon_quality(labelled_df.filter(is_test), model).collect(),
            lambda: survival_store(spark, output_dir).add(
                model.to_table(spark), training_set.cleaner
            ),
        ],
    )
    metrics = {
        "n_train": fit_stats.n if fit_stats else 0,
        "n_features": len(model.log_scale.weights),
        "aic": fit_stats.aic if fit_stats else None,
        **{f"{row.split}_concordance": row.concordance for row in concordance_rows},
        **{f"test_auroc_{row.horizon}d": row.auroc for row in horizon_rows},
    }
    log_run(
        spark, output_dir, "survival", run_params | {"version": model.version}, metrics
    )
    return SurvivalRun(model, predictions_df, metrics)


def predict_with_saved_model(
    df: DataFrame, output_dir: str, version: int | None = None
) -> DataFrame:
    """Add ``survival_version``, ``shape``, median survival days and per-horizon churn probabilities to raw rows.

    Uses the saved model ``version`` (the latest by default) and applies the same cleaning as in its training.
    """
    model_row, cleaner = survival_store(df.sparkSession, output_dir).load(version)
    model = WeibullModel.from_row(model_row)
    input_df = df.withColumn("_raw", F.struct("*"))
    return model.with_log_scale(
        cleaner.transform(input_df) if cleaner else with_numeric_text(input_df)
    ).select(
        "_raw.*",
        F.lit(model.version).cast("long").alias("survival_version"),
        F.lit(model.shape).alias("shape"),
        model.median_days().alias("median_survival_days"),
        *model.horizon_probabilities(),
    )
