"""Jobs that fit, apply and evaluate Weibull time-to-churn models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.features import candidate_features
from ebbwatch.models.newton import NoMaximumError
from ebbwatch.models.store import survival_store
from ebbwatch.models.survival import (
    WeibullModel,
    horizon_quality,
    information_criterion,
    tertile_curves,
    apply_survival_models,
    what_if_curves,
)
from ebbwatch.models.survival_fit import (
    PENALTY,
    fit_weibull,
    select_survival_features,
    train_survival_model,
)
from ebbwatch.operators.cleaning import with_numeric_text
from ebbwatch.operators.concordance import concordance
from ebbwatch.operators.joins import local_table, materialise_summary
from ebbwatch.operators.outcomes import build_exposure_intervals
from ebbwatch.plans.inputs import read_cohorts, read_labelled_subscribers
from ebbwatch.sources.sinks import log_run, write_report
from ebbwatch.sources.tables import read_subscribers, read_table
from ebbwatch.workspace import checkpointed, make_unique_path

# Billing features recorded with each scoring event and used by the time-varying model.
TIME_VARYING_FEATURES = (
    "months",
    "revenue",
    "mou",
    "eqpdays",
    "custcare",
    "overage",
    "changem",
    "dropvce",
    "income",
    "uniqsubs",
)


def _load_current_model(spark: SparkSession, data_dir: str) -> WeibullModel:
    return WeibullModel.current(read_table(spark, data_dir, "survival_models"))


def _read_parsed_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_numeric_text(read_subscribers(spark, data_dir))


def _read_parsed_labelled_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_numeric_text(read_labelled_subscribers(spark, data_dir))


def _evaluate_all_models(
    spark: SparkSession,
    data_dir: str,
    evaluate: Callable[[list[WeibullModel]], DataFrame],
) -> DataFrame:
    chunks = WeibullModel.in_chunks(read_table(spark, data_dir, "survival_models"))
    return reduce(
        lambda acc, df: materialise_summary(acc).union(df), map(evaluate, chunks)
    )


def _fit_and_log(
    df: DataFrame, features: Sequence[str], penalty: float, folder: str, name: str
) -> WeibullModel | None:
    """Fit a Weibull model and log the run. Warn and return None if the likelihood has no finite maximum."""
    try:
        model = fit_weibull(df, features, penalty)
    except NoMaximumError as error:
        logging.getLogger(__name__).warning(
            "The Weibull model has no finite maximum: %s", error
        )
        log_run(
            df.sparkSession,
            folder,
            name,
            {"penalty": penalty, "no_maximum_because": error},
            {},
        )
        return None
    log_run(
        df.sparkSession,
        folder,
        name,
        {"penalty": penalty, "version": model.version},
        {"shape": model.shape},
    )
    return model


def survival_model_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit a Weibull model on the training split and predict churn at every horizon for all subscribers.

    Saves the model as a new version in ``models/survival``. Concordance, AIC and the held-out
    AUROC per horizon are written to the run log.
    """
    folder = output_dir or make_unique_path(spark, "survival")
    run = train_survival_model(
        read_subscribers(spark, data_dir), folder, penalty=penalty
    )
    return run.rows.select(
        "customerid",
        "duration_days",
        "event_observed",
        "split",
        F.lit(run.model.shape).alias("shape"),
        run.model.median_days().alias("median_survival_days"),
        *run.model.horizon_probabilities(),
    )


def weibull_aft_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit the penalised Weibull model on all subscribers and return their scale and median survival time.

    Saves the coefficients as a new version in the model table ``models/survival``. If no customer has
    churned or the likelihood has no finite maximum, the result is empty and the run log records the reason.
    """
    labelled = _read_parsed_labelled_subscribers(spark, data_dir)
    folder = output_dir or make_unique_path(spark, "weibull")
    model = _fit_and_log(
        labelled,
        select_survival_features(candidate_features(labelled)),
        penalty,
        folder,
        "weibull",
    )
    if model is None:
        return local_table(
            spark,
            [],
            "customerid bigint, scale double, shape double, median_survival_days double",
        )
    survival_store(spark, folder).add(model.to_table(spark))
    return model.with_log_scale(labelled).select(
        "customerid",
        F.exp("log_scale").alias("scale"),
        F.lit(model.shape).alias("shape"),
        model.median_days().alias("median_survival_days"),
    )


def time_varying_survival_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit a Weibull model with time-varying features, updated each time a customer is scored.

    Each scoring event starts an at-risk interval that ends at the next scoring event, at churn or at
    the end of the log. Returns the intervals with their scale and writes the CSV report ``hazard_ratios``.
    If the likelihood has no finite maximum, the result is empty and the run log records the reason.
    """
    folder = output_dir or make_unique_path(spark, "time-varying")
    scored = read_cohorts(spark, data_dir).select(
        "score_id", "customerid", "scored_at", *TIME_VARYING_FEATURES
    )
    intervals = checkpointed(
        build_exposure_intervals(scored, read_table(spark, data_dir, "churn_notices"))
    )
    at_risk = intervals.withColumnRenamed("stop_day", "duration_days")
    model = _fit_and_log(
        at_risk, TIME_VARYING_FEATURES, penalty, folder, "time_varying_weibull"
    )
    columns = "score_id", "customerid", "start_day", "stop_day", "event_observed"
    if model is None:
        return intervals.limit(0).selectExpr(
            *columns, "double(NULL) AS scale", "double(NULL) AS shape"
        )
    write_report(model.coefficients(spark), folder, "hazard_ratios")
    scale = F.exp("log_scale").alias("scale")
    shape = F.lit(model.shape).alias("shape")
    return model.with_log_scale(intervals).select(*columns, scale, shape)


def survival_horizon_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's churn probability per horizon and median remaining survival time in days."""
    model = _load_current_model(spark, data_dir)
    return model.with_log_scale(_read_parsed_subscribers(spark, data_dir)).select(
        "customerid",
        *model.horizon_probabilities(),
        model.median_days().alias("median_survival_days"),
    )


def survival_model_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored survival models by censored likelihood and AIC."""
    return _evaluate_all_models(
        spark,
        data_dir,
        partial(
            information_criterion, _read_parsed_labelled_subscribers(spark, data_dir)
        ),
    )


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concordance index of each stored survival model over all subscribers.

    ``comparable_pairs`` is null if it overflows a 64-bit integer; the concordance is still correct.
    """
    labelled = _read_parsed_labelled_subscribers(spark, data_dir)

    def compute_concordance(models: list[WeibullModel]) -> DataFrame:
        predictions = apply_survival_models(labelled, models).withColumnRenamed(
            "log_scale", "prediction"
        )
        return concordance(predictions, ["model_version"]).withColumn(
            "is_measured", F.lit(True)
        )

    versions = read_table(spark, data_dir, "survival_models").select("model_version")
    return versions.join(
        _evaluate_all_models(spark, data_dir, compute_concordance),
        "model_version",
        "left",
    ).selectExpr(
        "model_version",
        "if(is_measured, comparable_pairs, 0) AS comparable_pairs",
        "concordance",
    )


def survival_horizon_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current survival model's churn probabilities against observed outcomes per horizon."""
    return horizon_quality(
        _read_parsed_labelled_subscribers(spark, data_dir),
        _load_current_model(spark, data_dir),
    )


def risk_tertile_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-year mean survival and hazard curves for the high, medium and low risk tertiles."""
    return tertile_curves(
        _read_parsed_subscribers(spark, data_dir), _load_current_model(spark, data_dir)
    )


def survival_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_a: dict[str, float] | None = None,
    profile_b: dict[str, float] | None = None,
) -> DataFrame:
    """Compare the survival curve of the median customer with that of a less satisfied one.

    ``profile_a`` and ``profile_b`` override individual feature values for the two customers.
    """
    model = _load_current_model(spark, data_dir)
    return what_if_curves(
        _read_parsed_subscribers(spark, data_dir), model, profile_a, profile_b
    )
