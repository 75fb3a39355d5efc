"""Churn dashboard tables, refreshed from a single training run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.calendar import is_reference
from ebbwatch.functions.labels import DEFAULT_HORIZON
from ebbwatch.models.boosting import Boosting
from ebbwatch.models.explanations import explain_ranked, shapley_importance
from ebbwatch.models.survival import horizon_quality, tertile_curves, what_if_curves
from ebbwatch.operators import business, customers, exploration, metrics, monitoring
from ebbwatch.operators.business import PLANNED_BUDGET, Prices
from ebbwatch.operators.cleaning import with_labels
from ebbwatch.operators.joins import local_table, materialise_summary
from ebbwatch.operators.monitoring import REPORT_COLUMNS, SCORE, RetrainRules
from ebbwatch.operators.sampling import class_weights
from ebbwatch.operators.thresholds import compact_curves, evaluate
from ebbwatch.plans.analysis import TrainedModels
from ebbwatch.plans.exploration import ALL_LABELS
from ebbwatch.plans.inputs import read_cohorts, select_score_values
from ebbwatch.session import run_concurrently
from ebbwatch.sources.sinks import write_table
from ebbwatch.sources.tables import read_subscribers
from ebbwatch.workspace import make_unique_path

TableBuilders = dict[str, Callable[[], DataFrame]]

_MODEL = ("model",)


def _build_drift_view(
    models: TrainedModels, assessment_df: DataFrame, rules: RetrainRules
) -> TableBuilders:
    features = monitoring.get_monitored_features(models.cohorts)
    feature_drift_df = assessment_df.select("cohort", F.inline("features"))
    return {
        "monitoring_report": lambda: assessment_df.select(*REPORT_COLUMNS, "reasons"),
        "alert_log": partial(monitoring.alert_log, assessment_df, rules),
        "trigger_summary": partial(monitoring.trigger_summary, assessment_df),
        "psi_matrix": partial(monitoring.psi_matrix, feature_drift_df, features),
        "most_shifted_features": partial(
            monitoring.most_shifted_features, assessment_df
        ),
        "score_histograms": partial(
            exploration.histogram, select_score_values(models.cohorts), ["cohort"], 50
        ),
    }


def _build_business_impact_view(
    models: TrainedModels,
    assessment_df: DataFrame,
    prices: Prices,
    planned_budget: float,
) -> TableBuilders:
    test_df = models.test_scores(SCORE)
    threshold_impact_df = materialise_summary(
        business.priced_thresholds(test_df, _MODEL, prices)
    )
    cohort_impact_df = materialise_summary(
        business.cohort_impact(models.cohorts, prices, models.label, assessment_df)
    )
    return {
        "impact_summary": partial(business.impact_report, threshold_impact_df, _MODEL),
        "threshold_sweep": partial(business.sweep_table, threshold_impact_df, _MODEL),
        "price_sensitivity": partial(
            business.price_sensitivity, threshold_impact_df, _MODEL
        ),
        "budget_frontier": partial(
            business.budget_frontier,
            test_df,
            _MODEL,
            "customerid",
            prices,
            planned_budget,
        ),
        "cohort_impact": lambda: cohort_impact_df,
        "savings_erosion": partial(
            business.savings_erosion, cohort_impact_df, assessment_df
        ),
        "retraining_return": partial(business.retraining_return, cohort_impact_df),
    }


def _build_customer_view(models: TrainedModels) -> TableBuilders:
    reference_df = models.cohorts.filter(is_reference())
    # Explanations must use the same imputed features that the model scored.
    imputed_df = models.training.cleaner.transform(
        customers.get_highest_risk(reference_df)
    )
    return {
        "watch_list": partial(customers.watch_list, reference_df),
        "explanations": partial(
            explain_ranked, imputed_df, models.run.classifier.ensemble
        ),
        "population_percentiles": partial(
            customers.population_percentiles, reference_df
        ),
        "risk_bands": partial(customers.band_outcomes, models.cohorts, models.label),
    }


def _build_survival_view(models: TrainedModels) -> TableBuilders:
    if models.survival is None:
        return {}
    model = models.survival.model
    survival_df = models.survival.rows
    test_df = survival_df.filter(F.col("split") == "test")
    return {
        "what_if_curves": partial(what_if_curves, survival_df, model),
        "tertile_curves": partial(tertile_curves, test_df, model),
        "horizon_quality": partial(horizon_quality, test_df, model),
        "coefficients": partial(model.coefficients, survival_df.sparkSession),
    }


def _build_quality_view(models: TrainedModels) -> TableBuilders:
    test_df = models.test_scores("raw_score", SCORE, "baseline_score")
    ensemble = models.run.classifier.ensemble
    return {
        "training_metrics": partial(
            local_table,
            test_df.sparkSession,
            models.run.metrics.items(),
            "metric string, value double",
        ),
        "evaluation": partial(evaluate, test_df, _MODEL),
        "class_report": partial(metrics.class_report, test_df, _MODEL),
        "curves": partial(compact_curves, test_df, _MODEL),
        "calibration": partial(metrics.calibration_curve, test_df, _MODEL),
        "feature_importance": partial(
            shapley_importance, models.training.part("train"), ensemble
        ),
    }


def _build_feature_view(models: TrainedModels, snapshot_df: DataFrame) -> TableBuilders:
    labelled_df = with_labels(snapshot_df)
    return {
        "class_balance": partial(
            class_weights, labelled_df, ["churndep", models.training.label]
        ),
        "horizon_rates": partial(exploration.label_rates, labelled_df, ALL_LABELS),
        "correlations": partial(exploration.strongest_correlations, labelled_df),
        "histograms_by_churn": partial(exploration.histograms_by_churn, labelled_df),
        "histograms_by_cohort": partial(
            exploration.histograms_by_cohort, models.cohorts
        ),
    }


def dashboard_tables_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    boosting: Boosting = Boosting(),
    folds: int = 0,
    rules: RetrainRules = RetrainRules(),
    prices: Prices = Prices(),
    planned_budget: float = PLANNED_BUDGET,
) -> DataFrame:
    """Train once, then refresh the summary tables for the six churn dashboard views.

    The views are drift, business impact (``money``), customers, survival, model quality and features.
    Each table is written to ``dashboard/<view>/<table_name>``. The returned manifest of
    tables and their row counts is written last, to ``dashboard/manifest``.
    If ``folds`` is nonzero, the training metrics include a cross-validated AUROC.
    """
    folder = output_dir or make_unique_path(spark, "dashboard")
    snapshot_df = read_subscribers(spark, data_dir)
    models = TrainedModels.train(
        snapshot_df, read_cohorts(spark, data_dir), folder, horizon, boosting, folds
    )
    assessment_df = materialise_summary(
        monitoring.assess_cohorts(models.cohorts, rules, models.label)
    )
    views = {
        "drift": _build_drift_view(models, assessment_df, rules),
        "money": _build_business_impact_view(
            models, assessment_df, prices, planned_budget
        ),
        "customers": _build_customer_view(models),
        "survival": _build_survival_view(models),
        "model_quality": _build_quality_view(models),
        "features": _build_feature_view(models, snapshot_df),
    }

    def refresh_table(view: str, table_name: str) -> tuple[str, str, int, int]:
        stored_df = write_table(
            views[view][table_name](), f"{folder}/dashboard/{view}", table_name
        )
        return view, table_name, stored_df.count(), len(stored_df.columns)

    refresh_tasks = [
        partial(refresh_table, view, table_name)
        for view, tables in views.items()
        for table_name in tables
    ]
    schema = "view string, table_name string, n_rows bigint, n_columns int"
    manifest_df = local_table(spark, run_concurrently(spark, refresh_tasks), schema)
    return write_table(manifest_df.coalesce(1), f"{folder}/dashboard", "manifest")
