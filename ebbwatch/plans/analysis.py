"""The main batch job, from the raw snapshot to the monitoring and business impact reports."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.features import numeric_features, require_columns
from ebbwatch.functions.labels import DEFAULT_HORIZON
from ebbwatch.models.boosting import Boosting
from ebbwatch.models.survival_fit import SurvivalRun, train_survival_model
from ebbwatch.models.training import TrainingRun, TrainingSet, train_classifier
from ebbwatch.operators.business import (
    Prices,
    cohort_impact,
    impact_report,
    priced_thresholds,
    sweep_table,
)
from ebbwatch.operators.joins import materialise_summary
from ebbwatch.operators.metrics import unpivot_model_scores
from ebbwatch.operators.monitoring import (
    REPORT_COLUMNS,
    SCORE,
    RetrainRules,
    assess_cohorts,
    trigger_summary,
)
from ebbwatch.operators.thresholds import evaluate
from ebbwatch.plans.inputs import LABEL, read_cohorts
from ebbwatch.session import run_concurrently
from ebbwatch.sources.sinks import log_run, write_report, write_table
from ebbwatch.sources.tables import read_subscribers
from ebbwatch.workspace import make_unique_path


@dataclass(frozen=True)
class TrainedModels:
    """Newly trained models, and all cohorts scored by the new classifier.

    Cohorts are evaluated against ``label``: the training horizon's label if present, otherwise the 90-day label.
    """

    training: TrainingSet
    run: TrainingRun
    survival: SurvivalRun | None
    cohorts: DataFrame
    label: str

    @classmethod
    def train(
        cls,
        snapshot_df: DataFrame,
        cohorts_df: DataFrame,
        folder: str,
        horizon: int,
        boosting: Boosting,
        folds: int,
        with_survival: bool = True,
    ) -> TrainedModels:
        """Train on the snapshot; the classifier uses only features that are also present in the cohorts."""
        require_columns(
            snapshot_df, ["customerid", "churndep", "days_to_churn"], "training"
        )
        common_features = [
            name
            for name in numeric_features(snapshot_df)
            if name in numeric_features(cohorts_df)
        ]
        projected_df = snapshot_df.select(
            "customerid", "churndep", "days_to_churn", *common_features
        )
        training_set = TrainingSet.build(projected_df, horizon, boosting.seed)

        def fit_survival() -> SurvivalRun | None:
            return (
                train_survival_model(snapshot_df, folder, horizon, boosting.seed)
                if with_survival
                else None
            )

        classifier_run, survival_run = run_concurrently(
            snapshot_df.sparkSession,
            [
                lambda: train_classifier(training_set, boosting, folder, folds),
                fit_survival,
            ],
        )
        label_col = (
            training_set.label if training_set.label in cohorts_df.columns else LABEL
        )
        if label_col not in cohorts_df.columns:
            cohorts_df = cohorts_df.withColumn(label_col, F.lit(None).cast("int"))
        # The model scores imputed features, but drift monitoring needs the raw billing values.
        raw_record = F.struct(
            "score_id", "customerid", "cohort", *common_features, label_col
        ).alias("billed")
        rescored_df = classifier_run.fitted.with_scores(
            training_set.cleaner.transform(
                cohorts_df.select(raw_record, *common_features)
            )
        )
        stored_df = write_table(
            rescored_df.select("billed.*", SCORE),
            folder,
            "rescored_cohorts",
            ["cohort"],
        )
        return cls(training_set, classifier_run, survival_run, stored_df, label_col)

    def test_scores(self, *score_cols: str) -> DataFrame:
        """Return test set scores in long format, keyed by ``model``, for computing metrics."""
        test_df = self.run.scores.filter(F.col("split") == "test")
        return unpivot_model_scores(
            test_df, ["customerid"], score_cols, self.training.label
        )


def churn_analysis_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    boosting: Boosting = Boosting(),
    folds: int = 5,
    rules: RetrainRules = RetrainRules(),
    prices: Prices = Prices(),
    skip_survival: bool = False,
) -> DataFrame:
    """Train and evaluate the models, rescore every cohort, monitor drift and estimate business impact.

    Returns the monitoring report. Saves the models and ``rescored_cohorts``,
    appends to the run log, and overwrites the CSV reports ``monitoring_report``,
    ``business_impact``, ``threshold_sweep``, ``impact_summary`` and
    ``model_evaluation``. The last three are computed on the test set.
    """
    folder = output_dir or make_unique_path(spark, "analysis")
    snapshot_df = read_subscribers(spark, data_dir)
    cohorts_df = read_cohorts(spark, data_dir)
    models = TrainedModels.train(
        snapshot_df, cohorts_df, folder, horizon, boosting, folds, not skip_survival
    )

    def write_monitoring_report() -> DataFrame:
        report_df = assess_cohorts(models.cohorts, rules, models.label).select(
            *REPORT_COLUMNS
        )
        return write_report(report_df, folder, "monitoring_report")

    def write_cohort_impact() -> None:
        write_report(
            cohort_impact(models.cohorts, prices, models.label),
            folder,
            "business_impact",
        )

    def write_test_impact() -> None:
        threshold_impact_df = materialise_summary(
            priced_thresholds(models.test_scores(SCORE), ["model"], prices)
        )
        write_report(
            sweep_table(threshold_impact_df, ["model"]).drop("model"),
            folder,
            "threshold_sweep",
        )
        write_report(
            impact_report(threshold_impact_df, ["model"]).drop("model"),
            folder,
            "impact_summary",
        )

    def write_model_evaluation() -> None:
        evaluation_df = evaluate(models.test_scores(SCORE, "baseline_score"), ["model"])
        write_report(evaluation_df, folder, "model_evaluation")

    report_df, *_ = run_concurrently(
        spark,
        [
            write_monitoring_report,
            write_cohort_impact,
            write_test_impact,
            write_model_evaluation,
        ],
    )
    parameters = {
        "horizon": horizon,
        "monitored_label": models.label,
        **asdict(rules),
        **asdict(prices),
    }
    log_run(
        spark,
        folder,
        "analysis",
        parameters,
        trigger_summary(report_df).first().asDict(),
    )
    return report_df
