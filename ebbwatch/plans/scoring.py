"""Jobs that apply and explain the current stored classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import indicator
from ebbwatch.functions.calendar import is_reference
from ebbwatch.models.classifier import ChurnClassifier
from ebbwatch.models.explanations import (
    contributions_by_value,
    expected_margin,
    explain_highest_risk,
    permutation_drops,
    shapley_importance,
    shapley_values,
)
from ebbwatch.models.linear import linear_contributions
from ebbwatch.models.stress import stress_test
from ebbwatch.operators.metrics import DECISION_THRESHOLD
from ebbwatch.operators.ordering import ensure_min_partitions
from ebbwatch.operators.scenarios import Scenario
from ebbwatch.plans.inputs import LABEL, read_cohorts, read_labelled_subscribers
from ebbwatch.sources.sinks import write_partitions, write_table
from ebbwatch.sources.tables import read_subscribers, read_table
from ebbwatch.workspace import make_unique_path


def _load_current_classifier(spark: SparkSession, data_dir: str) -> ChurnClassifier:
    return ChurnClassifier.current(read_table(spark, data_dir, "classifier_models"))


def cohort_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Score all cohorts, or just one, with the stored calibrated model.

    Writes and returns ``cohort_scores``, overwriting only the partitions of the
    scored cohorts. Fails if the input is missing any of the model's features.
    """
    classifier = _load_current_classifier(spark, data_dir)
    df = read_cohorts(spark, data_dir)
    if cohort is not None:
        df = df.filter(F.col("cohort") == cohort)
    scored = classifier.with_scores(df).select(
        "score_id",
        "customerid",
        "cohort",
        F.lit(classifier.version).cast("long").alias("model_version"),
        F.col("raw_score").alias("new_raw_score"),
        F.col("churn_score").alias("new_score"),
        indicator(F.col("churn_score") >= DECISION_THRESHOLD).alias("predicted_churn"),
    )
    folder = output_dir or make_unique_path(spark, "scoring")
    return write_partitions(scored, folder, "cohort_scores", ["cohort"])


def scenario_rescoring(
    spark: SparkSession,
    data_dir: str,
    *,
    scenario: Scenario = Scenario(),
    levels: int = 3,
) -> DataFrame:
    """Stress-test the classifier by measuring score changes at increasing scenario severity."""
    classifier = _load_current_classifier(spark, data_dir)
    return stress_test(read_subscribers(spark, data_dir), classifier, scenario, levels)


def shapley_feature_importance(
    spark: SparkSession, data_dir: str, *, limit: int = 15
) -> DataFrame:
    """Rank the model's features by their mean absolute Shapley value over all subscribers."""
    ensemble = _load_current_classifier(spark, data_dir).ensemble
    return shapley_importance(read_subscribers(spark, data_dir), ensemble, limit)


def subscriber_contributions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute every feature's exact Shapley contribution to every subscriber's score.

    Writes and returns ``contributions``; ``base_value`` and a subscriber's contributions sum to their ``margin``.
    """
    ensemble = _load_current_classifier(spark, data_dir).ensemble
    scored = ensemble.with_margin(
        ensure_min_partitions(read_subscribers(spark, data_dir))
    )
    contributions = shapley_values(scored, ensemble, ["customerid", "margin"]).select(
        "customerid",
        "feature",
        "feature_value",
        "contribution",
        F.lit(expected_margin(ensemble)).alias("base_value"),
        "margin",
    )
    return write_table(
        contributions,
        output_dir or make_unique_path(spark, "contributions"),
        "contributions",
    )


def contribution_value_summary(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Summarise each feature's contribution to churn risk by quantile bin (deciles by default)."""
    ensemble = _load_current_classifier(spark, data_dir).ensemble
    return contributions_by_value(read_subscribers(spark, data_dir), ensemble, bins)


def top_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve largest Shapley values for each of the reference cohort's 200 highest-risk rows."""
    ensemble = _load_current_classifier(spark, data_dir).ensemble
    reference_cohort = read_cohorts(spark, data_dir).filter(is_reference())
    return explain_highest_risk(reference_cohort, ensemble)


def baseline_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic baseline's feature contributions per cohort, ranked by mean absolute value."""
    baseline = _load_current_classifier(spark, data_dir).baseline
    rank_window = Window.partitionBy("cohort").orderBy(
        F.desc("mean_abs_contribution"), "feature"
    )
    contributions = linear_contributions(
        read_cohorts(spark, data_dir), baseline, ["cohort"]
    )
    return contributions.withColumn("importance_rank", F.row_number().over(rank_window))


def permutation_importance(
    spark: SparkSession, data_dir: str, *, repeats: int = 5
) -> DataFrame:
    """Estimate the drop in the model's AUROC on the subscribers when each feature is permuted."""
    ensemble = _load_current_classifier(spark, data_dir).ensemble
    labelled_df = read_labelled_subscribers(spark, data_dir)
    return permutation_drops(labelled_df, ensemble, LABEL, "customerid", repeats)
