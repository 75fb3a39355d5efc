"""Jobs that evaluate the logged scores against the outcomes observed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.features import stacked
from ebbwatch.operators.joins import join_salted
from ebbwatch.operators.metrics import (
    calibration_curve,
    class_report,
    compare_models,
    compute_discrimination_metrics,
    precision_recall_curve,
    roc_curve,
    select_scores,
)
from ebbwatch.operators.monitoring import RetrainRules, auroc_trend
from ebbwatch.operators.quantiles import exact_percentiles
from ebbwatch.operators.thresholds import (
    FALSE_ALARM_COST,
    MISSED_CHURNER_COST,
    compact_curves,
    evaluate,
)
from ebbwatch.plans.inputs import (
    LABEL,
    read_cohorts,
    read_labelled_scores,
    select_score_values,
)
from ebbwatch.sources.tables import read_subscribers
from ebbwatch.workspace import checkpointed

MODELS = ("churn_score", "baseline_score")
SEGMENT_DIMENSIONS = ("crclscod", "prizm_social_one", "area")


def model_evaluation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    missed_churner_cost: float = MISSED_CHURNER_COST,
    false_alarm_cost: float = FALSE_ALARM_COST,
) -> DataFrame:
    """Evaluate the model and the baseline, and find the threshold that minimises misclassification cost."""
    labelled_scores = read_labelled_scores(spark, data_dir, MODELS)
    return evaluate(labelled_scores, ["model"], missed_churner_cost, false_alarm_cost)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per class at a threshold of 0.5, for the model and the baseline."""
    return class_report(read_labelled_scores(spark, data_dir, MODELS), ["model"])


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex of the exact ROC curves for the model and the baseline."""
    return roc_curve(read_labelled_scores(spark, data_dir, MODELS), ["model"])


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of the exact precision-recall curves for the model and the baseline."""
    return precision_recall_curve(
        read_labelled_scores(spark, data_dir, MODELS), ["model"]
    )


def approx_roc_curve(
    spark: SparkSession, data_dir: str, *, steps: int = 1_000
) -> DataFrame:
    """Return fixed-length ROC and precision curves, for datasets too large to list every point."""
    return compact_curves(
        read_labelled_scores(spark, data_dir, MODELS), ["model"], steps
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted with observed churn in ten bins, for raw, calibrated and baseline scores."""
    return calibration_curve(
        read_labelled_scores(spark, data_dir, ["raw_score", *MODELS]), ["model"]
    )


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum, maximum and exact percentiles of each cohort's scores."""
    inner_percents = {f"p{percent}": percent for percent in (5, 10, 25, 50, 75, 90, 95)}
    percents = {"min_score": 0, **inner_percents, "max_score": 100}
    scores = select_score_values(read_cohorts(spark, data_dir))
    means = scores.groupBy("cohort").agg(F.avg("value").alias("mean_score"))
    return (
        exact_percentiles(scores, ["cohort"], list(percents.values()))
        .join(means, "cohort")
        .select(
            "cohort",
            "n",
            "mean_score",
            *(
                F.col("percentiles")[index].alias(name)
                for index, name in enumerate(percents)
            ),
        )
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model's performance with the logistic baseline for each cohort."""
    return compare_models(read_cohorts(spark, data_dir), ["cohort"], *MODELS, LABEL)


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discrimination and calibration metrics per credit class, neighbourhood and area."""
    labelled_scores = read_labelled_scores(
        spark, data_dir, ["churn_score"], keep=["customerid"]
    )
    segments = read_subscribers(spark, data_dir).select(
        "customerid", *SEGMENT_DIMENSIONS
    )
    joined = join_salted(labelled_scores, segments, ["customerid"], "left")
    segmented_scores = checkpointed(
        joined.select("score", "label", *SEGMENT_DIMENSIONS).fillna("unknown")
    )
    unpivoted_scores = stacked(
        segmented_scores, ["score", "label"], SEGMENT_DIMENSIONS, "dimension", "segment"
    )
    return compute_discrimination_metrics(
        unpivoted_scores, ["dimension", "segment"]
    ).select("dimension", "segment", "n", "churn_rate", "mean_score", "auroc", "brier")


def auroc_degradation(
    spark: SparkSession,
    data_dir: str,
    *,
    auroc_threshold: float = RetrainRules.auroc_threshold,
) -> DataFrame:
    """Track the model's AUROC across cohorts, relative to its initial value and the retrain threshold."""
    scores = select_scores(
        read_cohorts(spark, data_dir), ["cohort"], "churn_score", LABEL
    )
    return auroc_trend(
        compute_discrimination_metrics(scores, ["cohort"]), auroc_threshold
    )
