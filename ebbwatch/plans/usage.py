"""Jobs that read raw call and message records instead of a prepared snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import sigmoid
from ebbwatch.functions.features import numeric_features
from ebbwatch.models.linear import fit_logistic
from ebbwatch.operators.usage import (
    get_active_periods,
    build_billing_features,
    build_engagement_features,
    with_inactivity_labels,
)
from ebbwatch.plans.inputs import LABEL
from ebbwatch.sources.sinks import write_table
from ebbwatch.sources.tables import read_table
from ebbwatch.workspace import checkpointed, make_unique_path


def inactivity_time_to_event(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cohorts: int = 6,
) -> DataFrame:
    """Derive censored time-to-churn labels from usage, treating over 30 days of inactivity as churn.

    Writes ``event_log``, partitioned by cohort.
    """
    periods = checkpointed(
        get_active_periods(read_table(spark, data_dir, "usage_events"))
    )
    labels = with_inactivity_labels(periods, cohorts)
    return write_table(
        labels,
        output_dir or make_unique_path(spark, "event-log"),
        "event_log",
        ["cohort"],
    )


def usage_cohort_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate minutes, revenue and call counts per customer and 30-day cohort.

    Writes ``usage_features``, partitioned by cohort.
    """
    features = build_billing_features(read_table(spark, data_dir, "usage_events"))
    folder = output_dir or make_unique_path(spark, "usage-features")
    return write_table(features, folder, "usage_features", ["cohort"])


def usage_churn_classifier(
    spark: SparkSession, data_dir: str, *, cohorts: int = 6, first_scored: int = 3
) -> DataFrame:
    """Train a usage-only 90-day churn classifier on the early cohorts and score the later ones."""
    periods = checkpointed(
        build_engagement_features(read_table(spark, data_dir, "usage_events"))
    )
    panel = checkpointed(with_inactivity_labels(periods, cohorts))
    is_scoring_cohort = F.col("cohort") >= first_scored
    model = fit_logistic(
        panel.filter(~is_scoring_cohort), numeric_features(panel), LABEL, balanced=False
    )
    return panel.filter(is_scoring_cohort).select(
        "cohort",
        "customerid",
        LABEL,
        sigmoid(model.predict(panel)).alias("churn_score"),
    )
