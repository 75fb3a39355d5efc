"""Stress testing of classifier scores under what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.risk import HIGH_RISK
from ebbwatch.models.classifier import ChurnClassifier
from ebbwatch.operators.ordering import ensure_min_partitions
from ebbwatch.operators.scenarios import Scenario


def stress_test(
    customers_df: DataFrame,
    classifier: ChurnClassifier,
    scenario: Scenario,
    max_level: int = 3,
) -> DataFrame:
    """Return the mean score and high-risk counts per severity level, from 0 (baseline) to full severity.

    Each scenario row includes the customer's baseline score, so only per-level aggregates are shuffled.
    """
    level = F.col("level")
    score = F.col("churn_score")
    baseline_df = classifier.with_scores(
        ensure_min_partitions(customers_df)
    ).withColumnRenamed("churn_score", "unshifted")
    variants_df = baseline_df.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    return (
        classifier.with_scores(
            scenario.apply(variants_df.withColumn("severity", level / max_level))
        )
        .groupBy("level")
        .agg(
            (level / max_level).alias("severity"),
            F.count("*").alias("n"),
            F.avg(score).alias("mean_score"),
            F.avg(score - F.col("unshifted")).alias("mean_change"),
            F.avg((score > HIGH_RISK).cast("double")).alias("high_risk_share"),
            F.count_if((score > HIGH_RISK) & (F.col("unshifted") <= HIGH_RISK)).alias(
                "newly_high_risk"
            ),
        )
    )
