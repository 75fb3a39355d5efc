"""Jobs that summarise and evaluate the scores served online, per deployment and 30-day window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.calendar import window_start
from ebbwatch.operators.metrics import compute_discrimination_metrics, select_scores
from ebbwatch.operators.outcomes import EVENT_COLUMNS, with_outcome
from ebbwatch.plans.inputs import LABEL
from ebbwatch.sources.tables import read_table
from ebbwatch.workspace import checkpointed

_PERCENTS = (5, 25, 50, 75, 90, 95)
_WINDOW_KEYS = ("deployment", "window_start")


def _get_successful_scores(feed: DataFrame) -> DataFrame:
    events = feed.filter(F.col("churn_score").isNotNull()).select(*EVENT_COLUMNS)
    return events.withColumn("window_start", window_start("scored_at"))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise served scores per deployment and 30-day window with mergeable sketches.

    Row counts and means are exact. Percentiles have a rank error of at most 0.1%, and
    distinct customer counts have a standard error of 0.8%.
    """
    quantile_levels = [percent / 100 for percent in _PERCENTS]
    return (
        _get_successful_scores(read_table(spark, data_dir, "score_feed"))
        .distinct()
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg("churn_score").alias("mean_score"),
            F.percentile_approx("churn_score", quantile_levels, 1_000).alias(
                "percentiles"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg("customerid", 14)).alias(
                "n_customers"
            ),
        )
        .select(
            *_WINDOW_KEYS,
            "n",
            "mean_score",
            *(
                F.col("percentiles")[i].alias(f"p{percent}")
                for i, percent in enumerate(_PERCENTS)
            ),
            "n_customers",
        )
    )


def delayed_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployment's performance per 30-day window once the delayed labels are available."""
    feed = read_table(spark, data_dir, "score_feed")
    labelled_scores = with_outcome(
        _get_successful_scores(feed),
        read_table(spark, data_dir, "churn_notices"),
        observed_until=feed.agg(F.max("scored_at")).scalar(),
    )
    deduplicated_events = select_scores(
        labelled_scores, ["event_id", *_WINDOW_KEYS], "churn_score", LABEL
    ).distinct()
    return compute_discrimination_metrics(
        checkpointed(deduplicated_events.drop("event_id")), _WINDOW_KEYS
    ).select(*_WINDOW_KEYS, "n", "n_labelled", "churn_rate", "auroc", "brier")
