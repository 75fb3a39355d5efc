"""Customer-level views for retention agents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.features import feature, unpivot_features, select_features
from ebbwatch.functions.risk import risk_band
from ebbwatch.operators.joins import join_summary
from ebbwatch.operators.ordering import get_top_n
from ebbwatch.operators.quantiles import exact_percentile
from ebbwatch.operators.thresholds import counts_at_probes

WATCH_LIST_SIZE = 200

# Customer features shown to agents, mapped to their output data types.
_AGENT_SIGNALS = {
    "months": "int",
    "revenue": "double",
    "mou": "double",
    "eqpdays": "int",
    "custcare": "int",
    "retention_contact": "int",
    "made_retention_call": "int",
    "outbound_ratio": "double",
    "revenue_per_mou": "double",
    "drop_rate": "double",
    "custcare_rate": "double",
}
# Features used to compare a customer with the population.
_COMPARED_FEATURES = (
    "months",
    "revenue",
    "mou",
    "eqpdays",
    "custcare",
    "revenue_per_mou",
    "drop_rate",
    "custcare_rate",
)


def get_highest_risk(
    scored: DataFrame, limit: int = WATCH_LIST_SIZE, by: str = "churn_score"
) -> DataFrame:
    """Return the highest-scoring rows with a ``risk_rank``, breaking ties by lowest ``score_id``."""
    return get_top_n(scored, [F.desc(by), "score_id"], limit, "risk_rank")


def watch_list(scored: DataFrame, limit: int = WATCH_LIST_SIZE) -> DataFrame:
    """Return the highest-risk rows with their risk band and the signals an agent needs for a call."""
    columns = set(scored.columns)
    return get_highest_risk(scored, limit).select(
        "risk_rank",
        "score_id",
        "customerid",
        "churn_score",
        risk_band(F.col("churn_score")).alias("risk_band"),
        *(
            feature(name, columns).cast(dtype).alias(name)
            for name, dtype in _AGENT_SIGNALS.items()
        ),
    )


def population_percentiles(
    scored: DataFrame,
    limit: int = WATCH_LIST_SIZE,
    features: Sequence[str] = _COMPARED_FEATURES,
) -> DataFrame:
    """Compute per-feature percentile ranks of the highest-risk rows within all of ``scored``.

    The customers' values are used as thresholds, so the population is counted
    in one pass without sorting. Values and thresholds are both negated to turn
    the ``>=`` threshold counts into the ``<=`` counts a percentile rank needs.
    """
    id_columns = ["risk_rank", "score_id", "customerid"]
    threshold = F.coalesce(-F.col("feature_value"), F.lit(float("inf"))).alias(
        "threshold"
    )
    threshold_grids = (
        select_features(get_highest_risk(scored, limit), id_columns, features)
        .unpivot(id_columns, list(features), "feature", "feature_value")
        .groupBy("feature")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(threshold, *id_columns, "feature_value"))
            ).alias("probes")
        )
    )
    population = unpivot_features(scored, [], features)
    negated_df = population.selectExpr("feature", "-value AS score", "1 AS label")
    threshold_counts = counts_at_probes(
        negated_df, threshold_grids, ["feature"], longest=limit
    )
    medians = exact_percentile(population, ["feature"], 50, "population_median")
    percentile = F.when(
        F.col("feature_value").isNotNull(), F.expr("100 * tp / positives")
    )
    flag = (
        F.when(percentile > 75, "High")
        .when(percentile >= 25, "Normal")
        .when(percentile < 25, "Low")
    )
    return join_summary(threshold_counts, medians, ["feature"], "left").select(
        "risk_rank",
        "feature",
        "score_id",
        "customerid",
        "feature_value",
        "population_median",
        percentile.alias("percentile"),
        flag.alias("flag"),
    )


def band_outcomes(scored: DataFrame, label: str = "churn_90d") -> DataFrame:
    """Compute the row count, share, mean score and observed churn rate per cohort and risk band."""
    return (
        scored.groupBy("cohort", risk_band(F.col("churn_score")).alias("risk_band"))
        .agg(
            F.count("*").alias("n"),
            F.avg("churn_score").alias("mean_score"),
            F.count(label).alias("n_labelled"),
            F.avg(label).alias("churn_rate"),
        )
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("cohort")))
        .select(
            "cohort",
            "risk_band",
            "n",
            "share",
            "mean_score",
            "n_labelled",
            "churn_rate",
        )
    )


def get_latest_per_customer(
    df: DataFrame, time_column: str, tie_breaker: str
) -> DataFrame:
    """Return the latest row for each customer.

    Spark applies the rank limit in every task before the shuffle, so even a
    heavily skewed customer key shuffles only one row per task.
    """
    recency_window = Window.partitionBy("customerid").orderBy(
        F.desc(time_column), F.desc(tie_breaker)
    )
    return (
        df.withColumn("_age", F.row_number().over(recency_window))
        .filter("_age = 1")
        .drop("_age")
    )
