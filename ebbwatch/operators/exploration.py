"""Descriptive statistics for snapshots and scored cohorts.

Functions that compare classes take a snapshot whose ``churndep`` is 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import round_for_ranking
from ebbwatch.functions.features import candidate_features, unpivot_features, number
from ebbwatch.operators.joins import join_summary, local_table, materialise_summary
from ebbwatch.operators.ordering import get_top_n
from ebbwatch.operators.quantiles import cap_at_percentile, exact_percentile

# Default features for each comparison.
BEHAVIOUR_FEATURES = (
    "mou",
    "revenue",
    "eqpdays",
    "custcare",
    "overage",
    "months",
    "revenue_per_mou",
    "drop_rate",
)
RETENTION_SIGNALS = (
    "retention_contact",
    "retention_accept_rate",
    "made_retention_call",
    "outbound_ratio",
    "unanswered_rate",
    "revenue_declining",
)
MEDIAN_FEATURES = ("mou", "revenue", "eqpdays", *RETENTION_SIGNALS)
DRIFTING_FEATURES = (
    "revenue",
    "mou",
    "eqpdays",
    "custcare",
    "overage",
    "revenue_per_mou",
)


def missing_values(rows: DataFrame) -> DataFrame:
    """Rank columns with nulls or NaNs by descending missing count. Any non-null string counts as present."""
    missing_counts = [
        F.count_if(
            F.isnull(number(name) if dtype in ("double", "float") else name)
        ).alias(name)
        for name, dtype in rows.dtypes
    ]
    rank_window = Window.orderBy(F.desc("n_missing"), "column_name")
    return (
        rows.agg(F.count("*").alias("_rows"), *missing_counts)
        .unpivot("_rows", rows.columns, "column_name", "n_missing")
        .filter("n_missing > 0")
        .select(
            "column_name",
            "n_missing",
            F.expr("100 * n_missing / _rows AS pct_missing"),
            F.row_number().over(rank_window).alias("missing_rank"),
        )
    )


def label_rates(
    rows: DataFrame, labels: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``positives`` and ``churn_rate`` per group and binary label column."""
    positive_counts = (F.count_if(F.col(name) == 1).alias(name) for name in labels)
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("n"), *positive_counts)
        .unpivot([*keys, "n"], list(labels), "label", "positives")
        .selectExpr(
            *keys, "label", "n", "positives", "try_divide(positives, n) AS churn_rate"
        )
    )


def histogram(values: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Compute counts and density of ``value`` in equal-width bins over each group's range.

    Empty bins are included.
    """
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = materialise_summary(
        values.groupBy(*keys).agg(
            (F.min("value") - padding).alias("lo"),
            (F.max("value") + padding).alias("hi"),
            F.count("*").alias("size"),
        )
    )
    bin_index = F.expr(
        f"int(least(floor(try_divide((value - lo) * {bins}, hi - lo)), {bins - 1}))"
    )
    counts = (
        join_summary(values, bounds, keys)
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )
    return (
        bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(counts, [*keys, "bin"], "left")
        .withColumns(
            {
                "bin_width": F.expr(f"(hi - lo) / {bins}"),
                "n": F.expr("coalesce(count, 0)"),
            }
        )
        .selectExpr(
            *keys,
            "bin",
            "lo + bin * bin_width AS bin_start",
            "bin_width",
            "n",
            "try_divide(n, size * bin_width) AS density",
        )
    )


def _capped_by_churn(snapshot: DataFrame, features: Sequence[str]) -> DataFrame:
    values = unpivot_features(snapshot, ["churndep"], features)
    return cap_at_percentile(values, ["feature"], 99)


def histograms_by_churn(
    snapshot: DataFrame, features: Sequence[str] = BEHAVIOUR_FEATURES, bins: int = 40
) -> DataFrame:
    """Compute histograms per feature and class, capping values at the feature's overall 99th percentile."""
    return histogram(
        _capped_by_churn(snapshot, features), ["feature", "churndep"], bins
    )


def histograms_by_cohort(
    scored: DataFrame, features: Sequence[str] = DRIFTING_FEATURES, bins: int = 35
) -> DataFrame:
    """Compute histograms per feature and cohort, capping values at each cohort's 98th percentile."""
    keys = ["feature", "cohort"]
    values = unpivot_features(scored, ["cohort"], features)
    return histogram(cap_at_percentile(values, keys, 98), keys, bins)


def value_shares_by_churn(
    snapshot: DataFrame,
    features: Sequence[str] = RETENTION_SIGNALS,
    most_values: int = 3,
) -> DataFrame:
    """Compute each value's share for feature-class groups with at most ``most_values`` distinct values."""
    group_window = Window.partitionBy("feature", "churndep")
    # One extra value is enough to detect groups over the cardinality limit, and Spark
    # applies this rank limit in every task before shuffling by group.
    return (
        _capped_by_churn(snapshot, features)
        .groupBy("feature", "churndep", F.col("value").alias("feature_value"))
        .agg(F.count("*").alias("n"))
        .withColumn(
            "value_no", F.row_number().over(group_window.orderBy("feature_value"))
        )
        .filter(F.col("value_no") <= most_values + 1)
        .withColumns(
            {
                "values": F.count("*").over(group_window),
                "size": F.sum("n").over(group_window),
            }
        )
        .filter(F.col("values") <= most_values)
        .selectExpr(
            "feature", "churndep", "value_no", "feature_value", "n", "n / size AS share"
        )
    )


def medians_by_churn(
    snapshot: DataFrame, features: Sequence[str] = MEDIAN_FEATURES
) -> DataFrame:
    """Compute each feature's exact median for churned and retained customers, and their ratio."""
    values = unpivot_features(snapshot, ["churndep"], features)
    medians = (
        exact_percentile(values, ["feature", "churndep"], 50, "median")
        .groupBy("feature")
        .agg(
            F.expr("max(median) FILTER (WHERE churndep = 0) AS median_stayed"),
            F.expr("max(median) FILTER (WHERE churndep = 1) AS median_churned"),
        )
    )
    feature_names_df = local_table(
        snapshot.sparkSession, [(name,) for name in features], "feature string"
    )
    return feature_names_df.join(medians, "feature", "left").withColumn(
        "ratio", F.try_divide("median_churned", "median_stayed")
    )


def strongest_correlations(snapshot: DataFrame, limit: int = 20) -> DataFrame:
    """Return the stored and derived features with the highest absolute Pearson correlation with churn."""
    # Exclude made_retention_call because it is only an alias of a stored column.
    features = [
        name for name in candidate_features(snapshot) if name != "made_retention_call"
    ]
    correlation = F.try_divide(
        F.covar_pop("value", "churndep"),
        F.stddev_pop("value") * F.stddev_pop("churndep"),
    )
    correlations = (
        unpivot_features(snapshot, ["churndep"], features)
        .groupBy("feature")
        .agg(F.count("*").alias("n"), correlation.alias("correlation"))
        .dropna(subset=["correlation"])
    )
    abs_correlation = round_for_ranking(F.abs("correlation"))
    return get_top_n(
        correlations, [abs_correlation.desc(), "feature"], limit, "correlation_rank"
    )
