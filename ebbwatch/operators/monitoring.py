"""Cohort monitoring: score drift, feature drift, model quality and retraining triggers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import round_for_ranking, share
from ebbwatch.functions.calendar import REFERENCE_COHORT, snapshot_date
from ebbwatch.functions.features import available_features, unpivot_features
from ebbwatch.functions.statistics import (
    PSI_RETRAIN,
    PSI_WARNING,
    SHARE_FLOOR,
    ks_p_value,
    psi_status,
)
from ebbwatch.operators.drift import (
    bin_counts,
    stability,
    with_stability_metrics,
    two_sample_tests,
)
from ebbwatch.operators.joins import materialise_summary
from ebbwatch.operators.metrics import compute_quality_metrics, select_scores
from ebbwatch.session import run_concurrently

SCORE = "churn_score"
# The price, usage, equipment and service features that are monitored for drift.
MONITORED_FEATURES = (
    "revenue",
    "mou",
    "eqpdays",
    "custcare",
    "overage",
    "revenue_per_mou",
    "custcare_rate",
    "eqp_age_ratio",
    "drop_rate",
    "overage_rate",
)
REPORT_SCHEMA = """
    cohort int, n bigint, churn_rate double, mean_score double, score_psi double, score_status string,
    auroc double, auprc double, brier double, n_drifted_features int, drifted_features string,
    retrain_triggered boolean
"""
REPORT_COLUMNS = tuple(column.split()[0] for column in REPORT_SCHEMA.split(","))

# A feature with at most this many distinct reference values is treated as categorical.
_MAX_DISCRETE_CARDINALITY = 10


@dataclass(frozen=True)
class RetrainRules:
    """Thresholds for the three rules that trigger retraining.

    A cohort triggers retraining if its score PSI exceeds ``psi_threshold``, its AUROC is below
    ``auroc_threshold``, or more than ``drifted_limit`` features have drifted at significance level
    ``alpha``. ``drifted_share`` sets that limit as a fraction of the monitored features instead.
    """

    psi_threshold: float = PSI_RETRAIN
    auroc_threshold: float = 0.70
    drifted_limit: int = 2
    drifted_share: float | None = None
    alpha: float = 0.05

    def feature_rule(self) -> tuple[Column, float]:
        """Return the configured feature drift metric (count or fraction) and its threshold."""
        if self.drifted_share is None:
            return F.col("n_drifted_features").cast("double"), self.drifted_limit
        return (
            share(F.col("n_drifted_features"), F.col("n_monitored_features")),
            self.drifted_share,
        )

    def broken(self) -> Column:
        """Return the names of the rules violated by a row of :func:`assess_cohorts`."""
        drift_metric, threshold = self.feature_rule()
        return F.array_compact(
            F.array(
                F.when(F.col("score_psi") > self.psi_threshold, "score_psi"),
                F.when(F.col("auroc") < self.auroc_threshold, "auroc"),
                F.when(drift_metric > threshold, "features"),
            )
        )


def get_monitored_features(scored_df: DataFrame) -> list[str]:
    """Return the monitored features available from ``scored_df``, skipping the rest."""
    return available_features(MONITORED_FEATURES, scored_df.columns)


def unpivot_monitored_values(
    scored_df: DataFrame, feature_names: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot features to long format by cohort, filling missing values with 0 to match model input.

    Defaults to the monitored features and the score.
    """
    feature_names = (
        [*get_monitored_features(scored_df), SCORE]
        if feature_names is None
        else feature_names
    )
    return unpivot_features(scored_df, ["cohort"], feature_names, fill=0)


def is_drifted(p_value: Column, alpha: float) -> Column:
    """Check both the p-value and PSI, since even a negligible shift is significant in a large cohort."""
    return (p_value < alpha) & (F.col("psi") > PSI_WARNING)


def run_drift_tests(values_df: DataFrame) -> DataFrame:
    """Return the applicable ``test`` (KS or chi-squared), statistic and p-value per feature and cohort."""
    is_continuous = F.col("reference_values") > _MAX_DISCRETE_CARDINALITY
    return two_sample_tests(values_df, ["feature"]).select(
        "cohort",
        "feature",
        F.when(is_continuous, "ks").otherwise("chi2").alias("test"),
        *(
            F.when(is_continuous, F.col(f"ks_{name}"))
            .otherwise(F.col(f"chi2_{name}"))
            .alias(name)
            for name in ("statistic", "p_value")
        ),
    )


def _by_descending_psi() -> Column:
    return -round_for_ranking(F.col("psi"))


def with_psi_rank(drift_df: DataFrame) -> DataFrame:
    """Rank each cohort's features by descending PSI."""
    psi_window = Window.partitionBy("cohort").orderBy(_by_descending_psi(), "feature")
    return drift_df.withColumn("psi_rank", F.row_number().over(psi_window))


def compute_feature_drift(
    scored_df: DataFrame, alpha: float = RetrainRules.alpha
) -> DataFrame:
    """Compute the test result, PSI, drift flag and rank for each monitored feature and cohort."""
    values_df = unpivot_monitored_values(scored_df, get_monitored_features(scored_df))
    tests_df, shifts = run_concurrently(
        scored_df.sparkSession,
        [
            lambda: materialise_summary(run_drift_tests(values_df)),
            lambda: materialise_summary(stability(values_df, ["feature"])),
        ],
    )
    drift_df = tests_df.join(
        shifts.select("cohort", "feature", "psi"), ["cohort", "feature"]
    )
    drift_df = drift_df.withColumn("drifted", is_drifted(F.col("p_value"), alpha))
    return with_psi_rank(drift_df).withColumn("top_five", F.col("psi_rank") <= 5)


def _with_drift_flag(
    scored_df: DataFrame, shifts: DataFrame, alpha: float
) -> DataFrame:
    """Add ``drifted``, running an exact test only where the bin counts are inconclusive.

    A feature with a low PSI is never flagged, regardless of the test result. A
    continuous feature with a high PSI is flagged without an exact test if the KS
    lower bound from the bin edges is already significant, as it is in any large cohort.
    """
    has_high_psi = (F.col("feature") != SCORE) & (F.col("psi") > PSI_WARNING)
    is_ks_bound_significant = (
        F.col("reference_values_at_least") > _MAX_DISCRETE_CARDINALITY
    ) & (ks_p_value(F.col("ks_at_least"), F.col("n"), F.col("n_reference")) < alpha)
    inconclusive_df = shifts.where(has_high_psi & ~is_ks_bound_significant)
    features, cohorts = inconclusive_df.agg(
        F.collect_set("feature"), F.collect_set("cohort")
    ).first()
    if not features:
        return shifts.withColumn("drifted", has_high_psi)
    test_input_df = scored_df.where(F.col("cohort").isin(REFERENCE_COHORT, *cohorts))
    tests_df = run_drift_tests(
        unpivot_monitored_values(test_input_df, sorted(features))
    )
    return shifts.join(tests_df, ["cohort", "feature"], "left").withColumn(
        "drifted", has_high_psi & (is_ks_bound_significant | (F.col("p_value") < alpha))
    )


def _aggregate_drift_by_cohort(
    scored_df: DataFrame, shifts: DataFrame, alpha: float
) -> DataFrame:
    is_score = F.col("feature") == SCORE
    feature_struct = F.struct(
        _by_descending_psi().alias("order"), "feature", "psi", "drifted"
    )
    return (
        _with_drift_flag(scored_df, shifts, alpha)
        .groupBy("cohort")
        .agg(
            F.max(F.when(is_score, F.col("psi"))).alias("score_psi"),
            F.sort_array(F.collect_list(F.when(~is_score, feature_struct))).alias(
                "features"
            ),
        )
    )


def assess_cohorts(
    scored_df: DataFrame,
    rules: RetrainRules = RetrainRules(),
    label_col: str = "churn_90d",
    bin_totals_df: DataFrame | None = None,
    cohorts: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row of ``REPORT_COLUMNS`` per cohort, or no rows if the reference cohort is missing.

    Each row also includes the violated rules as ``reasons`` and the array
    ``features`` of all monitored features by descending PSI. If the label
    column is missing, only drift is monitored.

    Callers that maintain bin totals for :func:`unpivot_monitored_values` can pass
    them as ``bin_totals_df``. Use ``cohorts`` to restrict which cohorts are assessed.
    """
    if label_col not in scored_df.columns:
        scored_df = scored_df.withColumn(label_col, F.lit(None).cast("int"))
    cohort_filter = F.lit(True) if cohorts is None else F.col("cohort").isin(*cohorts)

    def compute_drift() -> DataFrame:
        if bin_totals_df is None:
            shifts = stability(unpivot_monitored_values(scored_df), ["feature"])
        else:
            shifts = with_stability_metrics(bin_totals_df, ["feature"])
        return materialise_summary(
            _aggregate_drift_by_cohort(
                scored_df, materialise_summary(shifts.where(cohort_filter)), rules.alpha
            )
        )

    def compute_quality() -> DataFrame:
        return materialise_summary(
            compute_quality_metrics(
                select_scores(
                    scored_df.where(cohort_filter), ["cohort"], SCORE, label_col
                ),
                ["cohort"],
            )
        )

    drift_df, quality_df = run_concurrently(
        scored_df.sparkSession, [compute_drift, compute_quality]
    )
    drifted_features = F.filter("features", lambda feature: feature.drifted)
    assessed = drift_df.join(quality_df, "cohort").withColumns(
        {
            "n_monitored_features": F.size("features"),
            "n_drifted_features": F.size(drifted_features),
            "drifted_features": F.array_join(drifted_features["feature"], ", "),
        }
    )
    return apply_rules(assessed, rules)


def apply_rules(assessed: DataFrame, rules: RetrainRules) -> DataFrame:
    """Apply the retraining rules to assessed cohorts without rescanning their source rows."""
    return assessed.withColumns(
        {
            "score_status": psi_status(F.col("score_psi"), rules.psi_threshold),
            "reasons": rules.broken(),
        }
    ).withColumn("retrain_triggered", F.size("reasons") > 0)


def most_shifted_features(assessed: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` features by PSI for each assessed cohort."""
    top_features = F.posexplode(F.slice("features", 1, limit)).alias("place", "entry")
    return assessed.select("cohort", top_features).selectExpr(
        "cohort", "place + 1 AS psi_rank", "entry.feature", "entry.psi", "entry.drifted"
    )


def alert_log(assessed: DataFrame, rules: RetrainRules) -> DataFrame:
    """Return one alert per cohort and violated rule, with the measured value and its threshold."""
    rule = F.col("rule")
    alert_specs = {
        "score_psi": (
            F.col("score_psi"),
            rules.psi_threshold,
            "Score PSI is above its limit",
        ),
        "auroc": (F.col("auroc"), rules.auroc_threshold, "AUROC is below its limit"),
        "features": (*rules.feature_rule(), F.expr("'Drifted: ' || drifted_features")),
    }
    alert_struct = F.coalesce(
        *(
            F.when(
                rule == name,
                F.struct(
                    metric.alias("measured"),
                    F.lit(float(threshold)).alias("threshold"),
                    F.lit(message).alias("message"),
                ),
            )
            for name, (metric, threshold, message) in alert_specs.items()
        )
    )
    return (
        assessed.withColumn("rule", F.explode(rules.broken()))
        .withColumn("line", alert_struct)
        .select(
            "cohort",
            snapshot_date(F.col("cohort")).alias("cohort_date"),
            "rule",
            "line.*",
        )
    )


def trigger_summary(assessed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the cohort count, the retraining trigger count and the first triggering cohort."""
    return assessed.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_cohorts"),
        F.count_if("retrain_triggered").cast("int").alias("n_triggers"),
        F.min(F.when(F.col("retrain_triggered"), F.col("cohort"))).alias(
            "first_trigger"
        ),
    )


def summarize_triggers_by_rules(
    assessed: DataFrame, rule_sets: Sequence[RetrainRules]
) -> DataFrame:
    """Compute the :func:`trigger_summary` for each set of thresholds."""
    decisions = F.array(
        *(
            F.struct(
                F.lit(float(rules.psi_threshold)).alias("psi_threshold"),
                F.lit(float(rules.auroc_threshold)).alias("auroc_threshold"),
                (F.size(rules.broken()) > 0).alias("retrain_triggered"),
            )
            for rules in rule_sets
        )
    )
    return trigger_summary(
        assessed.select("cohort", F.inline(decisions)),
        ["psi_threshold", "auroc_threshold"],
    )


def psi_matrix(shifts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot long-format ``psi`` values to one row per cohort and one column per feature."""
    return shifts.groupBy("cohort").pivot("feature", list(features)).agg(F.max("psi"))


def auroc_trend(
    cohort_metrics_df: DataFrame, threshold: float = RetrainRules.auroc_threshold
) -> DataFrame:
    """Compare each cohort's AUROC with the first non-null AUROC and flag cohorts below ``threshold``."""
    baseline_auroc = F.first("auroc", ignorenulls=True).over(Window.orderBy("cohort"))
    return cohort_metrics_df.select(
        "cohort",
        "n_labelled",
        "auroc",
        F.coalesce(F.col("auroc") - baseline_auroc, F.lit(0.0)).alias("auroc_delta"),
        F.when(F.col("auroc") < threshold, "RETRAIN").otherwise("OK").alias("alert"),
    )


def with_psi_interval(
    shifts: DataFrame, num_resamples: int = 1_000, seed: int = 42
) -> DataFrame:
    """Add the 95% bootstrap confidence interval, ``psi_low`` to ``psi_high``, to ``stability`` output.

    PSI depends on a resample only through its bin counts, which are multinomial.
    Sampling the counts directly is equivalent to resampling the rows, and its
    cost is independent of cohort size.
    """

    @F.pandas_udf("array<double>")
    def bootstrap_psi_interval(groups_pdf: pd.DataFrame) -> pd.Series:
        intervals = []
        for group in groups_pdf.itertuples():
            counts_with_overflow = np.append(group.bins, group.n - group.bins.sum())
            rng = np.random.default_rng([seed, group.cohort % 2**32])
            resampled_counts = rng.multinomial(
                group.n, counts_with_overflow / group.n, num_resamples
            )[:, :-1]
            actual = np.maximum(resampled_counts / group.n, SHARE_FLOOR)
            expected = np.maximum(group.reference_bins / group.n_reference, SHARE_FLOOR)
            psi_values = ((actual - expected) * np.log(actual / expected)).sum(axis=1)
            intervals.append(np.percentile(psi_values, [2.5, 97.5]))
        return pd.Series(intervals, dtype=object)

    bounds = bootstrap_psi_interval(
        F.struct(
            "cohort",
            "n",
            "n_reference",
            bin_counts("below").alias("bins"),
            bin_counts("reference_below").alias("reference_bins"),
        )
    )
    return shifts.withColumns({"psi_low": bounds[0], "psi_high": bounds[1]})
