"""Jobs that compare every production cohort with the reference cohort, cohort 0.

All jobs return an empty result if there is no reference cohort.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.calendar import is_reference
from ebbwatch.functions.statistics import psi_status
from ebbwatch.operators.drift import (
    bin_profile,
    psi_against_profile,
    compute_approx_drift,
    stability,
    two_sample_tests,
)
from ebbwatch.operators.monitoring import (
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    SCORE,
    RetrainRules,
    alert_log,
    apply_rules,
    assess_cohorts,
    compute_feature_drift,
    is_drifted,
    get_monitored_features,
    unpivot_monitored_values,
    psi_matrix,
    summarize_triggers_by_rules,
    with_psi_interval,
)
from ebbwatch.plans.inputs import read_cohorts, select_score_values
from ebbwatch.sources.sinks import read_report, write_report, write_table
from ebbwatch.workspace import make_unique_path

CONTINUOUS_INPUTS = (
    "months",
    "revenue",
    "mou",
    "recchrge",
    "overage",
    "changem",
    "eqpdays",
    "dropvce",
    "peakvce",
    "offpeakvce",
    "outcalls",
    "incalls",
)
DISCRETE_INPUTS = ("custcare", "retcalls", "uniqsubs", "income", "madecall")


def cohort_monitoring_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: RetrainRules = RetrainRules(),
) -> DataFrame:
    """Report score drift, feature drift, model quality and the retrain decision per cohort.

    Writes the CSV report ``monitoring_report``.
    """
    report = assess_cohorts(read_cohorts(spark, data_dir), rules).select(
        *REPORT_COLUMNS
    )
    return write_report(
        report, output_dir or make_unique_path(spark, "monitoring"), "monitoring_report"
    )


def _load_or_build_monitoring_report(
    spark: SparkSession, data_dir: str, report_dir: str | None
) -> DataFrame:
    """Read the monitoring report from ``report_dir``, building it first if no directory is given."""
    if not report_dir:
        report_dir = make_unique_path(spark, "monitoring")
        cohort_monitoring_report(spark, data_dir, output_dir=report_dir)
    return read_report(spark, report_dir, "monitoring_report", REPORT_SCHEMA)


def stored_report_reevaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    psi_threshold: float = 0.15,
    auroc_threshold: float = 0.75,
) -> DataFrame:
    """Re-evaluate a stored monitoring report with new thresholds, returning the old and new decisions.

    ``report_dir`` is the output directory of :func:`cohort_monitoring_report`. If it is given,
    no scored rows are read. The stored report is not modified.
    """
    report = _load_or_build_monitoring_report(
        spark, data_dir, report_dir
    ).withColumnRenamed("retrain_triggered", "was_triggered")
    return apply_rules(report, RetrainRules(psi_threshold, auroc_threshold)).select(
        "cohort",
        "score_psi",
        "auroc",
        "n_drifted_features",
        "was_triggered",
        "score_status",
        "retrain_triggered",
    )


def retrain_alert_log(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    rules: RetrainRules = RetrainRules(),
) -> DataFrame:
    """Return one retrain alert per cohort and violated rule, with the rule's threshold.

    If ``report_dir`` is given, the metrics come from a stored monitoring report instead of the scored rows.
    """
    if not report_dir:
        return alert_log(assess_cohorts(read_cohorts(spark, data_dir), rules), rules)
    if rules.drifted_share is not None or rules.alpha != RetrainRules.alpha:
        raise ValueError(
            "A stored report holds only the count of drifted features, so alpha and a share cannot apply"
        )
    return alert_log(
        _load_or_build_monitoring_report(spark, data_dir, report_dir), rules
    )


def trigger_threshold_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    psi_thresholds: tuple[float, ...] = (0.1, 0.15, 0.2, 0.25),
    auroc_thresholds: tuple[float, ...] = (0.65, 0.7, 0.75, 0.8),
) -> DataFrame:
    """Report the retrain alert count and earliest alert for each pair of PSI and AUROC thresholds.

    If ``report_dir`` is given, the metrics come from a stored monitoring report instead of the scored rows.
    """
    rule_grid = [
        RetrainRules(psi_threshold=psi, auroc_threshold=auroc)
        for psi, auroc in itertools.product(psi_thresholds, auroc_thresholds)
    ]
    return summarize_triggers_by_rules(
        _load_or_build_monitoring_report(spark, data_dir, report_dir), rule_grid
    )


def _with_score_status(psi_df: DataFrame) -> DataFrame:
    return psi_df.withColumns(
        {"score_psi": F.col("psi"), "score_status": psi_status(F.col("psi"))}
    )


def _compute_score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = unpivot_monitored_values(read_cohorts(spark, data_dir), [SCORE])
    return _with_score_status(stability(scores, ["feature"]))


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each cohort's score distribution."""
    return _compute_score_stability(spark, data_dir).select(
        "cohort", "n", "score_psi", "score_status"
    )


def bootstrap_psi_intervals(
    spark: SparkSession, data_dir: str, *, resamples: int = 1_000
) -> DataFrame:
    """Compute a 95% bootstrap interval for each cohort's score PSI, to distinguish drift from noise."""
    intervals = with_psi_interval(_compute_score_stability(spark, data_dir), resamples)
    return intervals.select("cohort", "n", "score_psi", "psi_low", "psi_high")


def area_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score PSI per service area and cohort, against the same area in the reference cohort."""
    rows_with_area = read_cohorts(spark, data_dir).filter(F.col("area").isNotNull())
    return _with_score_status(
        stability(select_score_values(rows_with_area, "area"), ["area"])
    ).select("area", "cohort", "n", "n_reference", "score_psi", "score_status")


def feature_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact Kolmogorov-Smirnov test on every continuous model input and on the score."""
    values = unpivot_monitored_values(
        read_cohorts(spark, data_dir), [*CONTINUOUS_INPUTS, SCORE]
    )
    return two_sample_tests(values, ["feature"]).selectExpr(
        "cohort", "feature", "ks_statistic AS statistic", "ks_p_value AS p_value"
    )


def discrete_feature_chi2(
    spark: SparkSession, data_dir: str, *, alpha: float = RetrainRules.alpha
) -> DataFrame:
    """Test the discrete inputs (counts and flags) for drift using chi-squared and PSI."""
    values = unpivot_monitored_values(read_cohorts(spark, data_dir), DISCRETE_INPUTS)
    chi2_results = two_sample_tests(values, ["feature"]).selectExpr(
        "cohort",
        "feature",
        "int(dof) AS dof",
        "chi2_statistic AS statistic",
        "chi2_p_value AS p_value",
    )
    psi_df = stability(values, ["feature"]).select("cohort", "feature", "psi")
    joined = chi2_results.join(psi_df, ["cohort", "feature"])
    return joined.withColumn("drifted", is_drifted(F.col("p_value"), alpha))


def feature_drift_table(
    spark: SparkSession, data_dir: str, *, alpha: float = RetrainRules.alpha
) -> DataFrame:
    """Run the appropriate drift test for each monitored feature, and rank the features by PSI."""
    return compute_feature_drift(read_cohorts(spark, data_dir), alpha)


def feature_psi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort-by-feature PSI matrix for the drift heat map."""
    scored = read_cohorts(spark, data_dir)
    features = get_monitored_features(scored)
    return psi_matrix(
        stability(unpivot_monitored_values(scored, features), ["feature"]), features
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature drift from quantile sketches, in two passes without shuffling raw values."""
    scored = read_cohorts(spark, data_dir)
    return compute_approx_drift(
        unpivot_monitored_values(scored, get_monitored_features(scored)), ["feature"]
    )


def reference_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the reference cohort's bins to the table ``reference_profile`` for later drift checks."""
    reference_values = unpivot_monitored_values(
        read_cohorts(spark, data_dir).filter(is_reference())
    )
    folder = output_dir or make_unique_path(spark, "profile")
    return write_table(
        bin_profile(reference_values, ["feature"]), folder, "reference_profile"
    )


def profile_drift_check(
    spark: SparkSession, data_dir: str, *, profile_dir: str | None = None
) -> DataFrame:
    """Check production cohorts against a stored profile in one pass, without using the reference rows.

    ``profile_dir`` is the output directory of :func:`reference_profile`. If it is
    omitted, the profile is built first.
    """
    if profile_dir:
        profile = spark.read.parquet(f"{profile_dir}/reference_profile")
    else:
        profile = reference_profile(spark, data_dir)
    production_values = unpivot_monitored_values(
        read_cohorts(spark, data_dir).filter(~is_reference())
    )
    psi_df = psi_against_profile(production_values, profile, ["feature"], ["cohort"])
    return psi_df.withColumn("status", psi_status(F.col("psi")))
