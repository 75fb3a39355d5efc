"""Tests for drift metrics on worked examples, error bounds of the approximate jobs, and report options."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ebbwatch.functions.statistics import chi_squared_p_value, ks_p_value, psi_status
from ebbwatch.operators.drift import stability, two_sample_tests
from ebbwatch.operators.joins import local_table
from ebbwatch.operators.monitoring import (
    REPORT_COLUMNS,
    RetrainRules,
    apply_rules,
    assess_cohorts,
    unpivot_monitored_values,
)
from ebbwatch.plans import drift
from ebbwatch.plans.inputs import read_cohorts
from tests.support import numpy_psi


def run_drift_operator(spark, operator, **cases):
    """Run an operator on named (reference, current) samples and return the current cohort's rows by feature."""
    rows = [
        (name, cohort, float(value))
        for name, samples in cases.items()
        for cohort, values in enumerate(samples)
        for value in values
    ]
    values_df = local_table(spark, rows, "feature string, cohort int, value double")
    return {
        row.feature: row
        for row in operator(values_df, ["feature"]).where("cohort = 1").collect()
    }


def numpy_ks_statistic(reference, current):
    points = np.union1d(reference, current)
    ecdfs = [
        np.searchsorted(np.sort(values), points, side="right") / len(values)
        for values in (reference, current)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_psi_on_worked_examples(spark):
    normal_sample = np.random.default_rng(0).normal(size=500)
    cases = {
        "same": (normal_sample, normal_sample),
        "shifted": (normal_sample, normal_sample + 2),
        "repeated_edges": ([1, 1, 1, 1, 2, 2, 3], [1, 2, 2, 3, 3]),
        "all_outside": ([1, 2, 3], [-5, 9]),
        "constant": ([4, 4, 4], [4, 5]),
    }
    results = run_drift_operator(spark, stability, **cases)
    assert results["same"].psi == 0
    assert results["shifted"].psi > 0.2
    for name, (reference, current) in cases.items():
        assert results[name].psi == pytest.approx(numpy_psi(reference, current))
        assert (
            results[name].ks_at_least <= numpy_ks_statistic(reference, current) + 1e-12
        )
        assert results[name].reference_values_at_least <= len(set(reference))


def test_two_sample_tests_on_worked_examples(spark):
    results = run_drift_operator(
        spark,
        two_sample_tests,
        two_by_two=([0] * 30 + [1] * 20, [0] * 20 + [1] * 30),
        one_value=([7] * 5, [7] * 9),
        disjoint=([1, 2, 3], [4, 5]),
        peak_before_own_value=([1, 2, 3, 4], [4]),
    )
    assert (results["two_by_two"].dof, results["two_by_two"].chi2_statistic) == (
        1,
        pytest.approx(3.24),
    )
    assert (results["one_value"].chi2_statistic, results["one_value"].chi2_p_value) == (
        0,
        1,
    )
    assert (results["disjoint"].ks_statistic, results["disjoint"].chi2_statistic) == (
        1,
        pytest.approx(5),
    )
    assert results["peak_before_own_value"].ks_statistic == 0.75


def test_p_values_match_published_critical_values(spark):
    critical_values = [
        (3.841459, 1, 0.05),
        (5.991465, 2, 0.05),
        (11.344867, 3, 0.01),
        (1074.679449, 1000, 0.05),
    ]
    rows = [*critical_values, (30.0, 1, math.erfc(15**0.5)), (1e6, 5, 1e-9)]
    df = local_table(spark, rows, "statistic double, dof int, expected double")
    for actual, expected in df.select(
        chi_squared_p_value(df.statistic, df.dof), "expected"
    ).collect():
        assert actual == pytest.approx(expected, rel=1e-5)
    sample_size = F.lit(2 * 10**12)
    assert df.select(ks_p_value(F.lit(1.3581e-6), sample_size, sample_size)).first()[
        0
    ] == pytest.approx(0.05, rel=1e-4)


def test_psi_status_thresholds_are_inclusive(spark):
    psi_df = local_table(spark, [(0.0999,), (0.1,), (0.1999,), (0.2,)], "psi double")
    statuses = [row[0] for row in psi_df.select(psi_status(psi_df.psi)).collect()]
    assert statuses == ["stable", "warning", "warning", "retrain"]


def test_missing_features_and_labels_are_skipped_without_lowering_retrain_threshold(
    spark,
):
    rows = [
        (cohort, step / 200, *[step + 150.0 * cohort] * 3)
        for cohort in (0, 1)
        for step in range(200)
    ]
    scored_df = local_table(
        spark,
        rows,
        "cohort int, churn_score double, eqpdays double, overage double, revenue double",
    )
    reference, three_drifted = assess_cohorts(scored_df).orderBy("cohort").collect()
    assert not reference.retrain_triggered
    assert (
        three_drifted.n_drifted_features,
        three_drifted.auroc,
        three_drifted.reasons,
    ) == (3, None, ["features"])
    two_drifted_df = assess_cohorts(scored_df.drop("revenue")).where("cohort = 1")
    assert two_drifted_df.select("drifted_features", "retrain_triggered").first() == (
        "eqpdays, overage",
        False,
    )
    assert apply_rules(
        two_drifted_df, RetrainRules(drifted_share=0.2)
    ).first().reasons == ["features"]


def test_report_applies_options_and_overwrites_csv_on_rerun(
    spark, awkward_dir, tmp_path
):
    default_report = drift.cohort_monitoring_report(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toPandas()
    rules = RetrainRules(auroc_threshold=0.999, alpha=1e-8)
    strict_report = drift.cohort_monitoring_report(
        spark, awkward_dir, output_dir=str(tmp_path), rules=rules
    ).toPandas()
    assert strict_report.dropna(subset="auroc").retrain_triggered.all()
    assert (
        strict_report.n_drifted_features.sum() < default_report.n_drifted_features.sum()
    )
    (report_file,) = (tmp_path / "monitoring_report").glob("*.csv")
    saved_report = pd.read_csv(report_file)
    assert tuple(saved_report.columns) == REPORT_COLUMNS
    assert (
        saved_report.retrain_triggered.tolist()
        == strict_report.sort_values("cohort").retrain_triggered.tolist()
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_approx_feature_drift_stays_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    grouped_values = (
        unpivot_monitored_values(read_cohorts(spark, data_dir))
        .toPandas()
        .groupby(["cohort", "feature"])
        .value
    )
    results = drift.approx_feature_drift(spark, data_dir).collect()
    assert len(results) == grouped_values.ngroups * 10 // 11
    for row in results:
        reference, current = (
            grouped_values.get_group((cohort, row.feature)).to_numpy()
            for cohort in (0, row.cohort)
        )
        rank_tolerance = 0.005 + 1 / len(reference)
        assert (row.edges[0], row.edges[10]) == (
            reference.min() - 1e-8,
            reference.max() + 1e-8,
        )
        for decile in range(1, 10):
            assert (
                reference < row.edges[decile]
            ).mean() <= decile / 10 + rank_tolerance
            assert (
                reference <= row.edges[decile]
            ).mean() >= decile / 10 - rank_tolerance
        assert row.n == len(current)
        assert row.psi == pytest.approx(numpy_psi(reference, current, row.edges))
        assert row.ks_statistic == pytest.approx(
            numpy_ks_statistic(reference, current), abs=0.006
        )


def test_bootstrap_intervals_match_row_level_resampling(spark, awkward, awkward_dir):
    scores_by_cohort = (
        awkward["scored_cohorts"].to_pandas().groupby("cohort").churn_score
    )
    reference = scores_by_cohort.get_group(0).to_numpy()
    rng = np.random.default_rng(0)
    intervals = sorted(drift.bootstrap_psi_intervals(spark, awkward_dir).collect())
    assert intervals == sorted(
        drift.bootstrap_psi_intervals(spark, awkward_dir).collect()
    )
    assert len(intervals) == scores_by_cohort.ngroups
    for row in intervals:
        current = scores_by_cohort.get_group(row.cohort).to_numpy()
        resampled_psi = [
            numpy_psi(reference, rng.choice(current, len(current)))
            for _ in range(3_000)
        ]
        bounds = np.percentile(resampled_psi, [0.5, 6, 94, 99.5])
        assert row.score_psi == pytest.approx(numpy_psi(reference, current))
        assert bounds[0] - 1e-9 <= row.psi_low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= row.psi_high <= bounds[3] + 1e-9
