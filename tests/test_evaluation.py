"""Evaluation metrics on worked examples, and error bounds of the approximate summaries."""

import numpy as np
import pandas as pd
import pytest
from ebbwatch.operators.joins import local_table
from ebbwatch.operators.metrics import (
    compute_discrimination_metrics,
    compute_binned_auroc,
    compute_quality_metrics,
    roc_curve,
)
from ebbwatch.plans.evaluation import approx_roc_curve
from ebbwatch.plans.served import approx_score_percentiles
from tests.support import pairwise_auroc


def labelled(spark, scores, labels):
    rows = [
        ("m", row_id, score, label)
        for row_id, (score, label) in enumerate(zip(scores, labels, strict=True))
    ]
    return local_table(
        spark, rows, "model string, row_id bigint, score double, label int"
    )


def test_ties_get_half_credit_and_null_labels_are_ignored(spark):
    df = labelled(spark, [0.9, 0.5, 0.5, 0.1, 0.95], [1, 1, 0, 0, None])
    metrics = compute_quality_metrics(df, ["model"]).first()
    assert (metrics.n, metrics.n_labelled, metrics.auroc) == (5, 4, 0.875)
    assert metrics.auprc == pytest.approx((1 + 2 / 3) / 2)
    assert compute_discrimination_metrics(df, ["model"]).first().auroc == 0.875


def test_ranking_metrics_are_null_for_single_class(spark):
    metrics = compute_quality_metrics(
        labelled(spark, [0.2, 0.4], [1, 1]), ["model"]
    ).first()
    assert (metrics.churn_rate, metrics.auroc, metrics.auprc, metrics.brier) == (
        1,
        None,
        None,
        None,
    )


def test_roc_drops_intermediate_points_across_ranges(spark, as_if_large):
    df = labelled(spark, np.linspace(1, 0, 300).tolist(), [1] * 100 + [0] * 200)
    points = roc_curve(df, ["model"]).orderBy("point_no").collect()
    assert [(point.tp, point.fp) for point in points] == [
        (0, 0),
        (1, 0),
        (100, 0),
        (100, 200),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_approx_roc_curve_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = pd.read_parquet(f"{data_dir}/scored_cohorts.parquet").dropna(
        subset="churn_90d"
    )
    is_positive = pdf.churn_90d.to_numpy() == 1
    tolerance = 0.001 + 1 / len(pdf)
    curves = approx_roc_curve(spark, data_dir).toPandas().sort_values("step")
    assert len(curves) == 2_000
    for model, curve in curves.groupby("model"):
        scores = pdf[model].to_numpy()
        thresholds = curve.threshold.to_numpy()[:, None]
        flagged = scores >= thresholds
        assert curve.threshold.is_monotonic_decreasing
        assert thresholds[-1] == scores.min()
        assert (
            (scores > thresholds).mean(axis=1) <= curve.step / 1_000 + tolerance
        ).all()
        assert (flagged.mean(axis=1) >= curve.step / 1_000 - tolerance).all()
        np.testing.assert_allclose(curve.tpr, flagged[:, is_positive].mean(axis=1))
        np.testing.assert_allclose(curve.fpr, flagged[:, ~is_positive].mean(axis=1))
        np.testing.assert_allclose(
            curve.precision, flagged[:, is_positive].sum(axis=1) / flagged.sum(axis=1)
        )
        np.testing.assert_allclose(
            curve.auroc, np.trapezoid([0, *curve.tpr], [0, *curve.fpr])
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_approx_score_percentiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = (
        pd.read_parquet(f"{data_dir}/score_feed.parquet")
        .drop_duplicates()
        .dropna(subset="churn_score")
    )
    summaries = approx_score_percentiles(spark, data_dir).toArrow().to_pylist()
    assert sum(summary["n"] for summary in summaries) == len(events)
    for summary in summaries:
        offset_days = (events.scored_at - summary["window_start"]).dt.days
        group = events[
            (events.deployment == summary["deployment"]) & offset_days.between(0, 29)
        ]
        assert (summary["n"], summary["mean_score"]) == (
            len(group),
            pytest.approx(group.churn_score.mean()),
        )
        assert summary["n_customers"] == pytest.approx(
            group.customerid.nunique(), rel=0.05
        )
        for percent in (5, 25, 50, 75, 90, 95):
            value = summary[f"p{percent}"]
            tolerance = 0.01 + 1 / len(group)
            assert (group.churn_score < value).mean() <= percent / 100 + tolerance
            assert (group.churn_score <= value).mean() >= percent / 100 - tolerance


@pytest.mark.parametrize("cell_width", [1e-9, 0.01, 10.0])
def test_binned_auroc_is_within_reported_error_bound(spark, cell_width):
    rng = np.random.default_rng(0)
    scores = rng.random(400).round(3)
    labels = (rng.random(400) < scores).astype(int)
    metrics = compute_binned_auroc(
        labelled(spark, scores.tolist(), labels.tolist()), ["model"], cell_width
    ).first()
    assert metrics.auroc == pytest.approx(
        pairwise_auroc(scores, labels), abs=metrics.error_bound + 1e-12
    )
    assert (metrics.error_bound == 0) == (cell_width < 0.001)
