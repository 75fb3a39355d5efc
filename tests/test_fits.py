"""Convergence of the logistic, isotonic and Weibull fits to the optimum of their objective functions."""

import numpy as np
import pandas as pd
import pytest
from ebbwatch.functions.features import select_features
from ebbwatch.models.survival import WeibullModel
from ebbwatch.models.survival_fit import (
    PREFERRED_FEATURES,
    fit_weibull,
    select_survival_features,
)
from ebbwatch.operators.cleaning import with_numeric_text
from ebbwatch.operators.joins import local_table
from ebbwatch.plans import survival
from ebbwatch.plans.inputs import read_labelled_subscribers
from ebbwatch.sources.sinks import read_run_log
from tests.support import assert_same_rows, replace_column, write_tables


def fit_logistic_newton(features, labels, weights):
    """Fit weighted logistic regression with Newton's method and return its parameters and probabilities.

    Minimises weighted log loss plus an L2 penalty of half the squared coefficients. The intercept is not penalised.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = np.diag([0.0] + [1.0] * features.shape[1])
    params = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ params))
        gradient = design.T @ (weights * (p - labels)) + ridge @ params
        params -= np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design + ridge, gradient
        )
    return params, 1 / (1 + np.exp(-design @ params))


def test_weibull_fit_maximises_penalised_likelihood(spark, awkward_dir, tmp_path):
    actual = survival.weibull_aft_fit(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toPandas()
    model = WeibullModel.current(spark.read.parquet(f"{tmp_path}/models/survival"))
    assert set(model.log_scale.weights) == set(PREFERRED_FEATURES) - {"uniqsubs", "lor"}
    feature_cols = list(model.log_scale.weights)
    df = with_numeric_text(read_labelled_subscribers(spark, awkward_dir))
    pdf = select_features(
        df, ["customerid", "duration_days", "event_observed"], feature_cols, fill=0
    ).toPandas()
    features = pdf[feature_cols].to_numpy()
    stddevs = pdf[feature_cols].std().to_numpy()

    def objective(params):
        shape = params[0]
        scale = np.exp(params[1] + features / stddevs @ params[2:])
        time = pdf.duration_days / scale
        log_likelihoods = (
            pdf.event_observed * (np.log(shape / scale) + (shape - 1) * np.log(time))
            - time**shape
        )
        return log_likelihoods.mean() - 0.05 * (params[2:] ** 2).sum()

    weights = np.array(list(model.log_scale.weights.values()))
    optimum = np.array([model.shape, model.log_scale.intercept, *(weights * stddevs)])
    for step in 1e-5 * np.eye(len(optimum)):
        assert abs(objective(optimum + step) - objective(optimum - step)) / 2e-5 < 1e-7
        assert objective(optimum + 100 * step) < objective(optimum)
    scales = actual.set_index("customerid").scale[pdf.customerid]
    np.testing.assert_allclose(
        scales, np.exp(model.log_scale.intercept + features @ weights)
    )


def test_unpenalised_weibull_fit_recovers_known_parameters(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=20_000)
    time = np.exp(6 + 0.4 * x) * rng.weibull(1.5, len(x))
    pdf = pd.DataFrame(
        {
            "x": x,
            "duration_days": np.minimum(time, 730),
            "event_observed": (time <= 730) * 1,
        }
    )
    model = fit_weibull(spark.createDataFrame(pdf), ["x"], penalty=0)
    actual = (model.shape, model.log_scale.intercept, model.log_scale.weights["x"])
    assert actual == pytest.approx((1.5, 6, 0.4), abs=0.03)


def test_weibull_fit_converges_on_steep_likelihood(spark):
    days = np.random.default_rng(0).integers(720, 731, 1_000)
    pdf = pd.DataFrame(
        {
            "x": 1.0,
            "duration_days": [*days, *[730] * 3_000],
            "event_observed": [1] * 1_000 + [0] * 3_000,
        }
    )
    shape = fit_weibull(spark.createDataFrame(pdf), ["x"]).shape
    log_time = np.log(pdf.duration_days / 730)
    assert shape > 100
    assert 1 / shape == pytest.approx(
        np.average(log_time, weights=np.exp(shape * log_time)) - log_time[:1_000].mean()
    )


def test_unbounded_likelihood_is_logged(spark, awkward, tmp_path):
    same_duration = replace_column(
        awkward["subscribers"][:3], "days_to_churn", [40] * 3
    )
    data_dir = write_tables(tmp_path, subscribers=same_duration)
    assert survival.weibull_aft_fit(spark, data_dir, output_dir=data_dir).count() == 0
    assert (
        "without end"
        in read_run_log(spark, str(tmp_path)).first().parameters["no_maximum_because"]
    )


def test_run_without_training_events_falls_back_to_constant_hazard(
    spark, awkward, tmp_path
):
    one_churner = replace_column(
        awkward["subscribers"], "days_to_churn", [40] + [None] * 300
    )
    df = survival.survival_model_run(
        spark, write_tables(tmp_path, subscribers=one_churner), output_dir=str(tmp_path)
    )
    assert (
        df.where("shape = 1 AND churn_prob_180d BETWEEN 1e-9 AND 0.01").count() == 301
    )
    assert (
        read_run_log(spark, str(tmp_path)).first().parameters["constant_hazard_because"]
        == "No event was observed"
    )


def test_downstream_jobs_can_use_fitted_model_table(spark, awkward, tmp_path):
    data_dir = write_tables(tmp_path, subscribers=awkward["subscribers"])
    fitted_df = survival.weibull_aft_fit(spark, data_dir, output_dir=data_dir)
    (tmp_path / "survival_models").symlink_to(tmp_path / "models" / "survival")
    predicted_df = survival.survival_horizon_probabilities(spark, data_dir)
    assert_same_rows(
        *(
            df.select("customerid", "median_survival_days").toArrow()
            for df in (predicted_df, fitted_df)
        )
    )
    assert survival.concordance_index(spark, data_dir).first().concordance > 0.5


def test_time_varying_fit_builds_expected_intervals_and_maximises_penalised_likelihood(
    spark, awkward, awkward_dir, tmp_path, as_if_large
):
    scored = (
        awkward["scored_cohorts"]
        .to_pandas()
        .sort_values(["scored_at", "score_id"])
        .set_index("score_id")
    )
    notices = (
        awkward["churn_notices"].to_pandas().sort_values(["reported_at", "notice_id"])
    )
    churned_at = (
        notices.drop_duplicates("customerid", keep="last")
        .set_index("customerid")
        .churned_at.dropna()
    )
    expected = {}
    for customer_id, times in scored.groupby("customerid").scored_at:
        next_times = [*times.iloc[1:], scored.scored_at.max()]
        for score_id, start_time, next_time in zip(
            times.index, times, next_times, strict=True
        ):
            stop_time = min(next_time, churned_at.get(customer_id, next_time))
            if stop_time > start_time:
                days = [
                    (timestamp - times.iloc[0]) / pd.Timedelta(days=1)
                    for timestamp in (start_time, stop_time)
                ]
                expected[score_id] = (*days, stop_time == churned_at.get(customer_id))
    actual = survival.time_varying_survival_fit(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    actual = actual.toPandas().set_index("score_id")
    assert sorted(actual.index) == sorted(expected)
    np.testing.assert_allclose(
        actual[["start_day", "stop_day", "event_observed"]],
        [expected[i] for i in actual.index],
    )

    terms = pd.read_csv(
        next((tmp_path / "hazard_ratios").glob("*.csv")), float_precision="round_trip"
    )
    assert set(terms.feature) == set(survival.TIME_VARYING_FEATURES) - {
        "changem",
        "uniqsubs",
    }
    np.testing.assert_allclose(
        terms.hazard_ratio, np.exp(-terms["shape"] * terms.weight)
    )
    features = scored.loc[actual.index, terms.feature].fillna(0).to_numpy()
    stddevs = features.std(axis=0, ddof=1)

    def objective(params):
        shape = params[0]
        scale = np.exp(params[1] + features / stddevs @ params[2:])
        start = actual.start_day / scale
        stop = actual.stop_day / scale
        event_log_hazards = actual.event_observed * (
            np.log(shape / scale) + (shape - 1) * np.log(stop)
        )
        return (start**shape - stop**shape + event_log_hazards).mean() - 0.05 * (
            params[2:] ** 2
        ).sum()

    optimum = np.array(
        [actual["shape"].iloc[0], terms.intercept[0], *(terms.weight * stddevs)]
    )
    assert all(
        abs(objective(optimum + h) - objective(optimum - h)) < 2e-12
        for h in 1e-5 * np.eye(len(optimum))
    )
    np.testing.assert_allclose(
        actual.scale, np.exp(terms.intercept[0] + features @ terms.weight)
    )


def test_pair_count_is_null_on_int64_overflow(spark, awkward_dir, monkeypatch):
    counts_df = local_table(
        spark,
        [(5, 4 * 10**9, 5 * 10**9, 1.5e19)],
        "model_version long, positives long, negatives long, wins double",
    )
    monkeypatch.setattr(
        "ebbwatch.operators.concordance.pair_wins", lambda df, keys: counts_df
    )
    actual = survival.concordance_index(spark, awkward_dir)
    assert sorted(actual.collect()) == [(1, 0, None), (2, 0, None), (5, None, 0.75)]


def test_feature_selection_takes_preferred_features_then_input_order():
    assert select_survival_features(["roam", "mou", "refs", "months"], limit=3) == [
        "months",
        "mou",
        "roam",
    ]


def test_survival_run_predicts_held_out_customers(spark, sample_dir, tmp_path):
    pdf = survival.survival_model_run(
        spark, sample_dir, output_dir=str(tmp_path)
    ).toPandas()
    for _, stratum in pdf.groupby(pdf.duration_days <= 90):
        assert (stratum.split == "test").sum() == np.ceil(len(stratum) / 5)
    for days in (30, 60, 90, 180):
        expected = 1 - np.exp(
            -np.log(2) * (days / pdf.median_survival_days) ** pdf["shape"]
        )
        np.testing.assert_allclose(pdf[f"churn_prob_{days}d"], expected)
    assert pdf.churn_prob_180d.mean() == pytest.approx(
        (pdf.duration_days <= 180).mean(), abs=0.05
    )

    test = pdf[pdf.split == "test"]
    sort_key = (test.duration_days - test.event_observed).to_numpy()
    median = test.median_survival_days.to_numpy()
    comparable = (test.event_observed.to_numpy()[:, None] == 1) & (
        sort_key[:, None] < sort_key
    )
    concordance = ((np.sign(median - median[:, None]) + 1) / 2)[comparable].mean()
    metrics = read_run_log(spark, str(tmp_path)).first().metrics
    assert 0.6 < concordance < 0.9
    assert metrics["test_concordance"] == pytest.approx(concordance)
    assert (metrics["n_train"], metrics["n_features"]) == (len(pdf) - len(test), 20)
    assert {"train_concordance", "aic", "test_auroc_30d", "test_auroc_180d"} <= set(
        metrics
    )


def test_what_if_profiles_can_be_overridden(spark, awkward_dir):
    profile = {"months": 3, "mou": 100, "custcare": 1}
    curves = survival.survival_what_if(
        spark, awkward_dir, profile_a=profile, profile_b=profile
    ).toPandas()
    assert (curves.churn_difference == 0).all()
    assert curves.median_a[0] == pytest.approx(
        np.exp(5.5 + 0.06 + 0.04 - 0.3) * np.log(2) ** (1 / 1.4)
    )
