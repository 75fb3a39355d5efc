"""Scoring with a stored model, and model explanations checked against brute-force reference implementations."""

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ebbwatch.models.classifier import ChurnClassifier
from ebbwatch.models.explanations import (
    expected_margin,
    permutation_drops,
    shapley_values,
)
from ebbwatch.plans import scoring
from ebbwatch.sources.tables import read_table
from tests.support import assert_same_rows, pairwise_auroc, replace_column, write_tables


@pytest.fixture(scope="module")
def ensemble(spark, awkward_dir):
    return ChurnClassifier.current(
        read_table(spark, awkward_dir, "classifier_models")
    ).ensemble


def coalition_value(ensemble, coalition):
    """Return the expected margin given the features in ``coalition``, weighting all other splits by cover."""

    def evaluate_node(tree, node_id):
        node = tree[node_id]
        if node.feature is None:
            return node.leaf
        if node.feature in coalition:
            return evaluate_node(
                tree, 2 * node_id + int(coalition[node.feature] >= node.threshold)
            )
        children = (2 * node_id, 2 * node_id + 1)
        return (
            sum(tree[child].cover * evaluate_node(tree, child) for child in children)
            / node.cover
        )

    return ensemble.base_margin + sum(evaluate_node(tree, 1) for tree in ensemble.trees)


def brute_force_shapley(ensemble, row):
    """Return each feature's mean marginal contribution over all feature orderings."""
    contributions = dict.fromkeys(row, 0.0)
    for order in itertools.permutations(row):
        values = [
            coalition_value(ensemble, {name: row[name] for name in order[:size]})
            for size in range(len(row) + 1)
        ]
        for name, marginal in zip(order, np.diff(values), strict=True):
            contributions[name] += marginal / math.factorial(len(row))
    return contributions


def test_importance_is_the_mean_absolute_shapley_value(
    spark, awkward, awkward_dir, ensemble
):
    rows = (
        awkward["subscribers"]
        .to_pandas()[ensemble.features]
        .fillna(0)
        .to_dict("records")
    )
    expected = (
        pd.DataFrame([brute_force_shapley(ensemble, row) for row in rows])
        .abs()
        .mean()
        .nlargest(3)
    )
    actual = (
        scoring.shapley_feature_importance(spark, awkward_dir, limit=3)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert actual.feature.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual.mean_abs_contribution, expected)


def test_top_risk_explanations_match_brute_force(spark, awkward, awkward_dir, ensemble):
    reference = (
        awkward["scored_cohorts"].to_pandas().query("cohort == 0").set_index("score_id")
    )
    features = reference[ensemble.features].fillna(0).to_dict("index")
    top_ids = sorted(
        features,
        key=lambda score_id: (-coalition_value(ensemble, features[score_id]), score_id),
    )[:200]
    actual = scoring.top_risk_explanations(spark, awkward_dir).collect()
    assert len(actual) == 200 * len(ensemble.features)
    for row in actual:
        contributions = brute_force_shapley(ensemble, features[row.score_id])
        ranked_features = sorted(
            contributions, key=lambda name: (-round(abs(contributions[name]), 12), name)
        )
        assert (top_ids[row.risk_rank - 1], ranked_features[row.feature_rank - 1]) == (
            row.score_id,
            row.feature,
        )
        assert row.feature_value == features[row.score_id][row.feature]
        assert row.contribution == pytest.approx(contributions[row.feature], abs=1e-12)
        assert row.base_value == pytest.approx(coalition_value(ensemble, {}))
        assert row.margin == pytest.approx(
            coalition_value(ensemble, features[row.score_id])
        )


def test_full_size_model_contributions_sum_to_margin(spark, sample_dir):
    model = ChurnClassifier.current(
        read_table(spark, sample_dir, "classifier_models")
    ).ensemble
    scored_df = model.with_margin(read_table(spark, sample_dir, "subscribers"))
    contributions = shapley_values(
        scored_df, model, ["customerid", "margin"]
    ).toPandas()
    totals = (
        contributions.groupby(["customerid", "margin"]).contribution.sum().reset_index()
    )
    np.testing.assert_allclose(
        totals.contribution + expected_margin(model), totals.margin, atol=1e-12
    )


def test_contributions_and_binned_summary_match_brute_force(
    spark, awkward, awkward_dir, ensemble, as_if_large
):
    features = (
        awkward["subscribers"]
        .to_pandas()
        .set_index("customerid")[ensemble.features]
        .fillna(0)
        .to_dict("index")
    )
    expected = pd.DataFrame(
        [
            (
                customer,
                name,
                float(row[name]),
                shapley,
                coalition_value(ensemble, {}),
                coalition_value(ensemble, row),
            )
            for customer, row in features.items()
            for name, shapley in brute_force_shapley(ensemble, row).items()
        ],
        columns=[
            "customerid",
            "feature",
            "feature_value",
            "contribution",
            "base_value",
            "margin",
        ],
    )
    assert_same_rows(
        scoring.subscriber_contributions(spark, awkward_dir).toArrow(),
        pa.Table.from_pandas(expected),
    )
    value_rank = (
        expected.groupby("feature").feature_value.rank(method="min").astype(int) - 1
    )
    binned = expected.assign(value_bin=10 * value_rank // len(features))
    summary = binned.groupby(["feature", "value_bin"], as_index=False).agg(
        n=("customerid", "size"),
        **{f"{stat}_value": ("feature_value", stat) for stat in ("min", "max")},
        **{
            f"{stat}_contribution": ("contribution", stat)
            for stat in ("mean", "min", "max")
        },
    )
    assert_same_rows(
        scoring.contribution_value_summary(spark, awkward_dir).toArrow(),
        pa.Table.from_pandas(summary),
    )


def test_model_without_splits_has_no_contributions(spark, awkward, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscribers=awkward["subscribers"],
        classifier_models=awkward["classifier_models"][1:],
    )
    assert scoring.subscriber_contributions(spark, data_dir).count() == 0
    assert scoring.contribution_value_summary(spark, data_dir).count() == 0


def test_binned_and_exact_permutation_drops_match_with_multiple_blocks(
    spark, ensemble, monkeypatch
):
    monkeypatch.setattr("ebbwatch.models.explanations._ROWS_PER_SHUFFLE_BLOCK", 500)
    df = spark.range(6_000).selectExpr(
        "id",
        "id % 4 AS custcare",
        "id % 997 AS mou",
        "id % 61 AS revenue",
        "0 AS eqpdays",
        "int(id % 4 >= 2) AS left",
    )
    binned, exact = (
        permutation_drops(df, ensemble, "left", "id", tolerance=tolerance)
        .toPandas()
        .set_index("feature")
        .sort_index()
        for tolerance in (5e-4, -1)
    )
    np.testing.assert_allclose(binned, exact, atol=5e-4)
    assert exact.shuffled_auroc["custcare"] == pytest.approx(0.5, abs=0.02)
    assert exact.auroc_drop["eqpdays"] == pytest.approx(0, abs=1e-12)


def test_permutation_importance_matches_mean_of_numpy_permutations(
    spark, awkward, ensemble, tmp_path
):
    rng = np.random.default_rng(0)
    features = awkward["subscribers"].to_pandas()[ensemble.features].fillna(0)

    def predict_margins(pdf):
        return np.array(
            [coalition_value(ensemble, row) for row in pdf.to_dict("records")]
        )

    labels = (
        predict_margins(features) + rng.normal(0, 0.3, len(features)) > 0.3
    ).astype(int)
    subscribers = replace_column(
        awkward["subscribers"], "days_to_churn", np.where(labels, 10, 500)
    )
    data_dir = write_tables(
        tmp_path,
        subscribers=subscribers,
        classifier_models=awkward["classifier_models"],
    )
    actual = (
        scoring.permutation_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    rerun = (
        scoring.permutation_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    pd.testing.assert_frame_equal(actual, rerun)
    assert actual.index.tolist() == ensemble.features
    assert actual.auroc_drop.idxmax() == "custcare"
    np.testing.assert_allclose(
        actual.base_auroc, pairwise_auroc(predict_margins(features), labels)
    )
    for col in ensemble.features:
        permutations = (
            features.assign(**{col: rng.permutation(features[col])}) for _ in range(60)
        )
        expected = np.mean(
            [
                pairwise_auroc(predict_margins(permuted), labels)
                for permuted in permutations
            ]
        )
        assert actual.shuffled_auroc[col] == pytest.approx(
            expected, abs=0.002 + 0.5 / np.bincount(labels).min() ** 0.5
        )


def test_rescoring_overwrites_only_the_requested_cohort(
    spark, awkward, awkward_dir, tmp_path
):
    scoring.cohort_batch_scoring(spark, awkward_dir, output_dir=f"{tmp_path}/out")
    new_models = replace_column(awkward["classifier_models"], "model_version", [9, 10])
    data_dir = write_tables(
        tmp_path / "data",
        scored_cohorts=awkward["scored_cohorts"],
        classifier_models=new_models,
    )
    stored = scoring.cohort_batch_scoring(
        spark, data_dir, output_dir=f"{tmp_path}/out", cohort=3
    ).toPandas()
    assert len(stored) == len(awkward["scored_cohorts"])
    assert (stored.model_version == np.where(stored.cohort == 3, 10, 9)).all()


def test_scoring_fails_on_missing_model_feature(spark, awkward, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **awkward | {"scored_cohorts": awkward["scored_cohorts"].drop_columns("mou")},
    )
    with pytest.raises(ValueError, match="absent: mou"):
        scoring.cohort_batch_scoring(spark, data_dir)
