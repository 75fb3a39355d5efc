"""Physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest

from ebbwatch.cli import find_jobs
from ebbwatch.models.classifier import ChurnClassifier
from ebbwatch.sources.tables import read_table
from tests.support import settings

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+(?: parquet)?)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["feature_ks_test", "model_comparison", "precision_recall_points", "roc_points"],
)
def test_plan_has_single_scan_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, plan_of, name
):
    plan_operators = operators(plan_of(JOBS[name](spark, sample_dir)))
    assert plan_operators.count("Scan parquet") == 1
    assert not [
        operator
        for operator in plan_operators
        if re.search("Python|Cartesian|NestedLoop", operator)
    ]


@pytest.mark.parametrize(
    "name",
    ["stratified_folds", "winsorized_features", "survival_horizon_probabilities"],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, plan_of, name):
    assert "Exchange" not in operators(plan_of(JOBS[name](spark, sample_dir)))


def test_tree_scoring_is_a_projection(spark, sample_dir, plan_of):
    classifier = ChurnClassifier.current(
        read_table(spark, sample_dir, "classifier_models")
    )
    plan = plan_of(
        classifier.with_scores(read_table(spark, sample_dir, "scored_cohorts"))
    )
    assert set(operators(plan)) == {"Scan parquet", "ColumnarToRow", "Project"}


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    top_risk_plan = plan_of(JOBS["top_risk_customers"](spark, sample_dir))
    assert "EqualTo(cohort,0)" in top_risk_plan
    assert "TakeOrderedAndProject" in operators(top_risk_plan)
    assert "ReadSchema: struct<cohort:int,churn_score:double>" in plan_of(
        JOBS["score_psi"](spark, sample_dir)
    )


def test_low_cardinality_groups_are_limited_before_shuffle(spark, sample_dir, plan_of):
    assert (
        operators(plan_of(JOBS["signal_shares_by_churn"](spark, sample_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_scenario_rescoring_does_not_shuffle_by_customer(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["scenario_rescoring"](spark, sample_dir))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["level"]
