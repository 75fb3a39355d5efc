"""Scoring with hundreds of trees."""

import numpy as np

from ebbwatch.models.calibration import PlattCurve
from ebbwatch.models.classifier import ChurnClassifier
from ebbwatch.models.linear import LinearModel
from ebbwatch.models.trees import Node, TreeEnsemble

STUMPS = tuple(
    {
        1: Node("mou", float(n), None, 2),
        2: Node(None, None, -0.01, 1),
        3: Node(None, None, 0.02, 1),
    }
    for n in range(300)
)
MODEL = ChurnClassifier(
    1, TreeEnsemble(0.5, STUMPS), PlattCurve(1.0, 0.0), LinearModel(0.0, {})
)
# Pairs of a ``mou`` value and the number of split thresholds it meets or exceeds.
STUMPS_REACHED_CASES = [
    (-1.0, 0),
    (None, 1),
    (float("nan"), 1),
    (7.0, 8),
    (7.5, 8),
    (float("inf"), 300),
]


def assert_scored_without_inlined_trees(scored_df, capsys):
    scored_df.explain()
    assert capsys.readouterr().out.count("-0.01") == 0
    pdf = scored_df.toPandas()
    np.testing.assert_allclose(
        pdf.raw_score, 1 / (1 + np.exp(2.5 - 0.03 * pdf.reached)), rtol=1e-12
    )


def test_large_ensemble_scores_without_codegen(spark, capsys):
    df = spark.createDataFrame(STUMPS_REACHED_CASES, "mou double, reached int")
    assert_scored_without_inlined_trees(MODEL.with_scores(df), capsys)
