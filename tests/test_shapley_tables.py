"""Shapley value lookup tables shared by groups of adjacent leaves."""

import itertools

import numpy as np
import pytest

from ebbwatch.models.explanations import _iter_leaf_groups, shapley_values
from ebbwatch.models.trees import ROOT, Node, TreeEnsemble


def coalition_value(tree, coalition, node_id=ROOT):
    node = tree[node_id]
    children = (2 * node_id, 2 * node_id + 1)
    if node.feature is None:
        return node.leaf
    if node.feature in coalition:
        return coalition_value(
            tree, coalition, children[coalition[node.feature] >= node.threshold]
        )
    return sum(
        tree[child].cover / node.cover * coalition_value(tree, coalition, child)
        for child in children
    )


def test_sixteen_leaves_share_three_lookup_tables_with_exact_shapley_values(spark):
    rng = np.random.default_rng(3)
    tree = {
        n: Node(None, None, float(rng.normal()), int(rng.integers(1, 50)))
        for n in range(16, 32)
    }
    for n in range(15, 0, -1):
        tree[n] = Node(
            "abc"[n % 3],
            float(rng.integers(1, 4)),
            None,
            tree[2 * n].cover + tree[2 * n + 1].cover,
        )
    assert len(list(_iter_leaf_groups(tree))) == 3

    df = spark.createDataFrame(
        list(itertools.product(range(4), repeat=3)), "a int, b int, c int"
    )
    actual = shapley_values(
        df.coalesce(1), TreeEnsemble(0.0, (tree,)), list("abc")
    ).collect()
    assert len(actual) == 3 * 4**3
    for row in actual:
        marginals = []
        for order in itertools.permutations("abc"):
            coalition = {name: row[name] for name in order[: order.index(row.feature)]}
            marginals.append(
                coalition_value(tree, coalition | {row.feature: row.feature_value})
                - coalition_value(tree, coalition)
            )
        assert row.contribution == pytest.approx(np.mean(marginals), abs=1e-12)
