"""Serialisable boosted tree ensembles, scored with a SQL expression or a vectorised UDF."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.functions.features import feature, require_columns

ROOT = 1
NODE_SCHEMA = (
    "tree int, node int, feature string, threshold double, leaf double, cover bigint"
)


class Node(NamedTuple):
    """A split, or a leaf if it has no feature. ``cover`` counts the training rows that reached it."""

    feature: str | None
    threshold: float | None
    leaf: float | None
    cover: int


Tree = dict[int, Node]


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble whose base margin and leaf values sum to the log-odds of churn.

    At node k, values below the threshold go to the left child 2k and all others
    to the right child 2k + 1. Missing values are treated as 0.
    """

    base_margin: float
    trees: tuple[Tree, ...]

    @classmethod
    def from_nodes(cls, base_margin: float, nodes: Iterable[Row]) -> TreeEnsemble:
        """Build the ensemble from a saved model's flat node list."""
        trees: dict[int, Tree] = {}
        for row in nodes:
            node = Node(row.feature, row.threshold, row.leaf, row.cover)
            trees.setdefault(row.tree, {})[row.node] = node
        return cls(base_margin, tuple(trees[tree_id] for tree_id in sorted(trees)))

    def to_nodes(self) -> list[tuple]:
        """Serialise the trees to the flat node list read by :meth:`from_nodes`."""
        return [
            (tree_id, node_id, *node)
            for tree_id, tree in enumerate(self.trees)
            for node_id, node in sorted(tree.items())
        ]

    @property
    def features(self) -> list[str]:
        """The features that any tree splits on, in alphabetical order."""
        return sorted(
            {node.feature for tree in self.trees for node in tree.values()} - {None}
        )

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` to a batch or streaming DataFrame, entirely in the JVM and without a shuffle."""
        require_columns(df, self.features, "the model")
        columns = set(df.columns)
        aliases = {name: f"_input{index}" for index, name in enumerate(self.features)}
        prepared_df = df.select(
            "*",
            *(feature(name, columns, fill=0).alias(aliases[name]) for name in aliases),
        )
        # Whole-stage code generation would put all trees into one method, too large for the JIT
        # compiler and seven times slower. Any higher-order function disables it for this
        # projection only, so Spark generates a small method per tree instead.
        base_sql = f"transform(array({self.base_margin!r}D), value -> value)[0]"
        margin_sql = _sum_sql(
            [base_sql, *(_tree_sql(tree, ROOT, aliases) for tree in self.trees)]
        )
        return prepared_df.select(*df.columns, F.expr(margin_sql).alias("margin"))

    def batched_margin(self, df: DataFrame) -> Column:
        """Compute the margin with NumPy in an Arrow UDF.

        This keeps hundreds of trees out of the query plan and the generated code.
        """
        feature_names = self.features
        columns = set(df.columns)
        require_columns(df, feature_names, "the model")
        if not feature_names:
            return F.lit(self.base_margin + sum(tree[ROOT].leaf for tree in self.trees))

        @F.arrow_udf("double")
        def margin(*inputs: pa.Array) -> pa.Array:
            feature_values = {
                name: column.to_numpy()
                for name, column in zip(feature_names, inputs, strict=True)
            }
            return pa.array(
                sum(
                    (leaf_values(tree, feature_values) for tree in self.trees),
                    self.base_margin,
                )
            )

        return margin(*(feature(name, columns, fill=0) for name in feature_names))


def leaf_values(tree: Tree, feature_values: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return each row's leaf value, using branchless arithmetic to select the leaf index."""
    leaves = []
    index_type = np.min_scalar_type(len(tree)).type

    def compute_leaf_indices(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.feature is None:
            leaves.append(node.leaf)
            return index_type(len(leaves) - 1)
        left = compute_leaf_indices(2 * node_id)
        right = compute_leaf_indices(2 * node_id + 1)
        return right ^ (feature_values[node.feature] < node.threshold).view(
            np.uint8
        ) * (left ^ right)

    leaf_indices = compute_leaf_indices(ROOT)
    return np.take(leaves, leaf_indices)


def _tree_sql(tree: Tree, node_id: int, aliases: dict[str, str]) -> str:
    node = tree[node_id]
    if node.feature is None:
        return f"{node.leaf!r}D"
    left, right = (_tree_sql(tree, 2 * node_id + offset, aliases) for offset in (0, 1))
    return f"if({aliases[node.feature]} < {node.threshold!r}D, {left}, {right})"


def _sum_sql(terms: list[str]) -> str:
    """Build a balanced SQL sum, as chaining hundreds of additions would nest too deeply for the analyser."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})"
