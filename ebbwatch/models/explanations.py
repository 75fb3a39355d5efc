"""Tree ensemble explanations: exact Shapley values and permutation importance."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import round_for_ranking
from ebbwatch.functions.features import feature, require_columns, select_features
from ebbwatch.models.trees import ROOT, Tree, TreeEnsemble, leaf_values
from ebbwatch.operators.customers import WATCH_LIST_SIZE, get_highest_risk
from ebbwatch.operators.joins import local_table, materialise_summary
from ebbwatch.operators.metrics import (
    compute_discrimination_metrics,
    compute_binned_auroc,
    select_scores,
)
from ebbwatch.operators.ordering import (
    with_running_totals,
    ensure_min_partitions,
    get_top_n,
    with_value_range,
)
from ebbwatch.operators.sampling import SEED, seeded_hash
from ebbwatch.session import get_parallelism
from ebbwatch.workspace import checkpointed

_ROWS_PER_SHUFFLE_BLOCK = 5_000
_MARGIN_CELLS = 16_384
_COMPARISONS_PER_TABLE = 6

# A leaf's condition on one feature: (inclusive lower bound, exclusive upper bound, cover fraction).
_Condition = tuple[float, float, float]
_Leaf = tuple[float, Mapping[str, _Condition]]
# A split comparison: (feature name, threshold).
_Comparison = tuple[str, float]


def _iter_leaves(
    tree: Tree, node_id: int = ROOT, path: Mapping[str, _Condition] | None = None
) -> Iterator[_Leaf]:
    node, path = tree[node_id], path or {}
    if node.feature is None:
        yield node.leaf, path
        return
    low, high, cover_fraction = path.get(node.feature, (-math.inf, math.inf, 1.0))
    child_bounds = ((low, min(high, node.threshold)), (max(low, node.threshold), high))
    for child_id, bounds in enumerate(child_bounds, start=2 * node_id):
        condition = (*bounds, cover_fraction * tree[child_id].cover / node.cover)
        yield from _iter_leaves(tree, child_id, {**path, node.feature: condition})


def _shapley_table(leaf_value: float, cover_fractions: np.ndarray) -> np.ndarray:
    """Compute a leaf's contribution to each feature on its path, for every combination of satisfied conditions.

    The leaf's expected output is its value times one factor per feature: a 0/1
    indicator of the condition if the feature is known, otherwise the cover fraction.
    The Shapley value of such a product is the integral of a polynomial (Owen,
    1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    satisfied = np.array(
        list(itertools.product((0.0, 1.0), repeat=len(cover_fractions)))
    )
    points, weights = np.polynomial.legendre.leggauss((len(cover_fractions) + 1) // 2)
    factors = cover_fractions + (points[:, None, None] + 1) / 2 * (
        satisfied - cover_fractions
    )
    other_factors = factors.prod(axis=2, keepdims=True) / factors
    return (
        leaf_value
        * (satisfied - cover_fractions)
        * np.tensordot(weights / 2, other_factors, axes=1)
    ).T.copy()


def expected_margin(ensemble: TreeEnsemble) -> float:
    """Return the Shapley base value: the base margin plus each tree's cover-weighted mean leaf value."""
    return ensemble.base_margin + sum(
        leaf_value * math.prod(cover_fraction for _, _, cover_fraction in path.values())
        for tree in ensemble.trees
        for leaf_value, path in _iter_leaves(tree)
    )


def _iter_leaf_groups(tree: Tree) -> Iterator[tuple[list[_Comparison], list[_Leaf]]]:
    """Yield groups of adjacent leaves, each with the small set of comparisons its conditions depend on."""
    group_splits, group = set(), []
    for leaf_value, path in _iter_leaves(tree):
        leaf_splits = {
            (name, bound)
            for name, (*bounds, _) in path.items()
            for bound in bounds
            if math.isfinite(bound)
        }
        if group and len(group_splits | leaf_splits) > max(
            _COMPARISONS_PER_TABLE, len(leaf_splits)
        ):
            yield sorted(group_splits), group
            group_splits, group = set(), []
        group_splits |= leaf_splits
        group.append((leaf_value, path))
    if group_splits:
        yield sorted(group_splits), group


def _group_tables(
    comparisons: Sequence[_Comparison], leaves: Sequence[_Leaf]
) -> dict[str, np.ndarray]:
    """Build per-feature lookup tables of summed leaf contributions, indexed by a bitmask of comparison results."""
    bits = dict(
        zip(
            comparisons,
            np.indices([2] * len(comparisons)).reshape(len(comparisons), -1),
            strict=True,
        )
    )
    tables = {}
    for leaf_value, path in leaves:
        path_mask = 0
        for name, (low, high, _) in path.items():
            path_mask = 2 * path_mask + bits.get((name, low), low < 0) * (
                1 - bits.get((name, high), high < 0)
            )
        leaf_table = _shapley_table(
            leaf_value,
            np.array([cover_fraction for _, _, cover_fraction in path.values()]),
        )
        for name, contributions in zip(path, leaf_table, strict=True):
            tables[name] = tables.get(
                name, np.zeros(1 << len(comparisons))
            ) + contributions.take(path_mask)
    return tables


def _contributions(ensemble: TreeEnsemble, inputs_col: str) -> Column:
    """Compute Shapley values for a feature array column, using lookup tables precomputed per leaf group."""
    feature_index = {name: index for index, name in enumerate(ensemble.features)}
    lookups = [
        (comparisons, _group_tables(comparisons, leaves))
        for tree in ensemble.trees
        for comparisons, leaves in _iter_leaf_groups(tree)
    ]

    @F.arrow_udf("array<double>")
    def look_up_contributions(batch: pa.Array) -> pa.Array:
        values = (
            batch.flatten().to_numpy().reshape(len(batch), len(feature_index)).T.copy()
        )
        totals = np.zeros_like(values)
        for comparisons, tables in lookups:
            bitmask = np.zeros(
                len(batch), dtype=np.min_scalar_type((1 << len(comparisons)) - 1)
            )
            for name, threshold in comparisons:
                bitmask += bitmask + (values[feature_index[name]] >= threshold).view(
                    np.uint8
                )
            bitmask = bitmask.astype(np.intp)
            for name, contributions in tables.items():
                totals[feature_index[name]] += contributions.take(bitmask)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(feature_index), totals.T.ravel()
        )

    return look_up_contributions(inputs_col)


def shapley_values(
    rows: DataFrame, ensemble: TreeEnsemble, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model feature, with its ``feature_value`` and exact ``contribution``.

    An input row's contributions plus :func:`expected_margin` sum to its margin.
    """
    require_columns(rows, ensemble.features, "the model")
    columns = set(rows.columns)
    inputs = F.array(*(feature(name, columns, fill=0) for name in ensemble.features))
    feature_names = F.lit(ensemble.features).cast("array<string>")
    return (
        rows.select(*keep_cols, inputs.cast("array<double>").alias("inputs"))
        .withColumn("contributions", _contributions(ensemble, "inputs"))
        .select("*", F.posexplode("inputs").alias("index", "feature_value"))
        .select(
            *keep_cols,
            feature_names[F.col("index")].alias("feature"),
            "feature_value",
            F.expr("contributions[index] AS contribution"),
        )
    )


def shapley_importance(
    rows: DataFrame, ensemble: TreeEnsemble, limit: int = 15
) -> DataFrame:
    """Return the top ``limit`` features by mean absolute contribution over all rows."""
    importance_df = (
        shapley_values(ensure_min_partitions(rows), ensemble, [])
        .groupBy("feature")
        .agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    )
    order_by = [_abs_contribution_desc("mean_abs_contribution"), "feature"]
    return get_top_n(importance_df, order_by, limit, "importance_rank")


def contributions_by_value(
    rows: DataFrame, ensemble: TreeEnsemble, n_bins: int = 10
) -> DataFrame:
    """Return the value range and the mean, min and max contribution per feature and ``value_bin``.

    Bins are approximately equal-frequency and ordered by ascending value; tied values share a bin.
    """
    value_stats_df = checkpointed(
        shapley_values(ensure_min_partitions(rows), ensemble, [])
        .groupBy("feature", "feature_value")
        .agg(
            F.count("*").alias("n"),
            F.sum("contribution").alias("total"),
            F.min("contribution").alias("lowest"),
            F.max("contribution").alias("highest"),
        )
    )
    ranked_df = with_running_totals(
        with_value_range(value_stats_df, "feature_value"),
        ["feature"],
        "feature_value",
        ["n"],
    )
    return ranked_df.groupBy(
        "feature", F.expr(f"int({n_bins} * (n_through - n) div n_total) AS value_bin")
    ).agg(
        F.sum("n").alias("n"),
        F.min("feature_value").alias("min_value"),
        F.max("feature_value").alias("max_value"),
        (F.sum("total") / F.sum("n")).alias("mean_contribution"),
        F.min("lowest").alias("min_contribution"),
        F.max("highest").alias("max_contribution"),
    )


def explain_highest_risk(
    rows: DataFrame, ensemble: TreeEnsemble, limit: int = WATCH_LIST_SIZE
) -> DataFrame:
    """Return the top feature contributions for each of the ``limit`` rows with the highest margins."""
    return explain_ranked(
        get_highest_risk(ensemble.with_margin(rows), limit, by="margin").drop("margin"),
        ensemble,
    )


def explain_ranked(
    ranked: DataFrame, ensemble: TreeEnsemble, features: int = 12
) -> DataFrame:
    """Return the margin and top feature contributions for each row of a small DataFrame with a ``risk_rank``."""
    scored_df = materialise_summary(ensemble.with_margin(ranked))
    rank_window = Window.partitionBy("risk_rank").orderBy(
        _abs_contribution_desc("contribution"), "feature"
    )
    return (
        shapley_values(
            scored_df.coalesce(1),
            ensemble,
            ["score_id", "customerid", "risk_rank", "margin"],
        )
        .withColumn("feature_rank", F.row_number().over(rank_window))
        .where(F.col("feature_rank") <= features)
        .select(
            "score_id",
            "feature",
            "customerid",
            "risk_rank",
            "feature_rank",
            "feature_value",
            "contribution",
            F.lit(expected_margin(ensemble)).alias("base_value"),
            "margin",
        )
    )


def _abs_contribution_desc(contribution_col: str) -> Column:
    return round_for_ranking(F.abs(contribution_col)).desc()


def _permuted_margins(
    labelled_df: DataFrame,
    ensemble: TreeEnsemble,
    label_col: str,
    id_col: str,
    n_repeats: int,
    seed: int,
) -> DataFrame:
    """Compute each row's margin in every ``trial``, permuting each feature ``n_repeats`` times.

    Rows are hashed into random blocks and permuted within each block, so every
    row receives the value of a random row with only one Spark shuffle.
    Only the trees that use the permuted feature are re-evaluated.
    """
    features = ensemble.features
    trees = ensemble.trees

    def score_permutations(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("order")
        rng = np.random.default_rng([seed, int(block_pdf.block.iloc[0])])
        values = {name: block_pdf[name].to_numpy() for name in features}
        tree_outputs = [leaf_values(tree, values) for tree in trees]
        margins = []
        for name in features:
            uses_feature = [
                any(node.feature == name for node in tree.values()) for tree in trees
            ]
            unchanged_margin = sum(
                output
                for output, used in zip(tree_outputs, uses_feature, strict=True)
                if not used
            )
            for _ in range(n_repeats):
                permuted = {**values, name: rng.permutation(values[name])}
                recomputed_margin = sum(
                    leaf_values(tree, permuted)
                    for tree in itertools.compress(trees, uses_feature)
                )
                margins.append(unchanged_margin + recomputed_margin)
        return pd.DataFrame(
            {
                "trial": np.repeat(
                    np.arange(len(margins), dtype=np.int32), len(block_pdf)
                ),
                "score": np.concatenate(margins),
                "label": np.tile(block_pdf[label_col].to_numpy(), len(margins)),
            }
        )

    n_blocks = max(labelled_df.count() // _ROWS_PER_SHUFFLE_BLOCK, 1)
    return (
        select_features(labelled_df, [id_col, label_col], features, fill=0)
        .withColumn("order", seeded_hash(id_col, "permutation", seed))
        .withColumn("block", F.pmod("order", F.lit(n_blocks)))
        .repartition(
            2 * min(get_parallelism(labelled_df.sparkSession), n_blocks), "block"
        )
        .groupBy("block")
        .applyInPandas(score_permutations, "trial int, score double, label int")
    )


def permutation_drops(
    labelled_df: DataFrame,
    ensemble: TreeEnsemble,
    label_col: str,
    id_col: str,
    n_repeats: int = 5,
    seed: int = SEED,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Compute permutation importance per feature: the exact baseline AUROC minus the mean permuted AUROC.

    The trials have many times more rows than the input, so their margins are pre-aggregated
    into fine bins within each partition. The exact, sort-based AUROC is used only if the
    binning error bound exceeds ``tolerance``. The result is empty unless both classes are present.
    """
    spark = labelled_df.sparkSession
    margins_df = checkpointed(
        select_scores(ensemble.with_margin(labelled_df), [], "margin", label_col)
    )
    base_auroc = compute_discrimination_metrics(margins_df, []).first().auroc
    schema = (
        "feature string, base_auroc double, shuffled_auroc double, auroc_drop double"
    )
    if base_auroc is None or not ensemble.features:
        return local_table(spark, [], schema)

    trials_df = _permuted_margins(
        labelled_df, ensemble, label_col, id_col, n_repeats, seed
    )
    margin_range = sum(
        np.ptp([leaf_value for leaf_value, _ in _iter_leaves(tree)])
        for tree in ensemble.trees
    )
    auroc_df = materialise_summary(
        compute_binned_auroc(
            trials_df, ["trial"], float(margin_range or 1) / _MARGIN_CELLS
        )
    )
    if not auroc_df.where(F.col("error_bound") > tolerance).isEmpty():
        auroc_df = compute_discrimination_metrics(checkpointed(trials_df), ["trial"])
    permuted_feature = F.lit(ensemble.features)[F.expr(f"int(trial div {n_repeats})")]
    return auroc_df.groupBy(permuted_feature.alias("feature")).agg(
        F.lit(base_auroc).alias("base_auroc"),
        F.avg("auroc").alias("shuffled_auroc"),
        (base_auroc - F.avg("auroc")).alias("auroc_drop"),
    )
