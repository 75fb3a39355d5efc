"""Deterministic stratified splits, folds and samples with exact sizes.

Rows are ordered by a seeded hash of their unique id, so results are independent
of partitioning and row order, and stable across task retries. Only the boundary
hashes between buckets are looked up; the rows themselves are assigned within
their existing partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import indicator, int_divide
from ebbwatch.operators.joins import join_summary
from ebbwatch.operators.ordering import with_running_totals, with_hash_range
from ebbwatch.operators.quantiles import values_at_ranks

SEED = 42


def seeded_hash(id_col: str, salt: str, seed: int) -> Column:
    """Return a pseudo-random 64-bit hash per id; different salts give independent hashes."""
    return F.xxhash64(F.lit(salt), F.lit(seed), id_col)


def _with_stratum_boundaries(
    rows: DataFrame, stratum_col: str, row_hash: Column, sizes: Sequence[Column]
) -> DataFrame:
    """Add the stratum size ``_n`` and ``_borders``, its hashes at the one-based ranks in ``sizes``."""
    bucketed_df = with_hash_range(
        rows.select(stratum_col, row_hash.alias("value")), "value"
    )
    boundaries_df = values_at_ranks(
        bucketed_df, [stratum_col], F.array(*(size - 1 for size in sizes))
    )
    return join_summary(
        rows, boundaries_df.toDF(stratum_col, "_n", "_borders"), [stratum_col]
    )


def _with_stratified_bucket(
    rows: DataFrame,
    stratum_col: str,
    row_hash: Column,
    cumulative_sizes: Sequence[Column],
    name: str,
) -> DataFrame:
    bucket = sum(
        indicator(row_hash > F.col("_borders")[index])
        for index in range(len(cumulative_sizes))
    )
    return _with_stratum_boundaries(
        rows, stratum_col, row_hash, cumulative_sizes
    ).select(*rows.columns, bucket.alias(name))


def with_split(
    rows: DataFrame, label_col: str, id_col: str, seed: int = SEED
) -> DataFrame:
    """Add ``split``, stratified by label: 20% test, 20% calibration and 60% train."""
    test_size = int_divide(F.col("n") + 4, 5)
    calibration_size = int_divide(F.col("n") - test_size + 3, 4)
    split_df = _with_stratified_bucket(
        rows,
        label_col,
        seeded_hash(id_col, "split", seed),
        [test_size, test_size + calibration_size],
        "split",
    )
    return split_df.withColumn(
        "split", F.lit(["test", "calibration", "train"])[F.col("split")]
    )


def with_fold(
    rows: DataFrame, label_col: str, id_col: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, stratified by label; remainder rows go to the lowest-numbered folds."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    n = F.col("n")
    cumulative_sizes = [
        int_divide(n, folds) * i + F.least(n % folds, F.lit(i)) for i in range(1, folds)
    ]
    return _with_stratified_bucket(
        rows, label_col, seeded_hash(id_col, "fold", seed), cumulative_sizes, "fold"
    )


def sample_per_group(
    rows: DataFrame, group_col: str, id_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per group, adding ``draw_no`` and ``group_size``."""
    if size < 1:
        raise ValueError("A sample needs at least one row")
    row_hash = seeded_hash(id_col, "sample", seed)
    sample_rank = F.row_number().over(Window.partitionBy(group_col).orderBy(row_hash))
    return (
        _with_stratum_boundaries(
            rows, group_col, row_hash, [F.least(F.col("n"), F.lit(size))]
        )
        .filter(row_hash <= F.col("_borders")[0])
        .select(
            *rows.columns, sample_rank.alias("draw_no"), F.col("_n").alias("group_size")
        )
    )


def sample_per_class(
    rows: DataFrame, label_col: str, id_col: str, sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to ``sizes[0]`` negatives and ``sizes[1]`` positives."""
    row_hash = seeded_hash(id_col, "class sample", seed)
    with_boundaries_df = _with_stratum_boundaries(
        rows,
        label_col,
        row_hash,
        [F.least(F.col("n"), F.lit(list(sizes))[F.col(label_col)])],
    )
    return with_boundaries_df.filter(row_hash <= F.col("_borders")[0]).select(
        *rows.columns
    )


def with_shuffled_index(
    rows: DataFrame, id_col: str, name: str, seed: int = SEED
) -> DataFrame:
    """Add a contiguous zero-based row index in pseudo-random order."""
    hashed_df = rows.withColumns(
        {"_draw": seeded_hash(id_col, "index", seed), "_row": F.lit(1)}
    )
    indexed_df = with_running_totals(
        with_hash_range(hashed_df, "_draw"), [], "_draw", ["_row"]
    )
    return indexed_df.select(*rows.columns, (F.col("_row_through") - 1).alias(name))


def class_weights(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the count, share and class weights for each label column (``target``) and class.

    ``balanced_weight`` gives each class half of the total weight;
    ``boosting_weight`` keeps negatives at 1 and scales positives to the same total weight.
    """
    n = F.col("n")
    total = F.sum("n").over(Window.partitionBy("target"))
    return (
        rows.unpivot([], list(labels), "target", "class_value")
        .groupBy("target", "class_value")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "share": n / total,
                "balanced_weight": total / (2 * n),
                "boosting_weight": F.when(
                    F.col("class_value") == 1, (total - n) / n
                ).otherwise(1.0),
            }
        )
    )


def count_by_class(rows: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the counts of negative and positive rows."""
    return tuple(
        rows.agg(
            F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)
        ).first()
    )
