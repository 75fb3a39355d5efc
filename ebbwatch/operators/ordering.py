"""Ordered computations over groups that are too large for one task.

A window partitioned by cohort or label would sort a whole group in a single
task. Instead, every row is assigned an order-preserving *range* ID. Windows are
then partitioned by group and range, and only per-range totals cross range
boundaries. The choice of boundaries affects load balance, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.session import ROWS_PER_RANGE, get_setting, get_parallelism
from ebbwatch.workspace import checkpointed

RANGE = "_range"

_RANGES_PER_SLOT = 4
_BASE_RANGE_LIMIT = 1_024
_HARD_RANGE_LIMIT = 65_536
# Small ranges tolerate skew. Once the range count hits its limit, ranges grow and get more samples.
_SAMPLES_PER_SMALL_RANGE = 4
_SAMPLES_PER_LARGE_RANGE = 16


def _get_max_ranges(spark: SparkSession) -> int:
    target_ranges = max(_RANGES_PER_SLOT * get_parallelism(spark), _BASE_RANGE_LIMIT)
    return min(target_ranges, _HARD_RANGE_LIMIT)


def _sample_range_boundaries(values_df: DataFrame) -> list[float]:
    """Estimate range boundaries in one sampling pass. The sample is shuffled so any prefix is uniform too."""
    spark = values_df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_SMALL_RANGE / get_setting(spark, ROWS_PER_RANGE))
    shuffled_df = values_df.sample(fraction, seed=0).withColumn("_lot", F.rand(1 << 32))
    shuffled_df = (
        shuffled_df.repartition("_lot").sortWithinPartitions("_lot").drop("_lot")
    )
    max_ranges = _get_max_ranges(spark)
    sample = sorted(
        row[0] for row in shuffled_df.take(_SAMPLES_PER_LARGE_RANGE * max_ranges)
    )
    step = max(_SAMPLES_PER_SMALL_RANGE, math.ceil(len(sample) / max_ranges))
    return sorted({-math.inf, 0.0, math.inf, *sample[step::step]})


def with_value_range(df: DataFrame, value_col: str) -> DataFrame:
    """Add a range ID by bucketing a non-null numeric column into ranges of similar row count.

    Equal values share a range, so aggregate by value before sorting within one.
    """
    # Adding zero normalises -0.0 to 0.0, which the binary search would treat as distinct.
    normalised_value = (F.col(value_col).cast("double") + 0.0).alias("_position")
    bucketizer = Bucketizer(
        splits=_sample_range_boundaries(df.select(normalised_value)),
        inputCol="_position",
        outputCol=RANGE,
    )
    bucketed_df = bucketizer.transform(df.select("*", normalised_value))
    # Make the column non-nullable, or joins would add null checks that repeat the binary search.
    return bucketed_df.select(
        *df.columns, F.coalesce(F.col(RANGE).cast("int"), F.lit(0)).alias(RANGE)
    )


def with_hash_range(df: DataFrame, hash_col: str) -> DataFrame:
    """Add a range ID from the leading bits of a uniform 64-bit hash, without scanning the data."""
    num_bits = (_get_max_ranges(df.sparkSession) - 1).bit_length()
    return df.withColumn(RANGE, F.shiftright(hash_col, 64 - num_bits).cast("int"))


def with_sorted_range(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a range ID for any sortable columns, such as strings, at the cost of a shuffle.

    Checkpointing fixes the range boundaries, which Spark would otherwise resample on every use.
    """
    return checkpointed(
        df.repartitionByRange(*order_cols).withColumn(RANGE, F.spark_partition_id())
    )


def with_running_totals(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive running total ``<weight>_through`` and the group total ``<weight>_total``.

    ``order_col`` must be unique within a group. The totals of earlier ranges are prepended
    to each range as a single offset row, so neither a join nor a broadcast is needed.
    """
    direction = F.desc if descending else F.asc
    range_window = Window.partitionBy(*keys).orderBy(direction(RANGE))
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, RANGE)
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            *keys,
            RANGE,
            *(
                (F.sum(weight).over(cumulative_window) - F.col(weight)).alias(weight)
                for weight in weight_cols
            ),
            *(
                F.sum(weight).over(group_window).alias(f"{weight}_total")
                for weight in weight_cols
            ),
            F.lit(True).alias("_carried"),
        )
    )
    within_range_window = (
        Window.partitionBy(RANGE, *keys)
        .orderBy(F.desc_nulls_last("_carried"), direction(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{weight}_through": F.sum(weight).over(within_range_window)
        for weight in weight_cols
    }
    group_totals = {
        f"{weight}_total": F.max(f"{weight}_total").over(within_range_window)
        for weight in weight_cols
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter(F.col("_carried").isNull())
        .drop("_carried")
    )


def with_search_position(
    df: DataFrame, sorted_array_col: str, value_col: str, max_length: int, name: str
) -> DataFrame:
    """Add the number of elements in an ascending array that are less than or equal to ``value_col``.

    The binary search is unrolled into projections, which keeps it within Spark's
    codegen. ``max_length`` is an upper bound on the array length.
    """
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        increment_expr = f"if(get(`{sorted_array_col}`, `{name}` + {step - 1}) <= `{value_col}`, {step}, 0)"
        df = df.withColumn(name, F.expr(f"`{name}` + {increment_expr}"))
    return df


def get_top_n(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_cols``, numbered from 1.

    Each task keeps only its local top rows, and the window processes at most ``limit`` rows.
    """
    top_df = df.orderBy(*order_cols).limit(limit)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce input partitions before sketching, since a single task merges all partial sketches."""
    return df.coalesce(get_parallelism(df.sparkSession))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
