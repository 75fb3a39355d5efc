"""Exact order statistics using a selection algorithm.

Spark's ``percentile`` collects all distinct values of a group in one task. Here
a first pass counts the rows per value range to find the few ranges that contain
the target ranks; only their distinct values are shuffled and sorted.
Inputs must have non-null key columns and a non-null ``value``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.features import select_features
from ebbwatch.operators.joins import join_summary, materialise_summary
from ebbwatch.operators.ordering import RANGE, with_value_range

# For each pass, the number of low-order bits of a double that may differ within one range.
_UNRESOLVED_BITS_PER_PASS = (48, 36, 24, 12, 0)


def values_at_ranks(
    bucketed_df: DataFrame, keys: Sequence[str], ranks: Column
) -> DataFrame:
    """Return each group's size ``n`` and the array ``picked`` of values at the given ranks.

    ``ranks`` is an array expression over the column ``n``; ranks are zero-based,
    refer to the values in ascending order and must be less than ``n``.
    """
    group_window = Window.partitionBy(*keys)
    count = F.col("count")
    slots = F.transform(
        ranks,
        lambda rank, slot: F.struct(
            slot.alias("slot"), (rank - F.col("start")).alias("offset")
        ),
    )
    target_ranges_df = materialise_summary(
        bucketed_df.groupBy(*keys, RANGE)
        .count()
        .withColumns(
            {
                "start": F.sum(count).over(group_window.orderBy(RANGE)) - count,
                "n": F.sum(count).over(group_window),
            }
        )
        .withColumn(
            "slots", F.filter(slots, lambda slot: slot.offset.between(0, count - 1))
        )
        .where(F.size("slots") > 0)
        .select(RANGE, *keys, "n", "slots")
    )
    return (
        join_summary(bucketed_df, target_ranges_df, [RANGE, *keys])
        .groupBy(RANGE, *keys, "value")
        .count()
        .withColumn(
            "through",
            F.sum(count).over(Window.partitionBy(RANGE, *keys).orderBy("value")),
        )
        .join(target_ranges_df, [RANGE, *keys])
        .select("*", F.inline("slots"))
        .where("offset >= through - count AND offset < through")
        .groupBy(*keys, "n")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "value")))["value"].alias(
                "picked"
            )
        )
    )


def build_interpolation_exprs(
    percents: Sequence[float], count_col: str = "n", values_col: str = "picked"
) -> tuple[list[str], Column]:
    """Return SQL expressions for the required ranks and a column of the interpolated percentiles.

    ``count_col`` holds the number of values and ``values_col`` the values at those ranks.
    Positions use integer arithmetic, so a percentile that falls on a value has no rounding error.
    """
    ranks, percentiles = [], []
    for index, percent in enumerate(percents):
        quantile = Fraction(str(percent)) / 100
        if not 0 <= quantile <= 1:
            raise ValueError(
                f"A percentile must lie between 0 and 100, not at {percent}"
            )
        numerator = f"(({count_col} - 1) * {quantile.numerator})"
        denominator = quantile.denominator
        ranks += [
            f"{numerator} div {denominator}",
            f"({numerator} + {denominator - 1}) div {denominator}",
        ]
        low = f"{values_col}[{2 * index}]"
        high = f"{values_col}[{2 * index + 1}]"
        percentiles.append(
            f"{low} + ({high} - {low}) * ({numerator} % {denominator} / {denominator})"
        )
    return ranks, F.expr(f"array({', '.join(percentiles)})")


def exact_percentiles(
    values_df: DataFrame, keys: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Return each group's size ``n`` and an array of its linearly interpolated ``percentiles``."""
    ranks, percentiles = build_interpolation_exprs(percents)
    bucketed_df = with_value_range(values_df.select(*keys, "value"), "value")
    order_stats_df = values_at_ranks(
        bucketed_df, keys, F.expr(f"array({', '.join(ranks)})")
    )
    return order_stats_df.select(*keys, "n", percentiles.alias("percentiles"))


def exact_percentile(
    values_df: DataFrame, keys: Sequence[str], percent: float, name: str
) -> DataFrame:
    """Return one interpolated percentile per group in the column ``name``."""
    percentiles_df = exact_percentiles(values_df, keys, [percent])
    return percentiles_df.select(*keys, F.col("percentiles")[0].alias(name))


def percentile_by_feature(values_df: DataFrame, percent: float) -> dict[str, float]:
    """Collect one percentile per non-empty feature, for use as a literal in a query plan."""
    return dict(
        exact_percentile(values_df, ["feature"], percent, "percentile").collect()
    )


def _count_by_range(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]], unresolved_bits: int
) -> DataFrame:
    """Return the count ``n``, ``low`` and ``high`` of the values within ``bounds``, per feature and range."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_stats = []
            for index, (low, high) in enumerate(bounds.values()):
                values = batch[index].to_numpy(zero_copy_only=False)
                # Add zero to normalise -0.0 to 0.0, since their bit patterns differ.
                values = np.sort(values[(values >= low) & (values <= high)] + 0.0)
                ranges, starts, counts = np.unique(
                    values.view(np.int64) >> unresolved_bits,
                    return_index=True,
                    return_counts=True,
                )
                feature_stats.append(
                    (
                        np.full_like(counts, index),
                        ranges,
                        counts,
                        values[starts],
                        values[starts + counts - 1],
                    )
                )
            columns = [
                np.concatenate(column) for column in zip(*feature_stats, strict=True)
            ]
            yield pa.record_batch(columns, ["feature", RANGE, "n", "low", "high"])

    return (
        select_features(df, [], bounds)
        .mapInArrow(
            aggregate_batches,
            f"feature long, {RANGE} long, n long, low double, high double",
        )
        .groupBy("feature", RANGE)
        .agg(
            F.sum("n").alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def feature_medians(df: DataFrame, feature_names: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each stored or derived feature's finite values, if it has any.

    Uses radix selection without unpivoting the table. Each pass counts values by their leading bits, and the
    next refines only the ranges containing the middle ranks, until each holds one distinct value. This usually
    takes two or three passes, and the number of ranges is bounded regardless of the row count.
    """
    bounds = dict.fromkeys(feature_names, (-sys.float_info.max, sys.float_info.max))
    ranks = {}
    medians = {}
    for unresolved_bits in _UNRESOLVED_BITS_PER_PASS:
        if not bounds:
            break
        counts_pdf = _count_by_range(df, bounds, unresolved_bits).toArrow().to_pandas()
        pending_features, bounds = list(bounds), {}
        for index, ranges in counts_pdf.sort_values("low").groupby("feature"):
            name = pending_features[index]
            starts = np.append(0, ranges.n.cumsum())
            median_ranks = ranks.get(name, np.array([starts[-1] - 1, starts[-1]]) // 2)
            range_indices = np.searchsorted(starts, median_ranks, "right") - 1
            lows = ranges.low.iloc[range_indices].tolist()
            highs = ranges.high.iloc[range_indices].tolist()
            if lows == highs:
                medians[name] = lows[0] + (lows[1] - lows[0]) / 2
            else:
                bounds[name], ranks[name] = (lows[0], highs[1]), median_ranks - starts[
                    range_indices[0]
                ]
    return medians


def cap_at_percentile(
    values_df: DataFrame, keys: Sequence[str], percent: float
) -> DataFrame:
    """Cap each ``value`` at the given percentile of its group."""
    caps_df = exact_percentile(values_df, keys, percent, "cap")
    return (
        join_summary(values_df, caps_df, keys)
        .withColumn("value", F.least("value", "cap"))
        .drop("cap")
    )
