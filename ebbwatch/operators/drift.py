"""Distribution drift of every cohort against the reference cohort.

Inputs are long-format DataFrames with ``cohort``, a non-null ``value`` and key
columns such as ``feature`` or ``area``. Each key has its own reference
distribution, and all keys and cohorts are measured in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.calendar import is_reference
from ebbwatch.functions.statistics import (
    chi_squared_p_value,
    floored_share,
    ks_p_value,
    psi,
)
from ebbwatch.operators.joins import join_summary, materialise_summary
from ebbwatch.operators.ordering import (
    RANGE,
    coalesce_for_sketch,
    with_search_position,
    with_value_range,
)
from ebbwatch.operators.quantiles import exact_percentiles

BINS = 10
_EDGE_MARGIN = 1e-8
_GRID_STEPS = 250
_SKETCH_ACCURACY = 2_000


def _pad_outer_edges(deciles: Sequence[Column]) -> Column:
    return F.array(
        deciles[0] - _EDGE_MARGIN, *deciles[1:-1], deciles[-1] + _EDGE_MARGIN
    )


def decile_edges(reference_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the eleven ``edges`` of the reference's ten equal-frequency bins per key."""
    deciles = exact_percentiles(reference_df, keys, range(0, 101, 100 // BINS))
    edges = _pad_outer_edges([F.col("percentiles")[index] for index in range(BINS + 1)])
    return materialise_summary(deciles.select(*keys, edges.alias("edges")))


def counts_below_edges(weight: str = "1L") -> Column:
    """Return an aggregate that counts the values below each of the ``edges``; the last edge is inclusive.

    Adjacent differences give the bin counts. Values outside the edges fall
    in no bin, and duplicate edges produce empty bins.
    """
    conditions = [f"value < edges[{index}]" for index in range(BINS)] + [
        f"value <= edges[{BINS}]"
    ]
    return F.expr(
        f"array({', '.join(f'sum(if({condition}, {weight}, 0L))' for condition in conditions)})"
    )


def bin_counts(cumulative_counts: Column | str) -> Column:
    """Convert the cumulative counts from :func:`counts_below_edges` into the ten bin counts."""
    return F.zip_with(
        F.slice(cumulative_counts, 2, BINS),
        F.slice(cumulative_counts, 1, BINS),
        lambda a, b: a - b,
    )


def _get_reference_value(value: Column, keys: Sequence[str]) -> Column:
    return F.max(F.when(is_reference(), value)).over(Window.partitionBy(*keys))


def _with_psi(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    psi_expr = psi(
        bin_counts("below"),
        F.col("n"),
        bin_counts("reference_below"),
        F.col("n_reference"),
    )
    return binned_df.withColumns(
        {
            "n_reference": _get_reference_value(F.col("n"), keys),
            "reference_below": _get_reference_value(F.col("below"), keys),
        }
    ).withColumn("psi", psi_expr)


def bin_totals(
    values: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    groups: Sequence[str] = ("cohort",),
) -> DataFrame:
    """Compute ``n``, the counts ``below`` each edge and a bitmap of used hash ``slots`` per key and group.

    Totals from separate batches can be merged with :func:`merge_totals`.
    """
    return (
        join_summary(values, edges, keys)
        .groupBy(*keys, *groups)
        .agg(
            F.count("*").alias("n"),
            counts_below_edges().alias("below"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(value + 0D), 64))) AS slots"),
        )
    )


def sum_cumulative_counts(counts_column: str) -> Column:
    """Return an aggregate that sums :func:`counts_below_edges` arrays element-wise."""
    return F.array(*(F.sum(F.col(counts_column)[index]) for index in range(BINS + 1)))


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows of :func:`bin_totals` that belong to the same key and cohort."""
    return totals.groupBy(*keys, "cohort").agg(
        F.sum("n").alias("n"),
        sum_cumulative_counts("below").alias("below"),
        F.bit_or("slots").alias("slots"),
    )


def with_stability_metrics(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_reference`` and ``psi`` to the :func:`bin_totals` of the reference and other cohorts.

    Also adds two guaranteed lower bounds: ``ks_at_least``, the
    Kolmogorov-Smirnov distance evaluated only at the bin edges, and
    ``reference_values_at_least``, the reference's distinct count as measured
    by how many of the 64 hash slots it occupies.
    """
    cdf_diffs = F.zip_with(
        "below",
        "reference_below",
        lambda a, b: F.abs(a / F.col("n") - b / F.col("n_reference")),
    )
    cardinality_df = totals.withColumn(
        "reference_values_at_least", _get_reference_value(F.bit_count("slots"), keys)
    )
    return (
        _with_psi(cardinality_df, keys)
        .withColumn("ks_at_least", F.array_max(cdf_diffs))
        .drop("slots")
    )


def stability(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bin values by the reference deciles and apply :func:`with_stability_metrics` per key and cohort."""
    edges = decile_edges(values.filter(is_reference()), keys)
    return with_stability_metrics(bin_totals(values, edges, keys), keys)


def bin_profile(reference_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the reference's bin edges, counts and shares, with one row per key and bin."""
    edges = decile_edges(reference_df, keys)
    return (
        join_summary(bin_totals(reference_df, edges, keys, groups=[]), edges, keys)
        .select(
            *keys,
            "edges",
            "n",
            F.posexplode(bin_counts("below")).alias("bin", "bin_count"),
        )
        .select(
            *keys,
            "bin",
            F.expr("edges[bin] AS lower_edge"),
            F.expr("edges[bin + 1] AS upper_edge"),
            "bin_count",
            "n",
            floored_share(F.col("bin_count"), F.col("n")).alias("expected_share"),
        )
    )


def pack_profile(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a :func:`bin_profile` into ``edges``, ``reference_bins`` and ``n_reference`` per key."""
    bins = F.sort_array(
        F.collect_list(F.struct("bin", "lower_edge", "upper_edge", "bin_count"))
    )
    return (
        profile.groupBy(*keys, F.col("n").alias("n_reference"))
        .agg(bins.alias("bins"))
        .selectExpr(
            *keys,
            "array_prepend(bins.upper_edge, bins[0].lower_edge) AS edges",
            "bins.bin_count AS reference_bins",
            "n_reference",
        )
    )


def psi_against_profile(
    values: DataFrame, profile: DataFrame, keys: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and ``psi`` per key and group, using a saved profile instead of the reference rows."""
    packed_profile = materialise_summary(pack_profile(profile, keys))
    counts = bin_totals(values, packed_profile, keys, groups)
    psi_expr = psi(
        bin_counts("below"), F.col("n"), F.col("reference_bins"), F.col("n_reference")
    )
    return join_summary(counts, packed_profile, keys).select(
        *groups, *keys, "n", psi_expr.alias("psi")
    )


def _align_distributions(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return cohort and reference counts, with running totals, per key, cohort and distinct value.

    Each value range starts with one offset row per cohort holding the counts of all
    lower ranges, so a single shuffle by range covers the reference and every cohort.
    """
    counts = (
        with_value_range(values.select(*keys, "cohort", "value"), "value")
        .groupBy(*keys, RANGE, "cohort", "value")
        .agg(F.count("*").alias("own"))
        .withColumn("ref", F.when(is_reference(), F.col("own")).otherwise(0))
    )
    key_window = Window.partitionBy(*keys)
    cohort_window = Window.partitionBy(*keys, "cohort")
    lower_ranges_window = key_window.orderBy(RANGE).rangeBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = (
        counts.groupBy(*keys, RANGE, "cohort")
        .agg(
            F.sum("own").alias("own"),
            F.sum("ref").alias("ref"),
            F.expr("count_if(ref > 0) k"),
        )
        .withColumns(
            {
                "ref_before": F.coalesce(
                    F.sum("ref").over(lower_ranges_window), F.lit(0)
                ),
                "n_reference": F.sum("ref").over(key_window),
                "reference_values": F.sum("k").over(key_window),
            }
        )
        .withColumns(
            {
                "own": F.sum("own").over(cohort_window.orderBy(RANGE)) - F.col("own"),
                "n": F.sum("own").over(cohort_window),
            }
        )
        .drop("ref", "k")
    )
    range_window = Window.partitionBy(RANGE, *keys).orderBy(F.asc_nulls_first("value"))
    range_cohort_window = (
        Window.partitionBy(RANGE, *keys, "cohort")
        .orderBy(F.asc_nulls_first("value"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_columns = ("n", "n_reference", "reference_values")
    return (
        counts.unionByName(range_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "ref_through": F.sum("ref").over(range_window),
                "ref": F.sum("ref").over(
                    range_window.rangeBetween(Window.currentRow, Window.currentRow)
                ),
            }
        )
        .withColumns(
            {
                "own_through": F.sum("own").over(range_cohort_window),
                "ref_through": F.col("ref_through")
                + F.max("ref_before").over(range_cohort_window),
                **{
                    name: F.max(name).over(range_cohort_window)
                    for name in total_columns
                },
            }
        )
        .filter(F.col("value").isNotNull())
    )


def two_sample_tests(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run exact Kolmogorov-Smirnov and chi-squared homogeneity tests per key and cohort.

    Both need only the cohort's distinct values: the KS distance peaks at or
    just before one of them, and values found only in the reference contribute
    to the chi-squared sum through their total count.
    """
    n = F.col("n").cast("double")
    m = F.col("n_reference").cast("double")
    cohort_count = F.col("own")
    ref_count = F.col("ref")
    cdf_diff = F.col("own_through") / n - F.col("ref_through") / m
    cdf_diff_before = (F.col("own_through") - cohort_count) / n - (
        F.col("ref_through") - ref_count
    ) / m
    scaled_deviation = F.abs(cohort_count * m - ref_count * n)
    stats_df = (
        _align_distributions(values, keys)
        .filter(F.col("n_reference") > 0)
        .groupBy(*keys, "cohort", "n", "n_reference", "reference_values")
        .agg(
            F.max(F.greatest(F.abs(cdf_diff), F.abs(cdf_diff_before))).alias(
                "ks_statistic"
            ),
            F.sum(
                scaled_deviation
                * scaled_deviation
                / (n * m * (cohort_count + ref_count))
            ).alias("own_terms"),
            F.sum(ref_count).alias("ref_shared"),
            F.max(scaled_deviation / (n + m)).alias("deviation"),
            (F.col("reference_values") + F.count_if(ref_count == 0) - 1).alias("dof"),
        )
    )
    uncorrected_chi2 = F.col("own_terms") + (m - F.col("ref_shared")) * n / m
    # All cells of a 2x2 contingency table deviate equally, so Yates' correction is a single factor.
    yates_factor = F.when(
        F.col("deviation") > 0.5, F.pow(1 - 0.5 / F.col("deviation"), 2)
    ).otherwise(0.0)
    return (
        stats_df.withColumn(
            "chi2_statistic",
            uncorrected_chi2 * F.when(F.col("dof") == 1, yates_factor).otherwise(1.0),
        )
        .withColumns(
            {
                "ks_p_value": ks_p_value(F.col("ks_statistic"), n, m),
                "chi2_p_value": chi_squared_p_value(
                    F.col("chi2_statistic"), F.col("dof")
                ),
            }
        )
        .drop("own_terms", "ref_shared", "deviation")
    )


def compute_approx_drift(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute PSI over approximate deciles and the Kolmogorov-Smirnov distance to within 0.01.

    To avoid shuffling raw values, rows are counted at and between 250 approximate
    reference quantiles. Less than 0.006 of the reference lies strictly between
    adjacent quantiles, which bounds the error of the distance.
    """
    probabilities_sql = ", ".join(
        f"{index / _GRID_STEPS}D" for index in range(1, _GRID_STEPS)
    )
    inner_quantiles = F.percentile_approx(
        "value", F.expr(f"array({probabilities_sql})"), _SKETCH_ACCURACY
    )
    quantiles = F.sort_array(
        F.concat(F.array(F.min("value"), F.max("value")), inner_quantiles)
    )
    deciles = [
        F.col("grid")[index] for index in range(0, _GRID_STEPS + 1, _GRID_STEPS // BINS)
    ]
    grids = materialise_summary(
        coalesce_for_sketch(values.filter(is_reference()))
        .groupBy(*keys)
        .agg(quantiles.alias("grid"))
        .withColumn("edges", _pad_outer_edges(deciles))
        .withColumn("grid", F.sort_array(F.array_union("grid", "edges")))
    )
    indexed_df = with_search_position(
        join_summary(values, grids, keys), "grid", "value", _GRID_STEPS + 3, "reached"
    )
    cell_index = F.expr(
        "2 * reached - if(get(grid, reached - 1) = value, 1, 0) AS cell"
    )
    key_window = Window.partitionBy(*keys)
    cohort_window = Window.partitionBy(*keys, "cohort")
    cohort_count = F.sum("own")
    ref_count = F.sum(F.when(is_reference(), F.col("own")))

    def compute_cdf_diff(offset: int) -> Column:
        cohort_cdf, ref_cdf = (
            F.coalesce(
                count.over(
                    window.orderBy("cell").rangeBetween(
                        Window.unboundedPreceding, offset
                    )
                ),
                F.lit(0),
            )
            / count.over(window)
            for count, window in (
                (cohort_count, cohort_window),
                (ref_count, key_window),
            )
        )
        return F.abs(ref_cdf - cohort_cdf)

    cell_counts = (
        indexed_df.groupBy(*keys, "cohort", cell_index)
        .agg(F.count("*").alias("own"), F.min("value").alias("value"))
        .withColumn("gap", F.greatest(compute_cdf_diff(0), compute_cdf_diff(-1)))
    )
    binned_df = (
        join_summary(cell_counts, grids, keys)
        .groupBy(*keys, "cohort", "edges")
        .agg(
            cohort_count.alias("n"),
            counts_below_edges("own").alias("below"),
            F.max("gap").alias("ks_statistic"),
        )
    )
    return _with_psi(binned_df, keys).select(
        "cohort", *keys, "n", "edges", "psi", "ks_statistic"
    )
