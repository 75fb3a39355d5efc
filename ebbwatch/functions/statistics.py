"""Population stability index (PSI) and p-values for the drift tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PSI_WARNING = 0.1
PSI_RETRAIN = 0.2
SHARE_FLOOR = 1e-6
P_VALUE_FLOOR = 1e-9


def floored_share(count: Column, total: Column) -> Column:
    """Return a bin's proportion, floored at ``SHARE_FLOOR`` to avoid taking the log of zero."""
    return F.greatest(count / total, F.lit(SHARE_FLOOR))


def psi(bins: Column, n: Column, reference_bins: Column, n_reference: Column) -> Column:
    """Compute the population stability index from two arrays of bin counts.

    The totals are passed separately because they include values that fall outside all bins.
    """

    def compute_term(count: Column, reference_count: Column) -> Column:
        actual = floored_share(count, n)
        expected = floored_share(reference_count, n_reference)
        return (actual - expected) * F.log(actual / expected)

    return F.aggregate(
        F.zip_with(bins, reference_bins, compute_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def psi_status(value: Column, retrain_threshold: float = PSI_RETRAIN) -> Column:
    """Classify a PSI value as stable, warning or retrain."""
    return (
        F.when(value >= max(retrain_threshold, PSI_WARNING), "retrain")
        .when(value >= PSI_WARNING, "warning")
        .otherwise("stable")
    )


def ks_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Compute the two-sample Kolmogorov-Smirnov p-value with Stephens' small-sample correction."""
    sqrt_effective_n = F.sqrt(n.cast("double") * m / (n + m))
    scaled_statistic = statistic * (sqrt_effective_n + 0.12 + 0.11 / sqrt_effective_n)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.pow(-1.0, k - 1) * F.exp(-2.0 * k * k * F.pow(scaled_statistic, 2)),
    )
    # Near zero the series does not converge, and the probability is 1 to twelve digits.
    return _clip_p_value(F.when(scaled_statistic < 0.2, 1.0).otherwise(2 * series))


def chi_squared_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the upper-tail probability of the chi-squared distribution.

    For integer degrees of freedom this is a finite sum of gamma densities, plus an
    error-function term when ``dof`` is odd. The terms are computed in log space
    to avoid underflow for large statistics.
    """
    half_statistic = statistic / 2
    is_odd = dof % 2 == 1
    shift = F.when(is_odd, 0.5).otherwise(0.0)
    initial_state = F.struct(
        (
            F.when(is_odd, F.log(half_statistic) / 2 - math.lgamma(1.5)).otherwise(0.0)
            - half_statistic
        ).alias("log_term"),
        F.when(is_odd, _erfc_sqrt(half_statistic)).otherwise(0.0).alias("tail"),
    )

    def add_term(state: Column, j: Column) -> Column:
        return F.struct(
            (state.log_term + F.log(half_statistic / (j + shift))).alias("log_term"),
            (state.tail + F.exp(state.log_term)).alias("tail"),
        )

    term_indices = F.filter(F.sequence(F.lit(0), F.floor(dof / 2)), lambda j: j > 0)
    tail = F.aggregate(term_indices, initial_state, add_term).getField("tail")
    return _clip_p_value(F.when((dof < 1) | (statistic <= 0), 1.0).otherwise(tail))


def _erfc_sqrt(x: Column) -> Column:
    """Compute ``erfc(sqrt(x))`` from the erf power series; return 0 for x > 36, where it is below 1e-16."""
    series = F.aggregate(
        F.sequence(F.lit(150), F.lit(1)),
        F.lit(1.0),
        lambda acc, j: 1 + acc * 2 * x / (2 * j + 1),
    )
    erf = 2 * F.sqrt(x / math.pi) * F.exp(-x) * series
    return F.when(x > 36, 0.0).otherwise(1 - erf)


def _clip_p_value(probability: Column) -> Column:
    return F.least(F.greatest(probability, F.lit(P_VALUE_FLOOR)), F.lit(1.0))
