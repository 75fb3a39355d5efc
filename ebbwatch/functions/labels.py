"""Churn labels: the billing flag, fixed horizons, censored durations and delayed outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import clip, indicator
from ebbwatch.functions.calendar import DAY_MICROS, micros_between

HORIZONS = (30, 60, 90, 180)
DEFAULT_HORIZON = 90
FOLLOW_UP_DAYS = 730

# Values of the billing churn flag that mark a customer as churned.
_TRUTHY_VALUES = ("yes", "true", "1")


def label_name(horizon: int) -> str:
    """Return the label column name for a horizon."""
    if horizon not in HORIZONS:
        raise ValueError(f"The horizon must be one of {HORIZONS}, not {horizon}")
    return f"churn_{horizon}d"


def churn_flag(flag_col: str = "churndep") -> Column:
    """Normalise the billing churn flag to 1 for "yes", "true" or "1", and 0 otherwise."""
    return indicator(
        F.lower(F.trim(F.col(flag_col).cast("string"))).isin(*_TRUTHY_VALUES)
    )


def churned_within(days: int) -> Column:
    """Return 1 if the customer churned within ``days`` of the snapshot, and 0 otherwise."""
    return indicator(F.col("days_to_churn") <= days)


def time_to_event_labels() -> dict[str, Column]:
    """Return the duration censored at the end of follow-up, its event flag and one label per horizon."""
    duration = clip(F.col("days_to_churn"), 1, FOLLOW_UP_DAYS)
    return {
        "duration_days": F.coalesce(duration, F.lit(FOLLOW_UP_DAYS)).cast("int"),
        "event_observed": churned_within(FOLLOW_UP_DAYS),
        **{label_name(horizon): churned_within(horizon) for horizon in HORIZONS},
    }


def delayed_label(observed_until: Column, horizon: int = DEFAULT_HORIZON) -> Column:
    """Return 1 if ``churned_at`` is within the horizon after ``scored_at``, and 0 otherwise.

    The label is null when it cannot be determined: for anonymous requests, for customers
    who had already churned, and until the full horizon has been observed.
    """
    horizon_micros = horizon * DAY_MICROS
    micros_to_churn = micros_between("scored_at", "churned_at")
    is_unknown = (
        F.col("customerid").isNull()
        | (micros_to_churn <= 0)
        | (micros_between("scored_at", observed_until) < horizon_micros)
    )
    return F.when(is_unknown, None).otherwise(
        indicator(micros_to_churn <= horizon_micros)
    )
