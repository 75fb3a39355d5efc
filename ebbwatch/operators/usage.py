"""Cohorts, churn labels, features and sessions from raw call and message records.

Pooled accounts can cause heavy data skew. Records are therefore pre-aggregated
map-side to one row per customer and time bucket, so the size of a customer's
window partition is bounded by the number of time buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import floor_divide, indicator
from ebbwatch.functions.calendar import (
    COHORT_DAYS,
    MINUTE_MICROS,
    day_number,
    micros_between,
    snapshot_date,
)
from ebbwatch.functions.labels import HORIZONS, label_name

SESSION_GAP_MINUTES = 30
SESSION_TOTALS = ("n_events", "total_seconds", "total_cents")

# Map each call kind and outcome to its count column in the snapshot.
_KIND_COUNTS = {
    "outbound": "outcalls",
    "inbound": "incalls",
    "care": "custcare",
    "retention": "retcalls",
}
_OUTCOME_COUNTS = {"dropped": "dropvce", "blocked": "blckvce", "unanswered": "unansvce"}
_USAGE_TOTALS = (
    "n_events",
    "mou",
    "revenue",
    *_KIND_COUNTS.values(),
    *_OUTCOME_COUNTS.values(),
)


def _filter_attributed_events(events_df: DataFrame) -> DataFrame:
    return events_df.filter(F.col("customerid").isNotNull()).withColumn(
        "day", day_number("started_at")
    )


def _day_to_cohort(day: Column) -> Column:
    """Return the cohort of the first snapshot on or after ``day``."""
    return floor_divide(day + COHORT_DAYS - 1, COHORT_DAYS).cast("int").alias("cohort")


def get_active_periods(events_df: DataFrame) -> DataFrame:
    """Return each customer's ``first_day`` and ``last_day`` of activity in the 30 days up to each snapshot."""
    return (
        _filter_attributed_events(events_df)
        .groupBy("customerid", _day_to_cohort(F.col("day")))
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )


def with_inactivity_labels(periods_df: DataFrame, num_cohorts: int = 6) -> DataFrame:
    """Return the periods of the first ``num_cohorts`` cohorts with censored time to churn and horizon labels.

    A customer churns 30 days into their first inactivity gap of more than 30 days.
    Such a gap cannot fit within one 30-day period, so only each period's first
    and last active day are needed.
    """
    end_day = F.col("end")
    last_day = F.col("last_day")
    snapshot_day = F.col("cohort") * COHORT_DAYS
    descending_window = Window.partitionBy("customerid").orderBy(F.desc("cohort"))
    gap_days = (
        F.coalesce(F.lag("first_day").over(descending_window), end_day) - last_day
    )
    days_to_churn = F.col("churn_day") - snapshot_day
    return (
        periods_df.withColumn("end", periods_df.agg(F.max("last_day")).scalar())
        .withColumn("churn_day", F.when(gap_days > COHORT_DAYS, last_day + COHORT_DAYS))
        .withColumn("churn_day", F.min("churn_day").over(descending_window))
        .filter(F.col("cohort").between(0, num_cohorts - 1) & (snapshot_day <= end_day))
        .select(
            "cohort",
            *periods_df.drop("cohort", "first_day", "last_day").columns,
            snapshot_date(F.col("cohort")).alias("snapshot_date"),
            F.coalesce(days_to_churn, end_day - snapshot_day).alias("days_to_churn"),
            indicator(days_to_churn.isNotNull()).alias("event_observed"),
            *(
                indicator(days_to_churn <= days).alias(label_name(days))
                for days in HORIZONS
            ),
        )
    )


def _aggregate_usage_by_period(events_df: DataFrame, delay_days: int) -> DataFrame:
    """Aggregate usage per customer over the 30 days ending ``delay_days`` before each snapshot."""

    def encode_category(column: str, count_cols: dict[str, str]) -> Column:
        return (
            F.array_position(F.lit(list(count_cols)), F.lower(F.trim(column)))
            .cast("byte")
            .alias(column)
        )

    def count_by_category(column: str, count_cols: dict[str, str]) -> list[Column]:
        return [
            F.count_if(F.col(column) == code).alias(name)
            for code, name in enumerate(count_cols.values(), start=1)
        ]

    # Duplicate events are identical, so a narrow projection is enough to deduplicate them.
    projected_df = _filter_attributed_events(events_df).select(
        "event_id",
        "customerid",
        "day",
        "duration_s",
        "charge_cents",
        encode_category("kind", _KIND_COUNTS),
        encode_category("outcome", _OUTCOME_COUNTS),
    )
    return (
        projected_df.distinct()
        .groupBy("customerid", _day_to_cohort(F.col("day") + delay_days))
        .agg(
            F.count("*").alias("n_events"),
            F.expr("coalesce(sum(duration_s), 0) / 60 AS mou"),
            F.expr("coalesce(sum(charge_cents), 0) / 100 AS revenue"),
            *count_by_category("kind", _KIND_COUNTS),
            *count_by_category("outcome", _OUTCOME_COUNTS),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.expr(
                f"bit_count(bit_or(shiftleft(1, pmod(day, {COHORT_DAYS})))) AS active_days"
            ),
        )
        .withColumn("recency_days", F.col("cohort") * COHORT_DAYS - F.col("last_day"))
    )


def _previous_cohort_value(name: str) -> Column:
    """Return the customer's value in the previous cohort, or null if they were inactive in it."""
    return F.first(name).over(
        Window.partitionBy("customerid").orderBy("cohort").rangeBetween(-1, -1)
    )


def build_billing_features(events_df: DataFrame) -> DataFrame:
    """Compute each customer's charges and call counts for the 30 days before each snapshot."""
    return _aggregate_usage_by_period(events_df, delay_days=1).select(
        "customerid",
        "cohort",
        *_USAGE_TOTALS,
        (F.col("mou") - _previous_cohort_value("mou")).alias("changem"),
        (F.col("revenue") - _previous_cohort_value("revenue")).alias("changer"),
        "recency_days",
    )


def build_engagement_features(events_df: DataFrame) -> DataFrame:
    """Return the :func:`get_active_periods` rows with features from events up to and including the snapshot day.

    Amounts are log-transformed so that pooled accounts do not dominate model fitting.
    """

    def log_transform(amount: Column) -> Column:
        return F.log1p(F.greatest(amount, F.lit(0)))

    rolling_window = (
        Window.partitionBy("customerid").orderBy("cohort").rangeBetween(-2, 0)
    )
    return _aggregate_usage_by_period(events_df, delay_days=0).select(
        "customerid",
        "cohort",
        "first_day",
        "last_day",
        "recency_days",
        "active_days",
        *(
            log_transform(F.col(name)).alias(f"log_{name}")
            for name in ("recency_days", *_USAGE_TOTALS)
        ),
        *(
            log_transform(_previous_cohort_value(name)).alias(f"log_previous_{name}")
            for name in ("n_events", "mou", "active_days")
        ),
        *(
            (
                F.sum(name).over(rolling_window)
                / F.sum("n_events").over(rolling_window)
            ).alias(f"{name}_share")
            for name in ("custcare", "retcalls", "dropvce")
        ),
    )


def build_activity_spans(
    events_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate already deduplicated events per customer and time bucket; no bucket can contain a session gap."""
    time_bucket = floor_divide(F.unix_micros("started_at"), gap_minutes * MINUTE_MICROS)
    return (
        events_df.filter(F.col("customerid").isNotNull())
        .groupBy("customerid", time_bucket.alias("slot"))
        .agg(*session_aggregates())
        .drop("slot")
    )


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarise a session's events."""
    return [
        F.min("started_at").alias("session_start"),
        F.max("started_at").alias("last_event_at"),
        F.count("*").alias("n_events"),
        F.expr("coalesce(sum(duration_s), 0) AS total_seconds"),
        F.expr("coalesce(sum(charge_cents), 0) AS total_cents"),
    ]


def merge_spans(
    spans_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge a customer's activity spans into sessions if they overlap or are at most ``gap_minutes`` apart."""
    customer_window = Window.partitionBy("customerid").orderBy("session_start")
    previous_max_end = F.max("last_event_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = indicator(
        micros_between(previous_max_end, "session_start") > gap_minutes * MINUTE_MICROS
    )
    return (
        spans_df.withColumn("session_no", is_new_session)
        .withColumn("session_no", F.sum("session_no").over(customer_window))
        .groupBy("customerid", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_event_at").alias("last_event_at"),
            *(F.sum(name).alias(name) for name in SESSION_TOTALS),
        )
        .drop("session_no")
    )
