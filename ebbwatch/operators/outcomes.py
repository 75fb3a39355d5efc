"""Join served scores to the churn notices that arrive from billing weeks later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import floor_divide, indicator, int_divide
from ebbwatch.functions.calendar import DAY_MICROS, micros_between
from ebbwatch.functions.labels import DEFAULT_HORIZON, delayed_label, label_name
from ebbwatch.operators.customers import get_latest_per_customer
from ebbwatch.operators.joins import join_salted
from ebbwatch.operators.ordering import RANGE, with_value_range
from ebbwatch.workspace import checkpointed

EVENT_COLUMNS = ("event_id", "deployment", "customerid", "scored_at", "churn_score")
NOTICE_COLUMNS = ("notice_id", "customerid", "churned_at", "reported_at")


def with_churned_at(events_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Add ``churned_at`` from each customer's latest notice.

    A later notice supersedes an earlier one, and a notice with a null ``churned_at`` retracts it.
    """
    latest_notices_df = get_latest_per_customer(
        notices_df.select(*NOTICE_COLUMNS), "reported_at", "notice_id"
    )
    churned_df = latest_notices_df.filter(F.col("churned_at").isNotNull()).select(
        "customerid", "churned_at"
    )
    return join_salted(events_df, churned_df, ["customerid"], "left").select(
        *events_df.columns, "churned_at"
    )


def with_outcome(
    events_df: DataFrame,
    notices_df: DataFrame,
    observed_until: Column,
    horizons: Sequence[int] = (DEFAULT_HORIZON,),
) -> DataFrame:
    """Add the customer's ``churned_at`` and the resulting churn label for each horizon."""
    labels = {
        label_name(horizon): delayed_label(observed_until, horizon)
        for horizon in horizons
    }
    return with_churned_at(events_df, notices_df).withColumns(labels)


def build_exposure_intervals(scored_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Build positive-length exposure intervals with ``start_day``, ``stop_day`` and ``event_observed``.

    An interval starts at a scoring event and ends at the earliest of the customer's next scoring
    event, their churn time and the table's latest scoring event. Days are relative to the customer's
    first scoring event. The next event is looked up within time ranges, so no task sorts the full
    history of a high-volume customer.
    """
    deduplicated_df = scored_df.groupBy("customerid", "scored_at").agg(
        F.max_by(F.struct("*"), "score_id").alias("row")
    )
    starts_df = checkpointed(
        deduplicated_df.select("row.*", F.unix_micros("scored_at").alias("opened"))
    )
    bucketed_df = with_value_range(starts_df, "opened")
    keys = ["customerid", RANGE]
    range_window = Window.partitionBy("customerid").orderBy(RANGE)
    within_range_window = Window.partitionBy(*keys).orderBy("opened")
    range_starts_df = bucketed_df.groupBy(*keys).agg(F.min("opened").alias("head"))
    boundaries_df = range_starts_df.withColumns(
        {
            "next_head": F.lead("head").over(range_window),
            "origin": F.min("head").over(range_window),
        }
    )
    churned_at_micros = F.unix_micros("churned_at")
    next_start_micros = F.coalesce(
        F.lead("opened").over(within_range_window), "next_head"
    )
    return (
        bucketed_df.join(with_churned_at(checkpointed(boundaries_df), notices_df), keys)
        .withColumn(
            "closed",
            F.least(
                next_start_micros,
                churned_at_micros,
                starts_df.agg(F.max("opened")).scalar(),
            ),
        )
        .filter("closed > opened")
        .select(
            *scored_df.columns,
            ((F.col("opened") - F.col("origin")) / DAY_MICROS).alias("start_day"),
            ((F.col("closed") - F.col("origin")) / DAY_MICROS).alias("stop_day"),
            indicator(F.col("closed") == churned_at_micros).alias("event_observed"),
        )
    )


def join_notices_within_horizon(
    events_df: DataFrame, notices_df: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Join each event to all of its customer's notices whose churn date follows within the horizon.

    The join key includes a time bucket as wide as the horizon, so a notice is
    compared only with events in its own bucket and the previous one, rather than
    the customer's full history.
    """
    horizon_micros = horizon * DAY_MICROS
    churn_bucket = floor_divide(F.unix_micros("churned_at"), horizon_micros)
    bucketed_notices_df = notices_df.filter(F.col("churned_at").isNotNull()).select(
        "notice_id",
        "customerid",
        "churned_at",
        F.explode(F.array(churn_bucket - 1, churn_bucket)).alias("span"),
    )
    bucketed_events_df = events_df.filter(F.col("customerid").isNotNull()).withColumn(
        "span", floor_divide(F.unix_micros("scored_at"), horizon_micros)
    )
    joined_df = join_salted(
        bucketed_events_df, bucketed_notices_df, ["customerid", "span"]
    )
    return select_pair_columns(
        joined_df.filter(
            micros_between("scored_at", "churned_at").between(1, horizon_micros)
        )
    )


def select_pair_columns(joined_df: DataFrame) -> DataFrame:
    """Select the event and notice columns, plus ``days_to_churn`` rounded up to whole days."""
    days_to_churn = int_divide(
        micros_between("scored_at", "churned_at") + DAY_MICROS - 1, DAY_MICROS
    )
    return joined_df.select(
        "event_id",
        "notice_id",
        "customerid",
        "scored_at",
        "churn_score",
        "churned_at",
        days_to_churn.cast("int").alias("days_to_churn"),
    )
