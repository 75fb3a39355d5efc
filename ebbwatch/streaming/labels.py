"""Streaming join of served scores with churn notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.calendar import day_number
from ebbwatch.functions.labels import DEFAULT_HORIZON
from ebbwatch.operators.joins import join_summary
from ebbwatch.operators.outcomes import join_notices_within_horizon
from ebbwatch.sources.tables import read_stream
from ebbwatch.streaming.batches import (
    BatchTable,
    EventDeduplicator,
    TriggerConfig,
    collect_distinct_days,
    run_batches,
)
from ebbwatch.workspace import checkpointed, make_unique_path

_PAIR_SCHEMA = """
    event_id bigint, notice_id bigint, customerid bigint, scored_at timestamp, churn_score double,
    churned_at timestamp, days_to_churn int
"""


def stream_delayed_label_join(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Join each served score to every notice that its customer churned within the horizon.

    A match is appended to ``pairs`` as soon as both sides have arrived, so it does
    not matter which stream is ahead, or by how much. Each batch reads only the stored
    days within one horizon of its own days, and shuffles only the stored events of
    customers with a new notice. The result also includes events that are still
    unmatched, with null notice columns.
    """
    folder = output_dir or make_unique_path(spark, "stream-labels")
    score_stream = read_stream(
        spark, data_dir, "score_feed", trigger.files_per_batch
    ).select("event_id", "customerid", "scored_at", "churn_score")
    notice_stream = (
        read_stream(spark, data_dir, "churn_notices", trigger.files_per_batch)
        .filter(F.col("churned_at").isNotNull())
        .select("notice_id", "customerid", "churned_at")
    )
    events = EventDeduplicator(
        score_stream, f"{folder}/events", "event_id", "scored_at"
    )
    notices = EventDeduplicator(
        notice_stream, f"{folder}/notices", "notice_id", "churned_at"
    )
    pairs = BatchTable(spark, f"{folder}/pairs", StructType.fromDDL(_PAIR_SCHEMA))

    def get_days_within_horizon(
        df: DataFrame, time_col: str, direction: int
    ) -> set[int]:
        days = collect_distinct_days(df, day_number(time_col))
        return {
            day + direction * offset for day in days for offset in range(horizon + 1)
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_event = F.col("event_id").isNotNull()
        new_events = events.add(
            batch_df.filter(is_event).select(*score_stream.columns), batch_id
        )
        new_notices = notices.add(
            batch_df.filter(~is_event).select(*notice_stream.columns), batch_id
        )
        candidate_notices = notices.on_days(
            get_days_within_horizon(new_events, "scored_at", 1)
        )
        new_pairs = join_notices_within_horizon(new_events, candidate_notices, horizon)
        if batch_id > 0:
            prior_events = events.on_days(
                get_days_within_horizon(new_notices, "churned_at", -1), before=batch_id
            )
            candidate_events = join_summary(
                prior_events,
                new_notices.select("customerid").distinct(),
                ["customerid"],
            )
            new_pairs = new_pairs.union(
                join_notices_within_horizon(
                    checkpointed(candidate_events), new_notices, horizon
                )
            )
        pairs.write(new_pairs, batch_id)

    combined_stream = score_stream.unionByName(notice_stream, allowMissingColumns=True)
    run_batches(combined_stream, process_batch, folder, trigger)
    matched = pairs.read().drop("batch_id")
    unmatched = events.read().join(matched.select("event_id"), "event_id", "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
