"""Streaming sessionization with support for late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.calendar import MINUTE_MICROS, micros_between
from ebbwatch.operators.usage import (
    SESSION_GAP_MINUTES,
    build_activity_spans,
    merge_spans,
)
from ebbwatch.sources.tables import read_stream
from ebbwatch.streaming.batches import (
    BatchTable,
    EventDeduplicator,
    TriggerConfig,
    run_batches,
)
from ebbwatch.workspace import checkpointed, make_unique_path


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Group each customer's calls and messages into sessions separated by an inactivity gap.

    A late event may extend a stored session or merge two sessions. Storage is
    append-only: each batch appends its sessions to ``sessions`` and writes
    tombstones for those it supersedes to ``absorbed_sessions``. Returns the
    current sessions, computed as an anti join of the two tables.
    """
    folder = output_dir or make_unique_path(spark, "stream-sessions")
    events_df = (
        read_stream(spark, data_dir, "usage_events", pace.files_per_batch)
        .filter(F.col("customerid").isNotNull())
        .select(
            "event_id",
            "customerid",
            "started_at",
            "received_at",
            "duration_s",
            "charge_cents",
        )
    )
    gap_micros = gap_minutes * MINUTE_MICROS

    def with_session_expiry(spans_df: DataFrame) -> DataFrame:
        """Add the latest time an event can extend each session, as an integer to allow Parquet data skipping."""
        return spans_df.withColumn(
            "open_until", F.unix_micros("last_event_at") + gap_micros
        )

    template_df = with_session_expiry(build_activity_spans(events_df))
    deduplicator = EventDeduplicator(
        events_df, f"{folder}/events", "event_id", "received_at"
    )
    sessions_table = BatchTable(spark, f"{folder}/sessions", template_df.schema)
    keys_df = template_df.select(
        "customerid", "open_until", F.lit(0).cast("long").alias("made_in")
    )
    tombstones_table = BatchTable(spark, f"{folder}/absorbed_sessions", keys_df.schema)

    def read_current_sessions(before: int | None = None) -> DataFrame:
        stored_df = sessions_table.read(before).withColumnRenamed("batch_id", "made_in")
        return stored_df.join(
            tombstones_table.read(before), keys_df.columns, "left_anti"
        ).select(*stored_df.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = deduplicator.add(batch_df, batch_id)
        spans_df = build_activity_spans(new_events_df, gap_minutes)
        if batch_id > 0:
            start_micros = F.unix_micros("started_at")
            time_bounds_df = new_events_df.groupBy("customerid").agg(
                F.min(start_micros).alias("earliest"),
                F.max("started_at").alias("latest"),
            )
            reopened_df = checkpointed(
                read_current_sessions(before=batch_id)
                .filter(
                    F.col("open_until")
                    >= new_events_df.agg(F.min(start_micros)).first()[0]
                )
                .join(time_bounds_df, "customerid")
                .filter(F.col("open_until") >= F.col("earliest"))
                .filter(micros_between("latest", "session_start") <= gap_micros)
            )
            tombstones_table.write(reopened_df, batch_id)
            spans_df = spans_df.unionByName(reopened_df.select(*spans_df.columns))
        sessions_table.write(
            with_session_expiry(merge_spans(spans_df, gap_minutes)), batch_id
        )

    run_batches(events_df, process_batch, folder, pace)
    return read_current_sessions().drop("open_until", "made_in")
