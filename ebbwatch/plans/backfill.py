"""Incremental label backfill for served scores from late, corrected and retracted churn notices.

Storage is append-only. Each delivery first appends its new events and notices to their own tables.
It then appends labelled rows only for events that are new or may have changed, and marks the
latter as revised. The current table consists of the latest version of each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.calendar import DAY_MICROS, FIRST_SNAPSHOT_DAY
from ebbwatch.functions.labels import DEFAULT_HORIZON
from ebbwatch.operators.joins import join_summary, local_table
from ebbwatch.operators.outcomes import EVENT_COLUMNS, NOTICE_COLUMNS, with_outcome
from ebbwatch.sources.tables import read_table
from ebbwatch.streaming.batches import BatchTable, EventDeduplicator
from ebbwatch.workspace import checkpointed, make_unique_path


class _DeliveryCommitLog:
    """Commit log of the deliveries that completed a step, each with the feed's high-water mark at that time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark, path, StructType.fromDDL("observed_until bigint")
        )

    def last(self) -> tuple[int, int | None]:
        batch_id = self._table.newest()
        return batch_id, (
            self._table.batch(batch_id).first()[0] if batch_id >= 0 else None
        )

    def mark(self, batch_id: int, watermark: int | None) -> None:
        self._table.write(
            local_table(self._table.spark, [(watermark,)], self._table.schema), batch_id
        )


def _get_newly_matured_events(
    event_store: EventDeduplicator,
    before_batch_id: int,
    previous_watermark: int,
    watermark: int,
) -> DataFrame:
    """Return earlier events whose label horizon elapsed between the watermarks, reading only the relevant days."""
    start_micros, end_micros = (
        timestamp - DEFAULT_HORIZON * DAY_MICROS
        for timestamp in (previous_watermark + 1, watermark)
    )
    days = {
        day - FIRST_SNAPSHOT_DAY
        for day in range(
            start_micros // DAY_MICROS,
            min(end_micros, previous_watermark) // DAY_MICROS + 1,
        )
    }
    return event_store.on_days(days, before_batch_id).filter(
        F.unix_micros("scored_at").between(start_micros, end_micros)
    )


def merge_delivery(feed_df: DataFrame, notices_df: DataFrame, folder: str) -> DataFrame:
    """Merge served scores and notices into the tables in ``folder``; return the labelled scores.

    Deliveries may be out of order or duplicated. A delivery that was received but not
    merged because its run failed is merged together with the next one.
    """
    spark = feed_df.sparkSession
    feed_df = feed_df.select(*EVENT_COLUMNS)
    notices_df = notices_df.select(*NOTICE_COLUMNS)
    event_store = EventDeduplicator(
        feed_df, f"{folder}/events", "event_id", "scored_at"
    )
    notice_store = EventDeduplicator(
        notices_df, f"{folder}/notices", "notice_id", "reported_at"
    )
    received_log = _DeliveryCommitLog(spark, f"{folder}/received")
    merged_log = _DeliveryCommitLog(spark, f"{folder}/merged")

    last_received_id, watermark = received_log.last()
    batch_id = last_received_id + 1
    watermark_expr = F.greatest(F.unix_micros(F.max("scored_at")), F.lit(watermark))
    (watermark,) = event_store.add(feed_df, batch_id).agg(watermark_expr).first()
    notice_store.add(notices_df, batch_id)
    received_log.mark(batch_id, watermark)

    last_merged_id, previous_watermark = merged_log.last()
    new_events_df = event_store.read(since=last_merged_id + 1)
    stale_events_df = new_events_df.limit(0)
    if previous_watermark is not None:
        affected_customers_df = (
            notice_store.read(since=last_merged_id + 1).select("customerid").distinct()
        )
        affected_events_df = join_summary(
            event_store.read(before=last_merged_id + 1),
            affected_customers_df,
            ["customerid"],
        )
        stale_events_df = checkpointed(
            _get_newly_matured_events(
                event_store, last_merged_id + 1, previous_watermark, watermark
            )
            .unionByName(affected_events_df)
            .distinct()
        )
    labelled_df = with_outcome(
        new_events_df.unionByName(stale_events_df),
        notice_store.read(),
        F.timestamp_micros(F.lit(watermark).cast("long")),
    )

    # Both tables derive their batch id from the last committed merge, so a retry overwrites a failed attempt.
    versions_table = BatchTable(spark, f"{folder}/labelled_scores", labelled_df.schema)
    revisions_table = BatchTable(
        spark, f"{folder}/revised_events", labelled_df.select("event_id").schema
    )
    versions_table.write(labelled_df, last_merged_id + 1)
    revisions_table.write(stale_events_df, last_merged_id + 1)
    merged_log.mark(batch_id, watermark)
    revisions_df = revisions_table.read().toDF("revised_id", "revised_in")
    is_outdated = F.expr("event_id = revised_id AND batch_id < revised_in")
    return (
        versions_table.read()
        .join(revisions_df, is_outdated, "left_anti")
        .drop("batch_id")
    )


def label_backfill_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge a delivery of served scores and churn notices into the stored ``labelled_scores``.

    Use the same ``output_dir`` for every delivery. Returns the full current table:
    all rows not superseded by a later batch of ``revised_events``.
    """
    feed_df = read_table(spark, data_dir, "score_feed")
    notices_df = read_table(spark, data_dir, "churn_notices")
    return merge_delivery(
        feed_df, notices_df, output_dir or make_unique_path(spark, "labelled-scores")
    )
