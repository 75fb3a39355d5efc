"""Deduplication and drift monitoring for the stream of served scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.calendar import (
    COHORT_DAYS,
    DAY_MICROS,
    is_reference,
    micros_between,
    window_start,
)
from ebbwatch.functions.statistics import PSI_RETRAIN, psi, psi_status
from ebbwatch.operators.drift import (
    BINS,
    bin_counts,
    bin_profile,
    counts_below_edges,
    pack_profile,
    sum_cumulative_counts,
)
from ebbwatch.operators.monitoring import SCORE, unpivot_monitored_values
from ebbwatch.sources.sinks import read_stored, write_table
from ebbwatch.sources.tables import read_stream, read_table
from ebbwatch.streaming.batches import (
    BatchTable,
    EventDeduplicator,
    TriggerConfig,
    run_batches,
)
from ebbwatch.workspace import make_unique_path, path_exists

_DELIVERY_COUNTS_SCHEMA = "n_received bigint, n_repeated bigint, n_late bigint"


def stream_score_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate served scores and flag those received more than a day after scoring.

    Writes the scores to ``clean_scores`` and each micro-batch's counts of
    received, duplicate and late rows to ``delivery_counts``.
    """
    folder = output_dir or make_unique_path(spark, "stream-dedup")
    feed_df = read_stream(spark, data_dir, "score_feed", pace.files_per_batch)
    flagged_df = feed_df.withColumn(
        "is_late", micros_between("scored_at", "received_at") > DAY_MICROS
    )
    deduplicator = EventDeduplicator(
        flagged_df, f"{folder}/clean_scores", "event_id", "received_at"
    )
    counts_table = BatchTable(
        spark, f"{folder}/delivery_counts", StructType.fromDDL(_DELIVERY_COUNTS_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_received = F.lit(batch_df.count()).cast("long")
        summary_df = deduplicator.add(batch_df, batch_id).agg(
            n_received.alias("n_received"),
            (n_received - F.count("*")).alias("n_repeated"),
            F.count_if("is_late").alias("n_late"),
        )
        counts_table.write(summary_df, batch_id)

    run_batches(flagged_df, process_batch, folder, pace)
    return deduplicator.read()


@dataclass(frozen=True)
class ScoreBins:
    """The reference cohort's score histogram, held as constants for binning a stream."""

    edges: Sequence[float]
    counts: Sequence[int]
    n: int

    @classmethod
    def fixed(cls, spark: SparkSession, data_dir: str, folder: str) -> ScoreBins:
        """Load the bins from ``folder``, computing them on the first run; ``n`` is 0 without a reference cohort."""
        path = f"{folder}/reference_profile"
        profile_row = None
        if path_exists(spark, f"{path}/_SUCCESS"):
            profile_row = pack_profile(spark.read.parquet(path), ["feature"]).first()
        if profile_row is None:
            reference_df = read_table(spark, data_dir, "scored_cohorts").filter(
                is_reference()
            )
            profile_df = bin_profile(
                unpivot_monitored_values(reference_df, [SCORE]), ["feature"]
            )
            profile_row = pack_profile(
                write_table(profile_df, folder, "reference_profile"), ["feature"]
            ).first()
        if profile_row is None:
            return cls([0.0] * (BINS + 1), [0] * BINS, 0)
        return cls(
            profile_row.edges, profile_row.reference_bins, profile_row.n_reference
        )

    def count(self, events_df: DataFrame, *keys: Column | str) -> DataFrame:
        """Aggregate a table or stream by ``keys`` into additive totals: ``n``, ``score_sum`` and ``below``."""
        return (
            events_df.withColumns(
                {"value": F.col(SCORE), "edges": F.lit(list(self.edges))}
            )
            .groupBy(*keys)
            .agg(
                F.count("*").alias("n"),
                F.sum("value").alias("score_sum"),
                counts_below_edges().alias("below"),
            )
        )

    def measure(self, totals_df: DataFrame) -> DataFrame:
        """Add ``mean_score``, ``score_psi`` and ``score_status`` to ``totals_df``."""
        score_psi = psi(
            bin_counts("below"),
            F.col("n"),
            F.lit(list(self.counts)),
            F.lit(max(self.n, 1)),
        )
        return totals_df.withColumns(
            {
                "mean_score": F.col("score_sum") / F.col("n"),
                "score_psi": score_psi,
            }
        ).withColumn("score_status", psi_status(F.col("score_psi")))


def _merge_totals(totals_df: DataFrame, *keys: str) -> DataFrame:
    return totals_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("score_sum").alias("score_sum"),
        sum_cumulative_counts("below").alias("below"),
    )


def _read_successful_scores(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    feed_df = read_stream(spark, data_dir, "score_feed", pace.files_per_batch)
    return feed_df.filter(F.col(SCORE).isNotNull()).drop("customerid")


def _monitor_windows(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    pace: TriggerConfig,
    name: str,
    build_report: Callable[[ScoreBins, DataFrame], DataFrame],
    window_days: int = COHORT_DAYS,
) -> DataFrame:
    """Maintain bin counts per deployment and tumbling window, and derive the table ``name`` from them.

    Each batch merges its new events into the previous batch's totals, so a late
    event updates its window without reprocessing earlier events.
    """
    bins = ScoreBins.fixed(spark, data_dir, folder)
    feed_df = _read_successful_scores(spark, data_dir, pace).withColumn(
        "window_start", window_start("scored_at", window_days)
    )
    keys = ("deployment", "window_start")
    deduplicator = EventDeduplicator(
        feed_df, f"{folder}/events", "event_id", "received_at"
    )
    totals_table = BatchTable(
        spark, f"{folder}/totals", bins.count(feed_df, *keys).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = bins.count(deduplicator.add(batch_df, batch_id), *keys)
        totals_df = totals_table.write(
            _merge_totals(
                totals_table.batch(batch_id - 1).unionByName(batch_totals_df), *keys
            ),
            batch_id,
        )
        write_table(build_report(bins, totals_df), folder, name)

    if bins.n:
        run_batches(feed_df, process_batch, folder, pace)
    return read_stored(
        spark, f"{folder}/{name}", build_report(bins, totals_table.batch(0)).schema
    )


def stream_window_psi(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Monitor score drift against fixed reference bins in 30-day event-time windows.

    Maintains one row per window in ``window_psi``, with no cutoff for late events.
    """

    def build_report(bins: ScoreBins, totals_df: DataFrame) -> DataFrame:
        metrics_df = bins.measure(_merge_totals(totals_df, "window_start"))
        return metrics_df.select(
            "window_start", "n", "mean_score", "score_psi", "score_status"
        )

    folder = output_dir or make_unique_path(spark, "stream-psi")
    return _monitor_windows(spark, data_dir, folder, pace, "window_psi", build_report)


def stream_trigger_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    psi_threshold: float = PSI_RETRAIN,
) -> DataFrame:
    """Track the running count of drift triggers and the first trigger per deployment and window.

    Results are written to ``trigger_state``. A late event may add or retract an earlier trigger.
    """
    running_window = Window.partitionBy("deployment").orderBy("window_start")
    triggered = F.col("score_psi") > psi_threshold

    def build_report(bins: ScoreBins, totals_df: DataFrame) -> DataFrame:
        return bins.measure(totals_df).select(
            "deployment",
            "window_start",
            "n",
            "score_psi",
            triggered.alias("triggered"),
            F.count_if(triggered)
            .over(running_window)
            .cast("int")
            .alias("triggers_so_far"),
            F.min(F.when(triggered, F.col("window_start")))
            .over(running_window)
            .alias("first_trigger"),
        )

    folder = output_dir or make_unique_path(spark, "stream-triggers")
    return _monitor_windows(
        spark, data_dir, folder, pace, "trigger_state", build_report
    )


def stream_sliding_psi(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    slide_days: int = 5,
    lateness_days: int = 45,
) -> DataFrame:
    """Track each deployment's score PSI over sliding 30-day windows, with no cutoff for late events.

    Totals are pre-aggregated into slices of ``slide_days``, and each row of ``sliding_psi`` sums the
    slices in one window. ``is_closed`` flags windows that ended at least ``lateness_days`` before
    the start of the latest slice and are therefore unlikely to change again.
    """
    if slide_days < 1 or COHORT_DAYS % slide_days:
        raise ValueError(f"The slide must divide {COHORT_DAYS} days")

    def build_report(bins: ScoreBins, totals_df: DataFrame) -> DataFrame:
        start = F.unix_micros("window_start")
        window_offsets = F.lit(
            [days * DAY_MICROS for days in range(0, COHORT_DAYS, slide_days)]
        )
        windows_df = totals_df.withColumn("back", F.explode(window_offsets))
        windows_df = windows_df.withColumn(
            "window_start", F.timestamp_micros(start - F.col("back"))
        )
        is_closed = (
            start + (COHORT_DAYS + lateness_days) * DAY_MICROS
            <= totals_df.agg(F.max(start)).scalar()
        )
        return bins.measure(
            _merge_totals(windows_df, "deployment", "window_start")
        ).select(
            "deployment",
            "window_start",
            "n",
            "mean_score",
            "score_psi",
            "score_status",
            is_closed.alias("is_closed"),
        )

    folder = output_dir or make_unique_path(spark, "stream-sliding-psi")
    return _monitor_windows(
        spark, data_dir, folder, pace, "sliding_psi", build_report, slide_days
    )
