"""Streaming cohort monitoring and retrain alerts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.calendar import REFERENCE_COHORT, is_reference, snapshot_date
from ebbwatch.functions.features import get_source_columns
from ebbwatch.operators.business import Prices, cohort_impact
from ebbwatch.operators.drift import bin_totals, decile_edges, merge_totals
from ebbwatch.operators.joins import materialise_summary
from ebbwatch.operators.monitoring import (
    MONITORED_FEATURES,
    SCORE,
    RetrainRules,
    assess_cohorts,
    unpivot_monitored_values,
    most_shifted_features,
    trigger_summary,
)
from ebbwatch.plans.inputs import LABEL
from ebbwatch.session import run_concurrently
from ebbwatch.sources.sinks import read_stored, write_partitions, write_table
from ebbwatch.sources.tables import read_stream
from ebbwatch.streaming.batches import BatchTable, TriggerConfig, run_batches
from ebbwatch.workspace import make_unique_path

_EDGES_SCHEMA = "feature string, edges array<double>"
_TOTALS_SCHEMA = (
    "feature string, cohort int, n bigint, below array<bigint>, slots bigint"
)
_REPORT_SCHEMA = """
    cohort int, cohort_date date, n bigint, mean_score double, p50 double, p90 double,
    score_psi double, score_status string, auroc double, n_drifted_features int,
    retrain_triggered boolean
"""
_ALERT_SCHEMA = """
    cohort int, score_psi double, auroc double, n_drifted_features int, reasons array<string>
"""


class _CohortMonitor:
    """Stores incoming rows by cohort and reassesses the changed cohorts whenever the stream catches up.

    Bin totals are updated incrementally from the new rows. Exact ranks cannot be, so the scores
    and labels of each changed cohort are reread; other cohorts are skipped. New rows in the
    reference cohort affect the drift of every cohort, but totals are only recomputed for features
    whose bin edges changed. Cohorts that arrive before the reference are assessed once it arrives.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, pace: TriggerConfig
    ) -> None:
        self._folder, self._pace = folder, pace
        self._stream = read_stream(
            spark, data_dir, "scored_cohorts", pace.files_per_batch
        ).select(
            "cohort", SCORE, LABEL, *sorted(get_source_columns(MONITORED_FEATURES))
        )
        self._received = BatchTable(
            spark, f"{folder}/received", self._stream.schema, ["cohort"]
        )
        # Both tables are keyed by the last batch ID they cover. Totals are written last as the commit marker.
        self._edges = BatchTable(
            spark, f"{folder}/bin_edges", StructType.fromDDL(_EDGES_SCHEMA)
        )
        self._totals = BatchTable(
            spark, f"{folder}/published_totals", StructType.fromDDL(_TOTALS_SCHEMA)
        )

    def follow(
        self, rules: RetrainRules, publish: Callable[[DataFrame, DataFrame], None]
    ) -> None:
        """Run the stream, calling ``publish(cohorts_df, assessments_df)`` for changed cohorts after each catch-up."""
        for trigger_config in self._pace.catch_ups():
            run_batches(self._stream, self._store, self._folder, trigger_config)
            published_id = self._totals.newest()
            latest_id = self._received.newest()
            if latest_id > published_id:
                self._refresh(published_id, latest_id, rules, publish)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._received.write(batch_df, batch_id)

    def _refresh(
        self,
        published_id: int,
        latest_id: int,
        rules: RetrainRules,
        publish: Callable[[DataFrame, DataFrame], None],
    ) -> None:
        cohorts_df = self._received.read(latest_id + 1)
        keys = ["feature"]
        new_rows_df = cohorts_df.filter(F.col("batch_id") > published_id)
        (changed_cohorts,) = new_rows_df.agg(F.collect_set("cohort")).first()
        edges_df, rebinned_features = self._edges.batch(published_id), []
        if REFERENCE_COHORT in changed_cohorts:
            previous_edges = dict(edges_df.collect())
            changed_cohorts = None
            edges_df = decile_edges(
                unpivot_monitored_values(cohorts_df.filter(is_reference())), keys
            )
            rebinned_features = [
                name
                for name, edges in edges_df.collect()
                if previous_edges.get(name) != edges
            ]
        unchanged_features = [
            row.feature
            for row in edges_df.collect()
            if row.feature not in rebinned_features
        ]
        if not (rebinned_features or unchanged_features):
            return
        partial_totals = [
            self._totals.batch(published_id).filter(
                F.col("feature").isin(unchanged_features)
            )
        ]
        for source_df, features in (
            (new_rows_df, unchanged_features),
            (cohorts_df, rebinned_features),
        ):
            if features:
                partial_totals.append(
                    bin_totals(
                        unpivot_monitored_values(source_df, features), edges_df, keys
                    )
                )
        totals_df = materialise_summary(
            merge_totals(reduce(DataFrame.unionByName, partial_totals), keys)
        )
        if changed_cohorts != []:
            assessments_df = materialise_summary(
                assess_cohorts(cohorts_df, rules, LABEL, totals_df, changed_cohorts)
            )
            publish(
                (
                    cohorts_df
                    if changed_cohorts is None
                    else cohorts_df.filter(F.col("cohort").isin(changed_cohorts))
                ),
                assessments_df,
            )
        self._edges.write(edges_df.coalesce(1), latest_id)
        self._totals.write(totals_df.coalesce(1), latest_id)


def stream_cohort_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rules: RetrainRules = RetrainRules(),
    prices: Prices = Prices(),
) -> DataFrame:
    """Report drift, model quality and retrain decisions as scored cohorts arrive.

    Maintains ``monitoring_report``, ``most_shifted_features`` and
    ``business_impact``, each partitioned by cohort, and
    ``trigger_summary`` with the cohort count, trigger count and first trigger.
    """
    folder = output_dir or make_unique_path(spark, "stream-monitor")

    def publish(cohorts_df: DataFrame, assessments_df: DataFrame) -> None:
        report_df = assessments_df.select(
            "cohort",
            snapshot_date(F.col("cohort")).alias("cohort_date"),
            "n",
            "mean_score",
            F.col("p50_p90")[0].alias("p50"),
            F.col("p50_p90")[1].alias("p90"),
            "score_psi",
            "score_status",
            "auroc",
            "n_drifted_features",
            "retrain_triggered",
        )
        overwrite_partitions = partial(
            write_partitions, folder=folder, partition_by=["cohort"]
        )
        full_report_df, *_ = run_concurrently(
            spark,
            [
                lambda: overwrite_partitions(report_df, name="monitoring_report"),
                lambda: overwrite_partitions(
                    cohort_impact(cohorts_df, prices, LABEL, assessments_df),
                    name="business_impact",
                ),
                lambda: overwrite_partitions(
                    most_shifted_features(assessments_df), name="most_shifted_features"
                ),
            ],
        )
        write_table(trigger_summary(full_report_df), folder, "trigger_summary")

    _CohortMonitor(spark, data_dir, folder, pace).follow(rules, publish)
    return read_stored(spark, f"{folder}/monitoring_report", _REPORT_SCHEMA)


def stream_retrain_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rules: RetrainRules = RetrainRules(),
) -> DataFrame:
    """Maintain one alert, with its reasons, for each incoming cohort that violates a retrain rule.

    The ``alerts`` table is rebuilt from the per-cohort ``assessments``, so
    late-arriving rows can update or retract an alert.
    """
    folder = output_dir or make_unique_path(spark, "stream-alerts")

    def publish(cohorts_df: DataFrame, assessments_df: DataFrame) -> None:
        updates_df = assessments_df.select(
            "cohort", "score_psi", "auroc", "n_drifted_features", "reasons"
        )
        all_assessments_df = write_partitions(
            updates_df, folder, "assessments", ["cohort"]
        )
        write_table(
            all_assessments_df.filter(F.size("reasons") > 0).coalesce(1),
            folder,
            "alerts",
        )

    _CohortMonitor(spark, data_dir, folder, pace).follow(rules, publish)
    return read_stored(spark, f"{folder}/alerts", _ALERT_SCHEMA)
