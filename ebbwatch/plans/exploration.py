"""Jobs that profile the snapshot and the scored cohorts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import clip
from ebbwatch.functions.labels import HORIZONS, label_name
from ebbwatch.operators.cleaning import with_churn_flag, with_labels
from ebbwatch.operators.exploration import (
    histogram,
    histograms_by_churn,
    histograms_by_cohort,
    label_rates,
    medians_by_churn,
    missing_values,
    strongest_correlations,
    value_shares_by_churn,
)
from ebbwatch.operators.joins import local_table, materialise_summary
from ebbwatch.operators.sampling import class_weights
from ebbwatch.plans.inputs import read_cohorts, select_score_values
from ebbwatch.session import run_concurrently
from ebbwatch.sources.exports import check_feature_presence, audit_lines, load_snapshot
from ebbwatch.sources.sinks import write_report, write_table
from ebbwatch.sources.tables import read_exports, read_subscribers
from ebbwatch.workspace import make_unique_path

ALL_LABELS = ("churndep", *map(label_name, HORIZONS))


def _read_snapshot_with_churn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_churn_flag(read_subscribers(spark, data_dir))


def missingness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every snapshot column, highest count first.

    ``days_to_churn`` is excluded because a null there means the customer did not churn.
    """
    return missing_values(read_subscribers(spark, data_dir).drop("days_to_churn"))


def horizon_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rate at each prediction horizon with that of the billing churn flag."""
    return label_rates(with_labels(read_subscribers(spark, data_dir)), ALL_LABELS)


def feature_histograms_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of eight behaviour features between churners and non-churners."""
    return histograms_by_churn(_read_snapshot_with_churn_flag(spark, data_dir))


def signal_shares_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value shares of low-cardinality retention signals between churners and non-churners."""
    return value_shares_by_churn(_read_snapshot_with_churn_flag(spark, data_dir))


def feature_medians_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median usage and retention signals between churners and non-churners."""
    return medians_by_churn(_read_snapshot_with_churn_flag(spark, data_dir))


def churn_correlations(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Find the stored and derived features most correlated with churn."""
    return strongest_correlations(
        _read_snapshot_with_churn_flag(spark, data_dir), limit
    )


def score_histogram_by_cohort(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a score density histogram per cohort to show distribution shift."""
    scores = select_score_values(read_cohorts(spark, data_dir))
    return histogram(
        scores.withColumn("value", clip(F.col("value"), 0.0, 1.0)), ["cohort"], bins
    )


def feature_histograms_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms per cohort for six drift-prone features."""
    return histograms_by_cohort(read_cohorts(spark, data_dir))


def _build_section(
    source: str, name: str, items: Sequence[str], build: Callable[[], DataFrame]
) -> DataFrame:
    """Compute one section of the profile and unpivot it to ``(item, measure, value)`` rows."""
    section_df = build()
    measure_columns = [column for column in section_df.columns if column not in items]
    wide_df = section_df.select(
        F.lit(source).alias("source"),
        F.lit(name).alias("section"),
        F.concat_ws(" / ", *(F.col(item).cast("string") for item in items)).alias(
            "item"
        ),
        *(F.col(measure).cast("double") for measure in measure_columns),
    )
    return materialise_summary(
        wide_df.unpivot(
            ["source", "section", "item"], measure_columns, "measure", "value"
        )
    )


def _get_snapshot_section_builders(
    source: str, snapshot: DataFrame, labelled_df: DataFrame
) -> list[Callable]:
    schema_rows = [
        (name, dtype, index + 1) for index, (name, dtype) in enumerate(snapshot.dtypes)
    ]
    schema_df = local_table(
        snapshot.sparkSession, schema_rows, "name string, type string, position int"
    )
    sections = [
        ("schema", ["name", "type"], lambda: schema_df),
        (
            "missing_values",
            ["column_name"],
            partial(missing_values, snapshot.drop("days_to_churn")),
        ),
        (
            "class_balance",
            ["target", "class_value"],
            partial(class_weights, labelled_df, ["churndep"]),
        ),
        (
            "histograms",
            ["feature", "churndep", "bin"],
            partial(histograms_by_churn, labelled_df),
        ),
        (
            "signal_shares",
            ["feature", "churndep", "value_no"],
            partial(value_shares_by_churn, labelled_df),
        ),
        ("medians", ["feature"], partial(medians_by_churn, labelled_df)),
        ("correlations", ["feature"], partial(strongest_correlations, labelled_df)),
    ]
    return [partial(_build_section, source, *section) for section in sections]


def exploration_report_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile newly landed exports and the subscriber snapshot in one long-format report.

    For both sources, the report covers schema, missing values, class balance,
    histograms, signal shares, medians and correlations. It also covers line quality
    and derivable features for the exports, and horizon rates for the snapshot.
    Export rows are deduplicated, and those without a churn flag are excluded
    from the comparisons between classes.

    Writes the loaded rows as ``export_snapshot`` and the CSV ``exploration_report``.
    """
    folder = output_dir or make_unique_path(spark, "exploration")
    lines = read_exports(spark, data_dir)
    subscribers = read_subscribers(spark, data_dir)
    deduplicated_exports = load_snapshot(lines).drop("file_name", "line_no").distinct()
    export_snapshot = write_table(deduplicated_exports, folder, "export_snapshot")
    line_totals = (
        audit_lines(lines)
        .groupBy("status")
        .agg(F.count("*").alias("n_files"), F.sum("n_lines").alias("n_lines"))
    )
    feature_presence = (
        check_feature_presence(lines)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if("present").alias("n_files_with_inputs"),
        )
    )
    horizon_rates = label_rates(with_labels(subscribers), ALL_LABELS)
    sections = run_concurrently(
        spark,
        [
            *_get_snapshot_section_builders(
                "exports",
                export_snapshot,
                with_churn_flag(export_snapshot.dropna(subset=["churndep"])),
            ),
            partial(
                _build_section,
                "exports",
                "line_quality",
                ["status"],
                lambda: line_totals,
            ),
            partial(
                _build_section,
                "exports",
                "derivable_features",
                ["feature"],
                lambda: feature_presence,
            ),
            *_get_snapshot_section_builders(
                "subscribers", subscribers, with_churn_flag(subscribers)
            ),
            partial(
                _build_section,
                "subscribers",
                "horizon_rates",
                ["label"],
                lambda: horizon_rates,
            ),
        ],
    )
    return write_report(reduce(DataFrame.union, sections), folder, "exploration_report")
