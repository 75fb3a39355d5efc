"""Jobs that audit and load snapshot exports as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.session import run_concurrently
from ebbwatch.sources.exports import (
    check_feature_presence,
    build_header_mapping,
    audit_lines,
    load_snapshot,
    rejected_lines,
    unparsable_cells,
)
from ebbwatch.sources.sinks import write_table
from ebbwatch.sources.tables import read_exports
from ebbwatch.workspace import make_unique_path


def export_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each export file's header maps to internal columns before loading.

    Also reports which field is kept when names collide and whether the file has a churn flag.
    """
    return build_header_mapping(read_exports(spark, data_dir))


def feature_presence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features can be derived from each export file, and which inputs are missing."""
    return check_feature_presence(read_exports(spark, data_dir))


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's complete, blank, truncated and overlong lines."""
    return audit_lines(read_exports(spark, data_dir))


def export_snapshot_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the complete lines of all export files into one typed snapshot, normalising their headers.

    Writes it as ``export_snapshot``. To avoid silent data loss, all other lines are written to
    ``rejected_lines``, and cells that fail numeric parsing are counted in ``unparsable_cells``.
    """
    lines = read_exports(spark, data_dir)
    folder = output_dir or make_unique_path(spark, "exports")
    snapshot, *_ = run_concurrently(
        spark,
        [
            lambda: write_table(load_snapshot(lines), folder, "export_snapshot"),
            lambda: write_table(rejected_lines(lines), folder, "rejected_lines"),
            lambda: write_table(unparsable_cells(lines), folder, "unparsable_cells"),
        ],
    )
    return snapshot
