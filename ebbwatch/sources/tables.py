"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.exports import read_export_lines, read_snapshot_csv
from ebbwatch.sources.schemas import STREAM_SCHEMAS
from ebbwatch.workspace import checkpointed, is_folder, path_exists


def find_first_existing_path(spark: SparkSession, *paths: str) -> str:
    """Return the first of ``paths`` that exists."""
    for path in paths:
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"None of these paths exists: {', '.join(paths)}")


def _parquet_paths(data_dir: str, name: str) -> tuple[str, str]:
    return f"{data_dir}/{name}.parquet", f"{data_dir}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or folder), falling back to the Parquet folder ``<name>``.

    The schema is inferred from the files so that missing columns can be detected.
    """
    return spark.read.parquet(
        find_first_existing_path(spark, *_parquet_paths(data_dir, name))
    )


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account snapshot from Parquet, or else from ``subscribers.csv``."""
    csv_path = f"{data_dir}/subscribers.csv"
    path = find_first_existing_path(
        spark, *_parquet_paths(data_dir, "subscribers"), csv_path
    )
    return (
        read_snapshot_csv(spark, path) if path == csv_path else spark.read.parquet(path)
    )


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered lines from the ``export_lines`` table, falling back to the raw files in ``exports``."""
    raw_dir = f"{data_dir}/exports"
    path = find_first_existing_path(
        spark, *_parquet_paths(data_dir, "export_lines"), raw_dir
    )
    return (
        checkpointed(read_export_lines(spark, path))
        if path == raw_dir
        else spark.read.parquet(path)
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = find_first_existing_path(spark, *_parquet_paths(data_dir, name))
    # The file source accepts a plain path only for a folder; a single file must be matched by a glob.
    parent_dir, _, basename = path.rpartition("/")
    return reader.parquet(
        path if is_folder(spark, path) else f"{parent_dir}/{{{basename}}}"
    )
