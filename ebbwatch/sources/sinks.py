"""Writers for result tables, CSV reports and the run log.

Each writer modifies a single named table in the given folder and leaves the
rest of that folder unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.operators.joins import local_table, materialise_summary
from ebbwatch.workspace import path_exists

RUN_LOG = "run_log"


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and return the stored table."""
    return _write(rows, f"{folder}/{name}", partition_by, "static")


def write_partitions(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full stored table."""
    return _write(rows, f"{folder}/{name}", partition_by, "dynamic")


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    # Streaming jobs detect completed writes by the _SUCCESS marker, which a cluster may have disabled.
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).parquet(path)
    return read_stored(rows.sparkSession, path, rows.schema)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored table with its columns in schema order; return an empty DataFrame if it does not exist."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not path_exists(spark, path):
        return local_table(spark, [], parsed_schema)
    return spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)


def write_report(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a small report as a single CSV file with a header, sorted by its first two columns."""
    report = materialise_summary(report)
    ordered = report.coalesce(1).sortWithinPartitions(*report.columns[:2])
    ordered.write.mode("overwrite").csv(f"{folder}/{name}", header=True)
    return report


def read_report(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read a report written by :func:`write_report`, failing on a mismatched header or malformed line."""
    return spark.read.csv(
        f"{folder}/{name}", schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def log_run(
    spark: SparkSession,
    folder: str,
    run_name: str,
    parameters: Mapping[str, object],
    metrics: Mapping[str, float | None],
) -> None:
    """Append one row with a run's parameters and metrics to the run log."""
    entry = (
        run_name,
        {name: str(value) for name, value in parameters.items()},
        {
            name: None if value is None else float(value)
            for name, value in metrics.items()
        },
    )
    schema = (
        "run_name string, parameters map<string,string>, metrics map<string,double>"
    )
    entry_df = local_table(spark, [entry], schema).withColumn(
        "logged_at", F.current_timestamp()
    )
    # A partition per run keeps concurrent runs from committing into the same folder.
    entry_df.write.parquet(f"{folder}/{RUN_LOG}/run_id=run-{uuid.uuid4().hex}")


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read all logged runs, with columns run_name, parameters, metrics, logged_at and run_id."""
    return spark.read.parquet(f"{folder}/{RUN_LOG}")
