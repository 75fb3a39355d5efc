"""Spark session setup, library tuning settings and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_RANGE = "spark.ebbwatch.rowsPerRange"
BROADCAST_ROWS = "spark.ebbwatch.broadcastRows"
POINTS_PER_CELL = "spark.ebbwatch.pointsPerCell"
ROWS_PER_BLOCK = "spark.ebbwatch.rowsPerBlock"
BINNED_FIT_ROWS = "spark.ebbwatch.binnedFitRows"

# These settings control how work is partitioned. BINNED_FIT_ROWS also affects random sampling in boosted fits.
_SETTING_DEFAULTS = {
    ROWS_PER_RANGE: 1_000,
    BROADCAST_ROWS: 50_000,
    POINTS_PER_CELL: 2_048,
    ROWS_PER_BLOCK: 350_000,
    BINNED_FIT_ROWS: 50_000,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JIT compiler skips methods above this size, so wide projections run faster as split methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A monitoring run has more stages than the default codegen cache holds, and streaming jobs repeat them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("ebbwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Read one of the ``spark.ebbwatch.*`` settings from the session."""
    return int(spark.conf.get(name, str(_SETTING_DEFAULTS[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
