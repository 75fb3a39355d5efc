"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.texts import compress
from ebbwatch.operators.ordering import with_search_position
from ebbwatch.session import get_parallelism
from ebbwatch.workspace import (
    list_folder,
    make_unique_path,
    path_exists,
    scratch_folder,
)

_RANGES_PER_SLOT = 4
_MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 16

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a table in shared storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, the table has size statistics and supports column pruning, and
    adaptive query execution can split skewed keys in joins against it.
    """
    scratch_dir = _scratch_dir.get()
    path = (
        f"{scratch_dir}/{purpose}-{uuid.uuid4().hex}"
        if scratch_dir
        else make_unique_path(rows.sparkSession, purpose)
    )
    return _write_and_reload(rows, path)


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the table when the context exits."""
    with scratch_folder(rows.sparkSession, purpose) as folder:
        yield _write_and_reload(rows, folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables that :func:`materialise` wrote within this context."""
    with scratch_folder(spark, "scratch") as folder:
        token = _scratch_dir.set(folder)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def load_or_compute(
    spark: SparkSession, compute: Callable[[], DataFrame], folder: str
) -> DataFrame:
    """Load the cached result from ``folder``, or compute and save it, discarding intermediate tables.

    Each attempt writes a separate Parquet table, so a failed attempt is never read and does not block a retry.
    """
    for attempt in sorted(list_folder(spark, folder)):
        if path_exists(spark, f"{folder}/{attempt}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{attempt}")
    with scratch_tables(spark):
        return _write_and_reload(compute(), f"{folder}/attempt-{uuid.uuid4().hex}")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def content_key(*columns: Column | str) -> Column:
    """Return a 16-byte hash that identifies a row by its values, for any column types and even with a null id."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))


def compress_text(text_col: str) -> Column:
    """Compress a text column before a shuffle; the shuffle codec lacks entropy coding and compresses prose poorly."""
    return F.arrow_udf(compress, "binary")(text_col)


def compute_range_boundaries(keys: DataFrame) -> list:
    """Sample a bounded number of boundaries that split a single-column DataFrame into roughly equal ranges."""
    n_ranges = min(_RANGES_PER_SLOT * get_parallelism(keys.sparkSession), _MAX_RANGES)
    sample_size = _SAMPLES_PER_RANGE * n_ranges
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0).collect()
    return sorted({row[0] for row in sample})[::_SAMPLES_PER_RANGE]


def with_range_id(
    rows: DataFrame, key_col: str, boundaries: Sequence, name: str
) -> DataFrame:
    """Add a range id column ``name``: the number of sorted ``boundaries`` less than or equal to ``key_col``."""
    boundary_array = F.array(*map(F.lit, boundaries))
    return with_search_position(
        rows.withColumn("_cuts", boundary_array),
        "_cuts",
        key_col,
        len(boundaries),
        name,
    ).drop("_cuts")
