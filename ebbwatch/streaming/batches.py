"""Helpers for running streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from ebbwatch.functions.calendar import COHORT_DAYS, day_number, window_number
from ebbwatch.operators.joins import local_table
from ebbwatch.sources.sinks import read_stored, write_table
from ebbwatch.workspace import list_folder, path_exists

_FOLDERS_PER_COMPACTION = 8


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch, and an optional poll interval that keeps the stream running."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def catch_ups(self) -> Iterator[TriggerConfig]:
        """Yield an ``availableNow`` trigger config, then another after each poll interval if one is set."""
        yield TriggerConfig(self.files_per_batch)
        while self.poll_seconds:
            time.sleep(self.poll_seconds)
            yield TriggerConfig(self.files_per_batch)


def run(writer: DataStreamWriter, folder: str, trigger: TriggerConfig) -> None:
    """Run a stream from the checkpoint in ``folder`` until it has caught up, or indefinitely if polling."""
    if trigger.poll_seconds:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: TriggerConfig,
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, since batches can be replayed."""
    run(stream.writeStream.foreachBatch(process_batch), folder, trigger)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch; a replayed batch overwrites its own partition.

    To avoid listing a growing number of small folders on read, every eight completed batches are
    compacted into one folder under ``_merged``, then every eight of those, and so on; a read opens
    at most seven folders per level. Nothing is deleted, so the table stays readable as plain Parquet.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the stored rows."""
        write_table(
            df.select(*self.schema.names),
            self.path,
            f"batch_id={batch_id}",
            self.partition_by,
        )
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read one batch; return an empty DataFrame if it was never written."""
        return read_stored(self.spark, f"{self.path}/batch_id={batch_id}", self.schema)

    def newest(self) -> int:
        """Return the id of the latest fully written batch, or -1 if there is none."""
        names = list_folder(self.spark, self.path)
        batch_ids = sorted(
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        )
        return next(
            (
                n
                for n in reversed(batch_ids)
                if path_exists(self.spark, f"{self.path}/batch_id={n}/_SUCCESS")
            ),
            -1,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with an id below ``before``, including the ``batch_id`` column."""
        end = self.newest() + 1 if before is None else before
        # The last batch may still be replayed, so it is never compacted.
        start, compacted_dfs = 0, []
        while start + _FOLDERS_PER_COMPACTION < end:
            size = _FOLDERS_PER_COMPACTION
            while start + size * _FOLDERS_PER_COMPACTION < end:
                size *= _FOLDERS_PER_COMPACTION
            compacted_dfs.append(self._merged(start, size))
            start += size
        return reduce(DataFrame.union, compacted_dfs, self._unmerged(range(start, end)))

    @property
    def _numbered_schema(self) -> StructType:
        return StructType([*self.schema, StructField("batch_id", LongType())])

    def _unmerged(self, batch_ids: range) -> DataFrame:
        folders = [
            folder
            for n in batch_ids
            if path_exists(self.spark, folder := f"{self.path}/batch_id={n}")
        ]
        if not folders:
            return local_table(self.spark, [], self._numbered_schema)
        reader = self.spark.read.schema(self._numbered_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*self._numbered_schema.names)

    def _merged(self, start: int, size: int) -> DataFrame:
        folder = f"{self.path}/_merged"
        name = f"{start}-{start + size - 1}"
        if not path_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
            step = size // _FOLDERS_PER_COMPACTION
            if step == 1:
                df = self._unmerged(range(start, start + size))
            else:
                df = reduce(
                    DataFrame.union,
                    (self._merged(n, step) for n in range(start, start + size, step)),
                )
            write_table(
                df.hint("rebalance", *self.partition_by),
                folder,
                name,
                self.partition_by,
            )
        return read_stored(self.spark, f"{folder}/{name}", self._numbered_schema)


class EventDeduplicator:
    """Deduplicate an at-least-once feed, keeping each event's first delivery however late duplicates arrive.

    A watermark would let late duplicates through, and deduplicating without one
    keeps every id in executor state indefinitely. Duplicates are identical, so their
    ``time_col`` values fall on the same day, and a batch only needs to be compared
    with the stored ids for the days it contains.
    """

    def __init__(self, like: DataFrame, path: str, id_col: str, time_col: str) -> None:
        self._row_id, self._time = id_col, time_col
        self._table = BatchTable(
            like.sparkSession, path, self._dated(like).schema, ["window_no"]
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"day": day_number(self._time), "window_no": window_number(self._time)}
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the batch's distinct events that are not in any earlier batch."""
        new_events = batch_df.distinct()
        if batch_id > 0:
            existing_events = self.on_days(
                collect_distinct_days(batch_df, day_number(self._time)), before=batch_id
            )
            new_events = new_events.join(
                existing_events.select(self._row_id), self._row_id, "left_anti"
            )
        return self._table.write(self._dated(new_events), batch_id).drop(
            "day", "window_no"
        )

    def on_days(self, days: set[int], before: int | None = None) -> DataFrame:
        """Read the stored events for the given days, pruning other partitions and row groups."""
        windows = {day // COHORT_DAYS for day in days}
        predicate = F.col("window_no").isin(windows) & F.col("day").isin(days)
        return (
            self._table.read(before)
            .filter(predicate)
            .drop("day", "window_no", "batch_id")
        )

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the stored events, optionally limited to batch ids in ``[since, before)``."""
        return (
            self._table.read(before)
            .filter(F.col("batch_id") >= since)
            .drop("day", "window_no", "batch_id")
        )


def collect_distinct_days(df: DataFrame, day: Column) -> set[int]:
    """Collect the distinct days in ``df`` to the driver. The set is bounded by the date range, so it stays small."""
    return set(df.agg(F.collect_set(day)).first()[0])
