"""Skew-resistant joins and size-checked materialisation of summary DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.session import BROADCAST_ROWS, get_setting, get_parallelism
from ebbwatch.workspace import checkpointed

_BROADCAST_BYTES = 32 * 1024 * 1024
_HOT_KEY_SAMPLE = 0.01
_HOT_KEY_MIN_SAMPLE_COUNT = 10
_MAX_HOT_KEYS = 1_000

# Cached row counts of summaries that have already passed the broadcast size check.
_LOCAL_ROW_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialise_summary(summary_df: DataFrame) -> DataFrame:
    """Materialise a per-group summary so that reusing it does not rescan its input.

    A summary within the broadcast limits becomes a local relation; a larger one stays checkpointed.
    """
    return _materialise_and_check_size(summary_df)[0]


def _materialise_and_check_size(summary_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialised summary and whether it is broadcastable. Larger ones are never collected."""
    spark = summary_df.sparkSession
    max_rows = get_setting(spark, BROADCAST_ROWS)
    if _LOCAL_ROW_COUNTS.get(summary_df, math.inf) <= max_rows:
        return summary_df, True
    checkpointed_df = checkpointed(summary_df)
    partition_window = Window.partitionBy(F.spark_partition_id())
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*")))).over(partition_window)
    within_limits = (F.count("*").over(partition_window) <= max_rows) & (
        size_bytes <= _BROADCAST_BYTES
    )
    arrow_table = (
        checkpointed_df.coalesce(1)
        .limit(max_rows + 1)
        .withColumn("_fits", within_limits)
        .where("_fits")
        .drop("_fits")
        .toArrow()
    )
    if not arrow_table.num_rows and not checkpointed_df.isEmpty():
        return checkpointed_df, False
    local_df = spark.createDataFrame(arrow_table, summary_df.schema)
    _LOCAL_ROW_COUNTS[local_df] = len(arrow_table)
    return local_df, True


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group summary to ``rows`` on the grouping keys.

    The summary is broadcast if it passes the size check, which avoids shuffling
    ``rows``; otherwise both sides are shuffled with hot keys salted.
    Without keys the summary must have at most one row.
    """
    if not keys:
        joined_df = rows.withColumn(
            "_summary", summary_df.select(F.struct("*")).scalar()
        )
        if how == "inner":
            joined_df = joined_df.where(F.col("_summary").isNotNull())
        return joined_df.select(*rows.columns, "_summary.*")
    summary_df, is_broadcastable = _materialise_and_check_size(summary_df)
    if not is_broadcastable:
        return join_salted(rows, summary_df, keys, how)
    # Join on a hash: Spark looks up a single long several times faster than a string or composite key.
    # The original keys are compared with BETWEEN so that Spark does not treat them as equi-join keys.
    lookup_df = summary_df.withColumnsRenamed({key: f"_key_{key}" for key in keys})
    join_condition = [
        F.xxhash64(*keys)
        == F.xxhash64(*(_cast_join_key(rows, key, f"_key_{key}") for key in keys)),
        *(
            F.col(key).between(F.col(f"_key_{key}"), F.col(f"_key_{key}"))
            for key in keys
        ),
    ]
    return rows.join(F.broadcast(lookup_df), join_condition, how).drop(
        *(f"_key_{key}" for key in keys)
    )


def _cast_join_key(rows: DataFrame, left_key: str, right_key: str) -> Column:
    """Cast ``right_key`` to the type of ``left_key`` in ``rows`` so that equal keys have equal hashes."""
    return F.col(right_key).cast(rows.schema[left_key].dataType)


def join_salted(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``rows`` to spread them across tasks.

    The salt is derived from the input partition ID, so it is stable across task
    retries. Only the rows of ``right_df`` that match a hot key are replicated.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = _detect_hot_keys(rows.select(key_hash.alias("key")))
    if not hot_keys:
        return rows.join(right_df, list(keys), how)
    num_salts = get_parallelism(rows.sparkSession)
    is_hot = key_hash.isin(hot_keys)
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    right_cast_df = right_df.withColumns(
        {key: _cast_join_key(rows, key, key) for key in keys}
    )
    replicated_df = right_cast_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def hot_key_salt(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt column: the input partition ID for hot keys, otherwise 0."""
    hot_keys = _detect_hot_keys(rows.select(F.xxhash64(*keys).alias("key")))
    return (
        F.when(F.xxhash64(*keys).isin(hot_keys), F.spark_partition_id()).otherwise(0)
        if hot_keys
        else F.lit(0)
    )


def _detect_hot_keys(key_hashes_df: DataFrame) -> list[int]:
    """Return the key hashes whose sampled row count exceeds the average per task."""
    sample_counts_df = (
        key_hashes_df.sample(_HOT_KEY_SAMPLE, seed=0).rollup("key").count()
    )
    top_counts = (
        sample_counts_df.orderBy(F.desc("count"), "key")
        .limit(_MAX_HOT_KEYS + 1)
        .collect()
    )
    counts = dict(top_counts)
    avg_rows_per_task = counts.pop(None, 0) / get_parallelism(
        key_hashes_df.sparkSession
    )
    return [
        key
        for key, n in counts.items()
        if n > max(avg_rows_per_task, _HOT_KEY_MIN_SAMPLE_COUNT)
    ]
