"""Mix sources to target weights with weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue containing one copy of its shuffled documents per epoch. A copy's virtual
finish time is the queue's cumulative word count through that copy divided by the source's weight.
Copies are ordered by finish time and truncated at the budget, so every prefix of the mix also has
the target proportions. When a queue is exhausted, its share is redistributed to the others.

Documents are never split, so a long one at the end of a queue could leave its source far from its
target. When a copy would exceed the target, the gap is backfilled with later, shorter copies.

Only size metadata is sorted, and all running totals are range-partitioned, so no source has to fit
in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import content_key, materialise
from ebbwatch.llm.texts import word_counts
from ebbwatch.operators.joins import join_salted, join_summary, local_table
from ebbwatch.operators.ordering import (
    with_running_totals,
    with_hash_range,
    with_sorted_range,
    with_value_range,
)

# How far past a queue's target to search for backfill candidates, as a multiple of its longest document.
_LOOKAHEAD = 8


@dataclass(frozen=True)
class MixConfig:
    """Source weights, word budget and epoch limit for a data mix.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The budget is
    ``budget_share`` times the corpus word count. Each document is selected at most ``epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget_share < 0 or self.epochs < 1:
            raise ValueError(
                "A mix needs weights and a budget that are not negative, and at least one epoch"
            )


def build_mixing_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id`` and ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.

    Sizes count words delimited by ASCII whitespace, and documents are never split. Null sources form
    their own group, and ties in finish time are broken by source. Null or empty text has size 0 and is
    never selected. Rows with a null id and duplicate rows each count as a document. Other columns only
    affect the shuffle order, which depends on the seed and row values, not on partitioning.
    """
    doc_sizes, sources, schedule = _build_schedule(docs, config)
    words_taken = schedule.groupBy("row").agg(F.sum("size").alias("taken"))
    plan = join_summary(doc_sizes, sources, ["queue"]).join(words_taken, "row", "left")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, *, offset_column: str | None = None
) -> DataFrame:
    """Return the rows selected by :func:`build_mixing_plan`, once per copy, with their columns unchanged.

    If given, ``offset_column`` is set to each copy's word offset in the mix, which defines the training order.
    """
    *_, schedule = _build_schedule(docs, config)
    unique_docs = docs.select(
        _row_key(), F.struct("*").alias("content")
    ).dropDuplicates(["key"])
    row = (
        F.col("content").withField(offset_column, F.col("offset"))
        if offset_column
        else F.col("content")
    )
    return (
        join_salted(materialise(schedule, "schedule"), unique_docs, ["key"])
        .select(row.alias("content"))
        .select("content.*")
    )


def _build_schedule(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    doc_sizes = materialise(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            _row_key(),
            _source_sort_key(),
            F.arrow_udf(word_counts, "long")("text").alias("size"),
        ),
        "sizes",
    )
    source_stats = doc_sizes.groupBy("queue").agg(
        F.sum("size").alias("source_size"), F.max("size").alias("longest")
    )
    sources = materialise(_with_weights(source_stats, config), "sources")
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_targets(sources, budget, config.epochs)
    return doc_sizes, sources, _fair_queue(doc_sizes, sources, budget, config)


def _row_key() -> Column:
    """Build a content-based row key. The text is replaced by two hashes, which are much cheaper than a digest."""
    hashes = F.array(*(F.xxhash64(F.lit(seed), "text") for seed in range(2)))
    return content_key(F.struct("*").withField("text", hashes)).alias("key")


def _source_sort_key() -> Column:
    """Encode the source as a non-null string key that sorts nulls last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-")
    ).alias("queue")


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_rows = [
            (source, float(weight)) for source, weight in config.weights.items()
        ]
        weights = local_table(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        return sources.join(
            weights.select(_source_sort_key(), "weight"), "queue", "left"
        ).fillna({"weight": 0.0})
    ranked = with_running_totals(
        with_sorted_range(sources.withColumn("n", F.lit(1)), ["queue"]),
        [],
        "queue",
        ["n"],
    )
    weight_index = ((F.col("n_through") - 1) % len(config.weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.lit([float(w) for w in config.weights])[weight_index].alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's capacity (water-filling)."""
    capacity = F.col("source_size") * epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_exhausted = capacity <= weight * level
        totals = sources.filter(weight > 0).agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        )
        allocated, active_weight = totals.first()
        next_level = (
            (budget - (allocated or 0)) / active_weight if active_weight else math.inf
        )
        if next_level <= level:
            return sources.withColumn(
                "target",
                F.when(weight > 0, F.least(weight * level, capacity)).otherwise(0.0),
            )
        level = next_level


def _fair_queue(
    doc_sizes: DataFrame, sources: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    shuffled = (
        doc_sizes.filter("size > 0")
        .drop("doc_id")
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "key"))
    )
    queued = with_running_totals(
        with_hash_range(shuffled, "lot"), ["queue"], "lot", ["size"]
    )
    copies = join_summary(queued, sources.filter("weight > 0"), ["queue"]).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.epochs - 1)))
    )
    running_total = F.col("epoch") * F.col("source_size") + F.col("size_through")
    within_lookahead = copies.filter(
        running_total - F.col("size") < F.col("target") + _LOOKAHEAD * F.col("longest")
    )
    candidates = materialise(
        within_lookahead.select(
            "row",
            "key",
            "queue",
            "size",
            "weight",
            "target",
            running_total.alias("through"),
        ),
        "queues",
    )
    backfilled = (
        candidates.filter("through > target")
        .groupBy("queue")
        .applyInArrow(_backfill_queue, candidates.schema)
    )
    selected = candidates.filter("through <= target").union(
        materialise(backfilled, "queue-ends")
    )
    selected = selected.select(
        "row",
        "key",
        "queue",
        "size",
        (F.col("through") / F.col("weight")).alias("finish"),
    )
    ordered = with_value_range(selected, "finish").withColumn(
        "turn", F.struct("finish", "queue")
    )
    within_budget = with_running_totals(ordered, [], "turn", ["size"]).filter(
        F.col("size_through") <= budget
    )
    return within_budget.select(
        "row", "key", "size", (F.col("size_through") - F.col("size")).alias("offset")
    )


def _backfill_queue(beyond: pa.Table) -> pa.Table:
    """Select copies past one queue's target to fill the remaining gap, and update their running totals.

    Copies that fit are added greedily in queue order. The shortest remaining copy is also added if that
    brings the total closer to the target. The lookahead bounds ``beyond`` regardless of source size.
    """
    beyond = beyond.sort_by("through")
    sizes = beyond["size"].to_pylist()
    target = beyond["target"][0].as_py()
    running_total = beyond["through"][0].as_py() - sizes[0]
    end_offsets = {}
    for index, size in enumerate(sizes):
        if running_total + size <= target:
            running_total += size
            end_offsets[index] = running_total
    size, index = min(
        (size, index) for index, size in enumerate(sizes) if index not in end_offsets
    )
    if size < 2 * (target - running_total):
        end_offsets[index] = running_total + size
    return (
        beyond.drop_columns("through")
        .take(pa.array(list(end_offsets), pa.int64()))
        .append_column("through", pa.array(list(end_offsets.values()), pa.int64()))
    )
