"""Pairwise comparisons within arbitrarily large groups, split into bounded-size tiles.

Each group is hash-partitioned into *blocks*. A *tile* is one block, or a pair of blocks, that a task
compares in memory. Tiles emit spanning-forest edges, at most one per member, rather than all pairs.
A member's ``load`` is the fraction of a block's capacity that it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.llm.frames import materialise, stored_briefly
from ebbwatch.session import get_parallelism

MatchPredicate = Callable[[int, np.ndarray], np.ndarray]
"""Given a row index and candidate row indices within a tile, return which candidates match that row."""

_TILE_KEYS = ("group", "low", "high")
_BLOCK_ROWS_PER_ANCHOR = 8
_OUTPUT_ROWS = 10_000


def get_block_id(num_blocks: Column | str) -> Column:
    """Hash ``node`` to a block id in ``[0, num_blocks)``."""
    return F.pmod(F.xxhash64("node"), num_blocks)


def replicate_to_tiles(
    members: DataFrame, block_id: Column, num_partners: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its block with each of the first ``num_partners`` blocks."""
    paired = members.withColumn("block", block_id).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    return paired.withColumns(
        {
            "low": F.least("block", "partner"),
            "high": F.greatest("block", "partner"),
            "leading": F.col("block") <= F.col("partner"),
        }
    )


def map_tiles(
    tiled: DataFrame,
    columns: Sequence[str],
    compare: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile, with its ``leading`` rows sorted first.

    Most tiles have only a few rows, so they are sent to Python as one sorted stream rather than individually.
    """
    field_names = StructType.fromDDL(schema).names

    def concat_results(results: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)], field_names
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, rows_since_flush = [], 0
        for tile in _iter_complete_tiles(batches):
            results.append(compare(tile))
            rows_since_flush += len(tile)
            if rows_since_flush >= _OUTPUT_ROWS:
                yield concat_results(results)
                results, rows_since_flush = [], 0
        if results:
            yield concat_results(results)

    partitioned = tiled.select(*_TILE_KEYS, "leading", "node", *columns).repartition(
        get_parallelism(tiled.sparkSession), *_TILE_KEYS
    )
    return partitioned.sortWithinPartitions(
        *_TILE_KEYS, F.desc("leading"), "node"
    ).mapInArrow(compare_tiles, schema)


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending_tile = None
    for batch in batches:
        rows = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEYS])
        starts = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        yield from (rows.slice(start, stop - start) for start, stop in pairwise(starts))
        pending_tile = rows.slice(starts[-1])
    if pending_tile is not None:
        yield pending_tile


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. A block paired with itself appears on both sides."""
    indices = np.arange(len(tile))
    split_index = tile["leading"].true_count
    return (
        (indices, indices)
        if tile["low"][0] == tile["high"][0]
        else (indices[:split_index], indices[split_index:])
    )


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, is_match: MatchPredicate
) -> np.ndarray:
    """Merge the connected components of matching rows, skipping pairs that are already connected."""
    for row in left:
        candidates = right[(right > row) & (roots[right] != roots[row])]
        if len(candidates) and len(
            matched_roots := roots[candidates[is_match(row, candidates)]]
        ):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[matched_roots] = merge_mask[roots[row]] = True
            roots = np.where(merge_mask[roots], merge_mask.argmax(), roots)
    return roots


def with_block_count(members: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` in each member's ``group``, dropping singleton groups."""
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n"), _required_block_count(F.col("load")).alias("blocks")
    )
    return members.join(
        materialise(group_sizes.filter("n > 1").drop("n"), "groups"), "group"
    )


def _required_block_count(load: Column) -> Column:
    return F.coalesce(F.ceil(F.sum(load)), F.lit(0))


def spanning_links(
    members: DataFrame, make_predicate: Callable[[pa.Array], MatchPredicate]
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all matching pairs in each group.

    ``members`` has ``group``, ``node``, ``load``, ``blocks`` and a ``payload``, from which
    ``make_predicate`` builds a tile's match predicate. The first pass compares each block with itself and
    with a sample of anchors from its group. Members connected to the anchors' largest component (the core)
    need no comparison with each other, so a large group of duplicates takes linear time. The second
    pass compares each remaining (``loose``) member with its entire group, so no connection is missed.
    """
    with stored_briefly(members, "members") as members:
        first_pass = materialise(_link_to_anchors(members, make_predicate), "anchored")
        edges = first_pass.select("node", "other")
        unmatched = first_pass.filter("loose").select("group", "node", "loose")
        return (
            edges
            if unmatched.isEmpty()
            else edges.union(
                materialise(
                    _link_unmatched(members, unmatched, make_predicate), "links"
                )
            )
        )


def _link_to_anchors(
    members: DataFrame, make_predicate: Callable[[pa.Array], MatchPredicate]
) -> DataFrame:
    def compare(tile: pa.RecordBatch) -> Sequence[np.ndarray]:
        nodes = tile["node"].to_numpy()
        is_match = make_predicate(tile["payload"])
        indices = np.arange(len(tile))
        anchors = indices[: tile["leading"].true_count]
        roots = merge_components(indices, anchors, anchors, is_match)
        core_root = np.bincount(roots[anchors]).argmax() if len(anchors) else None
        roots = merge_components(roots, indices, indices[len(anchors) :], is_match)
        is_unmatched = tile["reports"].to_numpy(zero_copy_only=False) & (
            core_root is None or roots != roots[core_root]
        )
        emit_mask = is_unmatched | (roots != indices)
        return (
            tile["group"].to_numpy()[emit_mask],
            nodes[emit_mask],
            nodes[roots[emit_mask]],
            is_unmatched[emit_mask],
        )

    num_blocks = F.col("blocks")
    block_id = get_block_id("blocks")
    is_anchor = (num_blocks > 1) & (
        get_block_id(num_blocks * _BLOCK_ROWS_PER_ANCHOR) == 0
    )
    target_blocks = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(block_id)
    )
    tiled = members.withColumn("low", F.explode(target_blocks)).withColumns(
        {
            "high": F.col("low"),
            "leading": is_anchor,
            "reports": (num_blocks > 1) & (F.col("low") == block_id),
        }
    )
    return map_tiles(
        tiled,
        ["reports", "payload"],
        compare,
        "group long, node long, other long, loose boolean",
    )


def _link_unmatched(
    members: DataFrame,
    unmatched: DataFrame,
    make_predicate: Callable[[pa.Array], MatchPredicate],
) -> DataFrame:
    def compare(tile: pa.RecordBatch) -> Sequence[np.ndarray]:
        nodes = tile["node"].to_numpy()
        indices = np.arange(len(tile))
        roots = merge_components(
            indices, *split_tile(tile), make_predicate(tile["payload"])
        )
        return nodes[roots != indices], nodes[roots[roots != indices]]

    is_unmatched = F.col("loose").isNotNull()
    flagged = members.filter("blocks > 1").join(unmatched, ["group", "node"], "left")
    block_counts = flagged.groupBy("group").agg(
        _required_block_count(F.when(is_unmatched, F.col("load"))).alias(
            "loose_blocks"
        ),
        _required_block_count(F.when(~is_unmatched, F.col("load"))).alias(
            "core_blocks"
        ),
    )
    candidates = flagged.join(
        materialise(block_counts.filter("loose_blocks > 0"), "groups"), "group"
    )
    block_id = F.when(is_unmatched, get_block_id("loose_blocks")).otherwise(
        F.col("loose_blocks") + get_block_id("core_blocks")
    )
    num_partners = F.col("loose_blocks") + F.when(
        is_unmatched, F.col("core_blocks")
    ).otherwise(0)
    return map_tiles(
        replicate_to_tiles(candidates, block_id, num_partners),
        ["payload"],
        compare,
        "node long, other long",
    )
