"""Near-duplicate detection for embeddings within spherical k-means cells (Abbas et al., 2023).

Identical vectors are deduplicated into one weighted node. Each node is assigned to its nearest cell
(``home``) and replicated, as a *guest*, to every cell whose boundary with the home cell is within
half the maximum link distance. If two linked nodes have different home cells, at least one is that
close to the boundary, so they always co-occur in one of the two; the pair is counted only in the
first such cell. Cells of any size are compared in tiles of cosine similarities, which return link
counts and spanning links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm import texts
from ebbwatch.llm.components import with_component_id
from ebbwatch.llm.frames import content_key, materialise
from ebbwatch.llm.tiles import (
    get_block_id,
    replicate_to_tiles,
    map_tiles,
    merge_components,
    split_tile,
)

# Centroids are collected and broadcast, so their size is bounded: 64 MB as doubles.
_MAX_CENTROID_VALUES = 1 << 23
_DOT_PRODUCTS_PER_BATCH = 1 << 22
# Widen cell boundaries by more than the rounding error. Extra replicas do not affect the result.
_BOUNDARY_TOLERANCE = 1e-5
_CELL_ASSIGNMENT_SCHEMA = "struct<home: int, cells: array<int>>"


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into cells before comparison.

    ``count`` defaults to the square root of the number of vectors, which balances assignment and
    comparison costs. The centroids are fitted on a seeded sample of about ``fit_rows_per_cell`` vectors
    each; all vectors are then assigned. These settings affect performance only, not the links found.
    """

    count: int | None = None
    fit_rows_per_cell: int = 64
    iterations: int = 4
    block_rows: int = 1_024
    seed: int = 0


def embedding_duplicate_groups(
    vectors: DataFrame, threshold: float = 0.98, cells: CellConfig = CellConfig()
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding``, in double precision, is at least ``threshold``. ``component_id`` is the smallest
    id in the connected component, and that row is ``kept``.

    A row has no links if its label is null or its vector is null, empty, zero or contains a null or
    non-finite value. A row with a null id has no links, gets a null ``component_id`` and is kept. Vectors
    of different dimensions never link, duplicate rows link with each other, and other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    key = F.when(is_valid, content_key("label", "embedding"))
    keyed = vectors.select("vec_id", "label", "embedding", key.alias("key"))
    distinct_vectors = (
        keyed.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.any_value(F.xxhash64("label", F.size("embedding"))).alias("kind"),
            F.any_value("embedding").alias("embedding"),
        )
    )
    nodes = materialise(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    links = materialise(_compare_within_cells(nodes, threshold, cells), "links")
    components = with_component_id(
        nodes.select("node", "key", "first_id", "copies"), links
    ).join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    valid_rows = keyed.join(components, "key").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_rows = keyed.filter(F.col("key").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return valid_rows.union(invalid_rows).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def spherical_kmeans(
    vectors: DataFrame, cells: CellConfig = CellConfig()
) -> np.ndarray:
    """Fit unit centroids to the finite, non-zero vectors in ``embedding`` using distributed Lloyd iterations."""
    n, dim = vectors.agg(F.count("*"), F.mode(F.size("embedding"), True)).first()
    if not n:
        return np.ones((1, 1))
    n_cells = max(1, min(cells.count or math.isqrt(n), _MAX_CENTROID_VALUES // dim))
    sample_hash = F.xxhash64(F.lit(cells.seed), "embedding")
    sample = vectors.select("embedding").filter(
        F.pmod(sample_hash, F.lit(n)) < n_cells * cells.fit_rows_per_cell
    )
    sample = materialise(sample.hint("rebalance"), "sample")
    centroids = _normalise_vectors(
        sample.orderBy(sample_hash)
        .limit(n_cells)
        .toArrow()["embedding"]
        .combine_chunks(),
        dim,
    )
    for _ in range(cells.iterations):
        sums = _cell_sums(sample, centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _normalise_vectors(column: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad to ``dim``; resizing last never increases their distances."""
    lengths = column.value_lengths().to_numpy()
    starts = texts.lengths_to_offsets(lengths)[:-1]
    values = column.flatten().to_numpy().astype(np.float64)
    # Scaling by a power of two is lossless and keeps the squares of extreme values finite.
    values = np.ldexp(
        values,
        -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1].repeat(lengths),
    )
    values /= np.sqrt(np.add.reduceat(values * values, starts)).repeat(lengths)
    indices = starts[:, None] + np.arange(dim)
    return np.where(
        np.arange(dim) < lengths[:, None], values.take(indices, mode="clip"), 0.0
    )


def _iter_dot_products(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    return (
        vectors[start : start + batch_size] @ centroids.T
        for start in range(0, len(vectors), batch_size)
    )


def _nearest_cell(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [scores.argmax(axis=1) for scores in _iter_dot_products(vectors, centroids)]
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicate centroids, so a dense cluster of vectors is not replicated to all of their cells."""
    keep_mask = np.ones(len(centroids), bool)
    for cell, centroid in enumerate(centroids):
        if keep_mask[cell]:
            keep_mask[cell + 1 :] &= centroids[cell + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def _assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> pa.Array:
    """Return each vector's nearest cell (``home``) and all ``cells`` it is assigned to, including the nearest.

    For x with nearest centroid a and y with b, the margins x.(a - b) and y.(b - a) sum to at most |x - y| |a - b|.
    One margin is therefore at most half of that bound, and linked vectors have |x - y| <= sqrt(2 - 2 threshold).
    """
    radius = math.sqrt(max(2 - 2 * threshold, 0)) / 2
    sq_norms = (centroids * centroids).sum(axis=1)
    home_cells = []
    cell_counts = []
    assigned_cells = []
    for scores in _iter_dot_products(vectors, centroids):
        nearest = scores.argmax(axis=1)
        distances = np.sqrt(
            np.maximum(
                sq_norms[nearest, None]
                + sq_norms
                - 2 * centroids[nearest] @ centroids.T,
                0,
            )
        )
        is_assigned = (
            scores.max(axis=1, keepdims=True) - scores
            <= radius * distances + _BOUNDARY_TOLERANCE
        )
        home_cells.append(nearest)
        cell_counts.append(is_assigned.sum(axis=1))
        assigned_cells.append(is_assigned.nonzero()[1].astype(np.int32))
    cell_lists = texts.to_list_array(
        np.concatenate(assigned_cells),
        texts.lengths_to_offsets(np.concatenate(cell_counts)),
    )
    return pa.StructArray.from_arrays(
        [np.concatenate(home_cells, dtype=np.int32), cell_lists], ["home", "cells"]
    )


def _cell_sums(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for batch in batches:
            vectors = _normalise_vectors(batch["embedding"], centroids.shape[1])
            np.add.at(sums, _nearest_cell(vectors, centroids), vectors)
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "total": sums.ravel()[indices]})

    partial_sums = sample.mapInArrow(compute_partial_sums, "place long, total double")
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(centroids.size)
    sums[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return sums.reshape(centroids.shape)


def _compare_within_cells(
    nodes: DataFrame, threshold: float, cells: CellConfig
) -> DataFrame:
    centroids = _deduplicate_centroids(spherical_kmeans(nodes, cells), threshold)

    def assign_batch(column: pa.Array) -> pa.Array:
        return _assign_cells(
            _normalise_vectors(column, centroids.shape[1]), centroids, threshold
        )

    def compare_tile(tile: pa.RecordBatch) -> Sequence[np.ndarray]:
        left, right = split_tile(tile)
        unit_vectors = _normalise_vectors(tile["embedding"], len(tile["embedding"][0]))
        is_match = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            left[:, None] < right
        )
        if is_match.any():
            is_match &= ~_compared_in_earlier_cell(tile, left, right)
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += is_match @ copies[right]
        n_links[right] += copies[left] @ is_match
        roots = merge_components(
            np.arange(len(tile)),
            left[is_match.any(axis=1)],
            right,
            lambda row, candidates: is_match[row, candidates - right[0]],
        )
        has_links = n_links > 0
        return node_ids[has_links], node_ids[roots[has_links]], n_links[has_links]

    assignments = nodes.drop("key", "first_id").withColumn(
        "placement", F.arrow_udf(assign_batch, _CELL_ASSIGNMENT_SCHEMA)("embedding")
    )
    tiled = _assign_cell_tiles(
        materialise(assignments.select("*", "placement.*").drop("placement"), "cells"),
        cells.block_rows,
    )
    columns = ["home", "earlier", "copies", "embedding"]
    return map_tiles(
        tiled, columns, compare_tile, "node long, other long, n_links long"
    )


def _assign_cell_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles pairing a cell's home nodes with each other and with the guests replicated to it.

    Guest-guest pairs are covered in other cells. Only a node's row in its home cell lists the
    ``earlier`` cells that the node is replicated to.
    """
    is_home_cell = F.col("cell") == F.col("home")
    members = assignments.withColumn("cell", F.explode("cells")).withColumns(
        {
            "group": F.xxhash64("kind", "cell"),
            "earlier": F.when(
                is_home_cell, F.filter("cells", lambda cell: cell < F.col("home"))
            ).otherwise(F.array()),
        }
    )
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n"),
        F.ceil(F.count_if(is_home_cell) / block_rows).alias("home_blocks"),
        F.ceil(F.count_if(~is_home_cell) / block_rows).alias("guest_blocks"),
    )
    members_with_sizes = members.join(
        materialise(
            group_sizes.filter("n > 1 AND home_blocks > 0").drop("n"), "groups"
        ),
        "group",
    )
    block_id = F.when(is_home_cell, get_block_id("home_blocks")).otherwise(
        F.col("home_blocks") + get_block_id("guest_blocks")
    )
    return replicate_to_tiles(
        members_with_sizes,
        block_id,
        F.col("home_blocks") + F.when(is_home_cell, F.col("guest_blocks")).otherwise(0),
    )


def _compared_in_earlier_cell(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs counted in an earlier cell: the right node's home cell, if the left node is replicated there."""
    home_cells, home_indices = np.unique(
        tile["home"].to_numpy()[right], return_inverse=True
    )
    earlier_cells = tile["earlier"].flatten().to_numpy()
    row_indices = np.arange(len(tile)).repeat(
        tile["earlier"].value_lengths().to_numpy()
    )
    is_shared = np.isin(earlier_cells, home_cells)
    membership = np.zeros((len(tile), len(home_cells)), bool)
    membership[
        row_indices[is_shared], np.searchsorted(home_cells, earlier_cells[is_shared])
    ] = True
    return membership[left][:, home_indices]
