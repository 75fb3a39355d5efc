"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from ebbwatch.llm.embedding_cells import (
    CellConfig,
    embedding_duplicate_groups,
    spherical_kmeans,
)
from ebbwatch.operators.joins import local_table
from tests.llm.corpus import brute_force_components, with_colliding_columns


def vectors(spark, rows):
    return local_table(spark, rows, "vec_id long, embedding array<double>, label int")


@pytest.fixture(scope="module")
def crowd():
    """Return clustered embedding rows and their adjacency matrix.

    Cosine similarities within each cluster are near the threshold, and one cluster holds a third of the rows.
    """
    rng = np.random.default_rng(0)
    cluster_ids = np.concatenate([np.zeros(500, int), rng.integers(1, 300, 1_000)])
    points = rng.normal(size=(300, 64))[cluster_ids] + rng.normal(
        scale=0.14, size=(1_500, 64)
    )
    points[:50] = points[0]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    labels = rng.integers(2, size=1_500)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1_500, dtype=bool)
    )
    return list(zip(range(1_500), points.tolist(), labels.tolist())), adjacency


def test_probing_all_cells_counts_each_link_once(spark, crowd):
    rows, adjacency = crowd
    components = brute_force_components(len(rows), lambda a, b: adjacency[a, b])
    actual = embedding_duplicate_groups(
        vectors(spark, rows), cells=CellConfig(count=3, block_rows=100)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, adjacency[i].sum(), c, i == c) for i, c in enumerate(components)
    ]


def test_default_cells_give_high_recall_without_false_positives(spark, crowd):
    rows, adjacency = crowd
    actual = np.array(
        [
            row.n_links
            for row in embedding_duplicate_groups(vectors(spark, rows))
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert (actual <= adjacency.sum(axis=1)).all()
    assert actual[:500].sum() >= 0.98 * adjacency[:500].sum()
    assert actual[500:].sum() >= 0.98 * adjacency[500:].sum()


def count_neighbours(points, threshold=0.98):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return np.concatenate(
        [
            (block @ unit_vectors.T >= threshold).sum(axis=1) - 1
            for block in np.array_split(unit_vectors, 60)
        ]
    )


def test_finds_all_links_in_large_skewed_input(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30_000, 64))
    points[:10_000] = points[0] + rng.normal(scale=0.05, size=(10_000, 64))
    rows = [(i, point, 0) for i, point in enumerate(points.tolist())]
    actual = (
        embedding_duplicate_groups(vectors(spark, rows)).toArrow().sort_by("vec_id")
    )
    np.testing.assert_array_equal(actual["n_links"], count_neighbours(points))
    assert actual["component_id"].to_pylist() == [0] * 10_000 + list(
        range(10_000, 30_000)
    )


@pytest.mark.parametrize("width, threshold", [(4, 0.98), (12, 0.8)])
def test_links_across_cell_boundaries_are_counted_once(spark, width, threshold):
    points = np.random.default_rng(1).normal(size=(900, width))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = brute_force_components(len(points), lambda a, b: adjacency[a, b])
    rows = [(i, point, 0) for i, point in enumerate(points.tolist())]
    actual = embedding_duplicate_groups(
        vectors(spark, rows), threshold, CellConfig(count=300, block_rows=3)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, adjacency[i].sum() - 1, c, i == c) for i, c in enumerate(components)
    ]


def test_finds_all_links_when_vectors_have_more_dimensions_than_centroids(spark):
    rng = np.random.default_rng(2)
    points_8d = rng.normal(size=(400, 8))
    points_9d = np.column_stack([rng.normal(scale=0.03, size=(100, 8)), np.ones(100)])
    rows = [
        (i, point, 0) for i, point in enumerate(points_8d.tolist() + points_9d.tolist())
    ]
    actual = (
        embedding_duplicate_groups(vectors(spark, rows)).toArrow().sort_by("vec_id")
    )
    assert actual["n_links"].to_pylist() == [
        *count_neighbours(points_8d),
        *count_neighbours(points_9d),
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *((i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, 1e290], 1),
        (32, [1e-310, 0.0], 1),
    ]
    actual_df = embedding_duplicate_groups(
        with_colliding_columns(vectors(spark, rows), "n_links")
    )
    assert actual_df.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in (*range(12), 20, 21, 22)),
        *((i, 3, 30, i == 30) for i in (30, 30, 31, 32)),
    ]


def test_centroids_are_normalised_cell_means(spark):
    points = [[5.0, 1.0], [10.0, -2.0], [-1.0, 0.1], [-3.0, -0.3]]
    centroids = spherical_kmeans(
        vectors(spark, [(0, point, 0) for point in points]), CellConfig(count=2)
    )
    np.testing.assert_allclose(
        sorted(centroids.tolist()), [[-1, 0], [1, 0]], atol=1e-12
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_duplicate_groups(vectors(spark, [])).collect() == []
