"""Tests for exact shard sizes and shuffle uniformity."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbwatch.llm.sharding import (
    sample_multivariate_hypergeometric,
    sample_contingency_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_colliding_columns


def test_samples_follow_multivariate_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population_counts = np.array([3, 0, 2, 4])
    frequencies = Counter(
        tuple(sample_multivariate_hypergeometric(rng, population_counts, 4))
        for _ in range(20_000)
    )
    for sample, count in frequencies.items():
        assert count / 20_000 == pytest.approx(
            math.prod(map(math.comb, population_counts, sample)) / math.comb(9, 4),
            abs=0.01,
        )


def test_separately_sampled_contingency_rows_match_marginals_for_a_trillion_records():
    partition_sizes = np.array([4 * 10**11, 0, 7, 10**11 - 7, 5 * 10**11])
    shard_sizes = np.array([*[10**11] * 10, 0])
    matrix = np.array(
        [
            sample_contingency_row(partition_sizes, shard_sizes, partition, 1)
            for partition in range(len(partition_sizes))
        ]
    )
    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == partition_sizes.tolist()
    assert matrix.sum(axis=0).tolist() == shard_sizes.tolist()


def test_skewed_partitions_produce_balanced_shuffled_and_reproducible_shards(spark):
    skewed_df = spark.range(0, 9_000, 1, 1).union(spark.range(9_000, 10_003, 1, 6))
    assignments = np.array(shuffle_into_shards(skewed_df, 7).orderBy("id").collect())
    assert assignments[:, 0].tolist() == list(range(10_003))
    for shard in range(7):
        ids, _, slots = assignments[assignments[:, 1] == shard].T
        assert sorted(slots) == list(range(1_429))
        assert abs(np.corrcoef(ids, slots)[0, 1]) < 0.1
        assert abs(ids.mean() - 5_001) < 300
    assert (
        np.array(shuffle_into_shards(skewed_df, 7).orderBy("id").collect())
        == assignments
    ).all()
    assert (
        np.array(shuffle_into_shards(skewed_df, 7, seed=1).orderBy("id").collect())
        != assignments
    ).any()


@pytest.mark.parametrize("shards", [3, 40])
def test_sharding_preserves_edge_case_and_duplicate_rows(spark, shards):
    docs = with_colliding_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "shard",
        "origin",
        "place",
    )
    sharded_df = shuffle_into_shards(docs, shards)
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        docs.drop("shard").collect()
    )
    assert sorted(sharded_df.select("slot", "shard").collect()) == [
        divmod(i, shards) for i in range(2 * len(EDGE_CASE_TEXTS))
    ]


def test_empty_input_returns_empty_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 4).collect() == []


def test_write_shards_writes_each_row_once_in_slot_order(spark, tmp_path):
    output_dir = tmp_path / "shards"
    write_shards(spark.range(0, 1_000, 1, 2), str(output_dir), 3)
    assert sorted(pq.read_table(output_dir)["id"].to_pylist()) == list(range(1_000))
    for shard, size in enumerate([334, 333, 333]):
        slots_per_file = [
            pq.read_table(file)["slot"].to_pylist()
            for file in output_dir.glob(f"shard={shard}/*.parquet")
        ]
        assert all(slots == sorted(slots) for slots in slots_per_file)
        assert sorted(slot for slots in slots_per_file for slot in slots) == list(
            range(size)
        )
