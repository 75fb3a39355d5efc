"""Shuffle rows uniformly into exact-size shards using a hypergeometric communication matrix (Gustedt, 2008).

Under a uniform permutation, the row counts sent from each input partition to each destination
follow a multivariate hypergeometric distribution. Sampling those counts first, then permuting each
partition, exchanging rows and permuting each destination makes every permutation equally likely,
without a global sort.

Destinations are sub-shards (*pieces*), so a shard never has to fit in a single task. The matrix is
never materialised: each task derives its own row from the shared seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.session import get_parallelism
from ebbwatch.workspace import checkpointed

_PIECES_PER_SLOT = 4
# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_RANK_BITS = 33


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n: int
) -> np.ndarray:
    """Return per-category counts for ``n`` draws without replacement: an exact multivariate hypergeometric sample.

    NumPy's sampler is limited to a population of one billion. Bernoulli sampling gives a uniform
    subset of roughly the right size, which stays uniform when random items are added or removed.
    """
    sample = rng.binomial(population, n / max(population.sum(), 1))
    surplus = int(sample.sum()) - n
    cumulative_counts = np.cumsum(sample if surplus > 0 else population - sample)
    to_adjust = np.searchsorted(
        cumulative_counts,
        rng.choice(cumulative_counts[-1], abs(surplus), replace=False),
        "right",
    )
    return sample - np.sign(surplus) * np.bincount(to_adjust, minlength=len(population))


def sample_contingency_row(
    row_totals: np.ndarray, col_totals: np.ndarray, partition: int, seed: int
) -> np.ndarray:
    """Sample one row of a random contingency table with margins ``row_totals`` and ``col_totals``.

    The partition range is bisected repeatedly. Each step splits the column totals with a seeded
    draw that every partition in that range reproduces identically.
    """
    low, high = 0, len(row_totals)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_totals = sample_multivariate_hypergeometric(
            rng, col_totals, int(row_totals[low:middle].sum())
        )
        low, high, col_totals = (
            (low, middle, left_totals)
            if partition < middle
            else (middle, high, col_totals - left_totals)
        )
    return col_totals


def shuffle_into_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row. The result is deterministic for a given seed and input
    partitioning. Assignment ignores row values, so nulls and long texts need no special handling and
    duplicates spread evenly. Existing ``shard`` or ``slot`` columns are overwritten. If there are fewer
    rows than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = df.sparkSession
    # Checkpoint so that the count and every retry see the same partition contents and row order.
    snapshot = checkpointed(df.select(F.struct("*").alias("row")))
    counts = dict(snapshot.groupBy(F.spark_partition_id()).count().collect())
    partition_sizes = np.array(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)]
    )

    shard_sizes = partition_sizes.sum() // num_shards + (
        np.arange(num_shards) < partition_sizes.sum() % num_shards
    )
    pieces_per_shard = math.ceil(_PIECES_PER_SLOT * get_parallelism(spark) / num_shards)
    rows_per_piece = math.ceil(shard_sizes[0] / pieces_per_shard)
    piece_sizes = np.clip(
        shard_sizes[:, None] - rows_per_piece * np.arange(pieces_per_shard),
        0,
        rows_per_piece,
    ).ravel()

    def assign_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        end_offsets = None
        for row_ids in batches:
            partition_ids, ranks = np.divmod(row_ids.to_numpy(), 1 << _RANK_BITS)
            if end_offsets is None:
                end_offsets = np.cumsum(
                    sample_contingency_row(
                        partition_sizes, piece_sizes, int(partition_ids[0]), seed
                    )
                )
            yield pa.array(np.searchsorted(end_offsets, ranks, "right"), pa.int32())

    indexed = snapshot.withColumn("origin", F.monotonically_increasing_id())
    permuted = indexed.sortWithinPartitions(
        F.xxhash64(F.lit(seed), F.lit("send"), "origin")
    )
    assigned = permuted.withColumn("place", F.monotonically_increasing_id()).select(
        "row", "origin", F.arrow_udf(assign_pieces, "int")("place").alias("piece")
    )
    piece_window = Window.partitionBy("piece").orderBy(
        F.xxhash64(F.lit(seed), F.lit("receive"), "origin")
    )
    slot = (
        (F.col("piece") % pieces_per_shard).cast("long") * rows_per_piece
        + F.row_number().over(piece_window)
        - 1
    )
    shuffled = assigned.repartitionById(get_parallelism(spark), "piece").withColumn(
        "slot", slot
    )
    row = (
        F.col("row")
        .withField("shard", (F.col("piece") / pieces_per_shard).cast("int"))
        .withField("slot", F.col("slot"))
    )
    return shuffled.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, folder: str, num_shards: int, *, seed: int = 0) -> None:
    """Write the result of :func:`shuffle_into_shards` to a new Parquet directory, partitioned by shard.

    Each piece is written in slot order by the task that received it, which avoids another shuffle.
    """
    sharded = shuffle_into_shards(df, num_shards, seed=seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
