"""Near-duplicate document detection using b-bit MinHash (Li and König, 2010).

1. A single scan computes each text's LSH band hashes and a signature packing the low bits of its minima.
2. Texts with identical shingle sets are deduplicated into one node, however many copies there are.
3. Within each band bucket, similarity is estimated from signature bit counts. Candidate pairs
   connect nodes into candidate clusters.
4. Only texts within those clusters are compared, and links are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm import texts
from ebbwatch.llm.components import connected_components, with_component_id
from ebbwatch.llm.frames import content_key, materialise
from ebbwatch.llm.tiles import MatchPredicate, spanning_links, with_block_count

_SKETCH_SCHEMA = "doc_id long, text_hash long, set_key binary, n_shingles long, signature array<long>, bands array<long>"
_SHINGLE_BATCH_SIZE = 512
_TOLERANCE_STDDEVS = 5


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and MinHash LSH settings for candidate generation.

    With the defaults, the false negative rate is about three in a million for a pair exactly at the
    threshold, and under one in a trillion at 0.9. The block sizes only affect how work is partitioned.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    bits: int = 2
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    block_rows: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature a whole number of 64-bit words"
            )
        if self.bands * self.band_rows > self.hashes:
            raise ValueError("The bands need more hashes than there are")

    def shingle_sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        data, offsets = texts.to_utf8_buffers(pc.ascii_lower(column))
        starts, ends, word_offsets = texts.words(data, offsets)
        encoded = texts.extract_byte_ranges(data, starts, ends).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        word_hashes = vocab_hashes[encoded.indices.to_numpy()]
        shingle_hashes = texts.mix_hashes(
            texts.rolling_hashes(word_hashes, self.shingle_words)
        )
        shingle_sets = []
        for start, end in pairwise(word_offsets.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(shingle_hashes[start : end - self.shingle_words + 1])
                shingle_sets.append(
                    shingles[np.append(True, shingles[1:] != shingles[:-1])]
                )
            else:
                shingle_sets.append(
                    texts.mix_hashes(
                        texts.rolling_hashes(
                            word_hashes[start:end], max(end - start, 1)
                        )
                    )
                )
        return shingle_sets

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under every permutation, rehashed so that its low bits are uniform."""
        salts = np.random.default_rng(self.seed).integers(
            1 << 63, size=self.hashes, dtype=np.uint64
        )
        multipliers = (salts.astype(np.uint32) | 1)[:, None]
        minima = np.full((len(shingle_sets), self.hashes), 0xFFFFFFFF, np.uint32)
        for set_minima, shingles in zip(minima, shingle_sets):
            shingles32 = shingles.astype(np.uint32)
            for start in range(0, len(shingles32), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    set_minima,
                    (multipliers * shingles32[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=set_minima,
                )
        return texts.mix_hashes(minima + salts)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        bit_fields = (minima & (1 << self.bits) - 1).reshape(
            len(minima), -1, len(shifts)
        )
        return np.bitwise_or.reduce(bit_fields << shifts, axis=2)

    def band_hashes(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band of full-width minima; low bits alone would give too few buckets for a large corpus."""
        return (
            minima[:, : self.bands * self.band_rows]
            .reshape(-1, self.bands, self.band_rows)
            .sum(axis=2)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random b-bit collisions."""
        mismatches = left ^ right
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> (1 << step)
        mismatches &= np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=-1) / self.hashes
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def plausible(self, signatures: pa.Array) -> MatchPredicate:
        """Return a predicate that accepts pairs whose estimated similarity is too high to rule out a match."""
        packed = texts.list_array_to_matrix(signatures).view(np.uint64)
        threshold = self.percent / 100
        collision_prob = 0.5**self.bits
        match_rate = collision_prob + (1 - collision_prob) * threshold
        stddev = math.sqrt(match_rate * (1 - match_rate) / self.hashes) / (
            1 - collision_prob
        )
        cutoff = threshold - _TOLERANCE_STDDEVS * stddev
        return (
            lambda row, candidates: self.estimate(packed[candidates], packed[row])
            >= cutoff
        )

    def confirmed(self, column: pa.Array) -> MatchPredicate:
        """Return a predicate that checks exact Jaccard similarity, using bitmaps of the shingles shared between texts."""
        shingle_sets = self.shingle_sets(column)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, codes, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        bit_positions = np.cumsum(is_shared) - 1
        bitmaps = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
        for bitmap, doc_codes in zip(bitmaps, np.split(codes, np.cumsum(sizes)[:-1])):
            is_present = np.zeros(64 * len(bitmap), bool)
            is_present[bit_positions[doc_codes[is_shared[doc_codes]]]] = True
            bitmap[:] = np.packbits(is_present).view(np.uint64)

        def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
            intersection_sizes = np.bitwise_count(
                bitmaps[candidates] & bitmaps[row]
            ).sum(axis=1, dtype=np.int64)
            return 100 * intersection_sizes >= self.percent * (
                sizes[candidates] + sizes[row] - intersection_sizes
            )

        return is_match


def sketches(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, text and shingle set hashes, ``n_shingles``, ``signature`` and ``bands``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.split_batches(batches, "text"):
            shingle_sets = minhash.shingle_sets(batch["text"])
            minima = minhash.minima(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "signature": texts.matrix_to_list_array(
                        minhash.signatures(minima).view(np.int64)
                    ),
                    "bands": texts.matrix_to_list_array(
                        minhash.band_hashes(minima).view(np.int64)
                    ),
                }
            )

    return _select_with_doc_key(docs, "text").mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Text is split into words on ASCII whitespace, with A-Z lower-cased; a text shorter than a shingle is
    one shingle. Documents are linked if the Jaccard similarity of their shingle sets reaches the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    A text that is null or has no words has no links. A row with a null id has no links, gets a null
    ``component_id`` and is kept. Duplicate rows each get the same result, rows that only share an id are
    evaluated on their own texts, long texts are not truncated and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, minhash).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated to one deterministically chosen row.
    """
    retained_keys = (
        _assign_duplicate_groups(docs, minhash)
        .filter("kept")
        .select(content_key("doc_id", "text_hash").alias("key"))
    )
    keyed = _select_with_doc_key(docs, F.struct("*").alias("row")).select(
        content_key("doc_id", "text_hash").alias("key"), "row"
    )
    deduplicated = keyed.groupBy("key").agg(
        F.min_by("row", content_key("row")).alias("row")
    )
    return deduplicated.join(retained_keys.distinct(), "key").select("row.*")


def _select_with_doc_key(docs: DataFrame, payload: Column | str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), payload
    )


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    doc_sketches = materialise(sketches(docs, minhash), "sketches")
    is_valid = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets = (
        doc_sketches.filter(is_valid)
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
            *(
                F.any_value(name).alias(name)
                for name in ("n_shingles", "signature", "bands")
            ),
        )
    )
    nodes = materialise(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )
    links = _verify_candidates(
        docs, nodes, _candidate_clusters(nodes, minhash), minhash
    )
    components = with_component_id(nodes.select("node", "first_id", "set_key"), links)
    valid_rows = doc_sketches.filter(is_valid).join(components, "set_key")
    invalid_rows = doc_sketches.filter(~is_valid).withColumn(
        "component_id", F.col("doc_id")
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    columns = "doc_id", "text_hash", "n_shingles", "component_id", is_representative
    return valid_rows.select(*columns).union(invalid_rows.select(*columns))


def _candidate_clusters(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    band_buckets = nodes.select(
        "node",
        F.explode("bands").alias("group"),
        F.lit(1 / minhash.block_rows).alias("load"),
    )
    members = with_block_count(band_buckets).join(
        nodes.select("node", F.col("signature").alias("payload")), "node"
    )
    return connected_components(
        spanning_links(members, minhash.plausible)
    ).withColumnRenamed("root", "group")


def _verify_candidates(
    docs: DataFrame, nodes: DataFrame, clusters: DataFrame, minhash: MinHash
) -> DataFrame:
    load = F.greatest(
        F.lit(1 / minhash.block_rows),
        F.least(F.col("n_shingles") / minhash.block_shingles, F.lit(1)),
    )
    candidates = clusters.join(nodes, "node").select(
        "group",
        "node",
        F.col("first_id").alias("doc_id"),
        "text_hash",
        load.alias("load"),
    )
    candidate_docs = with_block_count(materialise(candidates, "candidates")).join(
        _select_with_doc_key(docs, F.col("text").alias("payload")),
        ["doc_id", "text_hash"],
    )
    members = candidate_docs.select(
        "group", "node", "load", "blocks", "payload"
    ).dropDuplicates(["node"])
    return spanning_links(members, minhash.confirmed)
