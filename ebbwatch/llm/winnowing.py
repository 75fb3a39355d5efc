"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm import texts
from ebbwatch.llm.frames import materialise

_FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>>"


@dataclass(frozen=True)
class WinnowingConfig:
    """Hash every k-gram of ``gram`` code points and keep the minimum of each sliding ``window`` of hashes.

    Two texts that share a passage of ``gram + window - 1`` code points are guaranteed to share a hash
    within it, and passages shorter than ``gram`` never match.

    Short texts therefore get too few hashes to estimate similarity. If ``share`` is set, a passage
    covering that fraction of the longer text is also guaranteed to match, regardless of its length:
    short texts use a smaller window and, if k is still too large, repeatedly halved k-grams as well.
    Both adjustments only add hashes, so short texts still match long ones.
    """

    gram: int = 16
    window: int = 49
    share: float | None = None

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes and the start positions of their k-grams; ties go to the rightmost k-gram."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
        if not text:
            return code_points, np.empty(0, np.int64)
        guarantee_threshold, gram_sizes = self.gram + self.window - 1, [self.gram]
        if self.share is not None:
            guarantee_threshold = min(
                guarantee_threshold, max(1, int(self.share * len(code_points)))
            )
        while gram_sizes[-1] > guarantee_threshold:
            gram_sizes.append(gram_sizes[-1] // 2)
        capped_sizes = sorted(
            {min(k, len(code_points)) for k in gram_sizes}, reverse=True
        )
        hashes, positions = zip(
            *(
                _window_minima(code_points, k, max(1, guarantee_threshold - k + 1))
                for k in capped_sizes
            )
        )
        return np.concatenate(hashes), np.concatenate(positions)


def _window_minima(
    code_points: np.ndarray, gram_size: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = texts.mix_hashes(texts.rolling_hashes(code_points, gram_size))
    window = min(window, len(hashes))
    minima, width = hashes, 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    # The selection changes only when a smaller or equal hash enters the window or the selected hash leaves it.
    last_is_min = hashes[window - 1 :] == minima
    change_indices = np.flatnonzero(
        last_is_min | np.append(True, minima[1:] != minima[:-1])
    )
    # Only the second case requires scanning the window. In repetitive text, every change is the first case.
    positions = change_indices + window - 1
    needs_scan = ~last_is_min[change_indices]
    positions[needs_scan] -= hashes[
        positions[needs_scan, None] - np.arange(window)
    ].argmin(axis=1)
    return hashes[positions], positions


def fingerprint(
    text: Column | str, config: WinnowingConfig = WinnowingConfig()
) -> Column:
    """Compute a text's fingerprint: the selected ``hashes`` and their zero-based code point ``positions``.

    Null or empty text has no hashes. If ``share`` is unset, text too short for a full window has exactly one.
    The result depends only on the text, so identical texts and duplicate rows get the same fingerprint.
    """

    def winnow(column: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *(config.select(value.as_py() or "") for value in column)
        )
        offsets = texts.lengths_to_offsets([len(doc_hashes) for doc_hashes in hashes])
        fields = np.concatenate(hashes).view(np.int64), np.concatenate(
            positions, dtype=np.int32
        )
        return pa.StructArray.from_arrays(
            [texts.to_list_array(field, offsets) for field in fields],
            ["hashes", "positions"],
        )

    return F.arrow_udf(winnow, _FINGERPRINT_SCHEMA)(text)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hashes"], right["hashes"]))
        ),
        F.lit(1.0),
    )


def digest(fingerprint_col: Column) -> Column:
    """Return the SHA-256 hex digest of a fingerprint's hashes and positions."""
    return F.sha2(F.to_json(fingerprint_col), 256)


def find_repeated_passages(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find passages repeated from an earlier document: ``doc_id``, ``position``, ``source_id`` and ``source_position``.

    Each selected k-gram is matched to its first occurrence in the document with the smallest id, so the
    output is linear, not quadratic, in the number of documents sharing a passage. Rows with a null id
    are skipped, duplicate rows count once and other columns are ignored.
    """
    fingerprints_df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", fingerprint("text", config).alias("prints")
    )
    hashes_df = fingerprints_df.select(
        "doc_id", F.inline(F.arrays_zip("prints.hashes", "prints.positions"))
    )
    hashes_df = materialise(
        hashes_df.toDF("doc_id", "hash", "position"), "fingerprints"
    )
    first_occurrence = F.min(F.struct("doc_id", "position")).alias("first")
    hash_stats_df = hashes_df.groupBy("hash").agg(
        first_occurrence, F.max("doc_id").alias("last")
    )
    sources_df = hash_stats_df.filter(F.col("first.doc_id") < F.col("last")).select(
        "hash",
        F.col("first.doc_id").alias("source_id"),
        F.col("first.position").alias("source_position"),
    )
    return (
        hashes_df.join(materialise(sources_df, "sources"), "hash")
        .filter("doc_id > source_id")
        .drop("hash")
        .distinct()
    )
