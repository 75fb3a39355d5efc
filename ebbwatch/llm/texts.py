"""Array helpers for the texts of one Arrow batch, used inside tasks.

Many texts are held as one byte array and their *bounds*: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_BATCH_BYTES = 2 * 1024 * 1024
_ROW_BYTES = 256
_HASH_BASE = 0x9E3779B97F4A7C15


def sizes(column: pa.Array) -> np.ndarray:
    """The number of bytes of each text."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def iter_batch_slices(row_bytes: np.ndarray) -> Iterator[slice]:
    """Divide rows of these sizes into runs of a few megabytes, which bounds working memory."""
    numbers = lengths_to_offsets(row_bytes + _ROW_BYTES)[:-1] // _BATCH_BYTES
    starts = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(row_bytes)]))


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches that hold a bounded amount of a text column."""
    for batch in batches:
        for portion in iter_batch_slices(sizes(batch[column])):
            yield batch[portion]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a text column; null counts as empty."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_at_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes between consecutive bounds, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The bytes of ordered stretches that do not overlap."""
    bounds = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return split_at_offsets(data, bounds).take(np.arange(0, 2 * len(starts), 2))


def find_runs(
    inside: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values within each text, and each text's bounds among the runs."""
    continues = np.zeros(len(inside) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    return (
        starts,
        np.flatnonzero(inside & ~continues[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The :func:`runs` of bytes that are not ASCII white space."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds)


def word_counts(column: pa.Array) -> pa.Array:
    """The number of :func:`words` of each text; null has none."""
    counts = np.zeros(len(column), np.int64)
    for portion in iter_batch_slices(sizes(column)):
        *_, word_bounds = words(*to_utf8_buffers(column[portion]))
        counts[portion] = np.diff(word_bounds)
    return pa.array(counts)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One Arrow list per pair of consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One Arrow list per row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.Array) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash of every ``width`` consecutive values, in their unsigned integer type.

    Hashes of a window are rolled into those of a window twice as wide, so the
    work is a few whole-array steps rather than one step per value.
    """
    if len(values) < width:
        return values[:0]
    number = values.dtype.type
    modulus = 1 << 8 * values.itemsize
    hashes, covered = values, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-covered] * number(pow(_HASH_BASE, covered, modulus))
        doubled += hashes[covered:]
        hashes, covered = doubled, 2 * covered
        if bit == "1":
            hashes = hashes[:-1] * number(_HASH_BASE % modulus) + values[covered:]
            covered = covered + 1
    return hashes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Make every bit of 64-bit values depend on all others (the SplitMix64 finaliser)."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def compress(column: pa.Array) -> pa.Array:
    """Each text as a Zstandard frame; null stays null."""
    codec = zstandard.ZstdCompressor(level=3)
    texts = (text.as_py() for text in column.cast(pa.large_binary()))
    return pa.array(
        [None if text is None else codec.compress(text) for text in texts], pa.binary()
    )


def decompress(column: pa.Array) -> pa.Array:
    """The texts that :func:`compress` was given."""
    codec = zstandard.ZstdDecompressor()
    texts = [
        None if frame is None else codec.decompress(frame)
        for frame in column.to_pylist()
    ]
    return pa.array(texts, pa.binary()).view(pa.string())
