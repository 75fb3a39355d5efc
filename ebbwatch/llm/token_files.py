"""Store token ids as Arrow stream files of fixed-length sequences.

Documents are concatenated in ascending ``doc_id`` order, each followed by an EOS token. Every row
of a file is one sequence: ``input_ids`` and ``mask`` are fixed-size lists, and ``doc_ids`` and
``doc_lengths`` describe the documents that start in it. Only a file's last sequence is padded.
Files are uncompressed to allow zero-copy reads when memory-mapped.

The Parquet table ``manifest`` lists the files with their offsets in the corpus and the byte offset
of each record batch. Every task attempt uses unique file names and only the attempts that Spark
commits are added to the manifest, so a lost executor leaves orphan files at worst.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import texts
from ebbwatch.llm.byte_pairs import BytePairCodec
from ebbwatch.llm.frames import materialise
from ebbwatch.operators.ordering import RANGE, with_running_totals
from ebbwatch.session import get_parallelism
from ebbwatch.workspace import resolve_uri, path_exists

_MANIFEST = "manifest"
_FILE_ENTRY_SCHEMA = "number long, file string, n_tokens long, n_sequences long, batch_rows long, batch_offsets array<long>"


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings. A task buffers one file's tokens in memory, and documents never span files."""

    end_id: int = 0
    sequence_length: int = 2_048
    batch_rows: int = 256
    tokens_per_file: int = 1 << 24


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenise ``text`` into files under ``folder``, a shared path resolved by Spark, and return the manifest.

    Null or empty text is encoded as just the EOS token, and long text spans multiple sequences.
    Null ids sort last; rows with duplicate ids are all written, ordered by the hash of their
    text. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if path_exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files")
    codec = BytePairCodec(spark, tokenizer_file)
    uri = resolve_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, table in enumerate(_iter_file_tables(batches, codec, layout)):
            yield pa.RecordBatch.from_pylist(
                [{"number": file_index, **_write_file(table, uri, layout)}]
            )

    # Duplicate rows are interchangeable, so the input partition id can safely spread them across tasks.
    tiebreakers = F.xxhash64("text").alias("tie"), F.spark_partition_id().alias(
        "origin"
    )
    keyed_df = docs.select(F.col("doc_id").cast("long"), "text", *tiebreakers)
    sort_keys = F.asc_nulls_last("doc_id"), "tie", "origin"
    written_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_ENTRY_SCHEMA)
    )
    files_df = materialise(
        written_df.withColumn(RANGE, F.spark_partition_id()), "token-files"
    )
    with_running_totals(files_df, [], "number", ["n_tokens", "n_sequences"]).select(
        *files_df.drop("number", RANGE).columns,
        (F.col("n_tokens_through") - F.col("n_tokens")).alias("first_token"),
        (F.col("n_sequences_through") - F.col("n_sequences")).alias("first_sequence"),
    ).write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``start`` is the document's token offset in the corpus, excluding padding.
    """
    uri = resolve_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open(uri, entry["file"]) as source:
                table = pa.ipc.open_stream(source).read_all()
            token_ids, doc_ids, lengths = (
                table[name].combine_chunks().flatten()
                for name in ("input_ids", "doc_ids", "doc_lengths")
            )
            doc_offsets = texts.lengths_to_offsets(lengths.to_numpy())
            for batch_slice in texts.iter_batch_slices(4 * lengths.to_numpy()):
                offsets = doc_offsets[batch_slice.start : batch_slice.stop + 1]
                token_bytes = (
                    token_ids.to_numpy()[offsets[0] : offsets[-1]]
                    .astype("<u4")
                    .view(np.uint8)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[batch_slice],
                        "start": entry["first_token"] + offsets[:-1],
                        "n_tokens": lengths[batch_slice],
                        "ids": texts.split_at_offsets(
                            token_bytes, 4 * (offsets - offsets[0])
                        ).cast(pa.binary()),
                    }
                )

    files_df = spark.read.parquet(f"{folder}/{_MANIFEST}").select("file", "first_token")
    return files_df.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class SequenceReader:
    """Random-access reader of stored sequences for training jobs. Does not require Spark."""

    def __init__(self, folder: str) -> None:
        file_system, path = _resolve_filesystem(folder)
        self._folder = folder
        self._manifest = pq.read_table(
            f"{path}/{_MANIFEST}", filesystem=file_system
        ).sort_by("first_sequence")
        self._bounds = texts.lengths_to_offsets(
            self._manifest["n_sequences"].to_numpy()
        )

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask. For local paths, these are views of the memory-mapped file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = int(np.searchsorted(self._bounds, index, "right")) - 1
        entry = self._manifest.slice(file_index, 1).to_pylist()[0]
        batch_index, row_index = divmod(
            index - entry["first_sequence"], entry["batch_rows"]
        )
        with _open(self._folder, entry["file"]) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(entry["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["mask"][row_index].values,
        )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a local path or URI to an Arrow file system and path, mapping Hadoop's s3a and s3n schemes to s3."""
    if not re.match("[a-z][a-z0-9+.-]*:/", path):
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _open(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(f"{folder}/{name}")
    return (
        pa.memory_map(path)
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file(path)
    )


def _iter_file_tables(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec, layout: TokenFileLayout
) -> Iterator[pa.Table]:
    buffered_batches, n_tokens = [], 0
    for batch in texts.split_batches(batches, "text"):
        encoded = codec.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy().astype(codec.id_type), offsets[1:], layout.end_id
        )
        docs_with_eos = texts.to_list_array(
            token_ids, offsets + np.arange(len(offsets))
        )
        # Copy the document ids, since a view would keep the batch's text in memory.
        buffered_batches.append(
            pa.record_batch(
                {
                    "doc_id": pa.array(batch["doc_id"].to_pylist(), pa.int64()),
                    "ids": docs_with_eos,
                }
            )
        )
        n_tokens += len(token_ids)
        if n_tokens >= layout.tokens_per_file:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, n_tokens = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _pack_sequences(table: pa.Table, layout: TokenFileLayout) -> pa.RecordBatch:
    seq_length = layout.sequence_length
    lengths = np.concatenate(
        [chunk.value_lengths() for chunk in table["ids"].chunks], dtype=np.int64
    )
    doc_offsets = texts.lengths_to_offsets(lengths)
    token_chunks = [chunk.values.to_numpy() for chunk in table["ids"].chunks]
    token_ids = np.concatenate(
        [
            *token_chunks,
            np.full(
                -doc_offsets[-1] % seq_length, layout.end_id, token_chunks[0].dtype
            ),
        ]
    )
    mask = np.ones(len(token_ids), bool)
    mask[doc_offsets[-1] :] = False
    list_offsets = np.searchsorted(
        doc_offsets[:-1], np.arange(0, len(token_ids) + 1, seq_length)
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(token_ids), seq_length
            ),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), seq_length),
            "doc_ids": texts.to_list_array(
                table["doc_id"].combine_chunks(), list_offsets
            ),
            "doc_lengths": texts.to_list_array(lengths, list_offsets),
        }
    )


def _write_file(table: pa.Table, folder: str, layout: TokenFileLayout) -> dict:
    sequences = _pack_sequences(table, layout)
    name = f"tokens-{uuid.uuid4().hex}.arrows"
    offsets = []
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_stream(
        sink, sequences.schema
    ) as writer:
        for start in range(0, len(sequences), layout.batch_rows):
            batch = sequences.slice(start, layout.batch_rows)
            writer.write_batch(batch)
            offsets.append(sink.tell() - pa.ipc.get_record_batch_size(batch))
    return {
        "file": name,
        "n_tokens": sequences["mask"].values.true_count,
        "n_sequences": len(sequences),
        "batch_rows": layout.batch_rows,
        "batch_offsets": offsets,
    }
