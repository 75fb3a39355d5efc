"""BPE encoding with chunk-level deduplication across documents, and decoding.

A rolling hash splits texts into chunks, so identical passages produce identical chunks at any offset.
Spark finds chunks shared by multiple documents using only their digests, encodes each from one
owner document, and joins the ids back to every document that contains it. A chunk boundary can
fall inside a token, so the text around the boundaries is then re-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ebbwatch.llm import texts
from ebbwatch.llm.byte_pairs import BytePairCodec, find_word_boundaries
from ebbwatch.llm.frames import compress_text
from ebbwatch.operators.joins import hot_key_salt

_HASH_WINDOW = 16
_HASH_MULTIPLIER = 0x9E3779B1


class Chunks:
    """The content-defined chunks of a text column."""

    def __init__(self, column: pa.Array, mean_bytes: int) -> None:
        self.data, self.text_bounds = texts.to_utf8_buffers(column)
        hashes = texts.rolling_hashes(
            self.data[:-1].astype(np.uint32), _HASH_WINDOW
        ) * np.uint32(_HASH_MULTIPLIER)
        cut_points = np.flatnonzero(hashes <= 0xFFFFFFFF // mean_bytes) + _HASH_WINDOW
        cut_points = cut_points[
            cut_points - self.text_bounds[self._texts_at(cut_points)] >= _HASH_WINDOW
        ]
        # Require a minimum gap so repetitive text is not split at every byte, and never split a UTF-8 character.
        has_min_gap = np.diff(cut_points, prepend=0) >= _HASH_WINDOW
        self.bounds = np.union1d(
            cut_points[has_min_gap & (self.data[cut_points] & 0xC0 != 0x80)],
            self.text_bounds,
        )
        self.holders = self._texts_at(self.bounds[:-1])
        self.contents = texts.split_at_offsets(self.data, self.bounds)
        self.digests = pa.array(
            map(xxhash.xxh3_128_digest, self.contents.to_numpy(False)), pa.binary()
        )

    def _texts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_bounds, positions, "right") - 1

    def encode(
        self, codec: BytePairCodec, digests: pa.Array, ids: pa.ListArray
    ) -> pa.ListArray:
        """Encode the full texts, reusing the given chunks' token ids and encoding each other distinct chunk once."""
        missing_digests = pc.unique(
            self.digests.filter(pc.invert(pc.is_in(self.digests, digests)))
        )
        new_ids = codec.encode(
            self.contents.take(pc.index_in(missing_digests, self.digests))
        )
        chunk_indices = pc.index_in(
            self.digests, pa.concat_arrays([digests, missing_digests])
        )
        flat_ids = (
            pa.concat_arrays([ids.cast(new_ids.type), new_ids])
            .take(chunk_indices)
            .flatten()
        )
        return self._repair_joins(codec, flat_ids)

    def _repair_joins(self, codec: BytePairCodec, flat_ids: pa.Array) -> pa.ListArray:
        """Re-encode around each chunk boundary so the ids exactly match those of the unchunked text.

        Each re-encoded span extends to the nearest word boundary on either side. A chunk with no
        word boundary is re-encoded entirely, merging the spans at its two ends.
        """
        word_offsets = find_word_boundaries(self.data, self.text_bounds)
        span_starts = word_offsets[
            np.searchsorted(word_offsets, self.bounds, "right") - 1
        ]
        span_ends = word_offsets[np.searchsorted(word_offsets, self.bounds)]
        span_offsets = np.union1d(span_starts, span_ends)
        token_offsets = texts.lengths_to_offsets(codec.sizes(flat_ids))
        reused_ids = texts.to_list_array(
            flat_ids, np.searchsorted(token_offsets, span_offsets)
        )
        reencode_indices = np.searchsorted(
            span_offsets, np.unique(span_starts[span_starts < span_ends])
        )
        reencoded_ids = codec.encode(
            texts.split_at_offsets(self.data, span_offsets).take(reencode_indices)
        )
        take_indices = np.arange(len(reused_ids))
        take_indices[reencode_indices] = len(reused_ids) + np.arange(
            len(reencode_indices)
        )
        ids = pa.concat_arrays([reused_ids, reencoded_ids]).take(take_indices)
        return texts.to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(span_offsets, self.text_bounds)],
        )


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    decode: bool = False,
    chunk_bytes: int = 1_024,
) -> DataFrame:
    """Replace ``text`` with ``ids`` that exactly match the tokenizer's output without adding special tokens.

    If ``decode`` is true, the same task also decodes the ids and stores the result in ``text``.
    ``chunk_bytes`` is the mean chunk size and never affects the ids. Texts are compressed and shuffled
    once. Null or empty texts produce no ids, long texts are not truncated, and duplicate rows are
    preserved. Other columns pass through, including nulls, but an existing ``ids`` is overwritten.
    """
    codec = BytePairCodec(docs.sparkSession, tokenizer_file)

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.split_batches(batches, "text"):
            chunks = Chunks(batch["text"], chunk_bytes)
            yield pa.record_batch(
                {
                    "holder": batch["holder"].take(chunks.holders),
                    "digest": chunks.digests,
                }
            )

    def encode_shared_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, chunks in _iter_chunked_batches(batches, chunk_bytes):
            owned_digests = batch["owned"].flatten()
            ids = codec.encode(
                chunks.contents.take(pc.index_in(owned_digests, chunks.digests))
            )
            yield pa.record_batch({"digest": owned_digests, "packed": codec.pack(ids)})

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, chunks in _iter_chunked_batches(batches, chunk_bytes):
            digests, packed = batch["received"].flatten().flatten()
            ids = chunks.encode(codec, digests, codec.unpack(packed))
            yield pa.record_batch(
                {"row": batch["row"], "ids": ids}
                | ({"text": codec.decode(ids)} if decode else {})
            )

    # Documents encode any chunks missing from the join, so this key affects only performance, not results.
    doc_key = F.xxhash64("doc_id", "text", hot_key_salt(docs, ["doc_id"])).alias(
        "holder"
    )
    chunks_df = docs.select(doc_key, "text").mapInArrow(
        list_chunks, "holder long not null, digest binary not null"
    )
    chunks_df = chunks_df.distinct()
    owners_df = (
        chunks_df.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("holder").alias("holder"))
        .filter("n > 1")
    )
    owned_digests_df = owners_df.groupBy("holder").agg(
        F.collect_list("digest").alias("owned")
    )
    # Both joins read all of these columns, so Spark reuses one exchange.
    compressed_df = docs.select(
        doc_key,
        F.struct("*").dropFields("text").alias("row"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"),
        compress_text("text").alias("text"),
    )
    owner_docs_df = compressed_df.join(owned_digests_df, "holder").dropDuplicates(
        ["holder"]
    )
    shared_chunks_df = owner_docs_df.mapInArrow(
        encode_shared_chunks, "digest binary, packed binary"
    )
    shared_by_doc_df = (
        chunks_df.join(shared_chunks_df, "digest")
        .groupBy("holder")
        .agg(F.collect_list(F.struct("digest", "packed")).alias("received"))
    )
    schema = StructType([compressed_df.schema["row"]]).add(
        "ids", ArrayType(IntegerType())
    )
    row = F.col("row").withField("ids", F.col("ids"))
    if decode:
        schema = schema.add("text", StringType())
        row = row.withField("text", F.col("text"))
    encoded_df = compressed_df.join(shared_by_doc_df, "holder", "left").mapInArrow(
        assemble_documents, schema
    )
    return encoded_df.select(row.alias("row")).select("row.*")


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into ``text``, including special tokens; null or empty ids produce an empty string."""
    codec = BytePairCodec(encoded_df.sparkSession, tokenizer_file)

    def decode(ids: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                codec.decode(ids[row_slice])
                for row_slice in texts.iter_batch_slices(4 * lengths)
            ]
        )

    return encoded_df.withColumn("text", F.arrow_udf(decode, "string")("ids"))


def _iter_chunked_batches(
    batches: Iterator[pa.RecordBatch], mean_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Chunks]]:
    for batch in batches:
        for row_slice in texts.iter_batch_slices(batch["size"].to_numpy()):
            yield batch[row_slice], Chunks(
                texts.decompress(batch["text"][row_slice]), mean_bytes
            )
