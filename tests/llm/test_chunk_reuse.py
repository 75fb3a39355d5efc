"""Test BPE with chunk reuse against full-text encoding by the tokenizers library."""

import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbwatch.llm.byte_pairs import BytePairCodec
from ebbwatch.llm.chunk_reuse import Chunks, decode_documents, encode_documents
from ebbwatch.operators.joins import local_table
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    with_colliding_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "re",
    "the",
    "é",
    "日",
    "🙂",
    "12",
    "!",
    "<|endoftext|>",
]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)
    | st.text(max_size=60)
    | st.none()
)


@pytest.fixture(scope="module")
def codec(spark, tokenizer_file):
    return BytePairCodec(spark, tokenizer_file)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4), st.sampled_from([8, 24, 1_000]))
def test_encoding_matches_reference_across_chunk_boundaries(
    codec, plain_ids, texts, mean_bytes
):
    chunks = Chunks(pa.array(texts, pa.string()), mean_bytes)
    ids = chunks.encode(codec, chunks.digests[:1], codec.encode(chunks.contents[:1]))
    assert ids.to_pylist() == list(map(plain_ids, texts))
    assert codec.decode(ids).to_pylist() == [text or "" for text in texts]


def test_shifted_passage_reuses_cached_chunks(codec, plain_ids, monkeypatch):
    passage = generate_text(5_000, 1)
    chunks = Chunks(pa.array([passage]), 512)
    text = f"A new opening. {passage}"
    cached_ids = codec.encode(chunks.contents)
    encode = codec.encode
    encoder_inputs = []
    monkeypatch.setattr(
        codec,
        "encode",
        lambda column: encoder_inputs.extend(column.to_pylist()) or encode(column),
    )
    assert Chunks(pa.array([text]), 512).encode(
        codec, chunks.digests, cached_ids
    ).to_pylist() == [plain_ids(text)]
    assert 0 < sum(map(len, encoder_inputs)) < len(passage) / 10


def test_documents_round_trip_and_reuse_text_shuffle(spark, tokenizer_file, plain_ids):
    base = generate_text(500, 1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_near_duplicate(base, 2, seed) for seed in range(30)),
        base,
        base,
        base,
        generate_text(400_000, 2),
    ]
    doc_ids = [*range(len(texts) - 4), None, 7, 7, 99]
    docs_df = with_colliding_columns(documents(spark, texts, doc_ids), "ids")
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        decoded_df = decode_documents(
            encode_documents(docs_df, tokenizer_file, chunk_bytes=64), tokenizer_file
        )
        actual = Counter(
            (row.doc_id, row.text, tuple(row.ids), row["a.b"])
            for row in decoded_df.collect()
        )
    assert actual == Counter(
        (i, text or "", tuple(plain_ids(text)), "extra")
        for i, text in zip(doc_ids, texts)
    )
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "text" in line for line in plan.splitlines()
    )


def test_skewed_duplicates_are_spread_across_partitions(
    spark, tokenizer_file, plain_ids
):
    text = generate_text(20, 1)
    docs_df = spark.range(0, 8_000, 1, 8).select(
        F.expr("if(id % 100 = 0, id, 0) AS doc_id"), F.lit(text).alias("text")
    )
    with support.settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        encoded_df = encode_documents(docs_df, tokenizer_file, decode=True)
        partition_counts = (
            encoded_df.groupBy(F.spark_partition_id(), "ids", "text").count().collect()
        )
    assert all(
        (row.ids, row.text) == (plain_ids(text), text) for row in partition_counts
    )
    assert (
        sum(row["count"] for row in partition_counts) == 8_000
        and max(row["count"] for row in partition_counts) < 4_500
    )


def test_decoding_invalid_token_ids_matches_reference(spark, tokenizer_file):
    id_lists = [[172, 253], [50_256, 13], [60_000, 13], []]
    encoded_df = local_table(
        spark, [(ids,) for ids in [*id_lists, None, [None, 13]]], "ids array<int>"
    )
    expected = Tokenizer.from_file(tokenizer_file).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert [
        row.text for row in decode_documents(encoded_df, tokenizer_file).collect()
    ] == [*expected, "", "."]


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )


def test_rejects_lossy_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            spark, os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
        )
