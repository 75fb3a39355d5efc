"""Queries that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.chunk_reuse import encode_documents
from ebbwatch.llm.embedding_cells import embedding_duplicate_groups
from ebbwatch.llm.minhash import MinHash, near_duplicate_groups
from ebbwatch.llm.mixing import MixConfig, build_mixing_plan
from ebbwatch.llm.sharding import shuffle_into_shards
from ebbwatch.llm.style_tree import extract_main_text
from ebbwatch.llm.token_files import read_documents, write_token_files
from ebbwatch.llm.toxicity import ToxicityModel, train_on_document_labels, with_toxicity
from ebbwatch.llm.url_rules import apply_url_rules, create_rule_table
from ebbwatch.operators.ordering import ensure_min_partitions
from ebbwatch.sources.tables import read_table
from ebbwatch.workspace import make_unique_path

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
SOURCE_MIX = MixConfig(weights=(5, 2, 1), budget_share=1.5, epochs=2)

_RECORD_HEADER_BYTES = 16


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Give a tokenizer file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``docs``, excluding the holdout set."""
    return train_on_document_labels(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def encode_with_digests(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids``, ``n_tokens`` and SHA-256 digests of the ids and decoded text."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    return encode_documents(
        docs.select("doc_id", "text"), tokenizer_file, decode=True
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their four-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        _read_document_texts(spark, data_dir), MinHash(shingle_words=4)
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then return each document's offset, token count and checksum."""
    token_dir = output_dir or make_unique_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        tokenizer_file or default_tokenizer_file(),
    )
    return read_documents(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Shuffle documents into shards balanced by row count, and return each document's shard assignment."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), shards
    ).select(
        "doc_id",
        (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + _RECORD_HEADER_BYTES
        ).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    docs = _read_document_texts(spark, data_dir)
    scored = with_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    return encode_with_digests(
        _read_document_texts(spark, data_dir), tokenizer_file
    ).drop("ids")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = ensure_min_partitions(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    return build_mixing_plan(
        ensure_min_partitions(read_table(spark, data_dir, "documents")), SOURCE_MIX
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.98, and keep the first of each group."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))
