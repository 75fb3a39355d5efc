"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read
back, so losing an executor never recomputes an earlier stage, and its intermediate tables are then
deleted. See the operators for how nulls, empty and long texts, duplicate rows and empty tables are
handled. All stages except the last preserve their input columns, regardless of their names.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm.frames import load_or_compute
from ebbwatch.llm.minhash import drop_near_duplicates
from ebbwatch.llm.mixing import mix_sources
from ebbwatch.llm.queries import SOURCE_MIX, encode_with_digests, toxicity_model
from ebbwatch.llm.toxicity import drop_toxic
from ebbwatch.operators.ordering import ensure_min_partitions
from ebbwatch.session import build_session
from ebbwatch.sources.tables import read_table
from ebbwatch.workspace import make_unique_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a span tagger on the labelled documents and drop documents predicted to be toxic."""
    docs = ensure_min_partitions(docs)
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% similarity on five-word shingles."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights; each appears zero, one or two times."""
    return mix_sources(ensure_min_partitions(docs), SOURCE_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each row, with digests of the ids and of the decoded text."""
    return encode_with_digests(ensure_min_partitions(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe", encode),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Each stage's result is saved under its name in ``output_dir``. Passing the directory of an
    interrupted run skips its completed stages, so different input requires a new directory.
    """
    run_dir = output_dir or make_unique_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, partial(stage, spark, docs, sf_dir), f"{run_dir}/{name}"
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the results, or that of a run to resume"
    )
    args = parser.parse_args(argv)
    encoded_df = run(build_session(), args.data_dir, output_dir=args.output_dir)
    encoded_df.selectExpr(
        "count(*) AS documents", "coalesce(sum(n_tokens), 0) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
