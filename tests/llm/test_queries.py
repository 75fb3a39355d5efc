"""Tests for the corpus queries and pipeline on the sample tables."""

import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ebbwatch.llm import definitions, queries
from ebbwatch.llm.frames import materialise
from ebbwatch.operators.joins import local_table
from ebbwatch.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_colliding_columns
from tests.support import assert_same_rows, pairwise_auroc, write_tables


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicate_documents,
            definitions.NEAR_DUPLICATE_DOCUMENTS,
            id="near_duplicates",
        ),
        pytest.param(queries.url_verdicts, definitions.URL_VERDICTS, id="url_verdicts"),
    ],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        assert_same_rows(
            query(spark, sample_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = materialise(queries.toxicity_scores(spark, sample_dir), "scores")
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out.predicted == held_out.toxic).mean() > 0.95
    assert pairwise_auroc(held_out.score, held_out.toxic) > 0.9
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    train_labels_only_dir = write_tables(
        tmp_path,
        documents=documents,
        labels=labels_df.where(~queries.is_held_out()).toArrow(),
    )
    assert_same_rows(
        queries.toxicity_scores(spark, train_labels_only_dir).toArrow(),
        scores_df.toArrow(),
    )


def test_each_stage_transforms_corpus_with_edge_case_rows(spark, sample_dir, plain_ids):
    sample_df = read_table(spark, sample_dir, "documents")
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, generate_text(30_000, 1)]
        for doc_id in (None, 5_000, 5_000)
    ]
    docs = with_colliding_columns(
        sample_df.union(local_table(spark, edge_case_rows, sample_df.schema)),
        "score",
        "kept",
        "ids",
    )
    columns, results = docs.columns, [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, sample_dir), name)
        results.append(docs.collect())
    raw, filtered, deduplicated, mixed, encoded = results

    label_by_doc = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    counts_before, counts_after = (
        Counter(label_by_doc.get(row.doc_id) for row in rows)
        for rows in (raw, filtered)
    )
    assert (
        counts_after[0] >= 0.99 * counts_before[0]
        and counts_after[1] <= 0.2 * counts_before[1]
    )
    assert set(deduplicated) < set(filtered)
    assert max(Counter(row.text for row in deduplicated if row.source).values()) == 1
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) == 2
    word_totals = [
        sum(len((row.text or "").encode().split()) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert 1.45 < word_totals[1] / word_totals[0] <= 1.5
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded_sha256) for row in encoded
    ) == Counter(
        (
            row.doc_id,
            tuple(plain_ids(row.text)),
            hashlib.sha256((row.text or "").encode()).hexdigest(),
        )
        for row in mixed
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def run_stage(spark, docs, data_dir):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise InterruptedError
            return docs.selectExpr("doc_id", "2 AS n_tokens")

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample_dir, output_dir=str(tmp_path))
    corpus_pipeline.main([sample_dir, str(tmp_path)])
    result_df = corpus_pipeline.run(spark, sample_dir, output_dir=str(tmp_path))
    assert started_stages == ["first", "second", "second"]
    assert result_df.count() == read_table(spark, sample_dir, "documents").count()


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    empty_tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")[:0]
        for name in ("documents", "labels")
    }
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, **empty_tables)).collect()
        == []
    )
