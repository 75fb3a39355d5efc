"""Tests for source mixing against hand-computed targets and weighted fair queuing invariants."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ebbwatch.llm.mixing import MixConfig, mix_sources, build_mixing_plan
from ebbwatch.llm.texts import word_counts
from ebbwatch.operators.joins import local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns

MIX = MixConfig((5, 2, 1), budget_share=1.5, epochs=2)


def corpus(spark, rows):
    return local_table(spark, rows, "doc_id long, source string, text string")


def test_word_counts_splits_on_ascii_whitespace():
    texts = [*EDGE_CASE_TEXTS, "long text " * 300_000, *reversed(EDGE_CASE_TEXTS)]
    expected = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    assert word_counts(pa.array(texts)).to_pylist() == expected


def test_targets_are_capped_and_excess_is_redistributed(spark):
    source_sizes = {"Z": 10, "a": 25, "é": 100, None: 65}
    rows = [
        (1, source, "word")
        for source, size in source_sizes.items()
        for _ in range(size)
    ]
    plan = build_mixing_plan(
        corpus(spark, [*rows, (None, "a", None), (2, "a", " \n")]), MIX
    ).collect()
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source_size, row.target] += row.taken
    assert len(plan) == len(rows) + 2
    assert sampled_words == {
        (10, 20): 20,
        (25, 50): 50,
        (100, 100): 100,
        (65, 130): 130,
    }


def test_mix_follows_weighted_fair_queuing_within_budget(spark, as_if_large):
    rng = random.Random(0)
    weights = {"hot": 1, "b": 2, None: 4}
    sources = rng.choices([*weights, "unnamed"], [6, 3, 1, 1], k=600)
    rows = [(i, source, "w\t" * rng.randrange(30)) for i, source in enumerate(sources)]
    docs = with_colliding_columns(corpus(spark, rows), "offset")
    config = MixConfig(weights, budget_share=1.0, epochs=3)
    mixed_df = mix_sources(docs, config, offset_column="position")
    assert mixed_df.columns == [*docs.columns, "position"]

    words_by_source = Counter()
    words_by_doc = Counter()
    virtual_finish_times = []
    for row in mixed_df.orderBy("position").collect():
        assert row.position == words_by_source.total()
        words_by_source[row.source] += len(row.text.split())
        words_by_doc[row.doc_id] += len(row.text.split())
        virtual_finish_times.append(words_by_source[row.source] / weights[row.source])
    assert virtual_finish_times == sorted(virtual_finish_times)
    assert (
        0 <= sum(len(text.split()) for *_, text in rows) - words_by_source.total() < 30
    )

    for row in build_mixing_plan(docs.repartition(5), config).collect():
        assert row.taken == words_by_doc[row.doc_id] <= 3 * row.size
        assert words_by_source[sources[row.doc_id]] == pytest.approx(row.target, abs=29)


def test_short_documents_fill_target_when_long_document_does_not_fit(spark):
    # Each source has 6,000 words and a target of 1,500, so its long document never fits.
    doc_sizes = [3_000, *[10] * 300]
    rows = [
        (n, f"source {n}", "w " * size + " " * i)
        for n in range(6)
        for i, size in enumerate(doc_sizes)
    ]
    sampled_words = Counter()
    for row in build_mixing_plan(
        corpus(spark, rows), MixConfig((1,), budget_share=0.25)
    ).collect():
        assert row.taken in (0, row.size)
        sampled_words[row.doc_id] += row.taken
    assert sampled_words == dict.fromkeys(range(6), 1_500)


def test_sources_round_up_only_while_budget_allows(spark):
    rows = [(n, source, "w " * 10) for n, source in enumerate("abcd") for _ in range(4)]
    sampled_words = Counter()
    for row in build_mixing_plan(
        corpus(spark, rows), MixConfig((1,), budget_share=0.4375)
    ).collect():
        assert row.target == 17.5
        sampled_words[row.doc_id] += row.taken
    assert sampled_words == {0: 20, 1: 20, 2: 20, 3: 10}


def test_document_is_not_truncated_to_fit_budget(spark):
    (row,) = build_mixing_plan(corpus(spark, [(1, "a", "w " * 100_000)]), MIX).collect()
    assert (row.size, row.target, row.taken) == (100_000, 150_000, 100_000)


def test_empty_input_returns_empty_mix_and_plan(spark):
    assert (
        mix_sources(corpus(spark, []), MIX).collect()
        == build_mixing_plan(corpus(spark, []), MIX).collect()
        == []
    )
