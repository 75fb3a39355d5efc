"""Tests for the span tagger against brute-force enumeration, and for toxicity scores on held-out documents.

The insults are made-up words.
"""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.crf import SpanTagger, Tokens, fit_tagger
from ebbwatch.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    train_on_document_labels,
    train_on_spans,
    with_toxicity,
)
from ebbwatch.operators.joins import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    with_colliding_columns,
    words,
)

INSULTS = ("grobnik", "snarfle", "dweezer")


def insulting(seed):
    tokens, rng = words(40, seed), random.Random(seed)
    for position in rng.sample(range(40), 2):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def enumerate_tag_sequences(emission_scores, transition):
    """Return all possible tag sequences for a linear chain and their probabilities."""
    tags = np.array(list(itertools.product((0, 1), repeat=len(emission_scores))))
    weights = np.exp(
        tags @ emission_scores + transition * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
    )
    return tags, weights / weights.sum()


@pytest.fixture(scope="module")
def model(spark):
    duplicated_text = f"{generate_text(200, 999)} grobnik harmless snarfle"
    toxic_texts = [
        *map(insulting, range(60)),
        *(make_near_duplicate(duplicated_text, 1, seed) for seed in range(200)),
    ]
    texts = [
        *toxic_texts,
        *(generate_text(40, seed) for seed in range(100, 700)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (300, None),
        (10**6, 1),
    ]
    docs = with_colliding_columns(documents(spark, texts), "toxic")
    return train_on_document_labels(
        docs,
        local_table(spark, labels, "doc_id long, toxic int"),
        TrainingConfig(chains_per_class=500),
    )


@pytest.mark.parametrize("transition", [-3.0, 0.0, 5.0])
def test_marginals_match_brute_force_enumeration(transition):
    weights = {"x": 4.0, "y": -1.0, "z": 1.5}
    texts = ["x y z z q x x y", None, "z", "y x"]
    tagger = SpanTagger(
        pa.array(list(weights)), np.array(list(weights.values())), -2.0, transition
    )
    distributions = [
        enumerate_tag_sequences(
            [weights.get(word, 0.0) - 2.0 for word in text.split()], transition
        )
        for text in texts
        if text
    ]
    expected = np.concatenate(
        [probabilities @ tags for tags, probabilities in distributions]
    )
    np.testing.assert_allclose(
        tagger.marginals(Tokens.of(pa.array(texts))), expected, rtol=1e-9
    )


def test_fit_maximises_penalised_likelihood():
    chains = [
        ("xxy", (1, 1, 0), 2.0),
        ("yxy", (0, 0, 0), 1.0),
        ("xyyx", (1, 1, 0, 1), 3.0),
    ]
    table = pa.Table.from_pylist(
        [
            {"words": list(w), "tags": list(map(bool, t)), "weight": n}
            for w, t, n in chains
        ]
    )
    tagger = fit_tagger(table, penalty=0.5, iterations=200)

    def objective(parameters):
        bias, transition, x, y = parameters
        total = -0.25 * parameters @ parameters
        for chain, observed_tags, weight in chains:
            tags, probabilities = enumerate_tag_sequences(
                [bias + {"x": x, "y": y}[word] for word in chain], transition
            )
            total += weight * math.log(
                probabilities[(tags == observed_tags).all(axis=1)][0]
            )
        return total

    fitted_params = np.array([tagger.bias, tagger.transition, *tagger.weights])
    assert all(
        objective(fitted_params) > objective(fitted_params + step)
        for step in (*np.eye(4) / 50, *np.eye(4) / -50)
    )


def test_classifies_held_out_documents(spark, model):
    toxic_texts = [
        *map(insulting, range(1_000, 1_050)),
        f"{generate_text(20_000, 1)} {' '.join(INSULTS * 10)}",
    ]
    clean_texts = [
        *(generate_text(60, seed) for seed in range(2_000, 2_200)),
        generate_text(20_000, 1),
        "harmless harmless",
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = (
        with_toxicity(documents(spark, toxic_texts + clean_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.score for row in scored_rows if not row.text] == [0, 0]


def test_spans_use_code_point_offsets_and_columns_are_preserved(spark, model):
    text = "🙂 ré ba «GROBNIK snarfle» ke li—dweezer!"
    docs = with_colliding_columns(
        documents(spark, [text, text, None], [None, None, 1]), "score", "original"
    )
    first, second, _ = with_toxicity(docs, model).collect()
    assert first == second
    assert [text[span.start : span.end] for span in first.spans] == [
        "GROBNIK snarfle",
        "dweezer",
    ]
    assert drop_toxic(docs, model).collect() == docs.filter("doc_id = 1").collect()


def test_training_on_labelled_spans_learns_span_continuation(spark):
    rows = [(f"{generate_text(5, seed)} you", 0, None) for seed in range(50)]
    rows += [
        (f"grobnik you {generate_text(5, seed)}", 1, [{"start": 0, "end": 11}])
        for seed in range(50)
    ]
    annotated_df = local_table(
        spark, rows, "text string, toxic int, spans array<struct<start: int, end: int>>"
    )
    tagged_rows = with_toxicity(
        documents(spark, ["grobnik you", "thank you"]), train_on_spans(annotated_df)
    ).collect()
    assert [list(map(tuple, row.spans)) for row in tagged_rows] == [[(0, 11)], []]


def test_model_trained_without_labels_scores_zero(spark):
    empty_df = documents(spark, [])
    untrained_model = train_on_document_labels(
        empty_df, local_table(spark, [], "doc_id long, toxic int")
    )
    assert with_toxicity(empty_df, untrained_model).collect() == []
    assert (
        with_toxicity(documents(spark, ["grobnik"]), untrained_model).first().score == 0
    )
